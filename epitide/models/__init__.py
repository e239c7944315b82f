"""Statistical models for prepared tasks and the facility feed."""
