"""Data I/O: explicit schemas, input tables, task outputs and persistent tables."""
