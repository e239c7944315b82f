"""Labels, key columns and business rules shared across the library."""

NATION = "US"
VISITS_METRIC = "count_ed_visits"

# Disease label in the facility feed -> label in every other table.
DISEASE_BY_FEED_LABEL = {
    "COVID-19/Omicron": "COVID-19",
    "Influenza": "Influenza",
    "RSV": "RSV",
    "test": "test",
}
DISEASES = tuple(DISEASE_BY_FEED_LABEL.values())
PRODUCTION_DISEASES = ("COVID-19", "Influenza", "RSV")
TEST_DISEASE = "test"

# The modelling period covers the eight weeks before the report date.
PERIOD_DAYS = 56
# Fraction of those days on which a facility must report to count as active.
ACTIVE_PROPORTION = 0.94

# Minimum weekly visit count for an estimate to be considered reliable.
LOW_COUNT_THRESHOLDS = {"COVID-19": 10, "Influenza": 10, "RSV": 5}
TEST_LOW_COUNT_THRESHOLD = 10

# Name of a distribution in the parameter table -> its name in a task config.
PARAMETERS = {
    "generation_interval": "generation_interval",
    "delay": "delay_interval",
    "right_truncation": "right_truncation",
}

SERIES_KEY = ["report_date", "geo_value", "disease"]
POINT_KEY = [*SERIES_KEY, "reference_date"]
# Identifies one location, disease and day across all the reports that restate it.
DAY_KEY = ["geo_value", "disease", "reference_date"]
