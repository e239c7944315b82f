"""Queries on the anomaly review workbooks."""

from pyspark.sql import DataFrame, SparkSession

from epitide.operators import review
from epitide.sources.tables import Tables


def review_decisions_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all review sheets into one typed table, with one row per listed date."""
    return review.parse_decisions(Tables(spark, data_dir).review_sheets)


def review_sheet_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workbook for sheets that are missing, are empty or have too few columns."""
    return review.validate_sheets(Tables(spark, data_dir).review_sheets)


def review_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exclusions where the two rules disagree, so the sheet can be fixed before a rerun."""
    return review.find_rule_disagreements(Tables(spark, data_dir).review_sheets)
