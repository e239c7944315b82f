"""Maintain the version history of the parameter distributions.

A *history* is the set of versions with the same parameter, location, disease and reference date.
A version is active from its start date (inclusive) to its end date (exclusive). All window
functions here run over a history's distinct dates, after duplicates have been aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from epitide.functions.arrays import length_or_zero
from epitide.functions.pmf import mean_days, pmf_status, without_day_zero

HISTORY_KEY = ["parameter", "geo_value", "disease", "reference_date"]


def _with_history_key(df: DataFrame) -> DataFrame:
    """Add the history key as a single struct column for null-safe joins."""
    return df.withColumn("history", struct(*HISTORY_KEY))


def validate_versions(pmfs: DataFrame) -> DataFrame:
    """Return each stored version with its PMF length, validation status and, if valid, mean."""
    value = col("value")
    validated = pmfs.withColumns(
        {"n_elements": length_or_zero(value), "status": pmf_status("value")}
    )
    mean = when(col("status") == "ok", mean_days(value))
    return validated.withColumn("mean_days", mean).drop("value")


def left_truncated_generation_intervals(pmfs: DataFrame) -> DataFrame:
    """Remove same-day transmission from valid generation intervals and report the removed mass."""
    value = col("value")
    intervals = pmfs.where(col("parameter") == "generation_interval")
    return intervals.where(pmf_status("value") == "ok").select(
        "geo_value",
        "disease",
        "start_date",
        "end_date",
        get(value, 0).alias("removed_mass"),
        without_day_zero(value).alias("pmf"),
    )


def find_coverage_issues(pmfs: DataFrame) -> DataFrame:
    """Find periods in which a history has no active version ('gap') or several ('overlap').

    Active versions are counted with a running sum over start and end dates, avoiding a self-join.
    """
    nonempty_periods = _with_history_key(pmfs).where(
        "end_date > start_date OR end_date IS NULL"
    )
    deltas = (
        nonempty_periods.selectExpr(
            "history", "stack(2, start_date, 1, end_date, -1) AS (from_date, step)"
        )
        .where(col("from_date").isNotNull())
        .groupBy("history", "from_date")
        .agg(F.sum("step").alias("step"))
    )
    history_window = Window.partitionBy("history").orderBy("from_date")
    n_active = F.sum("step").over(history_window)
    issue = col("issue")
    periods = (
        deltas.withColumn(
            "issue", when(n_active == 0, "gap").when(n_active > 1, "overlap")
        )
        .withColumn("continues", issue.eqNullSafe(lag(issue).over(history_window)))
        .where(~col("continues"))
        .select(
            "history.*",
            "from_date",
            lead("from_date").over(history_window).alias("to_date"),
            issue,
        )
    )
    return periods.where("issue = 'overlap' OR (issue = 'gap' AND to_date IS NOT NULL)")


def validate_updates(pmfs: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate updates by update_id and add a rejection `reason`, null for valid updates.

    An update is 'late' if it would take effect within the recorded history, which must remain
    unchanged so that earlier runs are reproducible.
    """
    latest_dates = (
        _with_history_key(pmfs)
        .groupBy("history")
        .agg(
            F.max("start_date").alias("last_start"), F.max("end_date").alias("last_end")
        )
    )
    late_reason = when(
        expr("start_date <= last_start OR start_date < last_end"), "late"
    )
    reason = coalesce(nullif(pmf_status("value"), lit("ok")), late_reason)
    return (
        _with_history_key(updates.dropDuplicates(["update_id"]))
        .join(latest_dates, "history", "left")
        .select(*updates.columns, reason.alias("reason"))
    )


def apply_updates(pmfs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the full table with `accepted` updates added, each closing the previous version.

    If several updates share a history and start date, the one with the highest update_id is kept.
    """
    deduplicated = (
        _with_history_key(accepted)
        .groupBy("history", "start_date")
        .agg(max_by("value", "update_id").alias("value"))
    )
    next_start = lead("start_date").over(
        Window.partitionBy("history").orderBy("start_date")
    )
    new_versions = deduplicated.select(
        "history.*", "start_date", next_start.alias("end_date"), "value"
    )
    replacement_dates = deduplicated.groupBy("history").agg(
        F.min("start_date").alias("replaced_on")
    )
    existing_versions = (
        _with_history_key(pmfs)
        .join(replacement_dates, "history", "left")
        .withColumn("end_date", coalesce("end_date", "replaced_on"))
    )
    return existing_versions.select(pmfs.columns).unionByName(new_versions)
