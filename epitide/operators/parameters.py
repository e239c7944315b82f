"""As-of lookup of the parameter distributions that were active for each task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, substring

from epitide.domain import PARAMETERS, SERIES_KEY
from epitide.functions.dates import parse_iso_date
from epitide.functions.pmf import pmf_status, total_variation
from epitide.sources.schemas import PARAMETER_PMFS

# Right truncation is stored per location and report; the other two apply to a disease everywhere.
_LOCAL = "right_truncation"
_LOCAL_KEY = [*SERIES_KEY, "as_of"]
_SHARED = ("generation_interval", "delay")
_SHARED_KEY = ["disease", "as_of"]
_PMF_TOLERANCE = 1e-9


def attach_parameters(
    tasks: DataFrame,
    pmfs: DataFrame,
    as_of: Column | None = None,
    name: str = "lookups",
) -> DataFrame:
    """Add a struct that holds (status, start_date, reference_date, pmf) for each distribution.

    `as_of` defaults to the day in the task's config. A status is the first of: 'not_specified'
    (the config gives no path), 'wrapped_error' (no readable as-of day), 'not_one_row_returned',
    'not_a_pmf', 'invalid_pmf' and 'ok'. Only with 'ok' are there dates and a PMF. Histories that
    come in variants name them in further columns, which the tasks must have too.
    """
    if as_of is None:
        as_of = parse_iso_date(substring("parameters.as_of_date", 1, 10))
    dated_tasks = tasks.withColumn("as_of", as_of)
    variant_cols = pmfs.drop(*PARAMETER_PMFS.names).columns
    return (
        dated_tasks.join(
            _resolve_shared_versions(dated_tasks, pmfs, variant_cols),
            _SHARED_KEY + variant_cols,
            "left",
        )
        .join(
            _resolve_truncation_versions(dated_tasks, pmfs, variant_cols),
            _LOCAL_KEY + variant_cols,
            "left",
        )
        .withColumn(name, struct(*map(_lookup_result, PARAMETERS)))
        .drop("as_of", *PARAMETERS)
    )


def _join_candidate_versions(
    lookups: DataFrame, pmfs: DataFrame, join_key: list[str]
) -> DataFrame:
    """Join each distinct lookup to every matching `version` that is active on its as-of date.

    Both sides are deduplicated before the range join, so neither hot keys nor duplicate rows
    cause fan-out. `copies` holds the original row count of each version.
    """
    versions = pmfs.groupBy(
        *join_key, "parameter", "start_date", "end_date", "reference_date"
    ).agg(
        expr("count(*) AS copies"),
        expr("struct(reference_date, start_date, max(value) AS pmf) AS version"),
    )
    is_active_sql = "start_date <= as_of AND (end_date > as_of OR end_date IS NULL)"
    return lookups.distinct().join(versions, join_key).where(is_active_sql)


def _resolve_shared_versions(
    tasks: DataFrame, pmfs: DataFrame, variant_cols: list[str]
) -> DataFrame:
    """Pivot each shared distribution's validated version, null unless exactly one is active."""
    shared_pmfs = pmfs.where(
        col("parameter").isin(*_SHARED) & col("geo_value").isNull()
    )
    unique_version = expr("if(sum(copies) = 1, first(version, true), NULL)")
    return (
        _join_candidate_versions(
            tasks.select(_SHARED_KEY + variant_cols),
            shared_pmfs,
            ["disease", *variant_cols],
        )
        .withColumn("version", _validate_version())
        .groupBy(_SHARED_KEY + variant_cols)
        .pivot("parameter", list(_SHARED))
        .agg(unique_version)
    )


def _resolve_truncation_versions(
    tasks: DataFrame, pmfs: DataFrame, variant_cols: list[str]
) -> DataFrame:
    """Select and validate the latest right-truncation estimate available to each report."""
    truncation_pmfs = pmfs.where(col("parameter") == _LOCAL)
    return (
        _join_candidate_versions(
            tasks.select(_LOCAL_KEY + variant_cols),
            truncation_pmfs,
            ["disease", "geo_value", *variant_cols],
        )
        .where("reference_date <= report_date OR reference_date IS NULL")
        .groupBy(_LOCAL_KEY + variant_cols)
        .agg(F.max("version").alias("version"))
        .select(*_LOCAL_KEY, *variant_cols, _validate_version().alias(_LOCAL))
    )


def _validate_version() -> Column:
    return col("version").withField("status", pmf_status("version.pmf"))


def _lookup_result(parameter: str) -> Column:
    path = f"parameters.{PARAMETERS[parameter]}.path"
    valid_version_sql = (
        f"if({path} IS NOT NULL AND {parameter}.status = 'ok', {parameter}, NULL)"
    )
    return expr(f"""struct(
            CASE
                WHEN {path} IS NULL THEN 'not_specified'
                WHEN as_of IS NULL THEN 'wrapped_error'
                ELSE coalesce({parameter}.status, 'not_one_row_returned')
            END AS status,
            {valid_version_sql}.start_date AS start_date,
            {valid_version_sql}.reference_date AS reference_date,
            {valid_version_sql}.pmf AS pmf
        ) AS {parameter}""")


def resolved_pmf(parameter: str) -> Column:
    """Return a task's PMF for `parameter`, or null if the lookup status is not 'ok'."""
    return col(f"lookups.{parameter}.pmf")


def first_failed_lookup() -> Column:
    """Return struct(parameter, status) for a task's first failed lookup, or null if none failed."""
    when_clauses = (
        f"""WHEN lookups.{parameter}.status NOT IN ('ok', 'not_specified')
            THEN struct('{parameter}' AS parameter, lookups.{parameter}.status AS status)"""
        for parameter in PARAMETERS
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def _unpivot_parameters(tasks: DataFrame, *lookup_cols: str) -> DataFrame:
    """Unpivot the structs in `lookup_cols` into one row per task and `parameter`."""
    rows = (
        struct(
            lit(parameter).alias("parameter"),
            *(col(name)[parameter].alias(name) for name in lookup_cols),
        )
        for parameter in PARAMETERS
    )
    return tasks.select("task_id", inline(array(*rows)))


def lookup_parameters(tasks: DataFrame, pmfs: DataFrame) -> DataFrame:
    """Return the result of `attach_parameters` as three rows per task, one per parameter."""
    results = _unpivot_parameters(attach_parameters(tasks, pmfs), "lookups")
    return results.select("task_id", "parameter", "lookups.*")


def find_superseded_parameters(tasks: DataFrame, pmfs: DataFrame) -> DataFrame:
    """Find distributions that changed after a task used them, with the total variation distance."""
    latest_start = pmfs.agg(F.max("start_date")).first()[0]
    latest_as_of = lit(latest_start).cast("date")
    with_lookups = attach_parameters(
        attach_parameters(tasks, pmfs, name="used"), pmfs, latest_as_of, "current"
    )
    return (
        _unpivot_parameters(with_lookups, "used", "current")
        .where((col("used.status") == "ok") & (col("current.status") == "ok"))
        .select(
            "task_id",
            "parameter",
            col("used.start_date").alias("used_start_date"),
            col("current.start_date").alias("current_start_date"),
            total_variation(col("used.pmf"), col("current.pmf")).alias("distance"),
        )
        .where(col("distance") > _PMF_TOLERANCE)
    )
