"""Join each task's inputs into a single row and validate that the task can run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline_outer,
    lit,
    size,
    sort_array,
    when,
)

from epitide.domain import DISEASES, PARAMETERS
from epitide.functions.low_counts import (
    is_low,
    last_two_weeks,
    task_is_low,
    task_threshold,
)
from epitide.functions.pmf import with_leading_zero
from epitide.operators.exclusions import apply_exclusions, attach_exclusions
from epitide.operators.parameters import (
    attach_parameters,
    first_failed_lookup,
    resolved_pmf,
)
from epitide.operators.series import (
    attach_packed_series,
    pack_series,
    with_missing_dates,
)
from epitide.sources.schemas import SAMPLER_OPTIONS, TASK_DATES

READY = "ready"
IS_READY = f"status = '{READY}'"

# Blocking errors, as status -> condition, in the order a run encounters them. Distribution
# lookups are checked after the inputs and before the settings.
_SERIES_ERRORS = {
    "unknown_disease": f"disease NOT IN {DISEASES}",
    "empty_return": "size(observed) = 0",
}
_INPUT_ERRORS = _SERIES_ERRORS | {
    "file_not_found": "exclusions.path IS NOT NULL AND NOT exclusions_found",
    "Missing_GI": "parameters.generation_interval.path IS NULL",
}
_SETTINGS_ERRORS = {
    "missing_sampler_keys": " OR ".join(
        f"sampler_opts.{n} IS NULL" for n in SAMPLER_OPTIONS.names
    ),
    "failing_fit": """(
        priors.rt.mean > 0 AND priors.rt.mean < double('inf')
        AND priors.rt.sd > 0 AND priors.rt.sd < double('inf')
        AND horizon >= 0 AND sampler_opts.iter_warmup >= 0
        AND sampler_opts.chains >= 1 AND sampler_opts.iter_sampling >= 1
    ) IS NOT TRUE""",
}
# Non-blocking findings for ready tasks, by severity, as finding -> (condition, detail).
_FINDINGS = {
    "warning": {
        "incomplete_return": (
            "size(missing_dates) > 0",
            "'No counts for ' || array_join(missing_dates::array<string>, ', ')",
        ),
        "gi_first_not_zero": (
            "get(lookups.generation_interval.pmf, 0) != 0",
            "'The generation interval allows same-day transmission; a 0 was put in front'",
        ),
        "right_trunc_too_long": (
            "array_size(lookups.right_truncation.pmf) > size(observed)",
            "'Right truncation was cut to the ' || size(observed) || ' days of the series'",
        ),
    },
    "info": {
        "no_delay": (
            "parameters.delay_interval.path IS NULL",
            "'Visits follow infection at once'",
        ),
        "no_right_truncation": (
            "parameters.right_truncation.path IS NULL",
            "'Counts are final'",
        ),
        "no_exclusions": (
            "exclusions.path IS NULL",
            "'No outlier file is named; all days count'",
        ),
    },
}


def prepare_tasks(
    tasks: DataFrame,
    series: DataFrame,
    point_exclusions: DataFrame | None,
    pmfs: DataFrame,
) -> DataFrame:
    """Build one row per task with its config, series, exclusions, distributions and status."""
    return with_series_and_status(
        with_static_inputs(tasks, point_exclusions, pmfs), pack_series(series)
    )


def with_static_inputs(
    tasks: DataFrame, point_exclusions: DataFrame | None, pmfs: DataFrame
) -> DataFrame:
    """Add the task inputs that do not depend on counts: distributions and excluded dates."""
    return attach_exclusions(attach_parameters(tasks, pmfs), point_exclusions)


def with_series_and_status(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """Add the packed series and validation status to the output of `with_static_inputs`.

    `status` is the first blocking error a run would encounter, or 'ready'. If that error is a
    failed lookup, `failed_parameter` names the distribution. Rows are repartitioned by task to
    avoid skew, since tasks that share a series would otherwise be modelled on one executor.
    """
    with_inputs = apply_exclusions(
        attach_packed_series(tasks, series).repartition("task_id")
    )
    input_error = _first_error(_INPUT_ERRORS)
    failed_lookup = first_failed_lookup()
    settings_error = _first_error(_SETTINGS_ERRORS)
    status = coalesce(input_error, failed_lookup["status"], settings_error, lit(READY))
    failed_parameter = when(input_error.isNull(), failed_lookup["parameter"])
    return with_inputs.withColumns(
        {"status": status, "failed_parameter": failed_parameter}
    )


def with_initial_status(tasks: DataFrame) -> DataFrame:
    """Add the `status` each task has before any counts are available for its series."""
    with_empty_series = tasks.withColumn("observed", array())
    return with_empty_series.withColumn("status", _first_error(_SERIES_ERRORS))


def _first_error(conditions: dict[str, str]) -> Column:
    when_clauses = (
        f"WHEN {condition} THEN '{status}'" for status, condition in conditions.items()
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def is_ready() -> Column:
    """Return a predicate that is true when a prepared task can run."""
    return expr(IS_READY)


def with_failed_fits(
    tasks: DataFrame, failures: DataFrame | None, join_key: list[str]
) -> DataFrame:
    """Add the failure `reason`, mark failed tasks as 'failing_fit' and null out their metrics."""
    if failures is None:
        return tasks.withColumn("reason", lit(None).cast("string"))
    has_no_failure = col("reason").isNull()
    metric_cols = {"n_days", "n_excluded", "low_case_count", "rt_mean"}.intersection(
        tasks.columns
    )
    updates = {name: when(has_no_failure, col(name)) for name in metric_cols}
    updates["status"] = when(has_no_failure, col("status")).otherwise("failing_fit")
    return tasks.join(
        failures.select(*join_key, "reason"), join_key, "left"
    ).withColumns(updates)


def with_model_inputs(prepared: DataFrame) -> DataFrame:
    """Add `n_days` and the three distributions in model input format; null unless ready.

    The generation interval starts with 0, a missing delay defaults to 0 days, and right truncation
    is trimmed to the length of the series.
    """
    n_days = size("days")
    inputs = {
        "n_days": n_days.cast("long"),
        "generation_interval": with_leading_zero(resolved_pmf("generation_interval")),
        "delay": coalesce(resolved_pmf("delay"), lit([1.0])),
        "right_truncation": F.slice(resolved_pmf("right_truncation"), 1, n_days),
    }
    ready = is_ready()
    return prepared.withColumns(
        {name: when(ready, value) for name, value in inputs.items()}
    )


def select_runnable_tasks(prepared: DataFrame) -> DataFrame:
    """Return the ready tasks with their model inputs."""
    return with_model_inputs(prepared.where(is_ready()))


def with_findings(prepared: DataFrame) -> DataFrame:
    """Add `findings`, an array of (finding, severity, detail) structs; empty unless ready."""
    findings = (
        expr(f"""if(
                {IS_READY} AND {condition},
                struct('{name}' AS finding, '{severity}' AS severity, {detail} AS detail),
                NULL
            )""")
        for severity, rules in _FINDINGS.items()
        for name, (condition, detail) in rules.items()
    )
    annotated = with_missing_dates(prepared).withColumn(
        "findings", array_compact(array(*findings))
    )
    return annotated.drop("missing_dates")


def explode_findings(prepared: DataFrame) -> DataFrame:
    """Return one row per finding from `with_findings`."""
    exploded = with_findings(prepared).select(
        "task_id", "job_id", inline_outer("findings")
    )
    findings = exploded.where(col("finding").isNotNull())
    return findings.select("task_id", "finding", "job_id", "severity", "detail")


def summarize_jobs(prepared: DataFrame) -> DataFrame:
    """Count total, incomplete and low-count tasks per job and status."""
    n_days = size("observed")
    is_incomplete = n_days.between(
        1, datediff("max_reference_date", "min_reference_date")
    )
    return prepared.groupBy("job_id", "status").agg(
        count("*").alias("n_tasks"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(task_is_low()).alias("n_low_count"),
        F.min("task_id").alias("example_task_id"),
    )


def low_count_flags(tasks: DataFrame) -> DataFrame:
    """Compute the last two weeks' visits and the low-count flag for each task with observations."""
    weekly_totals = tasks.where(size("observed") > 0).select(
        "task_id",
        last_two_weeks(col("days")).alias("weeks"),
        task_threshold().alias("threshold"),
    )
    is_low_count = is_low(col("weeks"), col("threshold"))
    return weekly_totals.select(
        "task_id", "weeks.*", "threshold", is_low_count.alias("low_case_count")
    )


def input_files(tasks: DataFrame, input_dir: str = "/input") -> DataFrame:
    """List each job's distinct input files with their roles and local paths under `input_dir`."""
    field_by_role = {"data": "data", "exclusions": "exclusions"}
    field_by_role |= {role: f"parameters.{role}" for role in PARAMETERS.values()}
    file_refs = (
        tasks.select(
            "task_id",
            "job_id",
            *(col(field).alias(role) for role, field in field_by_role.items()),
        )
        .unpivot(["task_id", "job_id"], list(field_by_role), "role", "file")
        .where(col("file.path").isNotNull())
    )
    container = coalesce("file.blob_storage_container", lit("")).alias("container")
    local_path = concat(lit(input_dir.rstrip("/") + "/"), "file.path").alias(
        "local_path"
    )
    return file_refs.groupBy("job_id", container, "file.path", local_path).agg(
        sort_array(collect_set("role")).alias("roles"),
        count_distinct("task_id").alias("n_tasks"),
    )


def metadata(
    tasks: DataFrame, output_paths: dict[str, Column], run_at: str
) -> DataFrame:
    """Build a flat metadata record of each task's inputs and `output_paths`."""
    file_fields = {
        "data_path": "data.path",
        "exclusions_path": "exclusions.path",
        "exclusions_blob_container": "exclusions.blob_storage_container",
    }
    return tasks.select(
        "task_id",
        "job_id",
        "model",
        "disease",
        "geo_value",
        *(col(name).cast("string") for name in TASK_DATES),
        *(coalesce(field, lit("")).alias(name) for name, field in file_fields.items()),
        task_threshold().alias("low_case_count_threshold"),
        *(path.alias(name) for name, path in output_paths.items()),
        lit(run_at).alias("run_at"),
    )
