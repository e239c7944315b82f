"""Run stored JSON configs, recording each config's failure as an outcome instead of raising."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    first,
    lit,
    row_number,
    when,
)

from epitide.errors import JobError, NoTasksFound
from epitide.jobs.concurrency import together
from epitide.jobs.evaluation import (
    LOGGED,
    evaluate,
    prepare_from_counts,
    prepare_from_named_files,
)
from epitide.jobs.methods import model_and_publish
from epitide.operators import configs
from epitide.operators.exclusions import parse_outlier_files, select_valid_points
from epitide.operators.tasks import is_ready, with_failed_fits
from epitide.sources.named_files import ReferencedFiles, load_referenced_files
from epitide.sources.outputs import OutputFolder
from epitide.sources.scratch import materialize
from epitide.sources.tables import Tables, read_text_files

_TASK = ["job_id", "task_id"]
_FIGURES = ["n_excluded", "low_case_count", "rt_mean"]


def run_stored_configs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    job_id: str | None = None,
    method: str = "window",
    named_inputs: bool = False,
    active_only: bool = False,
) -> DataFrame:
    """Run JSON configs, reporting each as 'success', 'Run_failed' or 'Bad_config' without raising.

    Configs and the outlier files they reference are read from `config_dir`, or by default from the
    `stored_files` table. If `job_id` is set, only configs whose path contains it are run. Counts
    and distributions come from the tables in `data_dir` or, with `named_inputs`, from the files
    under it that each config references. `active_only` filters facilities by each config's active
    proportion. If several successful configs define the same task, the most recently modified one
    determines the outputs.
    """
    if named_inputs and active_only:
        raise JobError(
            "named count files need not have facility ids, so all facilities must count"
        )
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, output_dir)

    def prepare(tasks: DataFrame, points: DataFrame) -> DataFrame:
        if named_inputs:
            return _prepare_named_inputs(
                out, tasks, points, load_referenced_files(tasks, data_dir)
            )
        counts = tables.facility_counts
        pmfs = tables.parameter_pmfs
        return prepare_from_counts(
            tasks, counts, points, pmfs, active_only, tables.count_splits
        )

    outcomes = _run_configs(out, tables.files(config_dir), job_id, prepare, method)
    return outcomes.select("path", "outcome", *_TASK, *_FIGURES)


def run_named_input_configs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    input_dir: str | None = None,
    job_id: str | None = None,
    method: str = "window",
) -> DataFrame:
    """Run each site config on the count and parameter files it references.

    Configs are read from `config_dir` (default: `site_files`) and their inputs from `input_dir`
    (default: `input_files`). A missing or unreadable file fails only the configs that reference it,
    and is logged with them. Each output_container is written to a separate folder.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, output_dir).with_containers_apart()

    def prepare(tasks: DataFrame, points: DataFrame) -> DataFrame:
        files = (
            tables.input_files
            if input_dir is None
            else load_referenced_files(tasks, input_dir)
        )
        return _prepare_named_inputs(out, tasks, points, files)

    config_files = (
        tables.site_files if config_dir is None else read_text_files(spark, config_dir)
    )
    outcomes = _run_configs(out, config_files, job_id, prepare, method)
    return outcomes.select(
        "path", "outcome", *_TASK, "failed_input", "file_error", *_FIGURES
    )


def _run_configs(
    out: OutputFolder,
    files: DataFrame,
    job_id: str | None,
    prepare: Callable[[DataFrame, DataFrame], DataFrame],
    method: str,
) -> DataFrame:
    parsed, outliers = _load(files, job_id)
    tasks = configs.as_tasks(
        configs.valid_configs(configs.with_active_proportion(parsed))
    )
    evaluated = evaluate(prepare(tasks, select_valid_points(outliers)))
    invalid = configs.invalid_files(parsed)
    model_results, _ = together(
        out.spark,
        lambda: model_and_publish(out, _select_config_per_task(evaluated), method),
        lambda: out.quarantine("configs", invalid),
    )
    failures = model_results.where(col("reason").isNotNull())
    outcomes = _build_outcomes(
        with_failed_fits(evaluated, failures, ["path"]), outliers, invalid
    )
    out.log("tasks", outcomes.select("path", "outcome", *LOGGED))
    return outcomes


def _prepare_named_inputs(
    out: OutputFolder, tasks: DataFrame, points: DataFrame, files: DataFrame
) -> DataFrame:
    referenced_files = ReferencedFiles(tasks, files)
    out.log("input_files", referenced_files.faults)
    return prepare_from_named_files(referenced_files, points)


def _load(files: DataFrame, job_id: str | None) -> tuple[DataFrame, DataFrame]:
    """Return the parsed configs, optionally filtered by `job_id`, and the parsed outlier files."""
    job_files = files if job_id is None else files.where(col("path").contains(job_id))
    parsed, outliers = together(
        files.sparkSession,
        lambda: materialize(configs.parse(job_files)),
        lambda: materialize(parse_outlier_files(files)),
    )
    if job_id is not None and parsed.isEmpty():
        raise NoTasksFound(job_id)
    return parsed, outliers


def _select_config_per_task(evaluated: DataFrame) -> DataFrame:
    """Deduplicate to one config per task, preferring ready configs, then the latest modified."""
    order = is_ready().desc(), desc("modified_at"), desc("path")
    rank = row_number().over(Window.partitionBy(_TASK).orderBy(*order))
    return materialize(
        evaluated.withColumn("rank", rank).where("rank = 1").drop("rank")
    )


def _build_outcomes(
    evaluated: DataFrame, outliers: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Return each file's `outcome`, with a `reason` where the task status alone is misleading."""
    invalid_by_file = outliers.where(col("status") != "ok").groupBy(
        col("path").alias("outlier_file")
    )
    outlier_errors = invalid_by_file.agg(first("status").alias("fault"))
    has_null_date = "report_date IS NULL OR min_reference_date IS NULL OR max_reference_date IS NULL"
    reason = when(expr(has_null_date), "a date is not a yyyy-MM-dd date").otherwise(
        concat(lit("outlier file: "), "fault")
    )
    outcome = when(is_ready(), "success").otherwise("Run_failed")
    bad_configs = invalid.select("path", "reason", lit("Bad_config").alias("outcome"))
    return (
        evaluated.join(
            outlier_errors, col("exclusions.path") == col("outlier_file"), "left"
        )
        .withColumns({"outcome": outcome, "reason": coalesce("reason", reason)})
        .unionByName(bad_configs, allowMissingColumns=True)
    )
