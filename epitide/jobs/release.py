"""Jobs that maintain and release the current Rt estimates.

They read either published run outputs or sampler tables. Sampler tables are loaded from `fit_dir`,
which defaults to the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, collect_set, to_date

from epitide.functions.numbers import is_finite
from epitide.jobs.publishing import flag_values
from epitide.operators import estimates, review
from epitide.operators.draws import BLOCK_DRAWS, RT
from epitide.operators.order_statistics import quantile, share_above, sort_into_slices
from epitide.operators.tasks import low_count_flags
from epitide.plans.inputs import (
    load_candidate_estimates,
    load_current_estimates,
    load_reviewed_tasks,
)
from epitide.sources.outputs import STORED_TASK_KEY, OutputFolder, PublishedOutputs
from epitide.sources.scratch import materialize, materialize_with_metrics
from epitide.sources.standing_table import VersionedTable
from epitide.sources.tables import Tables

_WEEKLY_RELEASE = [
    *("geo_value", "disease", "report_date", "request_id", "job_id", "kind"),
    *("n_excluded", "low_case_count", "rt_mean", "rt_median", "p_growing", "category"),
]


def upsert_current_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_dir: str | None = None,
) -> DataFrame:
    """Upsert daily Rt into a versioned table where a rerun replaces the initial run of its series.

    Initial runs are merged before reruns, matching their weekly arrival order, but the merge is
    order-independent and idempotent. Returns the table contents.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    daily_df = materialize(load_candidate_estimates(tables, fit_dir))
    table = VersionedTable(
        spark, out.path("current_estimates"), daily_df.schema, col("report_date")
    )
    for batch_df in (daily_df.where(~col("is_rerun")), daily_df.where(col("is_rerun"))):
        table.merge(batch_df, estimates.keep_current)
    return table.read().select(estimates.ESTIMATE_COLUMNS)


def released_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_dir: str | None = None,
) -> DataFrame:
    """Write the public release of each report: the latest Rt and growth category per series.

    States excluded in review are dropped and low-count series are suppressed.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    flags = low_count_flags(load_reviewed_tasks(tables))
    exclusions = review.derive_exclusions_by_decision(
        review.parse_decisions(tables.review_sheets)
    )
    release_df = estimates.build_release(
        load_current_estimates(tables, fit_dir), flags, exclusions
    )
    table = VersionedTable(
        spark, out.path("release"), release_df.schema, col("report_date")
    )
    # Also overwrite reports whose series are now all excluded, so their release is withdrawn.
    report_partitions = table.partitions_of(
        estimates.select_release_tasks(tables.task_configs)
    )
    table.merge(
        release_df, lambda _, incoming_df: incoming_df, touched=report_partitions
    )
    return table.read(report_partitions)


def release_published_runs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the public release from the week's run and rerun outputs in `output_dir`."""
    return write_weekly_release(
        OutputFolder(spark, output_dir), Tables(spark, data_dir).review_sheets
    )


def write_weekly_release(out: OutputFolder, review_sheets: DataFrame) -> DataFrame:
    """Overwrite the `weekly_release` table with the latest Rt of each published series.

    The median and the probability of growth come from the stored draws for the window's last day.
    States excluded in review are dropped and low-count series are suppressed.
    """
    out = out.of_container(estimates.RELEASE_CONTAINER)
    finished_df = out.finished().join(
        out.of_runs("started"), [*STORED_TASK_KEY, "job_id", "run"]
    )
    published = PublishedOutputs(out, estimates.get_latest_published_tasks(finished_df))
    flags = published.read("diagnostics").groupBy(STORED_TASK_KEY).agg(*flag_values())
    latest_df = (
        published.metadata.withColumn("report_date", to_date("report_date"))
        .join(flags, STORED_TASK_KEY, "left")
        .join(_summarize_latest_rt(published), STORED_TASK_KEY, "left")
        .withColumn("low_case_count", col("low_case_count_flag") == 1)
    )
    exclusions = review.derive_exclusions_by_decision(
        review.parse_decisions(review_sheets)
    )
    public_df = estimates.apply_publication_rules(
        latest_df, exclusions, "rt_mean", "rt_median"
    )
    release_df = public_df.select(_WEEKLY_RELEASE)
    path = out.path("weekly_release")
    table = VersionedTable(out.spark, path, release_df.schema, col("report_date"))
    table.replace(release_df)
    return table.read()


def _summarize_latest_rt(published: PublishedOutputs) -> DataFrame:
    window_ends = published.metadata.withColumn(
        "reference_date", to_date("max_reference_date")
    )
    # Collect the dates into a literal filter to prune draws for other days before the joins.
    end_dates = window_ends.agg(collect_set("reference_date")).first()[0]
    draw_blocks, metrics = materialize_with_metrics(
        published.read("samples")
        .where((col("_variable") == RT) & is_finite(col("value")))
        .where(col("reference_date").isin(end_dates))
        .join(window_ends, [*STORED_TASK_KEY, "reference_date"], "left_semi")
        .groupBy(*STORED_TASK_KEY, ceil(col("_draw") / BLOCK_DRAWS).alias("block"))
        .agg(collect_list("value").alias("values")),
        blocks=F.max("block"),
    )
    slices = sort_into_slices(
        draw_blocks, STORED_TASK_KEY, (metrics["blocks"] or 0) * BLOCK_DRAWS
    )
    agg_exprs = quantile(0.5).alias("rt_median"), share_above(1.0).alias("p_growing")
    return slices.groupBy(STORED_TASK_KEY).agg(*agg_exprs)
