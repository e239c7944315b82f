"""Streaming jobs that incrementally update series, flags and Rt from facility counts.

All jobs use running sums per series point. Either Spark keeps the sums as streaming state and each
batch emits the updated totals, or each batch's sums are added to the totals in a versioned table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    struct,
    trunc,
    when,
)

from epitide.domain import (
    DAY_KEY,
    LOW_COUNT_THRESHOLDS,
    POINT_KEY,
    SERIES_KEY,
    TEST_DISEASE,
    TEST_LOW_COUNT_THRESHOLD,
)
from epitide.functions.curves import with_sql_columns
from epitide.functions.dates import in_modelling_period
from epitide.functions.labels import recode
from epitide.functions.low_counts import is_low, last_two_weeks
from epitide.models.nowcast import with_nowcast
from epitide.models.window_rt import with_latest_rt
from epitide.operators.merging import union_with_source_flag
from epitide.operators.series import (
    explode_place_and_nation,
    pack_series,
    build_place_series,
    build_series_from_visits,
    select_visits,
)
from epitide.operators.tasks import (
    with_initial_status,
    with_model_inputs,
    with_series_and_status,
    with_static_inputs,
)
from epitide.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    array_of,
    record,
)
from epitide.sources.scratch import materialize
from epitide.sources.standing_table import VersionedTable
from epitide.sources.storage import join
from epitide.sources.tables import Tables
from epitide.streaming.job import StreamJob, replay, build_upsert_job

_TOTALS = record(
    report_date=DATE,
    geo_value=STRING,
    disease=STRING,
    reference_date=DATE,
    confirm=LONG,
    n_rows=LONG,
)
_LATEST = record(
    geo_value=STRING,
    disease=STRING,
    reference_date=DATE,
    report_date=DATE,
    confirm=LONG,
    first_report=DATE,
    first_confirm=LONG,
)
_FLAGS = record(
    report_date=DATE,
    geo_value=STRING,
    disease=STRING,
    last_date=DATE,
    last_week=LONG,
    previous_week=LONG,
    low_case_count=BOOLEAN,
    days=array_of(reference_date=DATE, confirm=LONG),
)
_POINTS = array_of(reference_date=DATE, confirm=LONG)
_SERIES = record(report_date=DATE, geo_value=STRING, disease=STRING, observed=_POINTS)
_ESTIMATES = record(
    task_id=STRING,
    report_date=DATE,
    status=STRING,
    n_days=LONG,
    rt_mean=DOUBLE,
    rt_sd=DOUBLE,
)


def case_series_job(counts: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the place and national series, with a row count per point."""
    report_partition = coalesce(col("report_date").cast("string"), lit("undated"))
    table = VersionedTable(
        counts.sparkSession, join(folder, "table"), _TOTALS, report_partition
    )

    def aggregate_by_place(visits: DataFrame) -> DataFrame:
        aggregations = F.sum("value").alias("confirm"), count("*").alias("n_rows")
        return visits.groupBy(POINT_KEY).agg(*aggregations)

    def process_batch(totals: DataFrame, batch_id: int) -> None:
        table.merge(totals, _merge_totals, batch_id)

    visits = select_visits(counts).select(*POINT_KEY, "value")
    return StreamJob(folder, visits, process_batch, table.read, aggregate_by_place)


def _merge_totals(stored: DataFrame, by_place: DataFrame) -> DataFrame:
    """Add a batch's totals to the stored place and national totals."""
    combined = stored.unionByName(explode_place_and_nation(by_place))
    return combined.groupBy(POINT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("confirm", "n_rows"))
    )


def cleaned_series_job(
    counts: DataFrame, exclusions: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains the place and national series with excluded counts set to null.

    Both streams feed one aggregation, so the result does not depend on their arrival order.
    """
    visits = explode_place_and_nation(select_visits(counts)).select(*POINT_KEY, "value")
    exclusion_keys = (
        exclusions.withColumnRenamed("state", "geo_value").select(POINT_KEY).dropna()
    )
    combined = visits.withColumn("excludes", lit(False)).unionByName(
        exclusion_keys.withColumn("excludes", lit(True)), allowMissingColumns=True
    )
    is_excluded = bool_or("excludes")
    points = combined.groupBy(POINT_KEY).agg(
        when(~is_excluded, F.sum("value")).alias("confirm"),
        is_excluded.alias("excluded"),
        bool_or(~col("excludes")).alias("counted"),
    )
    observed_points = points.where("counted").drop("counted")
    return build_upsert_job(folder, observed_points, POINT_KEY, col("report_date"))


def latest_series_job(counts: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each place's first and latest reported daily counts."""
    month = trunc("reference_date", "month")
    table = VersionedTable(counts.sparkSession, join(folder, "table"), _LATEST, month)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        table.merge(points, _merge_first_and_latest, batch_id)

    return StreamJob(folder, build_place_series(counts), process_batch, table.read)


def _merge_first_and_latest(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Select each day's first and latest report, preferring new totals for the same report."""
    first_report_columns = {
        "first_report": col("report_date"),
        "first_confirm": col("confirm"),
    }
    is_old = (~col("is_new")).alias("is_old")
    first_and_latest = (
        union_with_source_flag(stored, points.withColumns(first_report_columns))
        .groupBy(DAY_KEY)
        .agg(
            F.max(struct("report_date", "is_new", "confirm")).alias("latest"),
            F.min(struct("first_report", is_old, "first_confirm")).alias("first"),
        )
    )
    return first_and_latest.select(*DAY_KEY, "latest.*", "first.*")


def low_count_job(counts: DataFrame, folder: str) -> StreamJob:
    """Build a job that flags low counts in each place series over its report's modelling period."""
    table = VersionedTable(
        counts.sparkSession, join(folder, "table"), _FLAGS, col("report_date")
    )

    def process_batch(points: DataFrame, batch_id: int) -> None:
        table.merge(points, _merge_low_count_flags, batch_id)

    points = build_place_series(counts.where(in_modelling_period()))
    return StreamJob(folder, points, process_batch, lambda: table.read().drop("days"))


def _merge_low_count_flags(stored: DataFrame, points: DataFrame) -> DataFrame:
    """Recompute the flags, retaining daily counts as late data can shift both weekly windows."""
    updates = points.groupBy(SERIES_KEY).agg(
        collect_list(struct("reference_date", "confirm")).alias("changed")
    )
    stored_days, new_days = (coalesce(name, array()) for name in ("days", "changed"))
    new_dates = new_days["reference_date"]
    unchanged_days = F.filter(
        stored_days, lambda day: ~array_contains(new_dates, day["reference_date"])
    )
    thresholds = LOW_COUNT_THRESHOLDS | {TEST_DISEASE: TEST_LOW_COUNT_THRESHOLD}
    is_low_count = is_low(col("weeks"), recode(col("disease"), thresholds))
    return (
        stored.join(updates, SERIES_KEY, "full")
        .withColumn("days", concat(unchanged_days, new_days))
        .withColumn("weeks", last_two_weeks(col("days")))
        .select(*SERIES_KEY, "weeks.*", is_low_count.alias("low_case_count"), "days")
    )


def rt_updates_job(counts: DataFrame, folder: str, static: Tables) -> StreamJob:
    """Build a job that recomputes status and latest Rt for tasks in `static` with new counts.

    The tasks' distributions and exclusions are looked up once, when the job is defined. Running
    totals are stored as one row per series, and each batch's sums are added to them.
    """
    spark = counts.sparkSession
    report_partition = col("report_date")
    dated_visits = select_visits(counts).dropna(
        subset=["report_date", "reference_date"]
    )
    series_table = VersionedTable(
        spark, join(folder, "series"), _SERIES, report_partition
    )
    estimates_table = VersionedTable(
        spark, join(folder, "table"), _ESTIMATES, report_partition
    )
    tasks = with_static_inputs(
        static.task_configs, static.point_exclusions, static.parameter_pmfs
    )
    tasks = materialize(tasks)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = series_table.partitions_of(batch_df)
        series_table.merge(batch_df, _merge_packed_series, batch_id, partitions)
        affected_tasks = tasks.join(batch_df, SERIES_KEY, "left_semi")
        model_inputs = with_model_inputs(
            with_series_and_status(affected_tasks, series_table.read(partitions))
        )
        new_estimates = with_sql_columns(
            with_latest_rt(with_nowcast(model_inputs)), n_days="bigint(size(observed))"
        )

        def upsert_estimates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            return stored.join(affected_tasks, "task_id", "left_anti").unionByName(
                incoming
            )

        estimates_table.merge(
            new_estimates.select(_ESTIMATES.names),
            upsert_estimates,
            batch_id,
            partitions,
        )

    def read_all_task_results() -> DataFrame:
        estimates = estimates_table.read().drop("report_date")
        pending_tasks = with_initial_status(
            tasks.join(estimates, "task_id", "left_anti")
        )
        placeholders = pending_tasks.selectExpr("task_id", "status", "0L AS n_days")
        return estimates.unionByName(placeholders, allowMissingColumns=True)

    visits = dated_visits.select(*POINT_KEY, "value")
    return StreamJob(
        folder,
        visits,
        process_batch,
        read_all_task_results,
        lambda df: pack_series(build_series_from_visits(df)),
    )


def _merge_packed_series(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum two `pack_series` outputs by date. A count is null only if neither side has a value."""
    stored_counts, new_counts = (
        map_from_entries(name) for name in ("observed", "added")
    )
    sums = map_zip_with(
        stored_counts,
        new_counts,
        lambda _, left, right: coalesce(left + right, left, right),
    )
    joined = stored.join(
        incoming.withColumnRenamed("observed", "added"), SERIES_KEY, "full"
    )
    observed = coalesce(map_entries(sums).cast(_POINTS), "observed", "added")
    return joined.select(*SERIES_KEY, observed.alias("observed"))


def stream_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored counts and return the place and national series."""
    return replay(case_series_job, Tables(spark, data_dir).facility_counts)


def stream_late_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay counts and exclusions, setting excluded counts to null regardless of arrival order."""
    tables = Tables(spark, data_dir)
    return replay(cleaned_series_job, tables.facility_counts, tables.point_exclusions)


def stream_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored counts and return each place's first and latest reported daily counts."""
    return replay(latest_series_job, Tables(spark, data_dir).facility_counts)


def stream_low_count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored counts and return the low-count flag for each series."""
    return replay(low_count_job, Tables(spark, data_dir).facility_counts)


def stream_rt_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored counts and return the status and latest Rt for each registered task."""
    tables = Tables(spark, data_dir)
    return replay(partial(rt_updates_job, static=tables), tables.facility_counts)
