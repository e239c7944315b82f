"""Jobs that persist the facility feed as report partitions, a versioned table and test inputs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    max_by,
    trunc,
)

from epitide.domain import NATION, TEST_DISEASE, VISITS_METRIC
from epitide.operators import revisions
from epitide.operators.partitioning import repartition_by_workload
from epitide.sources import schemas
from epitide.sources.outputs import OutputFolder
from epitide.sources.scratch import materialize
from epitide.sources.standing_table import VersionedTable
from epitide.sources.tables import Tables, no_rows, read_parquet

TEST_SERIES_DAYS = 150
# Sorting this many rows takes about 150 MB of memory.
_ROWS_PER_MERGE = 1_000_000


def write_reports(out: OutputFolder, counts: DataFrame) -> None:
    """Store each report in `counts` under gold/report=<date>, replacing just these reports.

    The files keep their report_date column, so any one of them can be read on its own.
    """
    out.write_partitions(
        "gold", counts.withColumn("report", col("report_date")), ["report"]
    )


def read_reports(out: OutputFolder, pattern: str = "*") -> DataFrame:
    """Read the report partitions whose date matches a glob pattern such as '2026-01-*'."""
    return read_parquet(
        out.spark, out.path("gold", f"report={pattern}"), schemas.FACILITY_COUNTS
    )


def publish_report_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dates: Collection[date | str] | None = None,
) -> DataFrame:
    """Write facility counts partitioned by report, optionally filtered to `report_dates`.

    Returns control totals over all stored reports, which verifies that every file is readable.
    """
    out = OutputFolder(spark, output_dir)
    counts = Tables(spark, data_dir).facility_counts
    if report_dates is not None:
        counts = counts.where(col("report_date").isin(list(report_dates)))
    write_reports(out, counts)
    stored_df = (
        read_reports(out)
        if out.holds("gold")
        else no_rows(spark, schemas.FACILITY_COUNTS)
    )
    totals = stored_df.groupBy("report_date", "metric", "disease").agg(
        count("*").alias("n_rows"),
        count_if(col("value").isNull()).alias("n_null"),
        count_distinct("facility_id").alias("n_facilities"),
        F.sum("value").alias("total"),
        F.min("reference_date").alias("first_day"),
        F.max("reference_date").alias("last_day"),
    )
    return materialize(totals)


def latest_counts_table(out: OutputFolder) -> VersionedTable:
    """Return the latest-counts table, partitioned by month because a report restates nine weeks."""
    month = trunc("reference_date", "month")
    return VersionedTable(
        out.spark, out.path("latest_counts"), schemas.LATEST_COUNTS, month
    )


def merge_reports(table: VersionedTable, counts: DataFrame) -> None:
    """Upsert complete reports into the table in a single batch.

    Stored and incoming rows are repartitioned by facility, then aggregated, merged and written
    without another shuffle. They compress too well to size partitions by bytes, so the partition
    count is derived from the row count.
    """
    affected_partitions = table.partitions_of(counts) if table.version() else []
    num_partitions = (
        counts.count() + table.read(affected_partitions).count()
    ) // _ROWS_PER_MERGE

    def repartition_by_facility(df: DataFrame) -> DataFrame:
        return repartition_by_workload(
            df, *revisions.FACILITY_SERIES_KEY, pieces=num_partitions
        )

    def merge_latest(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return revisions.keep_latest_report(
            repartition_by_facility(stored_df), incoming_df
        )

    totals = revisions.aggregate_by_facility_day(repartition_by_facility(counts))
    table.merge(totals, merge_latest, touched=affected_partitions, rebalance=False)


def upsert_latest_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dates: Collection[date | str] | None = None,
) -> DataFrame:
    """Upsert reports into a versioned table of each facility's most recently reported counts.

    Weekly incremental loads pass the new report in `report_dates`. If omitted, a full load runs
    in two batches: all earlier reports, then the latest. Returns the table contents.
    """
    table = latest_counts_table(OutputFolder(spark, output_dir))
    counts = Tables(spark, data_dir).facility_counts
    report_date = col("report_date")
    if report_dates is None:
        latest_date = counts.agg(F.max(report_date)).first()[0]
        batch_filters = [
            report_date < lit(latest_date),
            report_date == lit(latest_date),
        ]
    else:
        batch_filters = [report_date.isin(list(report_dates))]
    for batch_filter in batch_filters:
        merge_reports(table, counts.where(batch_filter))
    return table.read()


def build_test_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    disease: str = "Influenza",
) -> DataFrame:
    """Build two small datasets for testing the model: one for a mock state and one national.

    Both contain the first 150 days of one disease's visits, summed over all locations using each
    day's latest report. Their report date is the day after the full series ends.
    """
    counts = Tables(spark, data_dir).facility_counts
    series = materialize(
        counts.where((col("metric") == VISITS_METRIC) & (col("disease") == disease))
        .groupBy("reference_date", "report_date")
        .agg(F.sum("value").alias("value"))
        .groupBy("reference_date")
        .agg(max_by("value", "report_date").alias("value"))
    )
    report_date = series.agg(date_add(F.max("reference_date"), 1)).scalar()
    test_series = series.orderBy("reference_date").limit(TEST_SERIES_DAYS)
    datasets = test_series.select(
        explode(lit([TEST_DISEASE, NATION])).alias("geo_value"),
        "reference_date",
        report_date.alias("report_date"),
        lit(TEST_DISEASE).alias("disease"),
        lit(VISITS_METRIC).alias("metric"),
        "value",
    )
    output_df = datasets.withColumn("place", col("geo_value"))
    sorted_df = output_df.sortWithinPartitions("place", "reference_date")
    OutputFolder(spark, output_dir).write_partitions(
        "test_inputs", sorted_df, ["place"]
    )
    return datasets
