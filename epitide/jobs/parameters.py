"""Jobs that estimate parameter distributions and maintain their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide.jobs.concurrency import together
from epitide.operators import parameter_history, revisions
from epitide.operators.series import build_place_series
from epitide.sources.outputs import OutputFolder
from epitide.sources.schemas import PARAMETER_PMFS
from epitide.sources.scratch import materialize
from epitide.sources.standing_table import VersionedTable
from epitide.sources.tables import Tables, read_parameters


def history_table(out: OutputFolder) -> VersionedTable:
    """Return the table that stores the version history of the distributions."""
    key = parameter_history.HISTORY_KEY
    return VersionedTable(out.spark, out.path("parameter_history"), PARAMETER_PMFS, key)


def merge_parameter_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge `pmf_updates` into the history table, seeding it from `parameter_pmfs` on first run.

    New versions close the ones they supersede (SCD Type 2). Updates that are invalid or would
    rewrite history are quarantined, so the merge is idempotent. Returns the history.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    history = history_table(out)
    if history.version() == 0:
        history.append(
            read_parameters(spark, tables.path("parameter_pmfs"), strict=True)
        )
    updates = materialize(
        parameter_history.validate_updates(history.read(), tables.pmf_updates)
    )
    is_rejected = col("reason").isNotNull()
    together(
        spark,
        lambda: history.merge(
            updates.where(~is_rejected), parameter_history.apply_updates
        ),
        lambda: out.quarantine("pmf_updates", updates.where(is_rejected)),
    )
    return history.read()


def estimate_right_truncation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each location's reporting delay from count revisions in later reports.

    The estimates are written to `right_truncation` in the parameter file schema. Returns them by
    lag, with their supporting statistics.
    """
    series = build_place_series(Tables(spark, data_dir).facility_counts)
    estimates = materialize(revisions.estimate_right_truncation(series))
    versions = revisions.to_parameter_rows(estimates).withColumn(
        "as_of", col("start_date")
    )
    OutputFolder(spark, output_dir).write_partitions(
        "right_truncation", versions, ["as_of"]
    )
    return estimates.drop("last_report")
