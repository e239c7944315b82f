"""Spark session defaults. These only affect performance and never override user settings."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These can only be set before a session starts. The last three let queries reuse previously
# compiled code from the codegen cache.
STARTUP_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

QUERY_DEFAULTS = {
    # Counts compress to about one byte per row. Spark sizes partitions in bytes, so its defaults
    # would assign millions of rows to a single core.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use RocksDB because streams accept arbitrarily late data, so state outgrows the heap over months.
LONG_RUNNING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply defaults for config keys not already set by the cluster or the caller."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_query_defaults(spark: SparkSession) -> None:
    """Apply `QUERY_DEFAULTS`, plus single-machine defaults when running in local mode."""
    context = spark.sparkContext
    local_defaults = {
        "spark.sql.shuffle.partitions": str(context.defaultParallelism),
        # Launching a Spark task takes much longer than listing a local directory.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    set_defaults(spark, QUERY_DEFAULTS)
    if context.master.startswith("local"):
        set_defaults(spark, local_defaults)


def build_session(app_name: str = "epitide") -> SparkSession:
    """Build the CLI's SparkSession. Master, memory and checkpoint directory are set externally."""
    conf = SparkContext.getOrCreate(SparkConf().setAppName(app_name)).getConf()
    unset_defaults = {
        key: value for key, value in STARTUP_DEFAULTS.items() if not conf.contains(key)
    }
    spark = SparkSession.builder.config(map=unset_defaults).getOrCreate()
    apply_query_defaults(spark)
    return spark
