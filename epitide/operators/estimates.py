"""Select the current Rt estimate of each series, build the public release and measure revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    lag,
    row_number,
    struct,
    weekday,
    when,
)

from epitide.domain import DAY_KEY, SERIES_KEY
from epitide.functions.numbers import snap_to_zero
from epitide.operators.draws import RT
from epitide.operators.merging import union_with_source_flag
from epitide.operators.order_statistics import quantile, share_above
from epitide.operators.posterior import build_daily_slices

RELEASE_CONTAINER = "rt-release"
GROWING_THRESHOLD = 0.75
DECLINING_THRESHOLD = 0.25

_SERIES_KEY = ["geo_value", "disease", "report_date"]
ESTIMATE_COLUMNS = [
    *_SERIES_KEY,
    "reference_date",
    "task_id",
    "job_id",
    "rt_median",
    "p_growing",
]
# The current task of a series is the first when sorted by these columns in descending order.
_PRECEDENCE_COLUMNS = ["is_rerun", "production_date", "task_id"]
_CHANGE_EPSILON = 1e-12


def select_release_tasks(tasks: DataFrame) -> DataFrame:
    """Select the tasks intended for release, with the columns that rank them within a series."""
    return tasks.where(col("output_container") == RELEASE_CONTAINER).select(
        "task_id",
        "job_id",
        *SERIES_KEY,
        "production_date",
        "max_reference_date",
        col("exclusions.path").isNotNull().alias("is_rerun"),
    )


def compute_daily_estimates(
    release_tasks: DataFrame, draws: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute daily median Rt and growth probability for fitted `select_release_tasks` rows."""
    return (
        build_daily_slices(release_tasks, draws, dates, RT)
        .groupBy(*release_tasks.columns, "reference_date")
        .agg(quantile(0.5).alias("rt_median"), share_above(1.0).alias("p_growing"))
    )


def select_current_estimates(estimates: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep all days of each series' top-ranked task: reruns first, then latest production date."""
    order = (desc(name) for name in (*_PRECEDENCE_COLUMNS, *tie_breakers))
    rank = F.rank().over(Window.partitionBy(SERIES_KEY).orderBy(*order))
    return estimates.withColumn("standing", rank).where("standing = 1").drop("standing")


def keep_current(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming estimates into the stored ones, replacing a series in full or not at all."""
    return select_current_estimates(
        union_with_source_flag(stored, incoming), "is_new"
    ).drop("is_new")


def build_release(
    estimates: DataFrame, flags: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return the last observed day of each current estimate, after `apply_publication_rules`."""
    last_days = estimates.where(col("reference_date") == col("max_reference_date"))
    publishable = apply_publication_rules(
        last_days.join(flags, "task_id", "left"), exclusions, "rt_median"
    )
    return publishable.select(
        *_SERIES_KEY, "task_id", "reference_date", "rt_median", "p_growing", "category"
    )


def apply_publication_rules(
    estimates: DataFrame, exclusions: DataFrame, *metric_columns: str
) -> DataFrame:
    """Add a growth `category` to estimates that have `low_case_count` and `p_growing`.

    States excluded in review are dropped. A series with low or missing counts keeps its row but
    is marked 'Not Estimated', and its `p_growing` and `metric_columns` are set to null.
    """
    excluded = exclusions.where(col("kind") == "state").withColumnRenamed(
        "state", "geo_value"
    )
    has_enough_cases = col("low_case_count").eqNullSafe(False)
    p_growing = col("p_growing")
    category = (
        when(~has_enough_cases, "Not Estimated")
        .when(p_growing > GROWING_THRESHOLD, "Growing")
        .when(p_growing < DECLINING_THRESHOLD, "Declining")
        .otherwise("Not Changing")
    )
    masked_columns = {
        name: when(has_enough_cases, col(name))
        for name in (*metric_columns, "p_growing")
    }
    included = estimates.join(
        excluded.select(SERIES_KEY).distinct(), SERIES_KEY, "left_anti"
    )
    return included.withColumns({**masked_columns, "category": category})


def get_latest_published_tasks(tasks: DataFrame) -> DataFrame:
    """Return the current task of each series among the published tasks intended for release.

    Reruns take precedence, then the latest request, or the latest run if there is no request.
    """
    sort_columns = (
        col("exclusions_path") != "",
        "requested_at",
        "request_id",
        "run",
        "task_id",
    )
    rank = row_number().over(
        Window.partitionBy(SERIES_KEY).orderBy(*map(desc, sort_columns))
    )
    release_tasks = tasks.where(col("output_container") == RELEASE_CONTAINER)
    return (
        release_tasks.withColumn("standing", rank)
        .where("standing = 1")
        .drop("standing")
    )


def compute_week_on_week_changes(estimates: DataFrame) -> DataFrame:
    """Compute the absolute change in each current estimate since the report one week earlier."""
    change = snap_to_zero(
        F.abs(col("rt_median") - col("previous.rt_median")), _CHANGE_EPSILON
    )
    # Reports can arrive on any day. Partition by weekday so last week's report is the previous row.
    report_window = Window.partitionBy(*DAY_KEY, weekday("report_date")).orderBy(
        "report_date"
    )
    previous = lag(struct("report_date", "task_id", "rt_median")).over(report_window)
    return (
        estimates.withColumn("previous", previous)
        .where(datediff("report_date", "previous.report_date") == 7)
        .groupBy(
            *_SERIES_KEY, "task_id", col("previous.task_id").alias("previous_task_id")
        )
        .agg(
            count("*").alias("n_days"),
            avg(change).alias("mean_abs_change"),
            F.max(change).alias("max_abs_change"),
        )
    )
