"""Daily case series of places, the nation and tasks, summed from facility counts.

Facility rows are summed before anything else happens to them, and every task is served from those
sums. So neither a very large place nor a very popular series costs more than one scan with
map-side aggregation.

Sums are kept by *stretch*, a run of calendar days of one series with a column for each day. A key
takes ten times the room of a sum, so sharing it saves most of the memory and of the shuffled rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from epitide.domain import (
    DISEASE_BY_FEED_LABEL,
    NATION,
    POINT_KEY,
    SERIES_KEY,
    VISITS_METRIC,
)
from epitide.functions.dates import date_range
from epitide.functions.labels import is_place
from epitide.operators.partitioning import repartition_by_workload

DATE_BUCKET_KEY = [*SERIES_KEY, "first_day"]

_DATE_BUCKET_DAYS = 16
_DAY_SUM_COLUMNS = [f"day_{offset}" for offset in range(_DATE_BUCKET_DAYS)]
# However many tasks there are, no more numbers than this are sent to every executor.
_SERIES_HASH_BUCKETS = 1 << 22


def select_visits(counts: DataFrame) -> DataFrame:
    """Emergency visits of the modelled diseases, relabelled with their public names."""
    wanted = (col("metric") == VISITS_METRIC) & col("disease").isin(
        *DISEASE_BY_FEED_LABEL
    )
    renamed = {
        feed: public for feed, public in DISEASE_BY_FEED_LABEL.items() if feed != public
    }
    return counts.where(wanted).replace(renamed, subset="disease")


def filter_to_task_reports(tasks: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of just those reports that `tasks` read.

    The dates, at most one per calendar day, become a literal filter, which lets the scan skip the
    partitions and row groups of all other reports.
    """
    return filter_by_report_dates(
        counts, tasks.agg(collect_set("report_date")).first()[0]
    )


def build_series_for_task_reports(
    tasks: DataFrame, counts: DataFrame, pieces: int | None = None
) -> DataFrame:
    """`all_series` of the reports and diseases that `tasks` read; no other row is summed."""
    disease = col("disease")
    modelled = when(disease.isin(*DISEASE_BY_FEED_LABEL.values()), disease)
    dates, diseases = tasks.agg(
        collect_set("report_date"), collect_set(modelled)
    ).first()
    return build_all_series(filter_by_report_dates(counts, dates), pieces=pieces).where(
        disease.isin(diseases)
    )


def filter_by_report_dates(counts: DataFrame, dates: list[date]) -> DataFrame:
    """The counts of some reports."""
    return counts.where(col("report_date").isin(dates))


def explode_place_and_nation(rows: DataFrame) -> DataFrame:
    """Each row once under its place, if it has one, and once under the nation."""
    both = array("geo_value", lit(NATION))
    geographies = when(is_place(), both).otherwise(array(lit(NATION)))
    return rows.withColumn("geo_value", explode(geographies))


def with_date_bucket(rows: DataFrame) -> DataFrame:
    """Add the `first_day` of the stretch that a row's day lies in, and its `offset` from there."""
    offset = coalesce(pmod(unix_date("reference_date"), _DATE_BUCKET_DAYS), lit(0))
    return rows.withColumns(
        {"first_day": date_sub("reference_date", offset), "offset": offset}
    )


def aggregate_by_date_bucket(visits: DataFrame, *variant: str) -> DataFrame:
    """Each day's sum of `value` per stretch and `variant`; `seen` has a bit per day with rows."""
    sums = (
        f"sum(if(offset = {at}, value, NULL)) AS {day}"
        for at, day in enumerate(_DAY_SUM_COLUMNS)
    )
    stretches = with_date_bucket(visits).groupBy(*DATE_BUCKET_KEY, *variant)
    return stretches.agg(expr("bit_or(shiftleft(1, offset)) AS seen"), *map(expr, sums))


def explode_date_buckets(stretches: DataFrame, *carried: str) -> DataFrame:
    """A row with `confirm` for each day that `stretch_totals` have seen."""
    sums = posexplode(array(*_DAY_SUM_COLUMNS)).alias("offset", "confirm")
    return (
        stretches.select(*DATE_BUCKET_KEY, *carried, "seen", sums)
        .where(getbit("seen", "offset") == 1)
        .withColumn("reference_date", date_add("first_day", "offset"))
        .select(*POINT_KEY, *carried, "confirm")
    )


def aggregate_by_day(visits: DataFrame, *variant: str) -> DataFrame:
    """`confirm`, the sum of `value`, per report, geo_value, disease, day and `variant`.

    A stream keeps its state by point, so that a late row updates just its own day.
    """
    if visits.isStreaming:
        return visits.groupBy(*POINT_KEY, *variant).agg(F.sum("value").alias("confirm"))
    return explode_date_buckets(aggregate_by_date_bucket(visits, *variant), *variant)


def build_place_series(counts: DataFrame) -> DataFrame:
    """The daily series of every place. Days without rows stay absent."""
    return aggregate_by_day(select_visits(counts).where(is_place()))


def build_national_series(counts: DataFrame) -> DataFrame:
    """The daily series of the nation, to which facilities without a place count too."""
    return aggregate_by_day(select_visits(counts).withColumn("geo_value", lit(NATION)))


def build_all_series(
    counts: DataFrame, *variant: str, pieces: int | None = None
) -> DataFrame:
    """`place_series` and `national_series` from one scan, apart by any `variant` columns.

    The nation is added up from the sums of the places, so no facility row is handled twice.

    With `pieces`, whole series are `spread` over that many partitions while they are still
    stretches. They are then `packed` and joined where they lie, so a task sorts one piece's days.
    """
    return build_series_from_visits(select_visits(counts), *variant, pieces=pieces)


def build_series_from_visits(
    visits: DataFrame, *variant: str, pieces: int | None = None
) -> DataFrame:
    """`all_series` from `visit_rows`."""
    parts = explode_place_and_nation(aggregate_by_date_bucket(visits, *variant))
    sums = (expr(f"sum({day}) AS {day}") for day in _DAY_SUM_COLUMNS)
    totals = parts.groupBy(*DATE_BUCKET_KEY, *variant).agg(
        bit_or("seen").alias("seen"), *sums
    )
    if pieces is not None:
        totals = repartition_by_workload(totals, *SERIES_KEY, *variant, pieces=pieces)
    return explode_date_buckets(totals, *variant)


def build_series_for_tasks(
    tasks: DataFrame, counts: DataFrame, pieces: int | None = None
) -> DataFrame:
    """Those of `all_series` that `tasks` read, the nation's, and a few that share a slot with one.

    The rows of all other places lose their place at the scan, so they only add to the nation.
    """
    slots = tasks.select(_series_hash_bucket().alias("slot")).distinct()
    marked = select_visits(counts).join(
        broadcast(slots), _series_hash_bucket() == col("slot"), "left"
    )
    place = when(col("slot").isNotNull(), col("geo_value"))
    return build_series_from_visits(
        marked.withColumn("geo_value", place), pieces=pieces
    )


def _series_hash_bucket() -> Column:
    return pmod(xxhash64(*SERIES_KEY), _SERIES_HASH_BUCKETS)


def pack_series(series: DataFrame) -> DataFrame:
    """A row per series, with its (reference_date, confirm) points in `observed`, in any order."""
    points = collect_list(struct("reference_date", "confirm")).alias("observed")
    return series.groupBy(series.drop("reference_date", "confirm").columns).agg(points)


def attach_series(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """Add `observed`: the task's (reference_date, confirm) points in its window, in any order.

    A series has at most one point per calendar day, so it fits in the task's row, and everything
    that follows for the task needs no further shuffle. Series that come in variants name them in
    further columns, which the tasks must have too.
    """
    return attach_packed_series(tasks, pack_series(series))


def attach_packed_series(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """`attach_series` for series that are `packed` already."""
    key = series.drop("observed").columns
    in_window = """filter(
        coalesce(observed, array()),
        day -> day.reference_date >= min_reference_date AND day.reference_date <= max_reference_date
    )"""
    return tasks.join(series, key, "left").withColumn("observed", expr(in_window))


def explode_task_series(tasks: DataFrame) -> DataFrame:
    """One row per task and observed day, for tasks from `attach_series`."""
    days = tasks.select("task_id", "job_id", *SERIES_KEY, inline("observed"))
    return days.select(
        "task_id",
        "reference_date",
        "job_id",
        "report_date",
        "disease",
        "geo_value",
        "confirm",
    )


def with_missing_dates(tasks: DataFrame) -> DataFrame:
    """Add `missing_dates`, the days of the window that `observed` lacks."""
    window = date_range(col("min_reference_date"), col("max_reference_date"))
    return tasks.withColumn(
        "missing_dates", array_except(window, "observed.reference_date")
    )


def check_completeness(tasks: DataFrame) -> DataFrame:
    """Whether each task's series is empty, incomplete or complete, and which days it lacks."""
    observed = size("observed").cast("long")
    window_days = datediff("max_reference_date", "min_reference_date") + 1
    expected = greatest(window_days, lit(0)).cast("long")
    status = (
        when(observed == 0, "empty_return")
        .when(observed < expected, "incomplete_return")
        .otherwise("complete")
    )
    return with_missing_dates(tasks).select(
        "task_id",
        "job_id",
        expected.alias("expected_days"),
        observed.alias("observed_days"),
        "missing_dates",
        status.alias("status"),
    )
