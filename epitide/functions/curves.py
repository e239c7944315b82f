"""Arithmetic on *curves*: array columns with one element per day of a task's window.

A day is a zero-based index into a curve, and null marks a missing count. The expressions nest
lambdas, which read better as SQL than as Python closures, so these functions take and return SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, posexplode

LAST_DAY = "datediff(max_reference_date, min_reference_date)"
DATE_OF_DAY = "date_add(min_reference_date, day)"


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def array_sum_sql(terms: str) -> str:
    """Build SQL that sums an array containing no nulls."""
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def has_no_nulls_sql(counts: str) -> str:
    """Build a SQL predicate that is true only if no count is null.

    Avoids a lambda: searching for an absent value (-1) returns null if any element is null.
    """
    return f"NOT array_contains({counts}, -1D)"


def trailing_window_sql(curve: str, day: str, length: int | str) -> str:
    """Build SQL that slices up to `length` elements from a curve, ending on `day`."""
    return (
        f"slice({curve}, greatest({day} - {length} + 2, 1), least({day} + 1, {length}))"
    )


def explode_by_day(tasks: DataFrame, *curves: str) -> DataFrame:
    """Explode `curves` to one row per task and day, adding `day` and `reference_date`."""
    daily_df = tasks.select("*", posexplode(arrays_zip(*curves)).alias("day", "point"))
    return with_sql_columns(
        daily_df,
        reference_date=DATE_OF_DAY,
        **{name: f"point.{name}" for name in curves},
    )
