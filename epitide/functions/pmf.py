"""Probability mass functions (PMFs): arrays of probabilities indexed by day, starting at 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    expr,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from epitide.functions.arrays import bind, length_or_zero, total
from epitide.functions.curves import array_sum_sql

SUM_TOLERANCE = 1e-10


def pmf_status(pmf: str) -> Column:
    """Validate a PMF and return its status.

    The status is 'not_a_pmf' for a null or empty array, 'invalid_pmf' if the elements are not
    probabilities that sum to 1, and 'ok' otherwise.
    """
    return expr(f"""CASE
            WHEN {pmf} IS NULL OR size({pmf}) = 0 THEN 'not_a_pmf'
            WHEN exists({pmf}, p -> p IS NULL OR p < 0 OR p > 1) THEN 'invalid_pmf'
            WHEN abs({array_sum_sql(pmf)} - 1) > {SUM_TOLERANCE} THEN 'invalid_pmf'
            ELSE 'ok'
        END""")


def mean_days(pmf: Column) -> Column:
    """Return the mean of the distribution in days."""
    return total(transform(pmf, lambda p, day: p * day))


def with_leading_zero(pmf: Column) -> Column:
    """Shift a generation interval by a day if it would allow same-day transmission."""
    return when(get(pmf, 0) != 0, array_prepend(pmf, 0.0)).otherwise(pmf)


def without_day_zero(pmf: Column) -> Column:
    """Set day 0 to 0 and renormalize to sum to 1; null if no probability mass remains."""

    def renormalize(tail_mass: Column) -> Column:
        scaled = transform(
            pmf, lambda p, day: when(day > 0, p / tail_mass).otherwise(0.0)
        )
        return when(tail_mass > 0, scaled)

    return bind(total(F.slice(pmf, 2, length_or_zero(pmf))), renormalize)


def total_variation(left: Column, right: Column) -> Column:
    """Return the total variation distance between two PMFs, zero-padding the shorter one."""
    zero = lit(0.0)
    diffs = zip_with(
        left, right, lambda p, q: F.abs(coalesce(p, zero) - coalesce(q, zero))
    )
    return total(diffs) / 2
