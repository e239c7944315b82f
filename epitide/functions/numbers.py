"""Guards for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnan, lit, when


def is_finite(value: Column) -> Column:
    """Check whether a value is finite; null for null. Relies on Spark ordering NaN above inf."""
    return F.abs(value) < math.inf


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values with magnitude below `tolerance` with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sum_or_zero(value: Column) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def fraction_true(condition: Column) -> Column:
    """Aggregate function: return the fraction of non-null values that are true.

    Returns null if there are no non-null values.
    """
    return avg(condition.cast("int"))
