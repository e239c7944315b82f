"""Arithmetic on short arrays, such as the daily values of one task or one distribution."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_size,
    coalesce,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark re-evaluates an expression inside a lambda for every element. Binding it to a variable
    first keeps such loops linear.
    """
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, which is wasteful when the
    expression is expensive. Spark does not inline through a generator.
    """
    return explode(array(value))


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the non-null elements from left to right; 0 for an empty array."""
    zero = lit(0).cast(data_type)
    return aggregate(values, zero, lambda acc, value: acc + coalesce(value, zero))


def finite_values(values: Column) -> Column:
    """Remove null, NaN and infinite elements, preserving order."""
    return reduce(array_remove, (math.nan, math.inf, -math.inf), array_compact(values))


def middle(ordered: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two if its length is even."""
    length = size(ordered)
    lower_index = shiftright(length - 1, 1)
    upper_index = shiftright(length, 1)
    return (get(ordered, lower_index) + get(ordered, upper_index)) / 2


def median(values: Column) -> Column:
    """Return the median of an array that contains no nulls."""
    return bind(sort_array(values), middle)


def length_or_zero(values: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce(array_size(values), lit(0))


def index_range(length: Column) -> Column:
    """Return [0, 1, ..., length - 1], or an empty array if `length` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())
