"""Column expressions for tail probabilities, which Spark has no built-in functions for."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

from epitide.functions.arrays import bind

# Scale and polynomial coefficients of the normal tail approximation (Abramowitz and Stegun 26.2.17).
_NORMAL_SCALE = 0.2316419
_NORMAL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)


def normal_tail(score: Column) -> Column:
    """Return P(Z > score) for a standard normal Z, accurate to within 1e-7."""

    def evaluate_polynomial(t: Column) -> Column:
        value = lit(0.0)
        for coefficient in reversed(_NORMAL_COEFFICIENTS):
            value = (value + coefficient) * t
        return value

    def compute_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density * bind(
            1 / (1 + _NORMAL_SCALE * F.abs(z)), evaluate_polynomial
        )
        return F.abs((z < 0).cast("double") - upper_tail)

    return bind(score, compute_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(X > statistic) for a chi-squared X, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def log_factorial(count: Column) -> Column:
    """Compute ln(count!) to double precision, directly up to 20 and by Stirling's series above."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(stirling)


def binomial_lower_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact P(X <= successes) for X ~ Binomial(trials, rate), or 1 above the mean.

    The sum covers the terms from `successes` downward. They decay at least as fast as
    exp(-j^2 / (2 successes)), so those beyond 10 sqrt(successes) + 50 vanish at double precision.
    """
    failures = trials - successes
    log_coefficient = (
        log_factorial(trials) - log_factorial(successes) - log_factorial(failures)
    )
    largest_term = exp(
        log_coefficient + successes * math.log(rate) + failures * math.log1p(-rate)
    )
    min_k = greatest(successes - ceil(10 * sqrt(successes)) - 50, lit(0))
    relative_sum = aggregate(
        sequence(min_k, successes),
        lit(0.0),
        lambda acc, k: 1 + acc * k / (trials - k + 1) * ((1 - rate) / rate),
    )
    return when(successes <= trials * rate, largest_term * relative_sum).otherwise(1.0)
