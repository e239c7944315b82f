"""Estimate infections from visits by Richardson-Lucy deconvolution of the delay distribution."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, size

from epitide.functions.curves import explode_by_day
from epitide.functions.numbers import snap_to_zero
from epitide.models.kernels import Arrays, sliding_sums, with_computed
from epitide.models.nowcast import with_nowcast
from epitide.sources.schemas import DOUBLES, record

_CURVES_SCHEMA = record(seen_share=DOUBLES, infections=DOUBLES)
_INFECTION_EPSILON = 1e-9


def estimate_infections(tasks: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each runnable task's infections on every day that can contribute observed visits.

    `seen_share` is the share of a day's infections whose visit would fall on a day with a count.
    The smaller it is, as for the most recent days, the less the data constrain that day's estimate.
    """
    kernel = partial(_deconvolve, iterations=iterations)
    deconvolved = with_computed(
        with_nowcast(tasks), kernel, ["nowcast", "delay"], _CURVES_SCHEMA
    )
    observable_days = explode_by_day(deconvolved, *_CURVES_SCHEMA.names).where(
        col("seen_share") > 0
    )
    return observable_days.select(
        "task_id",
        date_sub("reference_date", size("delay") - 1).alias("infection_date"),
        "seen_share",
        snap_to_zero(col("infections"), _INFECTION_EPSILON).alias("infections"),
    )


def _deconvolve(visits: np.ndarray, delay: np.ndarray, iterations: int) -> Arrays:
    """Return `seen_share` and `infections`, both starting `max_delay` days before the visits."""
    max_delay = delay.shape[1] - 1
    is_observed = ~np.isnan(visits)
    reversed_delay = delay[:, ::-1].copy()

    def back_project(by_visit_day: np.ndarray) -> np.ndarray:
        return sliding_sums(
            np.pad(by_visit_day, [(0, 0), (max_delay, max_delay)]), delay
        )

    visits = np.where(is_observed, visits, 0.0)
    seen_share = back_project(is_observed.astype(float))
    mean = _safe_divide(
        visits.sum(axis=1, keepdims=True), is_observed.sum(axis=1, keepdims=True)
    )
    estimate = np.where(seen_share > 0, mean, 0.0)
    for _ in range(iterations):
        ratio = _safe_divide(visits, sliding_sums(estimate, reversed_delay))
        estimate *= _safe_divide(back_project(ratio), seen_share)
    return seen_share, estimate


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
