"""Poisson regression of each task's nowcasts on weekday and time, with overdispersion estimates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epitide.functions.curves import explode_by_day
from epitide.models.distributions import log_gamma, log_rising_ratio
from epitide.models.kernels import Arrays, with_computed
from epitide.models.nowcast import with_nowcast
from epitide.sources.schemas import DOUBLE, DOUBLES, LONG, record

MAX_DISPERSION = 10.0

_TREND_SCHEMA = record(fitted=DOUBLES, weekday_effect=DOUBLES, growth_factor=DOUBLE)
_DISPERSION_SCHEMA = record(
    n_days=LONG, log_likelihood=DOUBLE, poisson_log_likelihood=DOUBLE, dispersion=DOUBLE
)
# The likelihood can be multimodal, so the dispersion search starts on a wide grid.
_DISPERSION_GRID = np.geomspace(1e-12, MAX_DISPERSION, 40)
_GRID_REFINEMENTS = 9
_MAX_NEWTON_STEPS = 200


def estimate_trends(tasks: DataFrame) -> DataFrame:
    """Fit ln(mean) = a[weekday] + b t + c t^2 to each runnable task; t is 0 on its last day.

    Return one row per day of the window, with the fitted mean, the weekday's factor relative to the
    average day, and the current daily growth factor exp(b). Tasks with too few positive counts
    to identify all nine coefficients produce no rows.
    """
    curves = with_computed(with_nowcast(tasks), _fit_trends, ["nowcast"], _TREND_SCHEMA)
    days = explode_by_day(curves, "fitted", "weekday_effect").where(
        col("fitted").isNotNull()
    )
    return days.select("task_id", "reference_date", *_TREND_SCHEMA.names)


def estimate_overdispersion(tasks: DataFrame) -> DataFrame:
    """Estimate the negative binomial dispersion around each task's trend by maximum likelihood.

    The variance is mean + dispersion * mean^2, so 0 corresponds to Poisson noise.
    """
    input_columns = ["nowcast", col("confirm").cast(DOUBLES), "reported_share"]
    fitted = with_computed(
        with_nowcast(tasks), _fit_dispersions, input_columns, _DISPERSION_SCHEMA
    )
    return fitted.where(col("dispersion").isNotNull()).select(
        "task_id", *_DISPERSION_SCHEMA.names
    )


def _fit_trends(nowcast: np.ndarray) -> Arrays:
    """Return the fields of `_TREND_SCHEMA`, with NaN for tasks that cannot be fitted."""
    day = np.arange(nowcast.shape[1])
    weekday_dummies = np.eye(7)[day % 7]
    n_positive = (nowcast > 0) @ weekday_dummies
    fittable = (n_positive.min(axis=1) >= 1) & (n_positive.max(axis=1) >= 3)
    counts = nowcast[fittable]
    # Standardise time to improve conditioning; the growth rate is rescaled to days below.
    positive_days = np.where(counts > 0, day, np.nan)
    scale = np.nanstd(positive_days, axis=1)
    time = (day - np.nanmean(positive_days, axis=1)[:, None]) / scale[:, None]
    design = np.dstack(
        [np.broadcast_to(weekday_dummies, (*time.shape, 7)), time, time**2]
    )
    fitted, effects = np.full((2, *nowcast.shape), np.nan)
    growth = np.full(len(nowcast), np.nan)
    with np.errstate(over="ignore", invalid="ignore"):
        coefficients = _fit_poisson_regressions(design, counts)
        intercepts, (linear, quadratic) = coefficients[:, :7], coefficients[:, 7:].T
        factors = np.exp(intercepts - intercepts.max(axis=1, keepdims=True))
        fitted[fittable] = np.exp(np.matvec(design, coefficients))
        effects[fittable] = (factors / factors.mean(axis=1, keepdims=True))[:, day % 7]
        growth[fittable] = np.exp((linear + 2 * quadratic * time[:, -1]) / scale)
    return fitted, effects, growth


def _fit_poisson_regressions(design: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, starting from a constant mean. Each task stops once it converges."""
    coefficients = np.zeros((len(counts), design.shape[2]))
    coefficients[:, :7] = np.log(np.nanmean(counts, axis=1, keepdims=True))
    design = design * ~np.isnan(counts)[:, :, None]
    counts = np.nan_to_num(counts)
    active = np.arange(len(counts))
    for _ in range(_MAX_NEWTON_STEPS):
        if not len(active):
            break
        step, max_change = _newton_step(
            design[active], counts[active], coefficients[active]
        )
        coefficients[active] += step
        active = active[max_change > 1e-8]
    return coefficients


def _newton_step(
    design: np.ndarray, counts: np.ndarray, coefficients: np.ndarray
) -> Arrays:
    """Return the step, halved while it lowers the likelihood, and its largest log-mean change."""
    mean = np.exp(np.matvec(design, coefficients))
    information = design.mT @ (design * mean[:, :, None])
    # Diagonal jitter keeps the matrix invertible without changing the optimum.
    information *= 1 + 1e-13 * np.eye(design.shape[2])
    step = np.linalg.solve(information, np.vecmat(counts - mean, design)[:, :, None])[
        :, :, 0
    ]
    while True:
        change = np.matvec(design, step)
        max_change = np.abs(change).max(axis=1)
        improves = np.vecdot(counts, change) > np.vecdot(mean, np.expm1(change))
        overshoots = ~improves & (max_change > 1e-3) & np.isfinite(max_change)
        if not overshoots.any():
            return step, max_change
        step[overshoots] /= 2


def _fit_dispersions(
    nowcast: np.ndarray, confirm: np.ndarray, share: np.ndarray
) -> Arrays:
    """Return the `_DISPERSION_SCHEMA` fields. Missing days are masked with a count and mean of 0."""
    fitted, _, growth = _fit_trends(nowcast)
    is_observed = ~np.isnan(nowcast + fitted)
    count, mean = np.where(is_observed, [np.maximum(confirm, 0), fitted * share], 0.0)
    log_mean = np.log(mean, out=np.zeros_like(mean), where=count > 0)
    poisson_loglik = (count * log_mean - log_gamma(count + 1) - mean).sum(axis=1)
    best_gain = np.full(len(count), -np.inf)
    best_dispersion = np.zeros(len(count))

    def update_best(dispersion: np.ndarray) -> None:
        size = 1 / dispersion[:, None]
        terms = (
            log_rising_ratio(size, count)
            - (count + size) * np.log1p(mean / size)
            + mean
        )
        gain = terms.sum(axis=1)
        improves = gain > best_gain
        best_gain[improves], best_dispersion[improves] = (
            gain[improves],
            dispersion[improves],
        )

    for dispersion in _DISPERSION_GRID:
        update_best(np.full(len(count), dispersion))
    for refinement in range(1, _GRID_REFINEMENTS + 1):
        factor = (_DISPERSION_GRID[1] / _DISPERSION_GRID[0]) ** (0.5**refinement)
        for neighbour in (best_dispersion / factor, best_dispersion * factor):
            update_best(np.minimum(neighbour, MAX_DISPERSION))
    overdispersed = best_gain > 1e-6
    dispersion = np.where(np.isnan(growth), np.nan, best_dispersion * overdispersed)
    return (
        is_observed.sum(axis=1),
        poisson_loglik + np.where(overdispersed, best_gain, 0),
        poisson_loglik,
        dispersion,
    )
