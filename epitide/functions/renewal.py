"""SQL expressions for the renewal equation, over the `curves` and settings in a task's row.

New cases are Rt times the infection pressure, the recent cases weighted by the generation
interval. With a gamma prior and Poisson counts, Rt over a trailing window has a gamma posterior
(Cori et al., Am J Epidemiol 178(9), 2013).

`recent_counts` holds the current day's count followed by earlier counts, newest first, so that it
aligns with `generation_interval`, whose first element is 0.
"""

from epitide.functions.curves import array_sum_sql, trailing_window_sql

# Posterior field -> the curve column that is summed into it.
EVIDENCE_COLUMNS = {
    "days_used": "used_days",
    "shape": "used_cases",
    "rate": "used_pressure",
}


def observed_weight_sql(recent_counts: str) -> str:
    """Build SQL for the generation interval's probability mass on days with a non-null count."""
    return array_sum_sql(
        f"zip_with({recent_counts}, generation_interval, (n, p) -> if(n IS NULL, 0D, p))"
    )


def infection_pressure_sql(recent_counts: str, weight: str) -> str:
    """Build SQL for the infection pressure.

    Normalizing by `weight` prevents missing counts from being treated as zero cases.
    """
    cases = array_sum_sql(
        f"zip_with({recent_counts}, generation_interval, (n, p) -> coalesce(n * p, 0D))"
    )
    return f"try_divide({cases}, {weight})"


def rt_posterior_sql(
    day: str, window: int | str, prior_sd: str = "priors.rt.sd"
) -> dict[str, str]:
    """Build SQL for Rt's gamma posterior from `EVIDENCE_COLUMNS` over `window` days up to `day`."""
    sums = {
        name: array_sum_sql(trailing_window_sql(curve, day, window))
        for name, curve in EVIDENCE_COLUMNS.items()
    }
    return {
        "days_used": f"bigint({sums['days_used']})",
        "shape": f"pow(try_divide(priors.rt.mean, {prior_sd}), 2) + {sums['shape']}",
        "rate": f"try_divide(priors.rt.mean, {prior_sd} * {prior_sd}) + {sums['rate']}",
    }


def posterior_moments_sql(shape: str = "shape", rate: str = "rate") -> dict[str, str]:
    """Build SQL for the mean and standard deviation of a gamma posterior."""
    return {
        "rt_mean": f"try_divide({shape}, {rate})",
        "rt_sd": f"try_divide(sqrt({shape}), {rate})",
    }


def projected_cases_sql(cases: str, rt_by_day: str) -> str:
    """Build SQL that recursively projects expected cases beyond a curve, one day per Rt value."""
    recent_counts = (
        "array_prepend(slice(so_far, 1, size(generation_interval) - 1), NULL)"
    )
    return f"""aggregate(
        {rt_by_day},
        reverse({cases}),
        (so_far, rt) -> array_prepend(so_far, rt * {infection_pressure_sql(recent_counts, observed_weight_sql(recent_counts))}),
        newest_first -> reverse(slice(newest_first, 1, size(newest_first) - size({cases})))
    )"""
