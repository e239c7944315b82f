"""Registry of CLI entry points, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from epitide.jobs import (
    configs,
    counts,
    fitting,
    learning,
    publishing,
    release,
    runs,
    stored_configs,
)
from epitide.jobs import parameters as parameter_jobs
from epitide.jobs import review as review_jobs
from epitide.plans import (
    fits,
    parameters,
    reporting,
    review,
    series,
    tasks,
    transmission,
)
from epitide.streaming import monitors
from epitide.streaming import series as series_streams


def _discover_entry_points(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions in `modules` whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


_RUN_JOBS = _discover_entry_points(runs, stored_configs, fitting, publishing, release)
_MAINTENANCE_JOBS = _discover_entry_points(
    configs, review_jobs, counts, parameter_jobs, learning
)
JOBS = _RUN_JOBS | _MAINTENANCE_JOBS
QUERIES = _discover_entry_points(
    tasks, review, series, reporting, parameters, transmission, fits
)
REPLAYS = _discover_entry_points(series_streams, monitors)
ENTRY_POINTS = JOBS | QUERIES | REPLAYS
