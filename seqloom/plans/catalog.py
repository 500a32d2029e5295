"""Registry of built-in jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from seqloom.plans import (
    batches,
    datasets,
    estimates,
    forecasts,
    scaling,
    sequences,
    serialized,
    source_audits,
    splits,
    stored_runs,
    streams,
    upkeep,
)


def _discover_jobs(*modules: ModuleType, returning: str) -> dict[str, Callable]:
    """Find the modules' public functions that take a ``data_dir`` and return the named type."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] == returning
    }


BATCH_JOBS = _discover_jobs(
    sequences,
    source_audits,
    splits,
    scaling,
    datasets,
    stored_runs,
    batches,
    serialized,
    upkeep,
    estimates,
    forecasts,
    returning="DataFrame",
)
STREAM_JOBS = _discover_jobs(streams, returning="StreamJob")


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
