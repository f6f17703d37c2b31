"""Look up the built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapeworks.plans import (
    activity,
    answers,
    audits,
    bar_tables,
    ingestion,
    market,
    monitors,
    prices,
    requests,
    stages,
)

JOB_MODULES = (
    ingestion,
    bar_tables,
    answers,
    requests,
    monitors,
    activity,
    audits,
    prices,
    market,
    stages,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
