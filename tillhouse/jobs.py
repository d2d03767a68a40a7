"""Registry of jobs that can be run by name against a directory of input tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "analytics",
    "history",
    "ingestion",
    "ml",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
    "trace",
)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir)`` job for ``python -m tillhouse run``; return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOBS)
