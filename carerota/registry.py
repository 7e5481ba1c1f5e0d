"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_J = TypeVar("_J", bound=Job)

_JOB_PACKAGES = ("carerota.plans", "carerota.streaming")
_jobs: dict[str, Job] = {}


def job(function: _J) -> _J:
    """Register a function taking ``(spark, source, ...)`` as a CLI command and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
