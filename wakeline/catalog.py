"""Job discovery. A job is a public function that takes `(spark, data_dir, ...)` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "reports", "quality", "analytics", "streaming", "models")
# Functions with these prefixes match the job signature but are input helpers, so discovery skips them.
INPUT_PREFIXES = ("_", "read_", "derive_")


def discover_jobs(packages: Iterable[str]) -> dict[str, Job]:
    """Return the jobs defined in the given subpackages, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (
            importlib.import_module(f"wakeline.{name}") for name in packages
        )
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(INPUT_PREFIXES)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all load, build, report, data quality, analytics, streaming and model jobs."""
    return discover_jobs(JOB_PACKAGES)


def steps() -> dict[str, Job]:
    """Return the job steps that can be run independently."""
    return discover_jobs(["steps"])
