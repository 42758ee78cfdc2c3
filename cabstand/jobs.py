"""Registry of built-in jobs that run on a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "reports",
    "audits",
    "warehouse",
    "analytics",
    "sketches",
    "graph",
    "models",
    "streaming",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"cabstand.{package}.queries") for package in _PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
