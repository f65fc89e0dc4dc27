"""Discovery of the built-in jobs for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wellpanel import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``job(spark, data_dir, ...)`` functions, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, member in vars(module).items():
            if _is_job(name, member, module.__name__):
                jobs[name] = member
    return jobs


def _is_job(name: str, member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
