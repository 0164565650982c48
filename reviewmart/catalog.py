"""Automatic discovery of the library's jobs.

A job is a public function that requires only a session and a directory, and returns a DataFrame.
Any job defined in the packages below is automatically available to the CLI and the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "reports", "analysis", "incremental", "streaming", "learning")
_REQUIRED_ARGUMENTS = (["spark", "data_dir"], ["spark", "input_dir"])


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    return {
        name: member
        for module in _iter_job_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"reviewmart.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required in _REQUIRED_ARGUMENTS
        and signature.return_annotation is DataFrame
    )
