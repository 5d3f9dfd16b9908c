"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from nearbite import plans, streaming

Job = Callable[..., DataFrame]

_HELPER_MODULES = ("inputs", "runner")


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data``, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name not in _HELPER_MODULES
        and not module_info.name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }
