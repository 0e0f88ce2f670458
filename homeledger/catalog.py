"""Discovery of the reports, jobs and models that run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from homeledger import models, plans, reports


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return public plan, report and model functions taking ``(spark, data_dir, ...)``, by name."""
    registry = {}
    for package in (plans, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public and parameters[:2] == ["spark", "data_dir"]:
                    registry[name] = function
    return registry
