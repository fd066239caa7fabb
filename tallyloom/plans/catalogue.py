"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyloom import plans


def _is_job_function(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not name.startswith(("_", "read_"))
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public ``(spark, data_dir)`` functions that return a DataFrame, excluding ``read_`` helpers."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return dict(
        sorted(
            (name, function)
            for name, function in functions
            if _is_job_function(name, function)
        )
    )
