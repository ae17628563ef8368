"""Discovery of this package's queries: public functions whose first parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "certifeed.plans",
    "certifeed.reports",
    "certifeed.streaming",
    "certifeed.learning",
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    queries = {}
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = member
    return queries


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB SQL equivalent of each query with its default parameters, keyed by query name."""
    scripts = [
        script
        for package in _QUERY_PACKAGES
        for script in files(package).iterdir()
        if script.name.endswith(".sql")
    ]
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
