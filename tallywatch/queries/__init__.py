"""Predefined queries over a dataset folder, each a function of ``(spark, data_dir)``.

Queries call the library with the parameters in :mod:`tallywatch.queries.example`. Those that modify a table
operate on a copy in a new folder under ``spark.checkpoint.dir`` and return the result read back from it.
Where a result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query holds a simple reference
implementation in DuckDB's dialect. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        if module.__name__ != f"{__name__}.example"
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
