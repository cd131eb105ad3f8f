"""Ready-made queries. Each is a function of a session and a folder of input tables.

Where plain SQL can state a query's result, `sql/` holds that statement in DuckDB's dialect. It is the
readable definition that the distributed version is tested against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenbooks.queries import bank, deposits, exports, layers, ledger, quality, steps

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Every query by its name."""
    return {
        name: function
        for module in (layers, deposits, bank, ledger, quality, exports, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
