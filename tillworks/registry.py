"""Registry of named queries: `(spark, data_dir)` functions that read a directory of shop tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("models", "plans", "quality", "reports", "streaming")
_SHARED_SQL_PATH = Path(__file__).with_name("shared_relations.sql")
_queries: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a function under its own name, making it available on the command line."""
    _queries[query_fn.__name__] = query_fn
    return query_fn


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_queries.items()))


def equivalent_sql(query_fn: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the shop tables, or None if it has none.

    The SQL is read from `sql/<query name>.sql` next to the query's module, and may reference the
    relations defined in `shared_relations.sql`.
    """
    path = Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    if not path.exists():
        return None
    return f"{_SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{path.read_text()})"
