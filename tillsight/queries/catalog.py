"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.queries import (
    audits,
    clusters,
    customers,
    loading,
    monthly,
    publishing,
    reports,
    retention,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        loading,
        customers,
        clusters,
        reports,
        retention,
        audits,
        monthly,
        publishing,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
