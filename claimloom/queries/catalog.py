"""Registry of all queries, keyed by name and built from the public functions of the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimloom.queries import (
    adjudication,
    claims,
    collection,
    masters,
    models,
    operations,
    payments,
    receivables,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        masters,
        adjudication,
        payments,
        collection,
        receivables,
        claims,
        operations,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
