"""Query registry used by the CLI and the tests to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewright.queries import (
    effects,
    estimates,
    evaluation,
    features,
    ingest,
    jobs,
    learning,
    overview,
    predictions,
    splits,
    streams,
    trends,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    ingest,
    splits,
    features,
    overview,
    trends,
    users,
    estimates,
    effects,
    predictions,
    evaluation,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all functions defined in the topic modules, keyed by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its `<QUERY_NAME>_SQL` constant, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
