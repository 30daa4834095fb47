"""Query lookup by name."""

import inspect
from collections.abc import Callable
from difflib import get_close_matches
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from phraseloom.queries import learning, similarity, store, terms, topics, translation

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return public_functions(topics, store, terms, similarity, translation, learning)


def find_query(name: str) -> Query:
    """Return the named query, or raise ``LookupError`` suggesting the closest matches."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"No query is called {name}; try {', '.join(get_close_matches(name, queries, cutoff=0))}."
        )
    return queries[name]


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
