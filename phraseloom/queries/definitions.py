"""Reference definitions of the queries in plain DuckDB SQL, over views named after the input tables.

The statements in ``sql/`` are unoptimized and only suitable for small tables. They serve as documentation
and as a baseline for testing the Spark jobs. ``${name}`` includes another statement.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__).joinpath("sql")


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition."""
    return _SQL_DIR.joinpath(f"{name}.sql").is_file()


def get_sql_definition(name: str) -> str:
    """Return the query's SQL statement with all includes expanded."""
    sql = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: get_sql_definition(match[1]), sql)
