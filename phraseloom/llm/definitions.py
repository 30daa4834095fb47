"""All-pairs DuckDB reference SQL for the near-duplicate queries, intended as documentation and for small tables."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
EMBEDDING_DUPLICATES_SQL = (_SQL_DIR / "embedding_duplicates.sql").read_text(
    encoding="utf-8"
)
