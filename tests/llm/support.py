"""Synthetic data and helpers for testing the training-data operators."""

from itertools import product
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"
WORDS = [
    "".join(parts)
    for parts in product(["ba", "ko", "mi", "ru", "té", "sa", "no", "vü"], repeat=4)
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "size",
        "count",
        "node",
        "score",
        "label",
        "lot",
        "spans",
        "host",
        "path",
        "rule",
        "part",
        "words",
    ),
    *(
        "shingle",
        "weight",
        "position",
        "n_tokens",
        "total",
        "shard",
        "speaker",
        "similarity",
        "row",
        "length",
        "leaf",
    ),
)


def create_df_with_conflicting_columns(spark, schema, rows):
    """Create a DataFrame from ``rows`` and add any ``CONFLICTING_COLUMNS`` not already in its schema."""
    df = create_df(spark, schema, rows)
    return df.withColumns(
        {name: lit("clutter") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def prose(seed, n_words):
    """Generate synthetic text with a skewed word distribution and occasional periods."""
    rng = Random(seed)
    words = (WORDS[int(len(WORDS) * rng.random() ** 3)] for _ in range(n_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, insert or delete words in ``text``."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return " ".join(words)


def read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def run_sql(data_dir, table, statement):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(statement))


def find_connected_components(ids, edges):
    """Return ``{id: (degree, minimum ID in its connected component)}`` for an undirected edge list."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return {node: (len(neighbours[node]), component_ids[node]) for node in neighbours}


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
