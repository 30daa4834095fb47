"""Flatten JSON trees, ``{"name": ..., "children": [...], "map": {...}}``, to one row per node and rebuild them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat_ws,
    count,
    format_string,
    get,
    inline,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phraseloom.functions import json_text
from phraseloom.functions.json_values import quote_json_string
from phraseloom.operators.ordering import collect_sorted_lists

TREE_NODES = (
    "doc_key string, node_path string, depth int, name string, child_count int, "
    "attributes array<struct<key:string,value:string>>"
)
# Paths grow with depth, so batches are limited by total path length rather than by node count.
PATH_CHARACTERS_PER_BATCH = 200_000
_CLOSING_SORT_INDEX = 2**31 - 1


def flatten_trees(entries: DataFrame) -> DataFrame:
    """Flatten each entry that is a JSON object with a ``children`` array to one row per node; see ``TREE_NODES``.

    A node's path is its parent's path plus its index, e.g. ``$/0/2``. ``attributes`` are the string entries of its
    ``map``. Spark has no recursive types, so each body is traversed within its partition, without a shuffle.
    """
    schema = StructType.fromDDL(TREE_NODES)
    arrow_schema = to_arrow_schema(schema)

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = (
            node
            for batch in batches
            for entry in batch.to_pylist()
            for node in _iter_tree_nodes(**entry)
        )
        while node_batch := _next_batch(nodes):
            yield pa.record_batch(list(zip(*node_batch)), schema=arrow_schema)

    may_be_tree = col("body").contains('"children"') | col("body").contains("\\u00")
    return (
        entries.where(may_be_tree)
        .select("doc_key", "body")
        .mapInArrow(flatten_batches, schema)
    )


def nest_trees(nodes: DataFrame) -> DataFrame:
    """Invert :func:`flatten_trees`, returning ``(doc_key, node_count, max_depth, body)`` with children in index order.

    To avoid recursion, each node emits an opening and a closing JSON fragment that enclose its children.
    Sorting the fragments by path puts them in document order.
    """
    path = F.slice(split("node_path", "/"), 2, col("depth")).cast("array<int>")
    members = transform(
        "attributes",
        lambda pair: concat_ws(
            ":", quote_json_string(pair["key"]), quote_json_string(pair["value"])
        ),
    )

    def build_fragment(sort_key: Column, template: str, content: Column) -> Column:
        return struct(
            sort_key.alias("place"), format_string(template, content).alias("text")
        )

    opening = build_fragment(
        path, '{"name":%s,"children":[', quote_json_string(col("name"))
    )
    closing = build_fragment(
        array_append(path, _CLOSING_SORT_INDEX),
        '],"map":{%s}}',
        array_join(members, ","),
    )
    fragments = nodes.select("doc_key", inline(array(opening, closing)))
    sorted_fragments = collect_sorted_lists(fragments, "pieces", ["doc_key"], ["place"])

    def add_separator(fragment: Column, index: Column) -> Column:
        follows_sibling = fragment["text"].startswith("{") & get("pieces", index - 1)[
            "text"
        ].endswith("}")
        return concat_ws("", when(follows_sibling, ","), fragment["text"])

    tree_stats = nodes.groupBy("doc_key").agg(
        count("*").alias("node_count"), F.max("depth").alias("max_depth")
    )
    bodies = sorted_fragments.select(
        "doc_key", array_join(transform("pieces", add_separator), "").alias("body")
    )
    return tree_stats.join(bodies, "doc_key")


def _next_batch(nodes: Iterator[tuple]) -> list[tuple]:
    batch, path_chars = [], 0
    while path_chars < PATH_CHARACTERS_PER_BATCH and (node := next(nodes, None)):
        batch.append(node)
        path_chars += len(node[1])
    return batch


def _iter_tree_nodes(doc_key: str, body: str) -> Iterator[tuple]:
    try:
        root = json_text.parse(body)
    except ValueError:
        return
    is_tree = isinstance(root, dict) and isinstance(root.get("children"), list)
    stack = [("$", 0, root)] if is_tree else []
    while stack:
        path, depth, node = stack.pop()
        children = [
            (f"{path}/{index}", depth + 1, child)
            for index, child in enumerate(_get_member_or_empty(node, "children", list))
            if isinstance(child, dict)
        ]
        string_items = [
            (key, value)
            for key, value in _get_member_or_empty(node, "map", dict).items()
            if isinstance(value, str)
        ]
        attributes = sorted(
            (json_text.as_text(key), json_text.as_text(value))
            for key, value in string_items
        )
        yield doc_key, path, depth, json_text.as_text(node.get("name")), len(
            children
        ), attributes
        stack += children


def _get_member_or_empty(node: dict, name: str, expected_type: type) -> list | dict:
    value = node.get(name)
    return value if isinstance(value, expected_type) else expected_type()
