"""Shared near-duplicate logic: exact deduplication, tiling of oversized groups and connected components.

Items with identical content are collapsed into one *node* before comparison. Nodes are compared in
tiles. Instead of pairs, a tile emits each member's link count and a root node that it is connected to.
The output for a group of n near-duplicates therefore scales with its tile count, not its O(n^2) links.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.operators.families import connected_components
from phraseloom.operators.joins import (
    lookup_join,
    materialize_lookup,
    salted_lookup_join,
)
from phraseloom.session import materialize, stored


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Deduplicate ``items`` (id, key) to one ``(key, node, copies)`` per content key; ``node`` is the minimum id."""
    grouped = items.dropna(subset="key").groupBy("key")
    return materialize(
        grouped.agg(F.min("id").alias("node"), count("*").alias("copies"))
    )


@dataclass(frozen=True)
class Tiling:
    """Compares the ``node`` rows of each ``group`` pairwise, in tiles of bounded size.

    Each group is hash-partitioned into parts with a total ``weight`` of about ``weight_per_part``. A tile is a
    pair of parts, ``low`` and ``high``, which may be equal. ``compare`` receives a tile's members with their
    ``part``, compares them (across parts if there are two) and returns the result of :func:`build_tile_components`.
    """

    group: list[str]
    weight: Column
    weight_per_part: int
    compare: Callable[[pa.Table], pa.Table]

    def all_links(self, members: DataFrame) -> DataFrame:
        """Compare every pair of members in a group exactly once and return the per-tile components."""
        return self._findings(members, is_open=lit(True))

    def connections(self, members: DataFrame) -> DataFrame:
        """Return per-tile components with the same connectivity as :meth:`all_links`, but without exact link counts.

        An oversized group is first compared against a sample the size of one part. This connects most
        near-duplicates, and only members outside the largest component are then compared with the whole
        group, so a large cluster of near-duplicates takes linear work.
        """
        part_counts = members.groupBy(*self.group).agg(
            self._parts(lit(True)).alias("parts")
        )
        oversized_groups = materialize_lookup(part_counts.where(col("parts") > 1))
        is_sampled = pmod(F.hash("node"), coalesce("parts", lit(1))) == 0
        first_pass = materialize(
            self._findings(
                lookup_join(members, oversized_groups, self.group, "left"), is_sampled
            )
        )
        if oversized_groups.isEmpty():
            return first_pass

        roots = first_pass.groupBy("node").agg(F.min("root").alias("root"))
        oversized_members = stored(
            lookup_join(members, oversized_groups, self.group, "left_semi").join(
                roots, "node", "left"
            )
        )
        root_counts = (
            oversized_members.dropna(subset="root").groupBy(*self.group, "root").count()
        )
        top_roots = materialize_lookup(
            root_counts.groupBy(*self.group).agg(max_by("root", "count").alias("core"))
        )
        needs_second_pass = ~coalesce(col("root") == col("core"), lit(False))
        return first_pass.union(
            self._findings(
                lookup_join(oversized_members, top_roots, self.group, "left"),
                needs_second_pass,
            )
        )

    def _findings(self, members: DataFrame, is_open: Column) -> DataFrame:
        """Compare members matching ``is_open`` with all others in their group. They get the lowest part numbers."""
        compare = self.compare

        def compare_tile(tile: pa.Table) -> pa.Table:
            return compare(tile)

        part_counts = members.groupBy(*self.group).agg(
            self._parts(is_open).alias("n_open"),
            self._parts(~is_open).alias("n_closed"),
        )
        non_default_counts = materialize_lookup(
            part_counts.where((col("n_open") > 1) | (col("n_closed") > 0))
        )
        n_open = coalesce("n_open", lit(1))
        n_closed = coalesce_zero("n_closed")
        node_hash = xxhash64("node")
        n_paired_parts = when(is_open, n_open + n_closed).when(n_open > 0, n_open)
        return (
            lookup_join(members, non_default_counts, self.group, "left")
            .withColumn(
                "part",
                when(is_open, pmod(node_hash, n_open)).otherwise(
                    n_open + pmod(node_hash, n_closed)
                ),
            )
            .withColumn("other_part", explode(sequence(lit(0), n_paired_parts - 1)))
            .withColumns(
                {
                    "low": least("part", "other_part"),
                    "high": greatest("part", "other_part"),
                }
            )
            .drop("n_open", "n_closed", "other_part")
            .groupBy(*self.group, "low", "high")
            .applyInArrow(compare_tile, "node bigint, root bigint, links bigint")
        )

    def _parts(self, condition: Column) -> Column:
        total_weight = coalesce_zero(F.sum(when(condition, self.weight)))
        return least(ceil(total_weight / self.weight_per_part), count_if(condition))


def build_tile_components(
    members: pa.RecordBatch, labels: np.ndarray, link_counts: np.ndarray
) -> pa.Table:
    """Build ``(node, root, links)`` rows for a tile's linked members from their component labels and link counts.

    Roots are chosen from the lower part where possible, so tiles that share a part tend to pick the same root.
    """
    nodes = members["node"].to_numpy()
    order = np.lexsort((nodes, members["part"].to_numpy()))
    unique_labels, first_indices = np.unique(labels[order], return_index=True)
    roots = nodes[order[first_indices]][np.searchsorted(unique_labels, labels)]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def assign_components(
    items: DataFrame, nodes: DataFrame, tile_components: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items`` (id, key, ...). Items with a null key are singletons."""
    tile_components = materialize(tile_components)
    edges = tile_components.where(col("node") != col("root")).select(
        "node", col("root").alias("neighbour")
    )
    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    components_by_key = (
        nodes.join(
            tile_components.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(lookup_join(components, min_nodes, ["component"]), "node", "left")
        .withColumns(
            {
                "links": col("copies") - 1 + coalesce_zero("links"),
                "lowest": coalesce("lowest", "node"),
            }
        )
        .select("key", "links", "lowest")
    )
    return salted_lookup_join(items, components_by_key, ["key"], ["id"], "left").select(
        *items.columns,
        coalesce_zero("links").alias("n_links"),
        coalesce("lowest", "id").alias("component_id")
    )
