"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through the origin, and vectors close to the
plane *spill* into both children. Vectors in the same leaf are compared by exact cosine similarity, so
there are no false positives. A link is missed only if every tree separates the pair.

Each vector is routed independently of the others, so it traverses all trees in one pass and stores
its list of leaves. That list lets a leaf skip pairs already counted in an earlier leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    ceil,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    when,
)

from phraseloom.functions.columns import digest
from phraseloom.llm.batches import run_bounds
from phraseloom.llm.classes import (
    Tiling,
    assign_components,
    collapse_exact_duplicates,
    build_tile_components,
)
from phraseloom.operators.forests import spanning_forest
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.session import (
    avoiding_small_files,
    materialize,
    ensure_parallelism,
    stored,
)

VECTORS_PER_PART = 1024
# Hyperplanes per tree level, assigned round-robin to that level's nodes.
PLANES_PER_LEVEL = 17
# Cap on the mean cosine used to choose tree depth. Above it, oversized leaves are tiled instead of split further.
MAX_MEAN_COSINE = 0.7
# A leaf id stores its path in this many low bits and its tree index in the high bits.
_PATH_BITS = 48


@dataclass(frozen=True)
class SpillForest:
    """A forest of spill trees, deep enough that a typical vector shares its leaf with about ``leaf_size`` others.

    ``spill`` is the overlap on each side of a hyperplane, in standard deviations of the projected difference of
    two vectors at the similarity threshold. More trees and more spill improve recall but increase replication.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.4
    seed: int = 0

    def depth(self, count: Column, mean_cosine: Column) -> Column:
        """Return the tree depth for ``count`` vectors. Similar vectors are split less often and need more levels."""
        collision_probability = 1 - acos(least(mean_cosine, lit(MAX_MEAN_COSINE))) / pi
        levels = ceil(log(self.leaf_size / count) / log(collision_probability))
        return least(greatest(levels, lit(1)), lit(_PATH_BITS))

    def leaves(
        self, unit_vectors: np.ndarray, depth: int, threshold: float
    ) -> pa.Array:
        """Return each unit vector's leaf ids across all trees, in ascending order."""
        margin = self.spill * sqrt(2 - 2 * threshold)
        assignments = [
            self._descend(unit_vectors, tree, depth, margin)
            for tree in range(self.trees)
        ]
        rows, leaves = map(np.concatenate, zip(*assignments, strict=True))
        order = np.lexsort((leaves, rows))
        return pa.ListArray.from_arrays(run_bounds(rows[order]), leaves[order])

    def _descend(
        self, unit_vectors: np.ndarray, tree: int, depth: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(unit_vectors))
        paths = np.zeros(len(unit_vectors), dtype=np.int64)
        for level in range(depth):
            planes = np.random.default_rng([self.seed, tree, level]).standard_normal(
                (unit_vectors.shape[1], PLANES_PER_LEVEL)
            )
            projections = (unit_vectors @ planes)[rows, paths % PLANES_PER_LEVEL]
            left = projections < margin
            right = projections >= -margin
            rows = np.concatenate([rows[left], rows[right]])
            paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
        return rows, tree << _PATH_BITS | paths


@avoiding_small_files
def embedding_classes(
    embeddings: DataFrame, threshold: float = 0.98, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding, label) by linking same-label pairs with cosine >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (minimum id in the
    connected component) and ``kept`` (whether ``vec_id`` is that id). Cosines are computed in double precision.

    A vector is never linked if its label is null or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are not linked. The output has one row per id: duplicate rows are
    removed, an id with multiple vectors uses the one with the greatest digest, and rows with a null id are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), "label", "embedding"
    ).dropna(subset="id")
    keyed = stored(
        ensure_parallelism(rows, "id").withColumn(
            "key", when(is_valid, digest("label", "embedding"))
        )
    )
    items = materialize(keyed.groupBy("id").agg(F.max("key").alias("key")))
    nodes = collapse_exact_duplicates(items)

    vectors = nodes.join(
        keyed.withColumnRenamed("id", "node"), ["node", "key"]
    ).dropDuplicates(["node", "key"])
    with_leaves = stored(
        _assign_leaves(
            stored(vectors.withColumn("length", size("embedding"))), forest, threshold
        )
    )
    tiling = Tiling(
        ["scope", "leaf"],
        lit(1),
        VECTORS_PER_PART,
        partial(_compare_tile, threshold=threshold),
    )
    return assign_components(
        items,
        nodes,
        tiling.all_links(with_leaves.withColumn("leaf", explode("leaves"))),
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


def _assign_leaves(
    vectors: DataFrame, forest: SpillForest, threshold: float
) -> DataFrame:
    """Add ``leaves`` and ``scope``, the minimum node id among vectors with the same label and dimension."""
    keyed = vectors.withColumn("kind", digest("label", "length"))
    mean_cosine = F.round(col("squared_sum") / col("count") ** 2, 2)
    scopes = materialize_lookup(
        keyed.groupBy("kind")
        .agg(F.min("node").alias("scope"), F.count("*").alias("count"))
        .join(_squared_sum_norms(keyed), "kind")
        .select("kind", "scope", forest.depth(col("count"), mean_cosine).alias("depth"))
    )
    scoped = lookup_join(keyed, scopes, ["kind"]).select(
        "scope", "node", "copies", "embedding", "length", "depth"
    )
    add_leaves = partial(_compute_leaves, forest=forest, threshold=threshold)
    return scoped.mapInArrow(
        add_leaves, f"{scoped.schema.toDDL()}, leaves array<bigint>"
    ).drop("length", "depth")


def _squared_sum_norms(vectors: DataFrame) -> DataFrame:
    """Compute the squared norm of the summed unit vectors per ``kind``, equal to the sum of all pairwise cosines."""

    @arrow_udf("array<double>")
    def normalise(embeddings: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(embeddings.value_lengths())),
            _normalise_embeddings(embeddings),
        )

    return (
        vectors.select(
            "kind", posexplode(normalise("embedding")).alias("axis", "value")
        )
        .groupBy("kind", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("kind")
        .agg(F.sum(col("value") ** 2).alias("squared_sum"))
    )


def _compute_leaves(
    batches: Iterator[pa.RecordBatch], forest: SpillForest, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = np.column_stack([batch["length"], batch["depth"]])
        for dimension, depth in np.unique(group_keys, axis=0):
            group = batch.filter((group_keys == (dimension, depth)).all(axis=1))
            yield group.append_column(
                "leaves",
                forest.leaves(_to_unit_matrix(group["embedding"]), depth, threshold),
            )


def _normalise_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise embeddings into a flat array. Max-abs scaling first avoids overflow and underflow when squaring."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    return values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)


def _to_unit_matrix(same_dim_embeddings: pa.Array) -> np.ndarray:
    return _normalise_embeddings(same_dim_embeddings).reshape(
        len(same_dim_embeddings), -1
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    members = tile.combine_chunks().to_batches()[0]
    copies, part = (members[name].to_numpy() for name in ("copies", "part"))
    low_rows, high_rows = (
        np.flatnonzero(part == members[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = _to_unit_matrix(members["embedding"])
    adjacency = np.zeros((len(members), len(members)), dtype=bool)
    adjacency[np.ix_(low_rows, high_rows)] = (
        unit_vectors[low_rows] @ unit_vectors[high_rows].T >= threshold
    )
    adjacency = np.triu(adjacency | adjacency.T, 1)

    parent_rows = members["leaves"].value_parent_indices().to_numpy()
    leaves = members["leaves"].flatten().to_numpy()
    is_linked = adjacency.any(axis=0) | adjacency.any(axis=1)
    earlier_leaf_indices = np.flatnonzero(
        (leaves < members["leaf"][0].as_py()) & is_linked[parent_rows]
    )
    earlier_leaf_indices = earlier_leaf_indices[
        np.argsort(leaves[earlier_leaf_indices])
    ]
    for compared_rows in np.split(
        parent_rows[earlier_leaf_indices],
        run_bounds(leaves[earlier_leaf_indices])[1:-1],
    ):
        adjacency[np.ix_(compared_rows, compared_rows)] = False

    edges = np.argwhere(adjacency)
    roots = np.arange(len(members))
    roots[: edges.max(initial=-1) + 1], _ = spanning_forest(edges)
    link_counts = np.bincount(
        edges.ravel(), copies[edges[:, ::-1]].ravel(), len(members)
    )
    return build_tile_components(members, roots, link_counts.astype(np.int64))
