"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents.

1. Documents with identical shingle sets are collapsed into one node.
2. A *prefilter* drops every set with too many unique shingles to be similar to any other. This removes
   most of a corpus and only needs a sample of the shingles, taken from a fixed part of the hash range.
3. The shared shingles of each remaining set are sorted by ascending frequency, so boilerplate comes
   last. The first common shingle of two similar sets then falls in a short prefix of both.
4. The posting list of each prefix shingle is assigned to its *anchor*, the lowest node in it. Near duplicates
   share most of their posting lists, so a set is shuffled to a few anchors rather than once per shingle.
5. Each anchor group is joined by set-relation skipping (:mod:`.skipping`); large groups are split into tiles.
   A pair is counted only in the group that holds the posting list of its first common shingle.

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.llm.batches import run_bounds, slice_text_batch
from phraseloom.llm.classes import (
    Tiling,
    assign_components,
    collapse_exact_duplicates,
    build_tile_components,
)
from phraseloom.llm.shingles import set_key, shingle_sets
from phraseloom.llm.skipping import RankedSets, SkippingJoin
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.session import (
    avoiding_small_files,
    observe_metrics,
    ensure_parallelism,
    stored,
)

# The prefilter samples this multiple of the fraction of a set's shingles that must be unique to prune it.
PREFILTER_MARGIN = 1.5
SHINGLES_PER_BUCKET = 500_000
# Approximate number of shingles in half a tile, and the fixed overhead added per set, in shingles.
SHINGLES_PER_PART, SHINGLES_PER_SET = 150_000, 100


@avoiding_small_files
def jaccard_classes(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) by linking pairs whose Jaccard similarity is at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``n_links`` (number of directly linked documents) and ``component_id`` (the
    lowest id in the connected component). A shingle is ``width`` words, split on ASCII whitespace, with A-Z
    lowercased. A shorter text has one shingle; a null or blank text has no shingles and no links.

    Counting links is quadratic in the size of a cluster of distinct near duplicates. With ``count_links``
    disabled, ``n_links`` is omitted, the clusters are the same, and a densely linked cluster takes linear time.

    The result has one row per id: duplicate rows count once, an id with several texts uses the one whose
    shingle set has the greatest digest, and rows with a null id are dropped.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    texts = ensure_parallelism(
        documents.select(col("doc_id").cast("bigint").alias("id"), "text").dropna(
            subset="id"
        ),
        "id",
    )
    set_metadata, (n_shingles,) = observe_metrics(
        texts.mapInArrow(
            partial(_compute_set_metadata, width=width),
            "id bigint, key binary, size bigint",
        )
        .groupBy("id")
        .agg(F.max(struct("key", "size")).alias("set"), F.count("*").alias("rows"))
        .select("id", "set.*", "rows"),
        coalesce_zero(F.sum("size")),
    )
    nodes = collapse_exact_duplicates(set_metadata)
    candidates = stored(
        _prefilter_candidates(texts, set_metadata, n_shingles, similarity, width).join(
            nodes, "node"
        )
    )
    members = _explode_by_anchor(
        stored(_rank_shared_shingles(texts, candidates, similarity, width)), similarity
    )

    weight = col("n_shared") + SHINGLES_PER_SET
    tiling = Tiling(
        ["anchor"],
        weight,
        SHINGLES_PER_PART,
        partial(_join_tile, similarity=similarity),
    )
    components = assign_components(
        set_metadata,
        nodes,
        tiling.all_links(members) if count_links else tiling.connections(members),
    )
    result = components.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        "n_links",
        "component_id",
    )
    return result if count_links else result.drop("n_links")


def _meets_size_fraction(count: Column, share: Fraction) -> Column:
    return count.cast("bigint") * share.denominator >= col("size") * share.numerator


def _prefilter_candidates(
    texts: DataFrame,
    set_metadata: DataFrame,
    n_shingles: int,
    similarity: Fraction,
    width: int,
) -> DataFrame:
    """Return ``(node, size)`` for the sets that may have enough shared shingles to reach ``similarity``."""
    sample_fraction = min(1.0, PREFILTER_MARGIN * float(1 - similarity))
    buckets = 1 + int(sample_fraction * n_shingles / SHINGLES_PER_BUCKET)
    shingle_owners = texts.mapInArrow(
        partial(
            _emit_shingle_owners, width=width, share=sample_fraction, buckets=buckets
        ),
        "bucket bigint, shingles array<bigint>, claimants array<bigint>",
    )
    unique_counts = (
        shingle_owners.groupBy("bucket")
        .applyInArrow(_unique_shingle_owners, "id bigint")
        .groupBy("id")
        .count()
    )
    is_candidate = (col("rows") > 1) | _meets_size_fraction(
        col("size") - coalesce_zero("count"), similarity
    )
    return (
        set_metadata.join(unique_counts, "id", "left")
        .where(is_candidate)
        .select(col("id").alias("node"), "size")
    )


def _rank_shared_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: Fraction, width: int
) -> DataFrame:
    """Return ``(node, size, copies, shared, n_shared)``, listing the shingles shared among candidates, rarest first."""
    candidate_texts = lookup_join(
        texts,
        materialize_lookup(candidates.select(col("node").alias("id"), "key")),
        ["id"],
    )
    sets = stored(
        candidate_texts.mapInArrow(
            partial(_emit_keyed_sets, width=width),
            "node bigint, shingles array<bigint>",
        )
    )
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = stored(postings.groupBy("shingle").count().where(col("count") > 1))
    return (
        lookup_join(postings, frequencies, ["shingle"])
        .groupBy("node")
        .agg(
            sort_array(collect_set(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .join(candidates.drop("key"), "node")
        .withColumn("n_shared", size("shared"))
        .where(_meets_size_fraction(col("n_shared"), similarity))
    )


def _explode_by_anchor(ranked_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per set and posting-list ``anchor``, with the positions of those lists' shingles in ``places``."""
    n_remaining = col("n_shared") - col("place")
    prefixes = ranked_sets.select(
        "node", "size", "n_shared", posexplode("shared").alias("place", "shingle")
    ).where(_meets_size_fraction(n_remaining, similarity))
    can_be_smaller_set = _meets_size_fraction(
        n_remaining, 2 * similarity / (1 + similarity)
    )
    shingle_anchors = (
        prefixes.groupBy("shingle")
        .agg(
            when((F.count("*") > 1) & bool_or(can_be_smaller_set), F.min("node")).alias(
                "anchor"
            )
        )
        .dropna(subset="anchor")
    )
    grouped_postings = lookup_join(prefixes, shingle_anchors, ["shingle"]).groupBy(
        "anchor", "node"
    )
    return stored(
        grouped_postings.agg(collect_list("place").alias("places")).join(
            ranked_sets, "node"
        )
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"]):
            yield batch[row_slice], shingle_sets(batch["text"][row_slice], width)


def _compute_set_metadata(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingle_sets(batches, width):
        keys = pa.array(map(set_key, sets), pa.binary())
        yield pa.record_batch(
            {"id": batch["id"], "key": keys, "size": [*map(len, sets)]}
        )


def _emit_shingle_owners(
    batches: Iterator[pa.RecordBatch], width: int, share: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each sampled shingle once per batch slice, with its document id, or null if several rows contain it."""
    for batch, sets in _iter_shingle_sets(batches, width):
        shingles = np.concatenate(sets)
        ids = np.repeat(batch["id"].to_numpy(), [*map(len, sets)])
        sample_idx = np.flatnonzero(shingles % 2**16 < ceil(share * 2**16))
        sample_idx = sample_idx[np.argsort(shingles[sample_idx])]
        runs = run_bounds(shingles[sample_idx])
        shingles = shingles[sample_idx[runs[:-1]]]
        owner_ids = pa.array(ids[sample_idx[runs[:-1]]], mask=np.diff(runs) > 1)
        bucket = ((shingles >> 32) + 2**31) * buckets >> 32
        offsets = run_bounds(bucket)
        yield pa.record_batch(
            {
                "bucket": bucket[offsets[:-1]],
                "shingles": pa.ListArray.from_arrays(offsets, shingles),
                "claimants": pa.ListArray.from_arrays(offsets, owner_ids),
            }
        )


def _unique_shingle_owners(bucket: pa.Table) -> pa.Table:
    """Return the document id of each shingle that occurs in exactly one document."""
    shingles, owner_ids = (
        bucket[name].combine_chunks().flatten() for name in ("shingles", "claimants")
    )
    order = np.argsort(shingles.to_numpy())
    runs = run_bounds(shingles.to_numpy()[order])
    return pa.table(
        {"id": owner_ids.take(order[runs[:-1][np.diff(runs) == 1]]).drop_null()}
    )


def _emit_keyed_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch, sets in _iter_shingle_sets(batches, width):
        matches_key = [
            set_key(shingles) == key
            for shingles, key in zip(sets, batch["key"].to_pylist(), strict=True)
        ]
        yield pa.record_batch(
            {"node": batch["id"], "shingles": pa.array(sets, pa.list_(pa.int64()))}
        ).filter(matches_key)


def _join_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    members = tile.sort_by("size").combine_chunks().to_batches()[0]
    sizes, copies, part = (
        members[name].to_numpy() for name in ("size", "copies", "part")
    )
    shared = members["shared"]
    positions = members["places"]
    offsets = shared.offsets.to_numpy().astype(np.int64)
    tokens = shared.values.to_numpy()
    is_indexed = np.zeros(len(tokens), dtype=bool)
    is_indexed[
        offsets[positions.value_parent_indices().to_numpy()]
        + positions.flatten().to_numpy()
    ] = True
    is_diagonal_tile = members["low"][0] == members["high"][0]

    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), dtype=np.int64)
    for member, matches in SkippingJoin(
        RankedSets(sizes, offsets, tokens, is_indexed), similarity
    ).answers():
        matches = matches[is_diagonal_tile | (part[matches] != part[member])]
        link_counts[matches] += copies[member]
        link_counts[member] += copies[matches].sum()
        if (roots[matches] != roots[member]).any():
            roots[np.isin(roots, roots[matches])] = roots[member]
    return build_tile_components(members, roots, link_counts)
