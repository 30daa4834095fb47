"""Cluster near-duplicate sentences using a graph whose edges are similarities above a high threshold.

The graph has one node per distinct vector, identified by its lowest sid, so duplicates add no edges.
Both algorithms are iterative. Each iteration range-partitions the remaining edges into partitions
of bounded size, resolves what it can within each partition, and leaves fewer edges for the next.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
)

from phraseloom.operators.forests import spanning_forest
from phraseloom.operators.joins import lookup_join, salted_lookup_join
from phraseloom.operators.ordering import add_exclusive_running_max
from phraseloom.operators.scoring import spanning_pairs
from phraseloom.operators.search import Search
from phraseloom.operators.similarity import deduplicate_vectors
from phraseloom.session import materialize, observe_metrics, stored

LINK_THRESHOLD = 0.7
LINKS_PER_TASK = 500_000
# Encoded so that a node's state is the negated maximum of its lower-id neighbours' states.
_FOLLOWER, _UNDECIDED, _LEAD = -1, 0, 1


def group_similar_sentences(
    sids: DataFrame, vectors: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Assign each ``sid`` the ``group_id`` (lowest sid) and ``group_size`` of its connected component."""
    nodes = deduplicate_vectors(vectors)
    search = Search(threshold, symmetric=True)
    links = search.links(_index_for_self_join(nodes, search), spanning_pairs).where(
        col("query") != col("target")
    )
    components = connected_components(
        links.select("query", "target").toDF("node", "neighbour")
    )
    labelled_nodes = materialize(
        nodes.join(components, col("sid") == col("node"), "left").select(
            "vector_key",
            "sid",
            "copies",
            coalesce("component", "sid").alias("component"),
        )
    )
    groups = labelled_nodes.groupBy("component").agg(
        F.min("sid").alias("group_id"), F.sum("copies").alias("group_size")
    )
    vector_groups = lookup_join(
        labelled_nodes.select("vector_key", "component"), groups, ["component"]
    )
    sentence_groups = salted_lookup_join(
        vectors.select("sid", "vector_key"), vector_groups, ["vector_key"], ["sid"]
    )
    return sids.join(sentence_groups, "sid", "left").select(
        "sid",
        coalesce("group_id", "sid").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def assign_lead_sentences(
    sids: DataFrame, vectors: DataFrame, threshold: float = LINK_THRESHOLD
) -> DataFrame:
    """Assign each ``sid`` a ``lead_sid`` and their similarity ``sim``. A lead maps to itself with a null ``sim``.

    A sentence is a lead unless it is linked to a lead with a lower sid. In that case it follows the most
    similar such lead, with ties broken by lowest sid.
    """
    nodes = deduplicate_vectors(vectors)
    search = Search(threshold, symmetric=True)
    links = stored(search.links(_index_for_self_join(nodes, search)))
    symmetric_links = links.union(
        links.where(col("query") != col("target")).select("target", "query", "sim")
    )
    lead_links = lookup_join(
        symmetric_links,
        find_followers(_lower_id_neighbours(symmetric_links)).toDF("target"),
        ["target"],
        "left_anti",
    )
    node_ids = nodes.select("vector_key", col("sid").alias("query"))
    members = salted_lookup_join(
        vectors.select("sid", "vector_key"), node_ids, ["vector_key"], ["sid"]
    )
    # Order each vector's sentences and candidate leads by sid, so each sentence gets the best preceding candidate.
    candidate = struct("sim", bitwise_not("target").alias("seniority"), "target")
    members_and_candidates = members.select(
        "query", "sid", lit(False).alias("is_offer")
    ).unionByName(
        lead_links.select(
            "query",
            col("target").alias("sid"),
            lit(True).alias("is_offer"),
            candidate.alias("offer"),
        ),
        allowMissingColumns=True,
    )
    assignments = add_exclusive_running_max(
        members_and_candidates, "best", col("offer"), ["query"], ["sid", "is_offer"]
    ).where(~col("is_offer"))
    lead_sid = coalesce("best.target", "sid").alias("lead_sid")
    return sids.join(assignments, "sid", "left").select("sid", lead_sid, "best.sim")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``(node, neighbour)`` edges.

    A component is labelled with one of its node ids. Each iteration contracts nodes into a random
    neighbour, which shrinks any graph, including a long chain, by a constant factor in expectation.
    """
    mappings = []
    links, (link_count,) = observe_metrics(links, count("*"))
    while link_count:
        partitioned_links = links.repartitionByRange(
            ceil(link_count / LINKS_PER_TASK), "node", "neighbour"
        )
        roots = partitioned_links.mapInArrow(
            partial(_local_roots, seed=len(mappings)),
            "node bigint, root bigint, lot bigint",
        )
        mapping = materialize(
            roots.groupBy("node").agg(min_by("root", "lot").alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("node", "neighbour"):
            links = (
                lookup_join(links, mapping.toDF(endpoint, "component"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        endpoints = greatest("node", "neighbour").alias("node"), least(
            "node", "neighbour"
        ).alias("neighbour")
        remaining_links = (
            links.where(col("node") != col("neighbour")).select(*endpoints).distinct()
        )
        links, (link_count,) = observe_metrics(remaining_links, count("*"))

    def compose_mappings(later_mapping: DataFrame, mapping: DataFrame) -> DataFrame:
        joined = lookup_join(
            mapping, later_mapping.toDF("component", "final"), ["component"], "left"
        )
        return materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )

    return (
        reduce(compose_mappings, reversed(mappings))
        if mappings
        else links.toDF("node", "component")
    )


def find_followers(links: DataFrame) -> DataFrame:
    """Return the non-lead nodes, given ``(node, neighbour)`` edges where the neighbour has the lower id.

    The leads are the greedy independent set in id order. A follower's edges can be dropped, and a
    node with no remaining lower-id neighbours is a lead. Reads ``links`` several times.
    """
    follower_dfs = [links.select("node").limit(0)]
    link_count = links.count()
    while link_count:
        undecided = (
            links.select(col("node").alias("neighbour"))
            .distinct()
            .withColumn("is_open", lit(True))
        )
        partitioned_links = (
            lookup_join(links, undecided, ["neighbour"], "left")
            .select("node", "neighbour", col("is_open").isNull().alias("is_lead"))
            .repartitionByRange(ceil(link_count / LINKS_PER_TASK), "node", "neighbour")
        )
        follower_dfs.append(
            materialize(
                partitioned_links.sortWithinPartitions("node").mapInArrow(
                    _local_followers, "node bigint"
                )
            )
        )
        for endpoint in ("node", "neighbour"):
            links = lookup_join(
                links, follower_dfs[-1].toDF(endpoint), [endpoint], "left_anti"
            )
        links, (link_count,) = observe_metrics(links, count("*"))
    return reduce(DataFrame.union, follower_dfs).distinct()


def _index_for_self_join(nodes: DataFrame, search: Search) -> DataFrame:
    return search.indexed(
        nodes.withColumn("query", col("sid")).withColumnRenamed("sid", "target")
    )


def _lower_id_neighbours(links: DataFrame) -> DataFrame:
    return (
        links.where(col("target") < col("query"))
        .select("query", "target")
        .toDF("node", "neighbour")
    )


def _local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash in its partition-local connected component."""
    endpoints = [np.column_stack(batch.columns) for batch in batches]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    hashes, first_indices, node_indices = np.unique(
        _hash_node_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    root, _ = spanning_forest(node_indices.reshape(-1, 2))
    nodes = endpoints[first_indices]
    yield pa.record_batch({"node": nodes, "root": nodes[root], "lot": hashes[root]})


def _hash_node_ids(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids consistently across tasks. Odd multipliers and xorshifts are bijective, so ids never collide."""
    hashes = nodes.astype(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=3, dtype=np.uint64
    ) | np.uint64(1):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier
    return hashes.view(np.int64)


def _local_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan one partition of edges, sorted by node, and yield the nodes that must be followers."""
    if not (batches := list(batches)):
        return
    node, neighbour, is_lead = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, offsets = np.unique(node, return_index=True)
    # Two sentinel entries represent neighbours outside the partition: one for undecided nodes and one for leads.
    states = np.append(np.full(len(nodes) + 1, _UNDECIDED), _LEAD)
    state_indices = np.where(
        np.isin(neighbour, nodes),
        np.searchsorted(nodes, neighbour),
        len(nodes) + is_lead,
    )
    for index, neighbours in enumerate(np.split(state_indices, offsets[1:])):
        # The first node may have more edges in the previous partition.
        states[index] = -states[neighbours].max(
            initial=_FOLLOWER if index else _UNDECIDED
        )
    yield pa.record_batch({"node": nodes[states[:-2] == _FOLLOWER]})
