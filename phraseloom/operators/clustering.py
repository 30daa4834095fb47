"""Spherical k-means over sparse unit vectors, with cluster centres stored in a DataFrame keyed by term.

Vectors dominated by rare terms are nearly orthogonal, so standard k-means leaves each one in the cluster
whose centre it contributes to. To avoid this, a vector is compared with its own cluster's *leave-one-out*
centre. Only a subset of vectors is eligible for reassignment in each iteration; otherwise two similar
vectors could swap clusters indefinitely. Each iteration scores only that subset and updates the centres
incrementally from the reassigned vectors.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from phraseloom.operators.joins import broadcast_if_small, lookup_join
from phraseloom.operators.row_blocks import RowBlocks
from phraseloom.session import materialize, stored

NUM_CLUSTERS = 20
# Convergence threshold for the relative gain in total cosine similarity over two iterations,
# during which every vector is eligible for reassignment once.
TOLERANCE = 0.01
# Round scores before comparing them so that floating-point summation order can't change an assignment.
DECIMALS = 9
# Approximate maximum number of terms per chunk when a vector is split for multiplication.
TERMS_PER_PIECE = 4096


def cluster_vectors(
    members: DataFrame,
    cells: DataFrame,
    clusters: int = NUM_CLUSTERS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Replace ``vector_key`` in ``members`` with ``cluster_id`` and ``centre_sim``, the cosine similarity to the centre.

    ``members`` and ``cells`` are the outputs of ``weighting.pooled_vectors``. The result is deterministic.
    No iteration limit is needed: cosine similarity is bounded, so it can't keep improving by ``tolerance``.
    """
    member_counts = members.groupBy("vector_key").agg(F.count("*").alias("copies"))
    initial_assignment = _first_assignment(cells, clusters).join(
        member_counts, "vector_key"
    )
    assignment = materialize(
        initial_assignment.withColumn("previous", lit(None).cast("int"))
    )
    matrix = _to_row_blocks(cells)
    centres = cells.select("term", lit(None).cast("array<double>").alias("sums")).limit(
        0
    )
    current_cluster = col("cluster_id")
    previous_objective = 0.0
    for iteration in count():
        centres = stored(
            matrix.routed(_update_centres(centres, matrix.rows, assignment, clusters)),
            dense=True,
        )
        is_eligible = (
            pmod(xxhash64("vector_key", lit(iteration // 2)), lit(2)) == iteration % 2
        )
        dot_products, norms = _compare_with_centres(
            matrix.where(is_eligible), assignment, centres, clusters
        )
        if iteration % 2 == 0:
            # The total cosine similarity of a cluster's members to its centre equals the norm of their sum.
            if sum(norms) <= (1 + tolerance) * previous_objective:
                break
            previous_objective = sum(norms)
        new_cluster = (
            when(is_eligible, _closest_cluster(lit(norms)))
            .otherwise(current_cluster)
            .alias("cluster_id")
        )
        assignment = materialize(
            dot_products.select(
                "vector_key", new_cluster, "copies", current_cluster.alias("previous")
            )
        )
    dot_products = _with_dot_products(matrix, assignment, centres, clusters)
    scored = dot_products.select(
        "vector_key",
        current_cluster,
        (col("dots")[current_cluster] / lit(norms)[current_cluster]).alias(
            "centre_sim"
        ),
    )
    return lookup_join(members, scored, ["vector_key"]).drop("vector_key")


def _first_assignment(cells: DataFrame, clusters: int) -> DataFrame:
    """Assign initial clusters by hashing the term that contributes most to each vector's similarity to all others."""
    totals = cells.groupBy("term").agg(F.sum("weight").alias("total"))
    contribution = F.round(col("weight") * (col("total") - col("weight")), DECIMALS)
    cluster = pmod(
        xxhash64(F.max(struct(contribution, "term"))["term"]), lit(clusters)
    ).cast("int")
    return (
        lookup_join(cells, totals, ["term"])
        .groupBy("vector_key")
        .agg(cluster.alias("cluster_id"))
    )


def _to_row_blocks(cells: DataFrame) -> RowBlocks:
    chunk_id = pmod(xxhash64("term"), ceil(col("length") / TERMS_PER_PIECE)).alias(
        "piece"
    )
    vector = map_from_entries(collect_list(struct("term", "weight"))).alias("vector")
    partitioned = cells.select("vector_key", chunk_id, "term", "weight").repartition(
        "vector_key", "piece"
    )
    return RowBlocks.of(
        partitioned.groupBy("vector_key", "piece").agg(vector),
        struct("vector_key", "piece"),
    )


def _update_centres(
    centres: DataFrame, chunks: DataFrame, assignment: DataFrame, clusters: int
) -> DataFrame:
    """Incrementally update each term's per-cluster ``sums`` for vectors reassigned from their ``previous`` cluster."""
    reassigned = broadcast_if_small(
        assignment.where(~col("cluster_id").eqNullSafe(col("previous")))
    )
    cells = lookup_join(chunks, reassigned, ["vector_key"]).select(
        "cluster_id", "previous", "copies", explode("vector").alias("term", "weight")
    )
    delta_template = "copies * weight * (int(cluster_id = {0}) - int(previous <=> {0}))"
    sums = _aggregate_per_cluster(
        "sum(coalesce(sums[{0}], " + delta_template + "))", clusters
    ).alias("sums")
    return (
        cells.unionByName(centres.select("term", "sums"), allowMissingColumns=True)
        .groupBy("term")
        .agg(sums)
    )


def _compare_with_centres(
    matrix: RowBlocks, assignment: DataFrame, centres: DataFrame, clusters: int
) -> tuple[DataFrame, list[float]]:
    """Return the result of :func:`_with_dot_products` and the L2 norm of each cluster's sum vector."""
    norms = centres.agg(
        _aggregate_per_cluster("sqrt(coalesce(sum(pow(sums[{}], 2)), 0))", clusters)
    ).first()[0]
    return _with_dot_products(matrix, assignment, centres, clusters), list(norms)


def _with_dot_products(
    matrix: RowBlocks, assignment: DataFrame, centres: DataFrame, clusters: int
) -> DataFrame:
    """Add ``dots``, each vector's dot product with every cluster's sum vector, or null if it isn't in ``matrix``."""
    dot_products = _aggregate_per_cluster("sum(values[{}])", clusters).alias("dots")
    return assignment.join(
        matrix.times(centres, col("sums")).groupBy("vector_key").agg(dot_products),
        "vector_key",
        "left",
    )


def _aggregate_per_cluster(sql_template: str, clusters: int) -> Column:
    return expr(
        f"array({', '.join(sql_template.format(cluster) for cluster in range(clusters))})"
    )


def _closest_cluster(norms: Column) -> Column:
    def score_cluster(dot: Column, cluster: Column) -> Column:
        is_current = cluster == col("cluster_id")
        self_weight = when(is_current, col("copies")).otherwise(0)
        squared_norm_without_self = F.round(
            norms[cluster] ** 2 - 2 * self_weight * dot + self_weight**2, DECIMALS
        )
        cosine = when(
            squared_norm_without_self > 0,
            (dot - self_weight) / sqrt(squared_norm_without_self),
        )
        # Don't reassign the only vector in a cluster, which would leave the cluster empty.
        return struct(
            F.round(coalesce(cosine, is_current.cast("double")), DECIMALS),
            is_current,
            cluster.alias("cluster"),
        )

    return array_max(transform("dots", score_cluster))["cluster"]
