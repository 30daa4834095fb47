"""Approximate versions of the exact jobs. Each still reads every row, but trades accuracy for lower cost."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    size,
    spark_partition_id,
    sqrt,
    trunc,
    xxhash64,
)

from phraseloom.functions import vectors
from phraseloom.functions.columns import coalesce_zero, collect_sorted_structs, utc_date
from phraseloom.operators.corpus import with_terms
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.matrices import explode_cell_pairs, distinct_matrix_rows
from phraseloom.operators.similarity import most_similar
from phraseloom.operators.weighting import TermModel
from phraseloom.session import materialize

# Similar sentences: at this threshold about 60% of the pairs are compared, and recall is about 96%.
FULL_RECALL_THRESHOLD = 0.45

# Sampled column cosines: the standard error of a cosine c is at most sqrt(c / SAMPLES_PER_COSINE).
SAMPLES_PER_COSINE = 400

# Distinct counts: 2 ** 14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Frequent items: the error of a sketch with n counters is at most 3.5 / n of its input. Spark caps n at a million.
SKETCH_ERROR_FACTOR = 3.5
MAX_COUNTERS = 1_000_000

# Number of per-task sketches in each merge group, so that no single task has to merge them all.
SKETCHES_PER_MERGE = 1_000


def approx_most_similar(
    rows: DataFrame, key: str, complete_above: float = FULL_RECALL_THRESHOLD
) -> DataFrame:
    """Run ``similarity.most_similar`` with each vector indexed under fewer terms, to reduce candidate pairs.

    Every reported cosine is exact, and no match above ``complete_above`` is missed. Weaker matches
    are found if they share an indexed term.
    """
    return most_similar(rows, key, complete_above=complete_above)


def sampled_term_cosines(
    sentences: DataFrame, model: TermModel, threshold: float = 0.3
) -> DataFrame:
    """Estimate cosine similarities between term columns, returning ``(i, j, sim)`` for those above ``threshold``.

    A row's contribution to a cosine is always included if it is large. Small contributions are sampled with
    probability proportional to their size and scaled up, so the sum is unbiased (after Zadeh and Goel, 2013)
    and the rows shuffled per pair don't grow with the corpus. Sampling is hash-based, hence deterministic.
    Pairs are pruned if the maximum of one column times the sum of the other can't exceed the threshold.
    """
    rows = distinct_matrix_rows(sentences, model)
    cells = rows.select("sid", "copies", inline("cells"))
    copies, weight = col("copies"), col("weight")
    norm = sqrt(F.sum(copies * weight * weight))
    column_stats = cells.groupBy("index").agg(
        norm.alias("norm"),
        (F.max(weight) / norm).alias("peak"),
        (F.sum(copies * weight) / norm).alias("mass"),
    )
    normalized_cells = collect_sorted_structs(
        "index", (weight / col("norm")).alias("weight"), "peak", "mass"
    )
    rows = (
        lookup_join(cells, materialize_lookup(column_stats), ["index"])
        .groupBy("sid", "copies")
        .agg(normalized_cells.alias("cells"))
    )

    left, right = col("left"), col("right")
    contribution = copies * left["weight"] * right["weight"]
    uniform_draw = (
        pmod(xxhash64("sid", left["index"], right["index"]), lit(2**52)) / 2**52
    )
    estimate = least(
        vectors.round_similarity(
            F.sum(greatest(contribution, lit(1 / SAMPLES_PER_COSINE)))
        ),
        lit(1.0),
    )
    return (
        explode_cell_pairs(materialize(rows), with_diagonal=False)
        .where(
            least(left["peak"] * right["mass"], left["mass"] * right["peak"])
            > threshold
        )
        .where(uniform_draw < contribution * SAMPLES_PER_COSINE)
        .groupBy(left["index"].alias("i"), right["index"].alias("j"))
        .agg(estimate.alias("sim"))
        .where(col("sim") > threshold)
    )


def vocabulary_growth(sentences: DataFrame) -> DataFrame:
    """Return the cumulative ``sentence_count`` and estimated distinct terms and texts per UTC month of ``loaded_at``.

    Only one pair of HyperLogLog sketches per task and month is shuffled.
    """
    month = trunc(utc_date("loaded_at"), "month").alias("month_start")
    occurrences = with_terms(sentences).select(
        month, xxhash64("text").alias("wording"), "terms"
    )
    occurrences = occurrences.select(
        "month_start", "wording", posexplode_outer("terms").alias("place", "term")
    )
    merge_groups = occurrences.withColumn("merge", _merge_group()).groupBy(
        "month_start", "merge"
    )
    partial_sketches = merge_groups.agg(
        count_if(coalesce_zero("place") == 0).alias("sentences"),
        hll_sketch_agg("term", SKETCH_BITS).alias("terms"),
        hll_sketch_agg("wording", SKETCH_BITS).alias("wordings"),
    )
    monthly_sketches = partial_sketches.groupBy("month_start").agg(
        F.sum("sentences").alias("sentences"),
        *(hll_union_agg(name).alias(name) for name in ("terms", "wordings")),
    )
    # The unpartitioned window is safe: it has one row per calendar month, regardless of corpus size.
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        F.sum("sentences").over(cumulative_window).alias("sentence_count"),
        hll_sketch_estimate(hll_union_agg("terms").over(cumulative_window)).alias(
            "term_estimate"
        ),
        hll_sketch_estimate(hll_union_agg("wordings").over(cumulative_window)).alias(
            "wording_estimate"
        ),
    )


def frequent_terms(sentences: DataFrame, share: float = 0.01) -> DataFrame:
    """Return ``(term, df_estimate)`` for ``terms`` in more than ``share`` of the sentences. Reads ``sentences`` twice.

    The error is less than a quarter of ``share``, so terms with a frequency as low as half of it may also be
    reported. Tasks build frequent-items sketches, so the vocabulary is never shuffled. Terms are sharded
    by hash across enough sketches to hold the required counters, with 2x headroom for skew.
    """
    distinct_terms = array_distinct("terms")
    sentence_count, cell_count = sentences.agg(
        count("*"), coalesce_zero(F.sum(size(distinct_terms)))
    ).first()
    tolerance = share / 4 * max(sentence_count, 1)
    num_counters = 2 * ceil(SKETCH_ERROR_FACTOR * cell_count / tolerance) + 1
    num_shards = ceil(num_counters / MAX_COUNTERS)
    sketch_size = lit(ceil(num_counters / num_shards))
    counts = (
        sentences.select(explode(distinct_terms).alias("term"))
        .withColumns(
            {"merge": _merge_group(), "shard": pmod(xxhash64("term"), num_shards)}
        )
        .groupBy("merge", "shard")
        .agg(
            call_function("approx_top_k", col("term"), sketch_size, sketch_size).alias(
                "top"
            )
        )
        .select(inline("top"))
        .groupBy("item")
        .sum("count")
    )
    return counts.toDF("term", "df_estimate").where(col("df_estimate") >= 3 * tolerance)


def _merge_group() -> Column:
    return floor(spark_partition_id() / SKETCHES_PER_MERGE)
