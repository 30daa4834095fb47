"""Benchmark contamination detection using SimHash over sliding windows sized to the benchmark items.

Each document window is fingerprinted from its weighted word shingles. A multi-index on fingerprint blocks
retrieves every item of the same size within a Hamming radius, and these candidates are verified by exact
weighted shingle similarity. A verbatim copy has the same fingerprint as the item and is always detected.

Shingles shared by many items are down-weighted, so question templates contribute little. Shingles absent
from the benchmark would only add noise and are excluded from fingerprints, although they count fully against
the exact similarity. The corpus scan therefore emits only the positions of benchmark shingles (*hits*), and
windows with too few hits to reach the threshold are never generated.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_array,
    coalesce_zero,
)
from phraseloom.llm.simhash import (
    MAX_TOTAL_WEIGHT,
    TALLY_BITS,
    MultiIndex,
    fingerprint,
    feature_tallies,
)
from phraseloom.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_lookup,
)
from phraseloom.session import avoiding_small_files, stored

# Weight of a shingle found in at most one item. Each doubling of its frequency subtracts 1, to a minimum of 1.
FULL_WEIGHT = 8
# Longer items are split into equal-sized *passages*; a match on any passage counts as a leak of the item.
MAX_PASSAGE_SHINGLES = 256
# Window start positions per document segment: the maximum at which the SimHash tallies can't overflow.
STRETCH = MAX_TOTAL_WEIGHT // FULL_WEIGHT - MAX_PASSAGE_SHINGLES
_SEGMENT_KEY = ("doc_id", "text_hash", "stretch")


@dataclass(frozen=True)
class LeakDetector:
    """Leak detection settings: words per shingle, similarity threshold and the index for candidate generation.

    Similarity is the weighted Dice coefficient: twice the weight shared by the window and the item, divided
    by the sum of their weights. Every occurrence of a repeated shingle counts.
    """

    width: int = 5
    threshold: float = 0.75
    index: MultiIndex = MultiIndex()

    @property
    def least_hit_share(self) -> float:
        """Lower bound on the fraction of a window's shingles that must be hits to reach the threshold."""
        return self.threshold / (2 - self.threshold) - 1e-9


@avoiding_small_files
def find_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakDetector = LeakDetector()
) -> DataFrame:
    """Return the best window per matching document and item: ``(doc_id, item_id, similarity, first_word, n_words)``.

    ``documents`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. Words are lowercased
    runs of letters, marks and digits, indexed from 0. Ties are broken by the earliest window.
    Texts that are null or shorter than a shingle never match, and duplicate rows are ignored. If an id has
    multiple texts, all of them are searched.
    """
    passage_shingles = _weighted_shingles(benchmark, search.width)
    passages = stored(_fingerprint_passages(passage_shingles))
    min_size, max_size = (
        size or 1 for size in passages.agg(F.min("size"), F.max("size")).first()
    )
    weights = materialize_lookup(
        passage_shingles.select("shingle", "weight").distinct()
    )
    keys = explode(search.index.index_keys(col("passage_bits"))).alias("key")
    index = materialize_lookup(passages.select("size", keys, "passage", "passage_bits"))

    hits = lookup_join(
        _explode_shingles(documents, "doc_id", search.width), weights, ["shingle"]
    )
    windows = _candidate_windows(hits, min_size, max_size, search.least_hit_share)
    probes = windows.withColumn("key", explode(search.index.probe_keys(col("bits"))))
    candidates = lookup_join(probes, index, ["size", "key"]).where(
        search.index.is_match(col("key"), col("bits"), col("passage_bits"))
    )

    passage_lookup = broadcast_if_small(passages.drop("size", "passage_bits"))
    scored = lookup_join(candidates, passage_lookup, ["passage"]).withColumn(
        "similarity", with_pushdown_barrier(_weighted_dice_similarity())
    )
    best_match = F.min(
        struct((-col("similarity")).alias("loss"), "first_word", "size")
    ).alias("best")
    return (
        scored.where(col("similarity") >= search.threshold)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select(
            "doc_id",
            "item_id",
            (-col("best.loss")).alias("similarity"),
            "best.first_word",
            (col("best.size") + search.width - 1).alias("n_words"),
        )
    )


@avoiding_small_files
def flag_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakDetector = LeakDetector()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, similarity)`` for every row of ``documents``; see :func:`find_leaks`.

    Rows with the same id, including a null id, get the same result. Uncontaminated documents have similarity 0.
    """
    leaks_by_document = (
        find_leaks(documents, benchmark, search)
        .groupBy(col("doc_id").alias("leaked_in"))
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_document, col("doc_id").eqNullSafe(col("leaked_in")), "left")
        .select(
            "doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce_array("item_ids").alias("item_ids"),
            coalesce_zero("similarity").alias("similarity"),
        )
    )


def _explode_shingles(texts: DataFrame, id_column: str, width: int) -> DataFrame:
    """Return one row per shingle: id, ``text_hash``, the text's ``n_shingles``, ``position`` and ``shingle`` hash."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    count = greatest(F.size("words") - width + 1, lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, count).alias(f"word_{offset}")
            for offset in range(width)
        )
    )
    return (
        texts.select(
            id_column, xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .select(id_column, "text_hash", "words", count.alias("n_shingles"))
        .select(
            id_column,
            "text_hash",
            "n_shingles",
            posexplode(ngrams).alias("position", "run"),
        )
        .select(
            id_column,
            "text_hash",
            "n_shingles",
            "position",
            xxhash64("run").alias("shingle"),
        )
    )


def _weighted_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``(item_id, passage, shingle, count, weight)`` for the distinct shingles of each passage."""
    n_passages = F.ceil(col("n_shingles") / MAX_PASSAGE_SHINGLES)
    passage = xxhash64(
        "text_hash", floor(col("position") * n_passages / col("n_shingles"))
    ).alias("passage")
    shingles = _explode_shingles(
        benchmark.select("item_id", "text").distinct(), "item_id", width
    )
    counts = shingles.groupBy("item_id", passage, "shingle").count()
    weight = greatest(
        FULL_WEIGHT - floor(log2(count_distinct("passage") + 0.5)), lit(1)
    )
    return stored(
        lookup_join(
            counts, counts.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
        )
    )


def _fingerprint_passages(passage_shingles: DataFrame) -> DataFrame:
    weight = col("weight") * col("count")
    shingle_structs = collect_list(struct("shingle", "weight", "count"))
    return passage_shingles.groupBy("item_id", "passage").agg(
        F.sum("count").cast("int").alias("size"),
        F.sum(weight).alias("passage_weight"),
        fingerprint(
            array(*map(F.sum, feature_tallies(col("shingle"), weight))), F.sum(weight)
        ).alias("passage_bits"),
        *(
            shingle_structs[name].alias(f"{name}s")
            for name in ("shingle", "weight", "count")
        ),
    )


def _aggregate_hit_segments(hits: DataFrame, longest: int, min_hits: int) -> DataFrame:
    """Collect ``positions``, ``shingles`` and exclusive prefix ``sums`` per segment with at least ``min_hits`` hits.

    Each prefix sum holds the SimHash tallies followed by the weight. Segments overlap to include the hits
    covered by their last windows, and end with a zero-weight sentinel that holds the totals.
    """
    position = col("position")
    earliest_start = greatest(position - longest + 1, lit(0))
    segment_ids = sequence(floor(earliest_start / STRETCH), floor(position / STRETCH))
    end_position = (
        ((col("stretch") + 1) * STRETCH + longest).cast("int").alias("position")
    )
    sentinel = struct(
        end_position,
        *(lit(0).cast("bigint").alias(name) for name in ("shingle", "weight")),
    )
    running_window = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_columns = [*feature_tallies(col("shingle"), col("weight")), col("weight")]
    return (
        hits.withColumn("stretch", explode(segment_ids))
        .groupBy(*_SEGMENT_KEY)
        .agg(collect_set(struct("position", "shingle", "weight")).alias("hits"))
        .where(F.size("hits") >= min_hits)
        .select(*_SEGMENT_KEY, inline(concat("hits", array(sentinel))))
        .withColumn(
            "sums",
            array(
                *(F.sum(column).over(running_window) - column for column in sum_columns)
            ),
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            sort_array(collect_list(struct("position", "shingle", "sums"))).alias(
                "hits"
            )
        )
        .select("doc_id", "stretch", "hits.position", "hits.shingle", "hits.sums")
        .toDF("doc_id", "stretch", "positions", "shingles", "sums")
    )


def _candidate_windows(
    hits: DataFrame, shortest: int, longest: int, min_hit_ratio: float
) -> DataFrame:
    """Return ``(doc_id, first_word, size, bits, window_weight, window_hits)`` for all windows that could be a leak.

    Shifting a window to start at its first hit never lowers its similarity. Windows are therefore identified
    by their first and last hit, and all sizes that end before the next hit share one fingerprint.
    """
    min_hits = max(1, ceil(min_hit_ratio * shortest))
    positions, prefix_sums, first, last = map(
        col, ("positions", "sums", "first", "last")
    )
    n_hits = last - first + 1
    sentinel_index = F.size(positions) - 1
    min_size = greatest(positions[last] - positions[first] + 1, lit(shortest))
    max_size = least(
        positions[last + 1] - positions[first],
        (n_hits / min_hit_ratio).cast("int"),
        lit(longest),
    )
    tallies = F.slice(prefix_sums, 1, TALLY_BITS)
    weight = prefix_sums[TALLY_BITS]
    return (
        _aggregate_hit_segments(hits, longest, min_hits)
        .withColumn("first", explode(sequence(lit(0), sentinel_index - min_hits)))
        .where(floor(positions[first] / STRETCH) == col("stretch"))
        .withColumn(
            "last",
            explode(
                sequence(
                    first + min_hits - 1, least(first + longest, sentinel_index) - 1
                )
            ),
        )
        .withColumn(
            "sizes",
            with_pushdown_barrier(
                when(min_size <= max_size, sequence(min_size, max_size))
            ),
        )
        .dropna(subset="sizes")
        .select(
            "doc_id",
            positions[first].alias("first_word"),
            "sizes",
            F.slice("shingles", first + 1, n_hits).alias("window_hits"),
            with_pushdown_barrier(
                array(
                    *(
                        prefix_sums[last + 1][i] - prefix_sums[first][i]
                        for i in range(TALLY_BITS + 1)
                    )
                )
            ).alias("sums"),
        )
        .withColumns({"bits": fingerprint(tallies, weight), "hit_weight": weight})
        .withColumn("size", explode("sizes"))
        .withColumn(
            "window_weight",
            col("hit_weight") + FULL_WEIGHT * (col("size") - F.size("window_hits")),
        )
        .select("doc_id", "first_word", "size", "bits", "window_weight", "window_hits")
    )


def _weighted_dice_similarity() -> Column:
    """Compute the exact weighted Dice similarity between the window and the passage in a joined row."""

    def shared_weight(shingle: Column, i: Column) -> Column:
        window_count = F.size("window_hits") - F.size(
            array_remove("window_hits", shingle)
        )
        return col("weights")[i] * least(col("counts")[i], window_count)

    overlap = aggregate(
        transform("shingles", shared_weight),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return 2 * overlap / (col("window_weight") + col("passage_weight"))
