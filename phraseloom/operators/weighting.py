"""Fit a TF-IDF model on a corpus and apply it to any text.

The inverse document frequency is linear, ``N / df``, without logarithm or smoothing. Term frequency
is normalized by a text's total occurrences of *weighted* terms, so unknown and rare terms have no effect.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from phraseloom.functions import vectors
from phraseloom.functions.columns import (
    digest,
    coalesce_zero,
    fast_digest,
    collect_sorted_structs,
)
from phraseloom.operators import joins
from phraseloom.operators.codebook import Codebook
from phraseloom.operators.ordering import first_per_key, number_rows
from phraseloom.session import materialize, observe_metrics, stored

MIN_OCCURRENCE = 1
# For models that describe terms rather than sentences, where two or three occurrences give too little signal.
COMMON_MIN_OCCURRENCE = 3
# A pooled text with up to this many terms stays in one partition; longer texts are spread across all partitions.
MAX_GATHERED_TERMS = 20_000


@dataclass(frozen=True)
class TermModel:
    """Document frequencies of a corpus. Only terms in more than ``min_occurrence`` sentences get a weight.

    ``vocabulary`` contains every term, however rare, as ``(term, df, term_key)``, plus ``term_id`` after
    :meth:`numbered`. ``term_key`` is an arbitrary surrogate key. ``cell_count`` is the sum of all ``df`` values.
    """

    vocabulary: DataFrame
    sentence_count: int
    term_count: int
    cell_count: int
    min_occurrence: int

    @classmethod
    def fit(
        cls, sentences: DataFrame, min_occurrence: int = MIN_OCCURRENCE
    ) -> "TermModel":
        """Compute document frequencies from ``terms``. Sentences without terms count towards the corpus size."""
        # Append a null sentinel term to every sentence so that its document frequency equals the corpus size.
        term = explode(array_append(array_distinct("terms"), lit(None).cast("string")))
        counts = (
            sentences.select(term.alias("term"))
            .groupBy("term")
            .agg(count("*").alias("df"))
        )
        is_term = col("term").isNotNull()
        doc_freq = col("df")
        counts, corpus_stats = observe_metrics(
            counts.withColumn("term_key", monotonically_increasing_id()),
            coalesce_zero(F.sum(when(~is_term, doc_freq))),
            count("term"),
            coalesce_zero(F.sum(when(is_term, doc_freq))),
        )
        return cls(counts.where(is_term), *corpus_stats, min_occurrence)

    def numbered(self) -> "TermModel":
        """Return a copy of the model with a ``term_id`` for every term: its zero-based rank in code point order."""
        return replace(
            self, vocabulary=number_rows(self.vocabulary, "term_id", ["term"])[0]
        )

    def weighted_terms(self) -> DataFrame:
        """Return the vocabulary rows whose document frequency exceeds ``min_occurrence``."""
        return self.vocabulary.where(col("df") > self.min_occurrence)

    def idf(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency, ``sentence_count / doc_freq``."""
        return lit(self.sentence_count) / doc_freq

    def join_terms(
        self, cells: DataFrame, terms: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``cells`` on ``term`` to ``terms``, a subset of the vocabulary; ``how`` is inner or left.

        A small vocabulary is broadcast in full. For a large one, only the frequent terms are broadcast; their
        number is bounded by their share of all cells. This joins most rows map-side and keeps skewed
        terms out of the shuffle.
        """
        if self.term_count <= joins.BROADCAST_ROWS:
            return cells.join(broadcast(terms), "term", how)
        is_frequent = col("df") > self.cell_count // joins.BROADCAST_ROWS
        frequent_terms = broadcast(terms.where(is_frequent))
        infrequent_cells = joins.lookup_join(
            cells.join(frequent_terms, "term", "left_anti"),
            terms.where(~is_frequent),
            ["term"],
            how,
        )
        return cells.join(frequent_terms, "term").unionByName(infrequent_cells)

    def tfidf(self, rows: DataFrame, keep_empty: bool = False) -> DataFrame:
        """Explode ``terms`` to one row per weighted term, with its vocabulary columns, ``tf`` and ``tfidf``.

        The other columns must form a unique key. With ``keep_empty``, unweighted terms and rows
        without terms are retained with null weights.
        """
        tf = col("occurrences") / F.sum("occurrences").over(
            Window.partitionBy(*_key_columns(rows))
        )
        weights = {"tf": tf, "tfidf": tf * self.idf(col("df"))}
        return (
            self._occurrences(rows, keep_empty).withColumns(weights).drop("occurrences")
        )

    def sparse_vectors(self, rows: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``vector_size``, ascending ``term_ids`` and their ``weights``; requires term ids."""
        cells = sort_array(
            collect_list(when(col("df").isNotNull(), struct("term_id", "tfidf")))
        )
        return (
            self.tfidf(rows, keep_empty=True)
            .groupBy(*_key_columns(rows))
            .agg(
                lit(self.term_count).cast("bigint").alias("vector_size"),
                cells["term_id"].alias("term_ids"),
                cells["tfidf"].alias("weights"),
            )
        )

    def unit_vectors(self, rows: DataFrame, by: str = "term_key") -> DataFrame:
        """Replace ``terms`` with a unit ``vector`` and a ``vector_key`` shared by duplicates, and store the result.

        Vectors are keyed by the vocabulary column ``by``. Rows without a weighted term are dropped.
        Corpus size and text length cancel out during normalization.
        """
        cells = col("cells")
        vector_columns = {
            "vector_key": fast_digest(cells[by], cells["occurrences"]),
            "vector": vectors.unit_vector(
                cells[by], transform(cells, lambda c: c["occurrences"] / c["df"])
            ),
        }
        # Term keys are not stable across runs, so break ties by a hash of the term.
        rarest_first = collect_sorted_structs(
            "df", xxhash64("term"), by, "occurrences"
        ).alias("cells")
        if self.term_count <= joins.BROADCAST_ROWS:
            # The broadcast join preserves partitioning, so it is cheaper to shuffle rows before exploding them.
            rows = rows.repartition(*_key_columns(rows))
        grouped = self._occurrences(rows).groupBy(*_key_columns(rows)).agg(rarest_first)
        return stored(grouped.withColumns(vector_columns).drop("cells"))

    def _occurrences(self, rows: DataFrame, keep_empty: bool = False) -> DataFrame:
        inline_fn, how = (inline_outer, "left") if keep_empty else (inline, "inner")
        term_counts = rows.select(
            *_key_columns(rows), inline_fn(vectors.term_counts(col("terms")))
        )
        joined = self.join_terms(term_counts, self.weighted_terms(), how)
        return joined.withColumn(
            "occurrences", when(col("df").isNotNull(), col("occurrences"))
        )


def fit_vectors(
    sentences: DataFrame, min_occurrence: int = MIN_OCCURRENCE
) -> DataFrame:
    """Fit a model on ``sentences`` and return their :meth:`TermModel.unit_vectors`."""
    return TermModel.fit(sentences, min_occurrence).unit_vectors(sentences)


def fit_packed_vectors(
    sentences: DataFrame, min_occurrence: int = MIN_OCCURRENCE
) -> tuple[DataFrame, Codebook]:
    """Return the vectors of :func:`fit_vectors` in packed form with their codebook, for shuffle-heavy jobs."""
    codebook = Codebook.of(TermModel.fit(sentences, min_occurrence).weighted_terms())
    return codebook.unit_vectors(sentences), codebook


def pooled_occurrences(sentences: DataFrame, key: str) -> DataFrame:
    """Count term occurrences across all sentences of each ``key``: ``(key, term, occurrences)``."""
    occurrences = sentences.select(key, explode("terms").alias("term"))
    return occurrences.groupBy(key, "term").agg(count("*").alias("occurrences"))


def pooled_vectors(
    sentences: DataFrame, key: str, min_occurrence: int = MIN_OCCURRENCE
) -> tuple[DataFrame, DataFrame]:
    """Fit and apply TF-IDF, treating all sentences of a ``key``, such as a topic, as one text.

    A pooled text can span the whole vocabulary, so its unit vector is never collected into a single row.
    Returns ``(key, vector_key)`` for the keys that have weights, and the cells of the distinct vectors
    as ``(vector_key, length, term, band, weight)``, where ``band`` increases with document frequency.
    """
    term_counts = stored(_partitioned_pooled_occurrences(sentences, key), dense=True)
    doc_freqs = (
        term_counts.groupBy("term")
        .agg(count("*").alias("df"))
        .where(col("df") > min_occurrence)
    )
    weighted = joins.lookup_join(
        term_counts, joins.materialize_lookup(doc_freqs), ["term"]
    )
    cells = stored(
        weighted.repartition(key, "piece").sortWithinPartitions(key).drop("piece"),
        dense=True,
    )
    weight = col("occurrences") / col("df")
    # Fingerprints are exact weighted means of term hashes, so texts with the same term proportions match.
    hashes = (xxhash64(lit(seed), "term").cast("decimal(19,0)") for seed in range(2))
    fingerprints = [
        F.sum(term_hash * col("occurrences")) / F.sum("occurrences")
        for term_hash in hashes
    ]
    vector_stats = materialize(
        cells.groupBy(key).agg(
            digest(*fingerprints).alias("vector_key"),
            count("*").alias("length"),
            sqrt(F.sum(weight * weight)).alias("norm"),
        )
    )
    band = vectors.rank_bucket(col("df")).alias("band")
    distinct_vectors = joins.materialize_lookup(
        first_per_key(vector_stats, ["vector_key"], [key])
    )
    distinct_cells = joins.lookup_join(cells, distinct_vectors, [key]).select(
        "vector_key", "length", "term", band, (weight / col("norm")).alias("weight")
    )
    return vector_stats.select(key, "vector_key"), stored(distinct_cells, dense=True)


def _partitioned_pooled_occurrences(sentences: DataFrame, key: str) -> DataFrame:
    """Return :func:`pooled_occurrences` with a ``piece`` salt; co-located cells compress well and aggregate locally."""
    tokenized = stored(sentences.select(key, "terms"), dense=True)
    sizes = tokenized.groupBy(key).agg(F.sum(array_size("terms")).alias("size"))
    skewed_keys = joins.materialize_lookup(
        sizes.where(col("size") > MAX_GATHERED_TERMS).select(key)
    )
    regular_counts = pooled_occurrences(
        joins.lookup_join(tokenized, skewed_keys, [key], "left_anti").repartition(key),
        key,
    )
    skewed_counts = pooled_occurrences(
        joins.lookup_join(tokenized, skewed_keys, [key], "left_semi"), key
    )
    salted = regular_counts.withColumn("piece", lit(0)).union(
        skewed_counts.withColumn("piece", F.hash("term"))
    )
    return salted.sortWithinPartitions(key)


def _key_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name != "terms"]
