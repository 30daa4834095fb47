"""Reports on a corpus's vocabulary and term-sentence matrix. ``sentences`` must have ``sid`` and ``terms`` columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from phraseloom.functions import analysis
from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_array,
    coalesce_zero,
    collect_sorted_structs,
)
from phraseloom.operators.joins import lookup_join, materialize_lookup
from phraseloom.operators.ordering import top_k
from phraseloom.operators.weighting import TermModel, pooled_occurrences
from phraseloom.session import materialize

BLOCK_WIDTH = 65_536


def stem_groups(texts: DataFrame) -> DataFrame:
    """Group the words in ``text`` by term: ``forms``, the most frequent as ``display_form``, and total ``occurrences``."""
    form_counts = (
        texts.select(explode(analysis.tokenize_words(col("text"))).alias("form"))
        .groupBy("form")
        .count()
    )
    return (
        form_counts.withColumn(
            "term", with_pushdown_barrier(analysis.term_of_word(col("form")))
        )
        .where(col("term").isNotNull())
        .groupBy("term")
        .agg(
            sort_array(collect_list("form")).alias("forms"),
            F.min(struct(-col("count"), "form"))["form"].alias("display_form"),
            F.sum("count").alias("occurrences"),
        )
    )


def concordance(
    queries: DataFrame, sentences: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Run a phrase search on the ``terms`` of each ``line_id``, returning ``sentence_count`` and ``first_sids``.

    Sentences are split into n-grams of the same lengths as the queries, which turns the search into an
    equi-join. Duplicate queries are searched only once.
    """
    queries = queries.select(
        "line_id",
        array_join("terms", " ").alias("phrase"),
        size("terms").alias("length"),
    )
    lengths = queries.where(col("length") > 0).agg(collect_set("length")).first()[0]
    ngrams = (
        sentences.select(
            "sid", "terms", explode(lit(lengths).cast("array<int>")).alias("length")
        )
        .where(col("length") <= size("terms"))
        .withColumn(
            "start", explode(sequence(lit(1), size("terms") - col("length") + 1))
        )
        .select(
            "sid",
            array_join(F.slice("terms", col("start"), col("length")), " ").alias(
                "phrase"
            ),
        )
    )
    matches = materialize(
        lookup_join(
            ngrams, materialize_lookup(queries.select("phrase").distinct()), ["phrase"]
        ).distinct()
    )
    counts = matches.groupBy("phrase").agg(count("*").alias("sentence_count"))
    examples = (
        top_k(matches, ["phrase"], ["sid"], max_examples)
        .groupBy("phrase")
        .agg(collect_list("sid").alias("sids"))
    )
    return lookup_join(
        queries, counts.join(examples, "phrase"), ["phrase"], "left"
    ).select(
        "line_id",
        coalesce_zero("sentence_count").alias("sentence_count"),
        sort_array(coalesce_array("sids")).alias("first_sids"),
    )


def posting_blocks(
    sentences: DataFrame, model: TermModel, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Split each term's posting list into blocks of ``block_width`` sids: ``(term_id, term, block, sids, weights)``.

    Each row has at most ``block_width`` postings, so store this format when the posting list of a
    frequent term would not fit in a single row.
    """
    sorted_postings = collect_sorted_structs("sid", "tfidf")
    return (
        model.tfidf(sentences)
        .groupBy(
            "term_id",
            "term",
            expr(f"(sid - pmod(sid, {block_width})) div {block_width}").alias("block"),
        )
        .agg(
            sorted_postings["sid"].alias("sids"),
            sorted_postings["tfidf"].alias("weights"),
        )
    )


def postings(sentences: DataFrame, model: TermModel) -> DataFrame:
    """Return the full posting list of each weighted term: ``(term_id, term, vector_size, sids, weights)``.

    A frequent term's :func:`posting_blocks` are sorted and built in parallel; only concatenation runs in one task.
    """
    column_count = sentences.agg(F.max("sid") + 1).first()[0]
    blocks = collect_sorted_structs("block", "sids", "weights")
    return (
        posting_blocks(sentences, model)
        .groupBy("term_id", "term")
        .agg(
            lit(column_count).cast("bigint").alias("vector_size"),
            flatten(blocks["sids"]).alias("sids"),
            flatten(blocks["weights"]).alias("weights"),
        )
    )


def matrix_summary(sentences: DataFrame, model: TermModel) -> DataFrame:
    """Return a single row of size statistics for the corpus, the vocabulary and the matrix."""
    retained_doc_freq = when(col("df") > model.min_occurrence, col("df"))
    weighted_sentence_count = count_if(col("commonest_df") > model.min_occurrence)
    stats = _matrix_stats(sentences, model).unionByName(
        sentences.select("sid", size("terms").alias("length")), allowMissingColumns=True
    )
    return stats.agg(
        count("sid").alias("sentence_count"),
        coalesce_zero(F.sum("length")).alias("term_occurrences"),
        count("df").alias("dictionary_size"),
        count(retained_doc_freq).alias("matrix_rows"),
        coalesce_zero(F.max("sid") + 1).alias("matrix_columns"),
        coalesce_zero(F.sum(retained_doc_freq)).alias("nonzero_cells"),
        (count("sid") - weighted_sentence_count).alias("empty_vectors"),
        coalesce_zero(F.max(retained_doc_freq)).alias("max_df"),
    )


def min_occurrence_sweep(
    sentences: DataFrame, model: TermModel, thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``kept_terms``, ``nonzero_cells`` and ``empty_vectors`` per ``min_occurrence`` threshold in one pass."""

    def aggregate_metrics(threshold: int) -> Column:
        return struct(
            lit(threshold).alias("min_occurrence"),
            count_if(col("df") > threshold).alias("kept_terms"),
            coalesce_zero(F.sum(when(col("df") > threshold, col("df")))).alias(
                "nonzero_cells"
            ),
            (model.sentence_count - count_if(col("commonest_df") > threshold)).alias(
                "empty_vectors"
            ),
        )

    stats = _matrix_stats(sentences, replace(model, min_occurrence=min(thresholds)))
    return stats.agg(
        array(*map(aggregate_metrics, thresholds)).alias("outcomes")
    ).select(inline("outcomes"))


def _matrix_stats(sentences: DataFrame, model: TermModel) -> DataFrame:
    """Return a row per term with its ``df``, and a row per weighted sentence with its max ``df`` as ``commonest_df``."""
    sentence_terms = sentences.select("sid", explode("terms").alias("term"))
    max_doc_freqs = (
        model.join_terms(sentence_terms, model.weighted_terms())
        .groupBy("sid")
        .agg(F.max("df").alias("commonest_df"))
    )
    return model.vocabulary.select("df").unionByName(
        max_doc_freqs.drop("sid"), allowMissingColumns=True
    )


def key_terms(
    sentences: DataFrame, model: TermModel, key: str, max_terms: int = 10
) -> DataFrame:
    """Return the top TF-IDF terms across the sentences of each ``key``: ``(key, rank, term, occurrences, weight)``."""
    term_counts = materialize(
        model.join_terms(pooled_occurrences(sentences, key), model.weighted_terms())
    )
    totals = term_counts.groupBy(key).agg(F.sum("occurrences").alias("pool_size"))
    # A single division of two counts is correctly rounded, so equal ratios tie exactly and the term breaks the tie.
    top_terms = top_k(
        term_counts, [key], [(col("occurrences") / col("df")).desc(), "term"], max_terms
    )
    weight = col("occurrences") / col("pool_size") * model.idf(col("df"))
    return top_terms.join(totals, key).select(
        key, "rank", "term", "occurrences", weight.alias("weight")
    )
