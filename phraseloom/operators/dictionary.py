"""Term dictionaries: ``(term, term_id)`` lookup tables in which both columns are unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    when,
)

from phraseloom.functions import analysis
from phraseloom.functions.columns import with_pushdown_barrier, coalesce_zero
from phraseloom.operators.joins import lookup_join
from phraseloom.operators.ordering import number_rows


def build_sorted_dictionary(texts: DataFrame) -> DataFrame:
    """Assign IDs from 0 to the terms of ``text`` in code point order. Each distinct word is stemmed only once."""
    words = texts.select(
        explode(analysis.tokenize_words(col("text"))).alias("word")
    ).distinct()
    terms = (
        words.select(
            with_pushdown_barrier(analysis.term_of_word(col("word"))).alias("term")
        )
        .dropna()
        .distinct()
    )
    return number_rows(terms, "term_id", ["term"])[0]


def build_ordered_dictionary(lines: DataFrame, order_col: str) -> DataFrame:
    """Assign IDs to non-null ``term`` values sorted by ``order_col``, returning ``(term, term_id, line_count)``.

    A duplicate term keeps the ID of its last occurrence, which leaves gaps in the sequence.
    """
    numbered, _ = number_rows(
        lines.select(order_col, "term").dropna(subset=["term"]), "term_id", [order_col]
    )
    return numbered.groupBy("term").agg(
        F.max("term_id").alias("term_id"), count("*").alias("line_count")
    )


def lookup_term_ids(
    rows: DataFrame, dictionary: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the ``term_id`` for each ``term``. Unknown terms map to null, or raise an error if ``strict``."""
    return _join_dictionary(rows, dictionary, "term", "term_id", strict)


def lookup_terms(
    rows: DataFrame, dictionary: DataFrame, strict: bool = False
) -> DataFrame:
    """Add the ``term`` for each ``term_id``. Unknown IDs map to null, or raise an error if ``strict``."""
    return _join_dictionary(rows, dictionary, "term_id", "term", strict)


def encode_terms(
    texts: DataFrame, key: str, dictionary: DataFrame, strict: bool = False
) -> DataFrame:
    """Encode each ``terms`` array to IDs and decode it again.

    Returns ``(key, term_ids, decoded, unknown_terms)``, with all arrays in the original term order.
    """
    occurrences = texts.select(key, posexplode_outer("terms").alias("place", "term"))
    encoded = lookup_term_ids(occurrences, dictionary, strict).withColumnRenamed(
        "term", "original"
    )
    is_known = col("term_id").isNotNull()

    def collect_in_text_order(condition: Column, *columns: str) -> Column:
        return sort_array(collect_list(when(condition, struct("place", *columns))))

    known_terms = collect_in_text_order(is_known, "term_id", "term")
    return (
        lookup_terms(encoded, dictionary, strict)
        .groupBy(key)
        .agg(
            known_terms["term_id"].alias("term_ids"),
            known_terms["term"].alias("decoded"),
            collect_in_text_order(~is_known & col("original").isNotNull(), "original")[
                "original"
            ].alias("unknown_terms"),
        )
    )


def find_new_terms(texts: DataFrame, key: str, dictionary: DataFrame) -> DataFrame:
    """Find ``terms`` missing from the dictionary and assign IDs after its highest, in order of first occurrence.

    Returns ``(term, term_id, first_<key>)``.
    """
    next_id = dictionary.agg(coalesce_zero(F.max("term_id") + 1)).first()[0]
    unknown_terms = (
        texts.select(key, posexplode("terms").alias("place", "term"))
        .groupBy("term")
        .agg(F.min(struct(key, "place")).alias("first"))
        .join(dictionary, "term", "left_anti")
    )
    numbered, _ = number_rows(unknown_terms, "term_id", ["first"], next_id)
    return numbered.select("term", "term_id", col("first")[key].alias(f"first_{key}"))


def _join_dictionary(
    rows: DataFrame, dictionary: DataFrame, join_key: str, value_col: str, strict: bool
) -> DataFrame:
    joined = lookup_join(
        rows, dictionary.select(join_key, value_col), [join_key], "left"
    )
    if not strict:
        return joined
    missing_key_error = raise_error(
        concat(lit(f"The dictionary has no {join_key} "), col(join_key).cast("string"))
    )
    return joined.withColumn(
        value_col,
        when(col(join_key).isNotNull(), coalesce(col(value_col), missing_key_error)),
    )
