"""Sentence alignment between a source topic and its translated files.

A topic's files are identified by URI, ``/docs/<language>/<topic path>``. Only the latest parsable
version of each URI is used.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    array_repeat,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from phraseloom.functions import analysis
from phraseloom.functions.columns import coalesce_array, collect_sorted_structs
from phraseloom.functions.languages import SOURCE_LANGUAGE
from phraseloom.operators.joins import lookup_join
from phraseloom.operators.segmentation import get_latest_files, with_sentences
from phraseloom.session import materialize, stored

_TOPIC_URI = r"(?s)\A/docs/([^/]+)/(.+)\z"
_FILE_PAIR_KEY = ("topic_path", "lang")
_ANCHORS_SCHEMA = "array<struct<ord:int,translation_ord:int,evidence:double>>"


def latest_localised_files(validated_files: DataFrame) -> DataFrame:
    """Return the latest parsable file for each localised URI, with its ``lang`` and ``topic_path``."""
    uri_parts = {
        name: regexp_extract("uri", _TOPIC_URI, group)
        for group, name in enumerate(("lang", "topic_path"), 1)
    }
    return stored(
        get_latest_files(
            validated_files.where(col("uri").rlike(_TOPIC_URI))
        ).withColumns(uri_parts)
    )


def segment_localised_files(validated_files: DataFrame) -> DataFrame:
    """Segment the output of :func:`latest_localised_files` into ``sentences``."""
    files = with_sentences(latest_localised_files(validated_files))
    return stored(
        files.select(*_FILE_PAIR_KEY, "uri", "file_id", "modified_at", "sentences")
    )


def pair_files(
    validated_files: DataFrame, language: str = SOURCE_LANGUAGE
) -> DataFrame:
    """Join each translated file's ``translations`` to its source file's ``sentences``, both arrays of ``(pos, text)``.

    ``status`` is ``unpaired`` if there is no source file, ``aligned`` if the sentence positions match
    in both files, and ``diverged`` otherwise.
    """
    return pair_segmented_files(segment_localised_files(validated_files), language)


def pair_segmented_files(
    files: DataFrame, language: str = SOURCE_LANGUAGE
) -> DataFrame:
    """Pair files as in :func:`pair_files`, given the output of :func:`segment_localised_files`."""
    sources = files.where(col("lang") == language).select("topic_path", "sentences")
    translated = files.where(col("lang") != language).withColumnRenamed(
        "sentences", "translations"
    )
    status = (
        when(col("sentences").isNull(), "unpaired")
        .when(col("sentences.pos") == col("translations.pos"), "aligned")
        .otherwise("diverged")
    )
    return lookup_join(translated, sources, ["topic_path"], "left").withColumn(
        "status", status
    )


def aligned_sentences(pairs: DataFrame) -> DataFrame:
    """Explode aligned pairs from :func:`pair_files` into ``(topic_path, lang, ord, pos, text, translation)``."""
    sentence_pairs = zip_with(
        "sentences",
        "translations",
        lambda source, target: source.withField("translation", target["text"]),
    )
    rows = pairs.where(col("status") == "aligned").select(
        *_FILE_PAIR_KEY, posexplode(sentence_pairs).alias("ord", "both")
    )
    return rows.select(*_FILE_PAIR_KEY, "ord", "both.*")


def realign_sentences(pairs: DataFrame) -> DataFrame:
    """Compute a one-to-one, order-preserving sentence alignment for diverged pairs from :func:`pair_files`.

    Translations are first split at full-width sentence terminators. Names, numbers and markup survive
    translation, so when a word occurs in the same number of sentences in both files, the nth such
    sentences form an anchor candidate, weighted by the word's inverse frequency. The order-preserving
    candidates with the highest total weight become the anchors. Sentences between two anchors are
    paired by position if the gap is the same size in both files. The cost is linear in the word count.

    Returns ``(topic_path, lang, ord, translation_ord, text, translation, evidence)``, where ``evidence``
    is the sum of the word weights, or 0 for a pair matched by position.
    """
    files = materialize(_diverged_texts(pairs))
    candidates = (
        _score_anchor_candidates(files)
        .groupBy(*_FILE_PAIR_KEY)
        .agg(
            collect_sorted_structs("ord", "translation_ord", "evidence").alias("votes")
        )
    )
    anchors = candidates.select(
        *_FILE_PAIR_KEY,
        arrow_udf(_max_weight_chains, _ANCHORS_SCHEMA)("votes").alias("anchors")
    )
    links = _fill_gaps(coalesce_array("anchors"), size("texts"), size("translations"))

    def with_texts(link: Column) -> Column:
        link = link.withField("text", col("texts")[link["ord"]])
        return link.withField(
            "translation", col("translations")[link["translation_ord"]]
        )

    return (
        files.join(anchors, list(_FILE_PAIR_KEY), "left")
        .select(*_FILE_PAIR_KEY, inline(transform(links, with_texts)))
        .select(
            *_FILE_PAIR_KEY, "ord", "translation_ord", "text", "translation", "evidence"
        )
    )


def unmatched_sentences(pairs: DataFrame, realigned: DataFrame) -> DataFrame:
    """Return the sentences of diverged files that :func:`realign_sentences` could not match.

    The columns are ``(topic_path, lang, side, ord, text, reason)``, where ``side`` is ``source`` or ``translation``.
    """

    def find_unmatched(side: str, texts_col: str, position_col: str) -> DataFrame:
        sentences = _diverged_texts(pairs).select(
            *_FILE_PAIR_KEY, posexplode(texts_col).alias(position_col, "text")
        )
        unmatched = sentences.join(
            realigned, [*_FILE_PAIR_KEY, position_col], "left_anti"
        )
        return unmatched.select(
            *_FILE_PAIR_KEY,
            lit(side).alias("side"),
            col(position_col).alias("ord"),
            "text"
        )

    all_unmatched = find_unmatched("source", "texts", "ord").union(
        find_unmatched("translation", "translations", "translation_ord")
    )
    reason = when(
        col("count").isNull(), "the files have no anchor in common"
    ).otherwise(
        "the files have different numbers of sentences between the nearest anchors"
    )
    match_counts = realigned.groupBy(*_FILE_PAIR_KEY).count()
    return lookup_join(all_unmatched, match_counts, _FILE_PAIR_KEY, "left").select(
        *all_unmatched.columns, reason.alias("reason")
    )


def align_translations(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match translations to source sentences for all pairs from :func:`pair_files`, regardless of status.

    Returns matched translations as ``(topic_path, lang, ord, translation)`` and unmatched ones as
    ``(topic_path, lang, ord, text, reason)``. In the latter, ``ord`` is the position in the translated file.
    """
    realigned = materialize(realign_sentences(pairs))
    columns = *_FILE_PAIR_KEY, "ord", "translation"
    missing_source = pairs.where(col("status") == "unpaired").select(
        *_FILE_PAIR_KEY,
        posexplode("translations.text").alias("ord", "text"),
        lit("there is no source file")
    )
    unmatched = (
        unmatched_sentences(pairs, realigned)
        .where(col("side") == "translation")
        .drop("side")
    )
    return aligned_sentences(pairs).select(*columns).union(
        realigned.select(*columns)
    ), unmatched.union(missing_source)


def with_translations(sources: DataFrame, matched_translations: DataFrame) -> DataFrame:
    """Add a ``translations`` map to each of the source files' ``sentences``, or null if none matched."""
    by_sentence = matched_translations.groupBy("topic_path", "ord").agg(
        map_from_entries(collect_sorted_structs("lang", "translation")).alias(
            "translations"
        )
    )
    sentences = sources.select(
        "topic_path", posexplode("sentences").alias("ord", "sentence")
    )
    translated = (
        sentences.join(by_sentence, ["topic_path", "ord"], "left")
        .groupBy("topic_path")
        .agg(
            collect_list(
                struct("ord", "sentence.pos", "sentence.text", "translations")
            ).alias("sentences")
        )
    )
    sorted_sentences = array_sort(
        coalesce_array("sentences"), lambda left, right: left["ord"] - right["ord"]
    )
    return (
        sources.drop("sentences")
        .join(translated, "topic_path", "left")
        .withColumn("sentences", sorted_sentences)
    )


def _diverged_texts(pairs: DataFrame) -> DataFrame:
    segments = transform(
        "translations.text",
        lambda text: split(text, "(?<=[。！？])(?!</|[。！？」）]) ?"),
    )
    text_columns = col("sentences.text").alias("texts"), array_remove(
        flatten(segments), ""
    ).alias("translations")
    return pairs.where(col("status") == "diverged").select(
        *_FILE_PAIR_KEY, *text_columns
    )


def _score_anchor_candidates(files: DataFrame) -> DataFrame:
    def rank_word_occurrences(texts_col: str, position_col: str) -> DataFrame:
        sentences = files.select(
            *_FILE_PAIR_KEY, posexplode(texts_col).alias(position_col, "text")
        )
        word = explode(array_distinct(_extract_anchor_words(col("text")))).alias("word")
        word_window = Window.partitionBy(*_FILE_PAIR_KEY, "word")
        occurrence_stats = {
            "turn": row_number().over(word_window.orderBy(position_col)),
            "uses": count("*").over(word_window),
        }
        return sentences.select(*_FILE_PAIR_KEY, position_col, word).withColumns(
            occurrence_stats
        )

    return (
        rank_word_occurrences("texts", "ord")
        .join(
            rank_word_occurrences("translations", "translation_ord"),
            [*_FILE_PAIR_KEY, "word", "uses", "turn"],
        )
        .groupBy(*_FILE_PAIR_KEY, "ord", "translation_ord")
        .agg(F.round(F.sum(1 / col("uses")), 6).alias("evidence"))
    )


def _extract_anchor_words(text: Column) -> Column:
    """Extract words that may survive translation. Katakana is stripped because it adjoins them without a space."""
    return analysis.tokenize_words(regexp_replace(text, r"\p{InKatakana}++", " "))


@dataclass(frozen=True)
class _Chain:
    end: int
    evidence: float
    last: dict | None = None
    before: "_Chain | None" = None


def _max_weight_chains(files: pa.Array) -> pa.Array:
    return pa.array(
        [_max_weight_chain(candidates) for candidates in files.to_pylist()], files.type
    )


def _max_weight_chain(candidates: list[dict]) -> list[dict]:
    """Find the maximum-weight subsequence of candidates whose positions increase in both files, in ``O(n log n)``."""
    best_chains = [_Chain(end=-1, evidence=0.0)]
    for candidate in sorted(
        candidates,
        key=lambda candidate: (candidate["ord"], -candidate["translation_ord"]),
    ):
        index = bisect_left(
            best_chains, candidate["translation_ord"], key=lambda chain: chain.end
        )
        extended = _Chain(
            candidate["translation_ord"],
            best_chains[index - 1].evidence + candidate["evidence"],
            candidate,
            best_chains[index - 1],
        )
        dominated_end = bisect_right(
            best_chains, extended.evidence, lo=index, key=lambda chain: chain.evidence
        )
        best_chains[index:dominated_end] = [extended]
    chain, anchors = best_chains[-1], []
    while chain.before is not None:
        anchors.append(chain.last)
        chain = chain.before
    return anchors[::-1]


def _fill_gaps(
    anchors: Column, text_count: Column, translation_count: Column
) -> Column:
    """Return the anchors plus positional pairs for equal-sized gaps, including gaps at the start and end of a file."""

    def make_link(source_position: Column, translation_position: Column) -> Column:
        return struct(
            source_position.alias("ord"),
            translation_position.alias("translation_ord"),
            lit(0.0).alias("evidence"),
        )

    def fill_gap(start: Column, end: Column) -> Column:
        width = end["ord"] - start["ord"]
        repeated_start = array_repeat(
            start,
            when(width == end["translation_ord"] - start["translation_ord"], width - 1),
        )
        links = transform(
            repeated_start,
            lambda anchor, offset: make_link(
                anchor["ord"] + offset + 1, anchor["translation_ord"] + offset + 1
            ),
        )
        return coalesce_array(links)

    starts = array_prepend(anchors, make_link(lit(-1), lit(-1)))
    ends = array_append(anchors, make_link(text_count, translation_count))
    return concat(anchors, flatten(zip_with(starts, ends, fill_gap)))
