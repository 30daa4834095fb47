"""Build translated topic files by replacing sentences with their known translations.

Each file is reassembled from its own tokens, so everything other than the replaced sentences is
preserved: declarations, structure, comments, code blocks and untranslated sentences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

from phraseloom.functions import markup
from phraseloom.functions.columns import coalesce_zero, collect_sorted_structs
from phraseloom.operators.joins import lookup_join
from phraseloom.operators.segmentation import (
    filter_parsable,
    split_sentence_fragments,
    assemble_sentences,
    tokenize_topics,
)
from phraseloom.operators.translations import most_common_translations
from phraseloom.session import materialize, stored


def insertable_translations(pairs: DataFrame) -> DataFrame:
    """Return the most common well-formed, tag-preserving XML ``translation`` per ``(text, lang)``."""
    escaped = pairs.withColumn(
        "translation", regexp_replace("translation", r"&(?!#?\w+;)", "&amp;")
    )
    tag_counts_match = markup.count_inline_tags(
        col("text")
    ) == markup.count_inline_tags(col("translation"))
    most_common = most_common_translations(
        escaped.where(tag_counts_match & _is_well_formed(col("translation")))
    )
    return most_common.select(
        "text", "lang", col("usual_translation").alias("translation")
    )


def translate_topics(
    checked_topics: DataFrame, translations: DataFrame, languages: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``(file_id, lang, sentence_count, translated_count, content)`` for each parsable file and language.

    A sentence is replaced only if it is a contiguous span of the file with complete inline elements.
    Sentences that cross paragraphs or end inside an element are skipped to keep the output well-formed.
    Files without any known translation are emitted unchanged so that links to them still resolve.
    The second DataFrame lists the known translations that were skipped: ``(file_id, lang, ord, text, reason)``.
    """
    running_window = (
        Window.partitionBy("file_id")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_span_boundary = (
        ~col("is_inline_tag") & col("text").isNull() & col("token").rlike(r"\S")
    )
    span_id = count_if(is_span_boundary).over(running_window)
    tokens = materialize(
        tokenize_topics(checked_topics, keep_layout=True).withColumn("stretch", span_id)
    )
    # A start tag directly after a period also ends the previous sentence, producing an empty fragment.
    fragments = split_sentence_fragments(tokens).where(
        ~col("opens") | (col("fragment") != "")
    )
    fragments = materialize(fragments.drop("token", "text"))

    is_tag_intact = ~col("opens") | col("fragment").rlike(
        r'\A ?<(?:[^">]++|"[^"]*+")*+>\z'
    )
    sentences = materialize(
        assemble_sentences(
            fragments,
            F.min("seq").alias("first_seq"),
            ((F.min("stretch") == F.max("stretch")) & bool_and(is_tag_intact)).alias(
                "is_unbroken"
            ),
        )
    )
    skip_reason = when(
        ~col("is_unbroken"), "other markup interrupts the sentence"
    ).when(
        ~_is_well_formed(col("text")), "the sentence is no well-formed XML by itself"
    )
    matched = stored(
        lookup_join(sentences, translations, ["text"]).withColumn("reason", skip_reason)
    )
    replacements = matched.where(col("reason").isNull()).select(
        "file_id", "lang", "ord", "first_seq", "translation"
    )
    files = (
        filter_parsable(checked_topics)
        .select("file_id", "content")
        .join(sentences.groupBy("file_id").count(), "file_id", "left")
        .withColumn("lang", explode(lit(list(languages))))
        .join(
            _rewrite_files(tokens, fragments, replacements), ["file_id", "lang"], "left"
        )
        .select(
            "file_id",
            "lang",
            coalesce_zero("count").alias("sentence_count"),
            coalesce_zero("translated_count").alias("translated_count"),
            coalesce("new_content", "content").alias("content"),
        )
    )
    return files, matched.dropna(subset="reason").select(
        "file_id", "lang", "ord", "text", "reason"
    )


def _rewrite_files(
    tokens: DataFrame, fragments: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Build ``new_content`` for each file and language with at least one replaced sentence."""
    translated_counts = replacements.groupBy("file_id", "lang").agg(
        count("*").alias("translated_count")
    )
    is_root_tag = col("opens") & (col("block_no") == 1)
    localized_tag = regexp_replace(
        "token", lit(r"""(\sxml:lang\s*=\s*["'])[^"']*"""), concat(lit("$1"), "lang")
    )
    leading_space, trailing_space = (
        regexp_extract("token", pattern, 0) for pattern in (r"\A\s*", r"(?<!\s)\s*+\z")
    )
    rewritten = when(
        col("new_text").isNotNull(), concat(leading_space, "new_text", trailing_space)
    )
    token = coalesce(rewritten, when(is_root_tag, localized_tag), "token").alias(
        "token"
    )
    return (
        tokens.join(translated_counts, "file_id")
        .join(
            _rewrite_tokens(fragments, translated_counts, replacements),
            ["file_id", "lang", "seq"],
            "left",
        )
        .groupBy("file_id", "lang", "translated_count")
        .agg(
            array_join(collect_sorted_structs("seq", token)["token"], "").alias(
                "new_content"
            )
        )
    )


def _rewrite_tokens(
    fragments: DataFrame, translated_counts: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Rewrite each replaced sentence's tokens: its first fragment becomes the translation and the rest are dropped."""
    escaped = replace(
        replace("fragment", lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
    )
    fragment = (
        when(col("translation").isNull(), trim(escaped))
        .when(col("seq") == col("first_seq"), col("translation"))
        .alias("fragment")
    )
    new_text = array_join(collect_sorted_structs("part", fragment)["fragment"], " ")
    return (
        fragments.join(translated_counts, "file_id")
        .join(replacements, ["file_id", "lang", "ord"], "left")
        .groupBy("file_id", "lang", "seq")
        .agg(
            new_text.alias("new_text"), count("translation").alias("replaced_fragments")
        )
        .where(col("replaced_fragments") > 0)
        .select("file_id", "lang", "seq", "new_text")
    )


def _is_well_formed(sentence: Column) -> Column:
    return markup.xml_syntax_error(concat(lit("<s>"), sentence, lit("</s>"))).isNull()
