"""Maintain a corpus's translations: apply edits, backfill new versions and run quality checks.

A sentence *has* a language if its ``txt`` map contains a non-empty text under exactly that key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
)

from phraseloom.functions import analysis
from phraseloom.functions.columns import digest
from phraseloom.functions.languages import (
    SOURCE_LANGUAGE,
    TARGET_LANGUAGES,
    get_non_empty_text,
    upsert_texts,
    get_language_text,
)
from phraseloom.functions.markup import DITA, MarkupVocabulary, count_elements
from phraseloom.operators.corpus import source_sentences
from phraseloom.operators.joins import (
    split_into_block_pairs,
    lookup_join,
    materialize_lookup,
)
from phraseloom.operators.ordering import (
    first_per_key,
    add_exclusive_running_max,
    collect_sorted_lists,
)
from phraseloom.session import materialize

EDIT_ORDER = ("edited_at", "edit_id")


def explode_languages(
    corpus: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Return one row per sentence and ``lang``, with its source ``text`` and ``translation`` (null if missing)."""
    text_columns = {
        "text": get_non_empty_text(col("txt"), SOURCE_LANGUAGE),
        "translation": get_non_empty_text(col("txt"), col("lang")),
    }
    return corpus.withColumn("lang", explode(lit(list(languages)))).withColumns(
        text_columns
    )


def translated_pairs(
    corpus: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Return the rows of :func:`explode_languages` that have both a source text and a translation."""
    return explode_languages(corpus, languages).where(
        col("text").isNotNull() & col("translation").isNotNull()
    )


def language_texts(corpus: DataFrame) -> DataFrame:
    """Return all non-null entries of the language maps as ``(sid, lang, text)``."""
    return corpus.select("sid", explode("txt").alias("lang", "text")).where(
        col("text").isNotNull()
    )


def merge_texts(corpus: DataFrame, texts: DataFrame) -> DataFrame:
    """Upsert ``(sid, lang, text)`` rows into the corpus's language maps."""
    updates = texts.groupBy("sid").agg(
        map_from_entries(collect_list(struct("lang", "text"))).alias("updates")
    )
    merged = corpus.join(updates, "sid", "left").withColumn(
        "txt", upsert_texts(col("txt"), col("updates"))
    )
    return merged.select(*corpus.columns)


def resolve_edits(corpus: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a log of ``put`` and ``append`` edits in ``(edited_at, edit_id)`` order.

    Returns ``(sid, lang, text, edits_applied)`` for every edited text, and the rejected edits with their
    ``reason``. The final text is the last ``put`` (or the stored text if there is none) plus any later appends.
    """
    edits = edits.distinct()
    sort_key = struct(*EDIT_ORDER)
    put_sort_key = when((col("op") == "put") & col("text").isNotNull(), sort_key)
    targets = edits.groupBy("sid", "lang").agg(
        F.min(put_sort_key).alias("first_put"), F.max(put_sort_key).alias("last_put")
    )
    targets = materialize(
        lookup_join(targets, corpus.select("sid", "txt"), ["sid"])
        .withColumn("stored", get_language_text(col("txt"), col("lang")))
        .drop("txt")
    )
    has_text = col("was_filled") | (col("first_put") < sort_key).eqNullSafe(True)
    reason = (
        when(~col("op").isin("put", "append").eqNullSafe(True), "unknown op")
        .when(col("lang").isNull(), "no language")
        .when(col("text").isNull(), "no text")
        .when(col("was_filled").isNull(), "unknown sentence")
        .when((col("op") == "append") & ~has_text, "nothing to append to")
    )
    target_states = targets.withColumn("was_filled", col("stored").isNotNull()).drop(
        "stored"
    )
    validated = materialize(
        lookup_join(edits, target_states, ["sid", "lang"], "left").withColumn(
            "reason", reason
        )
    )

    valid_edits = validated.where(col("reason").isNull())
    effective_edits = valid_edits.where(
        col("last_put").isNull() | (sort_key >= col("last_put"))
    )
    parts = collect_sorted_lists(
        effective_edits.select("sid", "lang", *EDIT_ORDER, "text"),
        "parts",
        ["sid", "lang"],
        EDIT_ORDER,
    )
    text = concat_ws("", when(col("last_put").isNull(), col("stored")), "parts.text")
    texts = (
        parts.join(
            valid_edits.groupBy("sid", "lang").agg(count("*").alias("edits_applied")),
            ["sid", "lang"],
        )
        .join(targets, ["sid", "lang"])
        .select("sid", "lang", text.alias("text"), "edits_applied")
    )
    return texts, validated.where(col("reason").isNotNull()).select(
        *edits.columns, "reason"
    )


def backfill_translations(
    corpus: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Backfill translations from the same sentence in older topic versions: ``(sid, lang, donor_sid, translation)``.

    The donor comes from the most recent earlier version that has the translation, with ties broken by lowest sid.
    A forward fill in version order avoids a self-join, so cost grows with the row count, not with version pairs.
    """
    sentence_key = digest("uri", get_language_text(col("txt"), SOURCE_LANGUAGE))
    translations = (
        explode_languages(corpus.withColumn("line", sentence_key), languages)
        .where(col("text").isNotNull())
        .select("line", "doc_id", "sid", "lang", "translation")
        .withColumn("is_donor", col("translation").isNotNull())
    )
    donor_candidate = when(
        col("is_donor"), struct("doc_id", bitwise_not("sid"), "sid", "translation")
    )
    # Untranslated rows sort first within a version so that they are never filled from that same version.
    return (
        add_exclusive_running_max(
            translations,
            "donor",
            donor_candidate,
            ["line", "lang"],
            ["doc_id", "is_donor", "sid"],
        )
        .where(~col("is_donor") & col("donor").isNotNull())
        .select("sid", "lang", col("donor.sid").alias("donor_sid"), "donor.translation")
    )


def coverage(
    corpus: DataFrame, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Return the fraction of the latest version's source sentences that are translated, per ``uri`` and ``lang``."""
    has_text = {
        lang: get_non_empty_text(col("txt"), lang).isNotNull()
        for lang in (SOURCE_LANGUAGE, *languages)
    }
    counts = (
        struct(
            lit(lang).alias("lang"),
            count_if(has_text[SOURCE_LANGUAGE] & has_text[lang]).alias(
                "translated_count"
            ),
        )
        for lang in languages
    )
    versions = corpus.groupBy("uri", "doc_id").agg(
        count_if(has_text[SOURCE_LANGUAGE]).alias("english_count"),
        array(*counts).alias("counts"),
    )
    return (
        first_per_key(versions, ["uri"], [desc("doc_id")])
        .select("*", inline("counts"))
        .select("uri", "lang", "doc_id", "english_count", "translated_count")
        .withColumn("coverage", try_divide("translated_count", "english_count"))
    )


def most_common_translations(pairs: DataFrame) -> DataFrame:
    """Count the ``variants`` and pick the most common one per ``text`` and ``lang`` of :func:`translated_pairs`.

    Ties are broken by lowest sid.
    """
    usage_aggs = count("*").alias("uses"), F.min("sid").alias("first_sid")
    variants = pairs.groupBy("text", "lang", "translation").agg(*usage_aggs)
    return variants.groupBy("text", "lang").agg(
        count("*").alias("variants"),
        F.sum("uses").alias("sentence_count"),
        F.min(struct(-col("uses"), "first_sid", "translation"))["translation"].alias(
            "usual_translation"
        ),
        F.max("uses").alias("usual_count"),
    )


def find_markup_mismatches(
    corpus: DataFrame,
    languages: Sequence[str] = TARGET_LANGUAGES,
    vocabulary: MarkupVocabulary = DITA,
) -> DataFrame:
    """Return each ``(sid, lang, tag)`` whose inline element count differs between source and translation."""
    counts = (
        struct(
            lit(tag).alias("tag"),
            count_elements(col("text"), tag).alias("english_count"),
            count_elements(col("translation"), tag).alias("translated_count"),
        )
        for tag in vocabulary.inline
    )
    return (
        translated_pairs(corpus, languages)
        .where(col("text").contains("<") | col("translation").contains("<"))
        .select("sid", "lang", inline(array(*counts)))
        .where(col("english_count") != col("translated_count"))
    )


def word_translations(
    corpus: DataFrame, languages: Sequence[str], min_examples: int = 3
) -> DataFrame:
    """Align each source word with its highest-scoring target word: ``(lang, word, translation, together, dice)``.

    Examples are distinct sentence pairs. The score is the Dice coefficient: twice the number of examples
    containing both words, divided by the sum of the two words' example counts.
    """
    pairs = (
        source_sentences(corpus)
        .withColumn("lang", explode(lit(list(languages))))
        .select(
            "lang", "text", get_language_text(col("txt"), col("lang")).alias("foreign")
        )
        .where(col("foreign").isNotNull())
    )
    examples = materialize(
        pairs.distinct().select(
            "lang",
            array_distinct(analysis.tokenize_words(col("text"))).alias("word"),
            array_distinct(analysis.tokenize_words(col("foreign"))).alias(
                "translation"
            ),
        )
    )

    def count_examples(side: str) -> DataFrame:
        words = examples.select("lang", explode(side).alias(side))
        return materialize_lookup(
            words.groupBy("lang", side).agg(count("*").alias(f"{side}_examples"))
        )

    cooccurrences = (
        split_into_block_pairs(examples, "word", "translation")
        .withColumn("word", explode("word"))
        .withColumn("translation", explode("translation"))
        .groupBy("lang", "word", "translation")
        .agg(count("*").alias("together"))
    )
    frequent_words = count_examples("word").where(col("word_examples") >= min_examples)
    scored = lookup_join(cooccurrences, frequent_words, ["lang", "word"])
    scored = lookup_join(scored, count_examples("translation"), ["lang", "translation"])
    scored = scored.withColumn(
        "dice",
        2 * col("together") / (col("word_examples") + col("translation_examples")),
    )
    best_matches = first_per_key(
        scored, ["lang", "word"], [desc("dice"), "translation"]
    )
    return best_matches.select("lang", "word", "translation", "together", "dice")
