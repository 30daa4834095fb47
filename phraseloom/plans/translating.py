"""Jobs that add translations to a corpus, extract them from files, or write them to files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    substr,
    when,
)

from phraseloom.functions.columns import coalesce_zero
from phraseloom.functions.languages import SOURCE_LANGUAGE, TARGET_LANGUAGES
from phraseloom.operators import alignment, rebuilding, translations
from phraseloom.operators.segmentation import check_topics
from phraseloom.session import materialize, stored
from phraseloom.sources import exchange_files
from phraseloom.sources.journal import Journal
from phraseloom.sources.topic_folder import write_topic_folder

# Forbid dots in directory names and require one in the file name to prevent path traversal and file/directory collisions.
_SAFE_PATH_PATTERN = r"\A(?:/[^/.\x00]{1,60})+/[^/.\x00][^/\x00]{0,50}\.\w{1,8}\z"


def apply_edits(corpus: DataFrame, edits: DataFrame, output: Journal) -> DataFrame:
    """Write the edited corpus to ``sentences`` and rejected edits to ``rejected_edits`` with a reason.

    Returns every text in the written corpus as ``(sid, lang, text, edits_applied)``.
    """
    texts, rejected = translations.resolve_edits(corpus, edits)
    texts = materialize(texts)
    tables = {
        "sentences": translations.merge_texts(corpus, texts),
        "rejected_edits": rejected,
    }
    written_texts = translations.language_texts(
        output.replace("apply-edits", tables)["sentences"]
    )
    texts_with_counts = written_texts.join(texts.drop("text"), ["sid", "lang"], "left")
    return texts_with_counts.withColumn("edits_applied", coalesce_zero("edits_applied"))


def carry_over(
    corpus: DataFrame, output: Journal, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Backfill translations from older versions, write the corpus to ``sentences`` and return the backfilled rows."""
    backfilled = materialize(translations.backfill_translations(corpus, languages))
    merged = translations.merge_texts(
        corpus, backfilled.withColumnRenamed("translation", "text")
    )
    output.replace("carry-over", {"sentences": merged})
    return backfilled


def align_topics(files: DataFrame, output: Journal) -> DataFrame:
    """Return sentence pairs for files with matching segmentation; other translated files go to ``unaligned_files``."""
    pairs = alignment.pair_files(check_topics(files))
    unaligned = pairs.where(col("status") != "aligned").select(
        "file_id",
        "uri",
        "status",
        array_size("sentences").alias("source_sentences"),
        array_size("translations").alias("translated_sentences"),
    )
    output.replace("align-topics", {"unaligned_files": unaligned})
    return alignment.aligned_sentences(pairs)


def align_diverged_topics(files: DataFrame, output: Journal) -> DataFrame:
    """Return sentence pairs for files whose segmentation differs; unmatched sentences go to ``unpaired_sentences``."""
    pairs = alignment.pair_files(check_topics(files))
    realigned = materialize(alignment.realign_sentences(pairs))
    output.replace(
        "align-diverged",
        {"unpaired_sentences": alignment.unmatched_sentences(pairs, realigned)},
    )
    return realigned


def export_units(
    corpus: DataFrame,
    output_dir: str,
    output: Journal,
    languages: Sequence[str] = TARGET_LANGUAGES,
) -> DataFrame:
    """Export distinct (text, translation) pairs as TMX files under a new ``output_dir`` and read them back.

    Returns ``(first_sid, lang, text, translation, sentence_count)``. Units containing invalid XML
    characters are written to ``rejected_units``.
    """
    units = stored(
        translations.translated_pairs(corpus, languages)
        .groupBy("lang", "text", "translation")
        .agg(F.min("sid").alias("first_sid"), count("*").alias("sentence_count"))
    )
    is_valid_xml = exchange_files.is_valid_xml_text(
        col("text")
    ) & exchange_files.is_valid_xml_text(col("translation"))
    exchange_files.write_units(units.where(is_valid_xml), output_dir)
    rejected = units.where(~is_valid_xml).withColumn(
        "reason", lit("it has a character that XML forbids")
    )
    output.replace("export-units", {"rejected_units": rejected})
    return exchange_files.read_units(corpus.sparkSession, output_dir)


def rebuild_topics(
    files: DataFrame,
    corpus: DataFrame,
    output_dir: str,
    output: Journal,
    languages: Sequence[str] = TARGET_LANGUAGES,
) -> DataFrame:
    """Write each source topic in each language under a new ``output_dir``, using the available corpus translations.

    Returns ``(source_uri, lang, uri, relative_path, sentence_count, translated_count, content)``. Each file's
    path is derived from its uri, or from its ``file_id`` if the uri is not a safe path. Available translations
    that could not be inserted are written to ``unplaced_sentences`` with a reason.
    """
    sources = alignment.latest_localised_files(check_topics(files)).where(
        col("lang") == SOURCE_LANGUAGE
    )
    translation_lookup = rebuilding.insertable_translations(
        translations.translated_pairs(corpus, languages)
    )
    source_paths = sources.select(
        "file_id", col("uri").alias("source_uri"), "topic_path"
    )
    uri = concat_ws("/", lit("/docs"), "lang", "topic_path")
    path = when(uri.rlike(_SAFE_PATH_PATTERN), substr(uri, lit(2)))
    path = path.otherwise(format_string("renamed/%s/%d.dita", "lang", "file_id"))
    translated, unplaced = rebuilding.translate_topics(
        sources, translation_lookup, languages
    )
    rebuilt = stored(
        translated.join(source_paths, "file_id")
        .withColumns({"uri": uri, "relative_path": path})
        .select(
            "source_uri",
            "lang",
            "uri",
            "relative_path",
            "sentence_count",
            "translated_count",
            "content",
        )
    )
    write_topic_folder(rebuilt, output_dir)
    output.replace(
        "rebuild-topics",
        {
            "unplaced_sentences": unplaced.join(
                source_paths.drop("topic_path"), "file_id"
            )
        },
    )
    return rebuilt
