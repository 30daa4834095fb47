"""Queries that plan, populate and validate translations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phraseloom.operators import matching, translations, versions
from phraseloom.plans import translating
from phraseloom.queries import inputs
from phraseloom.session import new_run_folder
from phraseloom.sources.tables import (
    CORPUS_SENTENCES,
    MATCH_REQUESTS,
    TRANSLATION_EDITS,
)

# Word lists require languages with space-delimited words.
WORD_LIST_LANGUAGES = ("de", "fr")


def reused_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find English sentences repeated verbatim across topics, which only need to be translated once."""
    return versions.reused_sentences(CORPUS_SENTENCES.read(spark, data_dir))


def document_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed sentences in each topic version."""
    return versions.version_changes(CORPUS_SENTENCES.read(spark, data_dir))


def apply_translation_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into the corpus and return all corpus texts."""
    edits = TRANSLATION_EDITS.read(spark, data_dir)
    return translating.apply_edits(
        CORPUS_SENTENCES.read(spark, data_dir),
        edits,
        inputs.create_output_journal(spark),
    )


def carry_over_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translations that unchanged sentences inherit from earlier versions of their topic."""
    return translating.carry_over(
        CORPUS_SENTENCES.read(spark, data_dir), inputs.create_output_journal(spark)
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute translation coverage per language for the latest version of each topic."""
    return translations.coverage(CORPUS_SENTENCES.read(spark, data_dir))


def suggest_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each missing translation from the most similar translated sentence."""
    return matching.suggest_translations(inputs.corpus(spark, data_dir))


def backtest_translation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the editing needed to turn cross-topic suggestions into the known translations, by similarity."""
    return matching.backtest_suggestions(inputs.corpus(spark, data_dir))


def pretranslate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretranslate each request from an exact match, falling back to the most similar sentence."""
    pretranslated = matching.pretranslate(
        inputs.corpus(spark, data_dir), MATCH_REQUESTS.read(spark, data_dir)
    )
    return pretranslated.select("request_id", "match_kind", "sid", "sim", "translation")


def request_match_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentences and words by translation order and match band to estimate effort."""
    pretranslated = matching.pretranslate(
        inputs.corpus(spark, data_dir), MATCH_REQUESTS.read(spark, data_dir)
    )
    return matching.summarize_match_bands(pretranslated)


def inconsistent_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English sentences that have multiple translation variants, with the most common variant."""
    pairs = translations.translated_pairs(CORPUS_SENTENCES.read(spark, data_dir))
    return translations.most_common_translations(pairs).where(col("variants") > 1)


def translation_markup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find translations with missing or extra inline elements."""
    return translations.find_markup_mismatches(CORPUS_SENTENCES.read(spark, data_dir))


def export_translation_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all known translations as TMX files for translation tools and return the units read back from them."""
    corpus = CORPUS_SENTENCES.read(spark, data_dir)
    return translating.export_units(
        corpus, new_run_folder(spark, "units"), inputs.create_output_journal(spark)
    )


def learn_word_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a bilingual word list from parallel sentences."""
    return translations.word_translations(
        CORPUS_SENTENCES.read(spark, data_dir), WORD_LIST_LANGUAGES
    )
