"""Queries that compare sentences, topics or terms by the cosine similarity of their TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession

from phraseloom.functions.columns import digest
from phraseloom.operators import estimates, families, matrices, similarity
from phraseloom.operators.corpus import analyse, topic_vectors
from phraseloom.operators.matching import Matcher
from phraseloom.operators.weighting import COMMON_MIN_OCCURRENCE, TermModel, fit_vectors
from phraseloom.plans import models
from phraseloom.plans import similarity as jobs
from phraseloom.queries import inputs
from phraseloom.session import ensure_parallelism
from phraseloom.sources.tables import (
    DENSE_TERM_ROWS,
    DOCUMENTS,
    STORE_WRITES,
    TOPIC_FILES,
)

SWEPT_THRESHOLD_PERCENTS = (30, 40, 50, 60, 70, 80, 90)


def top_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five neighbors of each corpus sentence, with cosine similarity above 0.3."""
    return similarity.most_similar(inputs.sentence_vectors(spark, data_dir), "sid")


def approximate_top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each sentence's top five neighbors. The pruned search finds nearly all, including every close match."""
    neighbors = estimates.approx_most_similar(
        inputs.sentence_vectors(spark, data_dir), "sid"
    )
    return neighbors.select("sid", "similar_sid", "rank", "sim")


def store_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job: save each stored sentence's top five neighbors under its id and return the saved lists."""
    return jobs.store_similar_sentences(
        inputs.create_store_from_table(spark, data_dir)
    ).drop("rank")


def files_to_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw topic files into an empty store and return each sentence's nearest neighbors with their texts."""
    return jobs.files_to_similar_sentences(
        TOPIC_FILES.read(spark, data_dir), inputs.create_empty_store(spark)
    )


def plain_text_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of each sentence in the plain-text documents."""
    return jobs.plain_text_similar_sentences(
        ensure_parallelism(DOCUMENTS.read(spark, data_dir)),
        inputs.create_output_journal(spark),
    )


def current_similar_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's top five neighbors in other topics, using the latest stored version of each topic."""
    return jobs.current_similar_sentences(inputs.entries(spark, data_dir))


def refresh_similars_after_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved similarity lists after a batch of writes and return the sentences whose neighbors changed."""
    return jobs.refresh_after_writes(
        inputs.create_store_from_table(spark, data_dir),
        STORE_WRITES.read(spark, data_dir),
    )


def match_new_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five corpus sentences most similar to each request."""
    return Matcher.fit(inputs.corpus(spark, data_dir)).match(
        inputs.match_requests(spark, data_dir)
    )


def similar_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of distinct texts above the similarity threshold, with the sentence count for each text."""
    sentences = inputs.english_sentences(spark, data_dir).withColumn(
        "wording", digest("text")
    )
    return similarity.find_similar_text_pairs(
        fit_vectors(analyse(sentences, "sid", "wording")), "wording"
    )


def document_sentence_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-zero cosine similarities between sentences in the same document, to detect repeated content."""
    return similarity.cosines_within_groups(
        inputs.sentence_vectors(spark, data_dir, "doc_id"), "doc_id"
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs, matched sentences and stored neighbors that each similarity threshold would produce."""
    return similarity.threshold_sweep(
        inputs.sentence_vectors(spark, data_dir), SWEPT_THRESHOLD_PERCENTS
    )


def similar_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar topics for each topic, comparing the full text of their latest versions."""
    topics, cells = topic_vectors(inputs.corpus(spark, data_dir))
    return similarity.most_similar(topics, "uri", cells=cells)


def similar_sentence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate sentences into connected components, linking pairs with cosine similarity above 0.7."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return families.group_similar_sentences(
        sentences.select("sid"), fit_vectors(sentences)
    )


def choose_lead_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lead sentences to translate from scratch and assign every other sentence its most similar earlier lead."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return families.assign_lead_sentences(
        sentences.select("sid"), fit_vectors(sentences)
    )


def term_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact cosine similarities between common terms that co-occur in a sentence, to find related terms."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return matrices.term_column_cosines(
        sentences, TermModel.fit(sentences, COMMON_MIN_OCCURRENCE).numbered()
    )


def approximate_term_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cosine similarities above 0.3 between common terms."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return estimates.sampled_term_cosines(
        sentences, TermModel.fit(sentences, COMMON_MIN_OCCURRENCE).numbered()
    )


def dense_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact cosine similarities between all sentence columns of the dense term-by-sentence matrix."""
    return models.compare_dense_columns(
        DENSE_TERM_ROWS.read(spark, data_dir), inputs.create_output_journal(spark)
    )
