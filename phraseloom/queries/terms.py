"""Queries on words, terms, dictionaries and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phraseloom.functions import analysis, markup, vectors
from phraseloom.operators import dictionary, estimates, features, term_reports
from phraseloom.operators.corpus import analyse, with_terms
from phraseloom.operators.matching import extract_request_terms
from phraseloom.operators.weighting import COMMON_MIN_OCCURRENCE, TermModel
from phraseloom.plans import models
from phraseloom.queries import inputs
from phraseloom.sources.tables import GLOSSARY_TERMS

SWEPT_MIN_OCCURRENCES = (0, 1, 2, 3, 5, 10)


def sentence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each English sentence into lowercase words, removing possessives and stop words."""
    sentences = inputs.english_sentences(spark, data_dir)
    return sentences.select("sid", analysis.tokenize_words(col("text")).alias("words"))


def sentence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English sentence's stemmed terms, the input to all weights and similarity scores."""
    return with_terms(inputs.english_sentences(spark, data_dir)).select("sid", "terms")


def sentence_terms_without_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English sentence's terms, stripping inline tags first so tag names are excluded."""
    text = col("text")
    return inputs.english_sentences(spark, data_dir).select(
        "sid",
        analysis.terms(markup.strip_inline_tags(text)).alias("terms"),
        markup.count_inline_tags(text).alias("tags_removed"),
    )


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group word forms by stemmed term and select the most frequent form for display."""
    return term_reports.stem_groups(inputs.english_sentences(spark, data_dir))


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary of all terms, indexed in sorted order."""
    return dictionary.build_sorted_dictionary(inputs.english_sentences(spark, data_dir))


def glossary_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary indexed in glossary order."""
    return dictionary.build_ordered_dictionary(
        GLOSSARY_TERMS.read(spark, data_dir), "line_id"
    )


def encode_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's terms, returning dictionary indexes, decoded terms and out-of-vocabulary terms."""
    requests = extract_request_terms(inputs.match_requests(spark, data_dir))
    return dictionary.encode_terms(
        requests, "request_id", term_dictionary(spark, data_dir)
    )


def extend_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dictionary, append the requests' out-of-vocabulary terms and return the result."""
    journal = inputs.create_output_journal(spark)
    models.save_dictionary(term_dictionary(spark, data_dir), journal)
    return models.extend_dictionary(
        journal, with_terms(inputs.match_requests(spark, data_dir))
    )


def glossary_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences containing each glossary phrase, in any inflection, and list the first five."""
    glossary = analyse(
        GLOSSARY_TERMS.read(spark, data_dir).withColumnRenamed("term", "text"),
        "line_id",
    )
    return term_reports.concordance(
        glossary, inputs.analysed_sentences(spark, data_dir)
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and linear IDF of each term that occurs in more than one sentence."""
    model = TermModel.fit(sentence_terms(spark, data_dir))
    return model.weighted_terms().select(
        "term", "df", model.idf(col("df")).alias("idf")
    )


def sentence_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each weighted term in each sentence."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return (
        TermModel.fit(sentences)
        .numbered()
        .tfidf(sentences)
        .select("sid", "term_id", "term", "tf", "tfidf")
    )


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's sparse TF-IDF vector and its L2 norm."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    sparse_vectors = TermModel.fit(sentences).numbered().sparse_vectors(sentences)
    return sparse_vectors.withColumn("norm", vectors.l2_norm(col("weights")))


def fit_and_vectorize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of the corpus's common terms, then reload it to build each request's sparse vector."""
    journal = inputs.create_output_journal(spark)
    models.save_term_model(
        TermModel.fit(
            sentence_terms(spark, data_dir), COMMON_MIN_OCCURRENCE
        ).numbered(),
        journal,
    )
    return models.load_term_model(journal).sparse_vectors(
        extract_request_terms(inputs.match_requests(spark, data_dir))
    )


def export_sentence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sentence weights as MLlib feature vectors and return a profile of each saved feature."""
    journal = inputs.create_output_journal(spark)
    models.export_features(inputs.analysed_sentences(spark, data_dir), journal)
    return features.profile_features(
        journal.read("features"), journal.read("dictionary")
    )


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index: a sparse matrix with one row per term and sentences as columns."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return term_reports.postings(sentences, TermModel.fit(sentences).numbered())


def term_posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in bounded-size blocks, for corpora with posting lists too large for one row."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return term_reports.posting_blocks(sentences, TermModel.fit(sentences).numbered())


def corpus_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus, dictionary and matrix sizes for planning a similarity run."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return term_reports.matrix_summary(sentences, TermModel.fit(sentences))


def min_occurrence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each minimum occurrence threshold reduces the vocabulary and leaves sentences without weights."""
    sentences = inputs.analysed_sentences(spark, data_dir)
    return term_reports.min_occurrence_sweep(
        sentences, TermModel.fit(sentences), SWEPT_MIN_OCCURRENCES
    )


def topic_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms per topic as glossary candidates."""
    sentences = inputs.analysed_sentences(spark, data_dir, "uri")
    return term_reports.key_terms(sentences, TermModel.fit(sentences), "uri")


def approximate_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus's cumulative counts of distinct terms and sentence texts by month."""
    return estimates.vocabulary_growth(inputs.english_sentences(spark, data_dir))


def approximate_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that occur in more than about 1% of sentences as additional stop word candidates."""
    return estimates.frequent_terms(inputs.analysed_sentences(spark, data_dir))
