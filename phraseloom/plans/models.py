"""Jobs that fit, save, load and apply models. Saving atomically replaces any previously saved model."""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from phraseloom.operators import (
    classification,
    dictionary,
    features,
    latent_space,
    matrices,
)
from phraseloom.operators.corpus import (
    analyse,
    latest_topic_rows,
    source_sentences,
    with_source_text,
)
from phraseloom.operators.matching import Matcher, SavedMatcher
from phraseloom.operators.similarity import SimilaritySettings
from phraseloom.operators.weighting import (
    TermModel,
    fit_packed_vectors,
    pooled_occurrences,
)
from phraseloom.session import materialize
from phraseloom.sources.journal import Journal
from phraseloom.sources.tables import single_row_df

DICTIONARY_SCHEMA = "term string, term_id bigint, first_request_id bigint"
_SIZES_SCHEMA = (
    "sentence_count bigint, term_count bigint, cell_count bigint, min_occurrence int"
)
_SETTINGS_SCHEMA = "min_occurrence int, threshold double, list_length int"


def save_term_model(
    model: TermModel, journal: Journal, **extra_tables: DataFrame
) -> None:
    """Write the ``vocabulary`` table, with ``idf`` for weighted terms, and the corpus statistics table ``sizes``."""
    idf = when(col("df") > model.min_occurrence, model.idf(col("df")))
    sizes = (
        model.sentence_count,
        model.term_count,
        model.cell_count,
        model.min_occurrence,
    )
    tables = {
        "vocabulary": model.vocabulary.withColumn("idf", idf),
        "sizes": single_row_df(journal.spark, _SIZES_SCHEMA, *sizes),
        **extra_tables,
    }
    journal.replace("fit", tables)


def load_term_model(journal: Journal) -> TermModel:
    """Load the latest model written by :func:`save_term_model`."""
    return TermModel(
        journal.read("vocabulary").drop("idf"),
        *journal.read("sizes", _SIZES_SCHEMA).first()
    )


def save_matcher(matcher: Matcher, journal: Journal) -> None:
    """Save all of the matcher's state so that it can be used without the corpus table."""
    settings = single_row_df(
        journal.spark, _SETTINGS_SCHEMA, *astuple(matcher.settings)
    )
    texts = matcher.texts.orderBy("sid")
    save_term_model(
        matcher.model,
        journal,
        postings=matcher.postings(),
        texts=texts,
        settings=settings,
    )


def load_matcher(journal: Journal) -> Matcher:
    """Load the latest matcher written by :func:`save_matcher`."""
    model = load_term_model(journal)
    postings = journal.read("postings")
    texts = journal.read("texts")
    return SavedMatcher(
        model,
        postings,
        texts,
        SimilaritySettings(*journal.read("settings", _SETTINGS_SCHEMA).first()),
    )


def save_dictionary(terms: DataFrame, journal: Journal) -> None:
    """Save ``(term, term_id)`` rows as a new dictionary."""
    journal.replace("dictionary", {"dictionary": terms.select("term", "term_id")})


def extend_dictionary(journal: Journal, requests: DataFrame) -> DataFrame:
    """Append new ``terms`` from the requests to a saved dictionary and return it in full. Existing ids never change."""
    new_terms = dictionary.find_new_terms(
        requests, "request_id", journal.read("dictionary", DICTIONARY_SCHEMA)
    )
    journal.commit("extend-dictionary", {"dictionary": new_terms})
    return journal.read("dictionary", DICTIONARY_SCHEMA)


def export_features(sentences: DataFrame, journal: Journal) -> None:
    """Write MLlib vectors of the sentences' ``terms`` to ``features`` and the term indexes to ``dictionary``."""
    model = TermModel.fit(sentences).numbered()
    vectors = model.sparse_vectors(sentences).select(
        "sid", features.as_ml_vector().alias("features")
    )
    journal.replace(
        "features",
        {"features": vectors, "dictionary": model.vocabulary.select("term", "term_id")},
    )


def classify_guides(corpus: DataFrame, journal: Journal) -> DataFrame:
    """Train and save a guide classifier, then apply the saved model to the latest version of every topic.

    Writes the tables ``guides``, ``evidence``, ``predictions`` and ``accuracy``, and returns the predictions.
    """
    sentences = analyse(
        latest_topic_rows(with_source_text(corpus)), "uri", "doc_id", "guide"
    )
    topics = materialize(classification.split_topics(sentences))
    topic_terms = materialize(
        pooled_occurrences(sentences, "uri").select("uri", "term")
    )
    fitted_model = classification.GuideClassifier.fit(
        topics.where(col("split") == "train"), topic_terms
    )
    saved_model = classification.GuideClassifier(
        **journal.replace("fit", vars(fitted_model))
    )
    predictions = materialize(saved_model.predict(topics, topic_terms))
    results = {
        "predictions": predictions,
        "accuracy": classification.compute_accuracy(predictions),
    }
    return journal.replace("predict", results)["predictions"]


def learn_latent_space(
    corpus: DataFrame, journal: Journal, dimensions: int = latent_space.DIMENSIONS
) -> DataFrame:
    """Fit and write the term ``loadings``, and write the sentences' low-dimensional projections to ``dense_vectors``."""
    vectors, codebook = fit_packed_vectors(analyse(source_sentences(corpus), "sid"))
    loadings = materialize(latent_space.fit_loadings(vectors, dimensions, codebook))
    tables = {
        "loadings": loadings,
        "dense_vectors": latent_space.project(vectors, loadings, codebook),
    }
    return journal.replace("latent-space", tables)["loadings"]


def compare_dense_columns(rows: DataFrame, output: Journal) -> DataFrame:
    """Return the cosine similarities between a dense matrix's columns; write the input and result sizes to ``shape``."""
    shape = output.replace("dense-columns", {"shape": matrices.dense_shape(rows)})[
        "shape"
    ].first()
    return matrices.dense_column_cosines(rows, shape.matrix_columns)
