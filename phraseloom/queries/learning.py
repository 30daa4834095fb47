"""Machine learning queries over the topics and terms in the corpus."""

from pyspark.sql import DataFrame, SparkSession

from phraseloom.operators.clustering import cluster_vectors
from phraseloom.operators.corpus import topic_vectors
from phraseloom.plans import models
from phraseloom.queries import inputs


def classify_topic_guides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the editors' labels and predict each topic's guide from its terms; return predictions and labels."""
    return models.classify_guides(
        inputs.corpus(spark, data_dir), inputs.create_output_journal(spark)
    )


def cluster_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics by vocabulary into 20 clusters, one per translator. Topics without weighted terms get no cluster."""
    corpus = inputs.corpus(spark, data_dir)
    return (
        corpus.select("uri")
        .distinct()
        .join(cluster_vectors(*topic_vectors(corpus)), "uri", "left")
    )


def latent_term_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's loadings on 20 latent dimensions, used to project sparse sentence vectors to dense ones."""
    return models.learn_latent_space(
        inputs.corpus(spark, data_dir), inputs.create_output_journal(spark)
    )
