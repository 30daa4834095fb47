"""Naive Bayes classifier that predicts a topic's guide from its terms.

The model is stored as two DataFrames, so neither the vocabulary nor the set of guides has to fit in
one machine's memory. Each term is counted once per topic so that long topics don't dominate their guide.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    struct,
    when,
)

from phraseloom.operators.joins import broadcast_if_small, lookup_join
from phraseloom.operators.ordering import first_per_key
from phraseloom.session import materialize

TEST_SPLIT_INTERVAL = 5
SMOOTHING = 0.5


@dataclass(frozen=True)
class GuideClassifier:
    """Naive Bayes model with ``guides`` as ``(guide, topics, log_unseen)`` and ``evidence`` as ``(term, guide, lift)``.

    The log likelihood of a term given a guide is the guide's ``log_unseen`` plus the term's ``lift``, if any.
    """

    guides: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(
        cls, topics: DataFrame, topic_terms: DataFrame, smoothing: float = SMOOTHING
    ) -> "GuideClassifier":
        """Fit the model on ``(uri, guide)`` topics and their distinct ``(uri, term)`` rows."""
        labels = topics.select("uri", "guide")
        term_counts = materialize(
            lookup_join(topic_terms, labels, ["uri"]).groupBy("term", "guide").count()
        )
        vocab_size = term_counts.select("term").distinct().count()
        unseen_log_probs = term_counts.groupBy("guide").agg(
            log(smoothing / (F.sum("count") + smoothing * vocab_size))
        )
        guides = labels.groupBy("guide").agg(count("*").alias("topics"))
        return cls(
            guides.join(unseen_log_probs.toDF("guide", "log_unseen"), "guide", "left"),
            term_counts.select(
                "term", "guide", log1p(col("count") / smoothing).alias("lift")
            ),
        )

    def predict(self, topics: DataFrame, topic_terms: DataFrame) -> DataFrame:
        """Add ``predicted_guide``: the most likely guide that shares a term with the topic, else the majority class."""
        known_terms = lookup_join(
            topic_terms, self.evidence.select("term").distinct(), ["term"], "left_semi"
        )
        lifts = (
            lookup_join(topic_terms, self.evidence, ["term"])
            .groupBy("uri", "guide")
            .agg(F.sum("lift").alias("lift"))
        )
        candidates = lookup_join(
            lifts.join(known_terms.groupBy("uri").count(), "uri"),
            broadcast_if_small(self.guides),
            ["guide"],
        )
        score = F.round(
            log("topics") + col("count") * col("log_unseen") + col("lift"), 6
        )
        best_guides = first_per_key(
            candidates, ["uri"], [score.desc(), "guide"]
        ).select("uri", col("guide").alias("best"))
        majority_guide = self.guides.agg(
            F.min(struct(-col("topics"), "guide"))["guide"]
        ).first()[0]
        predicted = coalesce("best", lit(majority_guide)).alias("predicted_guide")
        return topics.join(best_guides, "uri", "left").select(
            *topics.columns, predicted
        )


def split_topics(sentences: DataFrame) -> DataFrame:
    """Assign topics to train, test and unlabelled splits, returning ``(uri, split, guide)``.

    Expects one version per URI. Labelled topics with every fifth ``doc_id`` are held out for testing.
    """
    topics = sentences.groupBy("uri").agg(
        F.max("doc_id").alias("doc_id"), F.min("guide").alias("guide")
    )
    split = (
        when(col("guide").isNull(), "unlabelled")
        .when(col("doc_id") % TEST_SPLIT_INTERVAL == 0, "test")
        .otherwise("train")
    )
    return topics.select("uri", split.alias("split"), "guide")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the number of ``topics`` and the prediction ``accuracy`` for each labelled ``split``."""
    is_correct = col("guide").eqNullSafe(col("predicted_guide"))
    labelled = predictions.where(col("guide").isNotNull())
    return labelled.groupBy("split").agg(
        count("*").alias("topics"), avg(is_correct.cast("int")).alias("accuracy")
    )
