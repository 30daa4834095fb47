"""Production configuration shared by the predefined queries and the corpus pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phraseloom.llm.packing import training_costs
from phraseloom.llm.quality import QualityModel, fit_quality_model
from phraseloom.llm.token_counts import TokenCounter
from phraseloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from phraseloom.llm.training import in_fold
from phraseloom.llm.urls import UrlRule


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's label column, held-out evaluation fold and decision threshold."""

    label: str
    held_out_fold: int
    folds: int
    threshold: float

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return ``(doc_id, label)`` for the rows outside the held-out fold."""
        train_labels = labels.where(~in_fold("doc_id", self.held_out_fold, self.folds))
        return train_labels.select("doc_id", col(self.label).alias("label"))

    def report(self, scores: DataFrame) -> DataFrame:
        """Add ``held_out`` and ``predicted`` to a classifier's ``doc_id`` and ``score``."""
        return scores.select(
            "doc_id",
            in_fold("doc_id", self.held_out_fold, self.folds).alias("held_out"),
            "score",
            (col("score") >= self.threshold).cast("int").alias("predicted"),
            *scores.drop("doc_id", "score").columns,
        )


QUALITY = ClassifierConfig("quality", held_out_fold=0, folds=5, threshold=0.3)
TOXICITY = ClassifierConfig("toxic", held_out_fold=1, folds=3, threshold=0.7)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_COSTS = training_costs([512, 1024, 2048, 4096])


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the held-out fold."""
    return fit_quality_model(documents, QUALITY.training_labels(labels))


def train_toxicity_classifier(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding the held-out fold."""
    return fit_toxicity_model(documents, TOXICITY.training_labels(labels))


def load_token_counter() -> TokenCounter:
    """Load the token counter for the production tokenizer from ``$TOKENIZER_DIR``."""
    return TokenCounter.from_file(TOKENIZER_FILE)
