"""A sentence-level toxicity classifier trained on document labels (multiple-instance learning).

A document is a bag of sentences and is toxic if any of them is. Each sentence gets a logistic score
from its *cues*, and the document score is their noisy-or, ``1 - prod(1 - score)``. Training maximises
the likelihood of the document labels, which attributes toxicity to the sentences that explain them.
The same sentence scores identify the offending passages at inference time.

A sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?``. Words are lowercased runs
of letters, marks and digits. A cue is a word or stem feature. A stem such as ``idiot*`` matches all
words with that prefix, which pools the evidence for rare inflections.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, size, when

from phraseloom.llm.batches import TextBuffer, broadcast_model, slice_text_batch
from phraseloom.llm.noisy_or import Bags, fit_noisy_or
from phraseloom.llm.training import sample_labelled_documents, sigmoid
from phraseloom.session import avoiding_small_files, ensure_parallelism, stored

# Cue selection thresholds: the minimum toxic-to-clean frequency ratio and the minimum likelihood-ratio statistic.
MIN_LIFT = 2.0
MIN_EVIDENCE = 7.0
# Log-likelihood penalty per unit of weight, divided by the cue's evidence so that weak cues are regularised more.
WEIGHT_PENALTY = 2.0
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: a sentence's toxicity log odds are ``bias`` plus the ``weights`` of its distinct ``cues``."""

    cues: pa.Array
    weights: np.ndarray
    bias: float


@avoiding_small_files
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 50_000,
    max_cues: int = 20_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is toxic and 0 is clean.

    At most ``examples_per_label`` documents are sampled per label. Spark selects up to ``max_cues``
    discriminative words and stems, and reduces each document to its cues per sentence. Whole documents
    are then collected to the driver in sampling hash (``lot``) order, up to ``max_occurrences`` cue
    occurrences in total, to fit the weights. Without toxic examples, every text scores about 0.
    """
    sample = stored(sample_labelled_documents(documents, labels, examples_per_label))
    cues, evidence = _select_cues(sample, max_cues)
    schema = "lot bigint, label int, n_sentences bigint, hits array<struct<sentence bigint, cue bigint>>"
    bags = stored(sample.mapInArrow(partial(_extract_cues, cues=cues), schema))
    sizes = bags.select("lot", size("hits").alias("size")).toArrow().sort_by("lot")
    over_limit_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_occurrences
    ]
    training_data = (
        (
            bags.where(col("lot") < int(over_limit_hashes[0]))
            if len(over_limit_hashes)
            else bags
        )
        .toArrow()
        .sort_by("lot")
    )

    hits = training_data["hits"].combine_chunks()
    sentence_indices, cue_indices = (
        field.to_numpy() for field in hits.flatten().flatten()
    )
    examples = Bags.from_hits(
        training_data["n_sentences"].to_numpy(),
        hits.value_parent_indices().to_numpy(),
        sentence_indices,
        cue_indices,
    )
    return ToxicityModel(
        cues,
        *fit_noisy_or(
            examples, training_data["label"].to_numpy() == 1, WEIGHT_PENALTY / evidence
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, n_sentences, offending)`` for every row, including duplicates and null ids.

    ``offending`` lists the sentences scoring at least ``sentence_threshold`` as ``(start, end, score)``,
    with code point offsets and an exclusive end. A null or empty text has no sentences and scores 0.
    """
    return ensure_parallelism(
        documents.select(col("doc_id").cast("bigint"), "text"), "doc_id"
    ).mapInArrow(
        partial(
            _score, shared=broadcast_model(model), sentence_threshold=sentence_threshold
        ),
        "doc_id bigint, score double, n_sentences bigint, "
        "offending array<struct<start:bigint,end:bigint,score:double>>",
    )


class _SentenceBatch:
    """A batch of texts split into sentences and words. Each distinct whitespace-delimited chunk is analysed once."""

    def __init__(self, texts: pa.Array):
        buffer = TextBuffer(texts)
        is_end = buffer.data == ord("\n")
        is_end[1:] |= np.isin(buffer.data[:-1], list(b".!?"), kind="sort") & (
            buffer.data[1:] <= ord(" ")
        )
        self.texts, self.document = buffer.cut(np.flatnonzero(is_end) + 1)
        self.bounds = np.searchsorted(self.document, np.arange(len(texts) + 1))

        chunks = pc.ascii_split_whitespace(self.texts)
        encoded_chunks = chunks.flatten().dictionary_encode()
        self._sentence = chunks.value_parent_indices().to_numpy()
        self._spelling = encoded_chunks.indices.to_numpy()
        word_lists = pc.split_pattern_regex(
            pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+"
        )
        words = word_lists.flatten().cast(pa.string())
        self._word_bounds = word_lists.offsets.to_numpy()
        self._features = [
            _mask_short_words(words, 1),
            *(_prefix_stems(words, length) for length in STEM_LENGTHS),
        ]

    def vocabulary(self) -> pa.Array:
        """Return the distinct words and stems."""
        return pa.concat_arrays(self._features).drop_null().unique()

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, ``vocabulary`` entry) occurrences as two index arrays, sorted by sentence."""
        codes = np.column_stack(
            [
                pc.index_in(feature, vocabulary).fill_null(-1)
                for feature in self._features
            ]
        )
        code_offsets = np.concatenate([[0], np.cumsum((codes >= 0).sum(axis=1))])
        codes_by_distinct_chunk = pa.LargeListArray.from_arrays(
            code_offsets[self._word_bounds], codes[codes >= 0]
        )
        chunk_codes = codes_by_distinct_chunk.take(self._spelling)
        return _distinct_pairs(
            self._sentence[chunk_codes.value_parent_indices().to_numpy()],
            chunk_codes.flatten().to_numpy(),
        )

    def by_document(
        self, sentence_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.Array:
        """Group ``fields``, aligned with the ascending ``sentence_indices``, into one list of structs per document."""
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(sentence_indices, self.bounds), structs
        )


def _mask_short_words(words: pa.Array, min_length: int) -> pa.Array:
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), min_length), words, None)


def _prefix_stems(words: pa.Array, length: int) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(_mask_short_words(words, length), 0, length), "*", ""
    )


def _iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _SentenceBatch]]:
    for batch in batches:
        for row_slice in slice_text_batch(batch["text"]):
            yield batch[row_slice], _SentenceBatch(batch["text"][row_slice])


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def _select_cues(sample: DataFrame, max_cues: int) -> tuple[pa.Array, np.ndarray]:
    """Return the words and stems overrepresented in toxic documents, with their likelihood-ratio statistics."""
    counts = stored(
        sample.mapInArrow(_count_words, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )

    def g_test_term(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0)

    evidence = g_test_term(toxic, total_toxic) + g_test_term(clean, total_clean)
    candidates = counts.where(
        (toxic / total_toxic >= MIN_LIFT * clean / total_clean)
        & (evidence >= MIN_EVIDENCE)
    )
    top_cues = (
        candidates.select("word", evidence.alias("evidence"))
        .orderBy(desc("evidence"), "word")
        .limit(max_cues)
    )
    words, evidence_scores = top_cues.toArrow().columns
    return words.combine_chunks(), evidence_scores.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sentences in _iter_sentence_batches(batches):
        words = sentences.vocabulary()
        sentence_indices, word_indices = sentences.occurrences(words)
        document_indices, word_indices = _distinct_pairs(
            sentences.document[sentence_indices], word_indices
        )
        labels = batch["label"].to_numpy()[document_indices]
        clean, toxic = (
            np.bincount(word_indices[labels == value], minlength=len(words))
            for value in (0, 1)
        )
        yield pa.record_batch({"word": words, "toxic": toxic, "clean": clean})


def _extract_cues(
    batches: Iterator[pa.RecordBatch], cues: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch, sentences in _iter_sentence_batches(batches):
        sentence_indices, cue_indices = sentences.occurrences(cues)
        positions_in_document = (
            sentence_indices - sentences.bounds[sentences.document[sentence_indices]]
        )
        hits = sentences.by_document(
            sentence_indices, sentence=positions_in_document, cue=cue_indices
        )
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "label": batch["label"],
                "n_sentences": np.diff(sentences.bounds),
                "hits": hits,
            }
        )


def _score(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, sentence_threshold: float
) -> Iterator[pa.RecordBatch]:
    model: ToxicityModel = shared.value
    for batch, sentences in _iter_sentence_batches(batches):
        sentence_indices, cue_indices = sentences.occurrences(model.cues)
        logits = model.bias + np.bincount(
            sentence_indices, model.weights[cue_indices], len(sentences.texts)
        )
        hazards = np.bincount(
            sentences.document, np.logaddexp(0, logits), len(batch)
        ).astype(float)

        toxic_indices = np.flatnonzero(sigmoid(logits) >= sentence_threshold)
        offsets = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(sentences.texts).to_numpy())]
        )
        start = (
            offsets[toxic_indices]
            - offsets[sentences.bounds[sentences.document[toxic_indices]]]
        )
        end = (
            start
            + pc.utf8_length(
                pc.ascii_rtrim_whitespace(sentences.texts.take(toxic_indices))
            ).to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": -np.expm1(-hazards),
                "n_sentences": np.diff(sentences.bounds),
                "offending": sentences.by_document(
                    toxic_indices,
                    start=start,
                    end=end,
                    score=sigmoid(logits[toxic_indices]),
                ),
            }
        )
