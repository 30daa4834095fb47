"""Test the trained models against held-out labels, a baseline and an exact decomposition."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer

from phraseloom.operators import clustering
from phraseloom.operators.clustering import cluster_vectors
from phraseloom.operators.corpus import topic_vectors
from phraseloom.operators.latent_space import fit_loadings
from phraseloom.operators.matching import fit_corpus_vectors
from phraseloom.operators.weighting import pooled_vectors
from phraseloom.plans import models
from phraseloom.queries import learning
from phraseloom.queries.definitions import get_sql_definition
from phraseloom.sources.journal import Journal
from phraseloom.sources.tables import CORPUS_SENTENCES
from tests.plain import text
from tests.support import (
    assert_same_rows,
    read_english_texts,
    create_df,
    read_records,
    run_sql,
    to_tuples,
)


def to_matrix(vectors, terms):
    columns = {term: column for column, term in enumerate(terms)}
    matrix = np.zeros((len(vectors), len(columns)))
    for row, vector in enumerate(vectors):
        matrix[row, [columns[term] for term in vector]] = list(vector.values())
    return matrix


def compute_centroid_cosines(matrix, clusters):
    centroids = np.array(
        [matrix[np.equal(clusters, cluster)].mean(axis=0) for cluster in clusters]
    )
    return (matrix * centroids).sum(axis=1) / np.linalg.norm(centroids, axis=1)


def test_every_topic_gets_a_split_and_a_guide_seen_in_training(spark, data_dir):
    versions = defaultdict(lambda: defaultdict(set))
    for row in read_records(data_dir, "corpus_sentences"):
        versions[row.uri][row.doc_id].add(row.guide)
    expected = []
    for uri, guides in versions.items():
        guide = min(guides[max(guides)] - {None}, default=None)
        expected.append(
            (
                uri,
                (
                    "unlabelled"
                    if guide is None
                    else "train" if max(guides) % 5 else "test"
                ),
                guide,
            )
        )
    predictions_df = learning.classify_topic_guides(spark, data_dir)
    assert_same_rows(predictions_df.drop("predicted_guide"), expected)
    train_labels = {guide for _, split, guide in expected if split == "train"}
    assert {row.predicted_guide for row in predictions_df.collect()} <= train_labels


def test_classifier_beats_majority_class_baseline_on_held_out_topics(
    spark, large_dir, tmp_path
):
    journal = Journal(spark, str(tmp_path))
    predictions = models.classify_guides(
        CORPUS_SENTENCES.read(spark, large_dir), journal
    ).collect()
    majority_class = Counter(
        row.guide for row in predictions if row.split == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in predictions if row.split == "test"]
    accuracy = np.mean([row.predicted_guide == row.guide for row in test_rows])
    assert len(test_rows) >= 100
    assert accuracy >= np.mean([row.guide == majority_class for row in test_rows]) + 0.3
    assert_same_rows(
        journal.read("accuracy").where("split = 'test'"),
        [("test", len(test_rows), float(accuracy))],
    )


def test_cluster_cohesion_beats_round_robin_baseline(spark, data_dir):
    vectors = defaultdict(dict)
    for uri, term, weight in to_tuples(
        run_sql(data_dir, get_sql_definition("topic_weights"))
    ):
        vectors[uri][term] = weight
    latest_doc_ids = {
        row.uri: row.doc_id
        for row in sorted(
            read_records(data_dir, "corpus_sentences"), key=lambda row: row.doc_id
        )
    }
    assignments = {
        row.uri: row for row in learning.cluster_topics(spark, data_dir).collect()
    }
    assert assignments.keys() == latest_doc_ids.keys()
    assert {
        uri for uri, row in assignments.items() if row.cluster_id in range(20)
    } == vectors.keys()
    if not vectors:
        return
    uris = sorted(vectors, key=lambda uri: (latest_doc_ids[uri], uri))
    matrix = to_matrix([vectors[uri] for uri in uris], set().union(*vectors.values()))
    cosines = compute_centroid_cosines(
        matrix, [assignments[uri].cluster_id for uri in uris]
    )
    assert [assignments[uri].centre_sim for uri in uris] == pytest.approx(cosines)
    if len(uris) >= 150:
        assert (
            cosines.mean()
            >= 1.1 * compute_centroid_cosines(matrix, np.arange(len(uris)) % 20).mean()
        )


def test_topics_with_proportional_counts_share_a_cluster(spark):
    term_lists = [[f"t{i}", f"t{i}", f"t{i + 1}", f"t{i * 7 % 40}"] for i in range(40)]
    rows = [
        (f"{i}x{multiplier}", terms * multiplier)
        for i, terms in enumerate(term_lists)
        for multiplier in (1, 3)
    ]
    members_df, cells_df = pooled_vectors(
        create_df(spark, "uri string, terms array<string>", rows), "uri"
    )
    clusters = {
        row.uri: row.cluster_id
        for row in cluster_vectors(members_df, cells_df).collect()
    }
    assert members_df.select("vector_key").distinct().count() == len(term_lists)
    assert all(clusters[f"{i}x1"] == clusters[f"{i}x3"] for i in range(len(term_lists)))


def test_clustering_iterates_until_convergence(spark, sample_dir, monkeypatch):
    cohesion_scores = []
    original_compare = clustering._compare_with_centres

    def compare_and_record(*args):
        compared, norms = original_compare(*args)
        cohesion_scores.append(sum(norms))
        return compared, norms

    def assign_by_hash(cells, clusters):
        return cells.selectExpr(
            "vector_key", f"pmod(hash(vector_key), {clusters}) AS cluster_id"
        ).distinct()

    monkeypatch.setattr(clustering, "_compare_with_centres", compare_and_record)
    monkeypatch.setattr(clustering, "_first_assignment", assign_by_hash)
    cluster_vectors(
        *topic_vectors(CORPUS_SENTENCES.read(spark, sample_dir)), tolerance=0.005
    )
    *earlier_gains, final_gain = (
        after / before - 1 for before, after in pairwise(cohesion_scores[::2])
    )
    assert len(earlier_gains) >= 2 and min(earlier_gains) > 0.005 >= final_gain


def test_exported_features_are_compatible_with_spark_ml(spark, tmp_path):
    rows = [(1, ["a", "b", "b", "rare"]), (2, ["a", "b"]), (3, [])]
    models.export_features(
        create_df(spark, "sid bigint, terms array<string>", rows),
        Journal(spark, str(tmp_path)),
    )
    features_df = Journal(spark, str(tmp_path)).read("features")
    assert dict(features_df.collect()) == {
        1: SparseVector(3, {0: 0.5, 1: 1.0}),
        2: SparseVector(3, {0: 0.75, 1: 0.75}),
        3: SparseVector(3, {}),
    }
    assert list(
        features_df.select(Summarizer.max(features_df.features)).first()[0]
    ) == [0.75, 1.0, 0.0]


def test_latent_components_capture_near_optimal_energy(spark, data_dir, tmp_path):
    journal = Journal(spark, str(tmp_path))
    loadings = dict(
        models.learn_latent_space(
            CORPUS_SENTENCES.read(spark, data_dir), journal
        ).collect()
    )
    vectors = text.unit_vectors(
        {
            sid: text.terms(sentence)
            for sid, sentence in read_english_texts(data_dir).items()
        }
    )
    vectors = {sid: vector for sid, vector in vectors.items() if vector}
    assert loadings.keys() == set().union(*vectors.values())
    if not vectors:
        return
    matrix = to_matrix(vectors.values(), loadings)
    components = np.array(list(loadings.values()))
    energies = ((matrix @ components) ** 2).sum(axis=0)
    np.testing.assert_allclose(components.T @ components, np.eye(20), atol=1e-6)
    assert energies.sum() >= 0.9 * np.linalg.eigvalsh(matrix.T @ matrix)[-20:].sum()
    assert (np.diff(energies) <= 1e-6).all()
    dense_vectors = dict(journal.read("dense_vectors").collect())
    np.testing.assert_allclose(
        [dense_vectors[sid] for sid in vectors], matrix @ components, atol=1e-9
    )


def test_latent_components_are_orthonormal_for_rank_deficient_input(spark):
    rows = [(sid, {"en": "red green blue cyan"}) for sid in range(5)]
    corpus_df = spark.createDataFrame(rows, "sid long, txt map<string,string>")
    components = np.array(
        [
            row.loadings
            for row in fit_loadings(fit_corpus_vectors(corpus_df)[1]).collect()
        ]
    )
    np.testing.assert_allclose(components.T @ components, np.eye(4), atol=1e-6)
    np.testing.assert_allclose(np.abs(components[:, 0]), 0.5)
