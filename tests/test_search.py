"""Compare cosine search with a brute-force reference, lowering size limits so small inputs cover every code path."""

import random
from collections import Counter
from itertools import product

import pytest

from phraseloom.operators import families, joins, scoring, search, similarity
from phraseloom.operators.matching import Matcher
from phraseloom.operators.similarity import SimilaritySettings
from phraseloom.operators.tiles import replicate_to_tiles
from phraseloom.operators.weighting import TermModel
from tests.plain import text
from tests.support import assert_same_rows, create_df, to_tuples

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
LIMIT_OVERRIDES = {
    "crowded terms": [
        (joins, "TILE_SIDE", 4),
        (joins, "ROWS_PER_SALT", 9),
        (scoring, "PRODUCTS_AT_ONCE", 30),
    ],
    "large tiles": [
        (joins, "TILE_SIDE", 24),
        (scoring, "LARGE_TILE_ROWS", 8),
        (scoring, "MAX_DENSE_TERMS", 20),
    ],
    "too many terms to broadcast": [
        (joins, "TILE_SIDE", 16),
        (joins, "BROADCAST_ROWS", 3),
    ],
    "long vectors": [(joins, "TILE_SIDE", 16), (search, "MAX_CARRIED_TERMS", 3)],
}


@pytest.fixture(params=LIMIT_OVERRIDES)
def low_limits(request, spark, monkeypatch):
    for module, name, value in LIMIT_OVERRIDES[request.param]:
        monkeypatch.setattr(module, name, value)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "37")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


@pytest.fixture(scope="module")
def term_lists():
    """Generate tokenized sentences from a small vocabulary to force tied scores. One third are identical."""
    rng = random.Random(3)
    vocabulary = [f"t{rank}" for rank in range(30)]
    weights = [1 / (rank + 3) for rank in range(30)]
    sentences = [
        (
            ["t0", "t9"]
            if n % 3 == 0
            else rng.choices(vocabulary, weights, k=rng.randint(0, 7))
        )
        for n in range(300)
    ]
    return dict(zip(rng.sample(range(-50, 999), len(sentences)), sentences))


@pytest.fixture(scope="module")
def shelves(term_lists):
    """Map each sentence ID to a group, assigning the lowest IDs to the same group."""
    return {sid: "low" if sid < 300 else f"shelf {sid % 4}" for sid in term_lists}


@pytest.fixture(scope="module")
def vectors(spark, term_lists, shelves):
    rows = [(sid, shelves[sid], terms) for sid, terms in term_lists.items()]
    sentences_df = create_df(
        spark, "sid bigint, shelf string, terms array<string>", rows
    )
    return TermModel.fit(sentences_df).unit_vectors(sentences_df)


@pytest.fixture(scope="module")
def partners(term_lists):
    return text.compute_similarities(text.unit_vectors(term_lists), 0.3)


def test_top_k_neighbours(vectors, partners, low_limits):
    assert_same_rows(
        similarity.most_similar(vectors, "sid"), text.get_top_k_rows(partners)
    )


def test_top_k_neighbours_with_packed_vectors(spark, term_lists, partners, low_limits):
    sentences_df = create_df(
        spark, "sid bigint, terms array<string>", term_lists.items()
    )
    assert_same_rows(
        similarity.similar_sentences(sentences_df), text.get_top_k_rows(partners)
    )


def test_each_similar_pair_is_returned_once(vectors, partners, low_limits):
    expected = [
        (sid, other_sid, sim, 1, 1)
        for sid, neighbours in partners.items()
        for other_sid, sim in neighbours
        if sid < other_sid
    ]
    assert_same_rows(
        similarity.find_similar_text_pairs(
            vectors.selectExpr("*", "sid AS own"), "own"
        ),
        expected,
    )


def test_per_tile_spanning_forests_preserve_clusters(vectors, partners, low_limits):
    clusters = {sid: {sid} for sid in partners}
    for sid, neighbours in partners.items():
        merged = clusters[sid].union(
            *(clusters[other_sid] for other_sid, sim in neighbours if sim > 0.85)
        )
        clusters |= dict.fromkeys(merged, merged)
    sids_df = create_df(
        vectors.sparkSession, "sid bigint", [(sid,) for sid in partners]
    )
    expected = [(sid, min(cluster), len(cluster)) for sid, cluster in clusters.items()]
    assert_same_rows(families.group_similar_sentences(sids_df, vectors, 0.85), expected)


def test_top_k_neighbours_from_other_groups(vectors, partners, shelves, low_limits):
    cross_group = {
        sid: [p for p in neighbours if shelves[p[0]] != shelves[sid]]
        for sid, neighbours in partners.items()
    }
    expected = [
        (sid, rank, shelves[sid], other_sid, shelves[other_sid], sim)
        for sid, rank, other_sid, sim in text.get_top_k_rows(cross_group)
    ]
    assert_same_rows(
        similarity.most_similar_elsewhere(vectors, "sid", "shelf"), expected
    )


def test_matches_are_restricted_to_scope(vectors, partners, shelves, low_limits):
    queries_df = vectors.where("sid % 3 = 0")
    targets_df = vectors.where("sid % 3 != 0").withColumnRenamed("sid", "target")
    query_ids = (sid for sid in partners if sid % 3 == 0)
    candidates = {
        sid: [p for p in partners[sid] if p[0] % 3 and shelves[p[0]] == shelves[sid]]
        for sid in query_ids
    }
    assert_same_rows(
        similarity.best_matches(queries_df, targets_df, scope=["shelf"]).drop("shelf"),
        text.get_top_k_rows(candidates),
    )


def test_vectors_shared_across_scopes_can_be_passed_separately(
    vectors, partners, low_limits
):
    keys_df = vectors.selectExpr("sid", "explode(array(2, 3, 5)) AS step", "vector_key")
    queries_df = keys_df.where("sid % step != 0")
    targets_df = keys_df.where("sid % step = 0").withColumnRenamed("sid", "target")
    query_keys = ((sid, step) for sid in partners for step in (2, 3, 5) if sid % step)
    candidates = {
        (sid, step): [p for p in partners[sid] if p[0] % step == 0]
        for sid, step in query_keys
    }
    expected = [(*query, *match) for query, *match in text.get_top_k_rows(candidates)]
    assert_same_rows(
        similarity.best_matches(
            queries_df, targets_df, scope=["step"], vectors=vectors
        ),
        expected,
    )


@pytest.mark.parametrize(
    "settings",
    [SimilaritySettings(0, 0.0, 40), SimilaritySettings(12, 0.9, 1)],
    ids=str,
)
def test_custom_similarity_settings(spark, term_lists, settings):
    sentences_df = create_df(
        spark, "sid bigint, terms array<string>", term_lists.items()
    )
    exact_similarities = text.compute_similarities(
        text.unit_vectors(term_lists, settings.min_occurrence), settings.threshold
    )
    actual_df = similarity.similar_sentences(sentences_df, "sid", settings)
    assert_same_rows(
        actual_df, text.get_top_k_rows(exact_similarities, settings.list_length)
    )


def test_multi_megabyte_sentence_is_matched_without_truncation(spark):
    words = ["".join(letters) for letters in product("bcfhjkmpqvwxz", repeat=3)]
    long_sentence = " ".join(words * 300)
    rows = [
        (1, {"en": long_sentence}),
        (2, {"en": " ".join(words[-1000:])}),
        (3, {"en": " ".join(words[:-1000])}),
    ]
    matcher = Matcher.fit(create_df(spark, "sid bigint, txt map<string,string>", rows))
    matches_df = matcher.match(
        create_df(spark, "request_id bigint, text string", [(7, long_sentence)])
    )
    overlap_ratios = {1: 1.0, 3: 1 - 1000 / len(words), 2: 1000 / len(words)}
    expected = [
        (7, rank, sid, round(overlap_ratios[sid] ** 0.5, 6))
        for rank, sid in enumerate(overlap_ratios, 1)
    ]
    assert_same_rows(matches_df.drop("matched_text"), expected)


def test_settings_reject_out_of_range_threshold():
    with pytest.raises(ValueError, match="out of range"):
        SimilaritySettings(threshold=1.5)


def test_approximate_search_is_independent_of_vector_length_limit(
    vectors, partners, monkeypatch
):
    baseline = to_tuples(similarity.most_similar(vectors, "sid", complete_above=0.8))
    monkeypatch.setattr(search, "MAX_CARRIED_TERMS", 3)
    assert_same_rows(
        similarity.most_similar(vectors, "sid", complete_above=0.8), baseline
    )
    assert set(baseline) != set(text.get_top_k_rows(partners))


def test_threshold_sweep_aggregates_per_tile_neighbour_counts(
    vectors, partners, low_limits
):
    def compute_totals(percent):
        counts = [
            sum(sim > percent / 100 for _, sim in neighbours)
            for neighbours in partners.values()
        ]
        return (
            percent,
            sum(counts) // 2,
            sum(map(bool, counts)),
            sum(min(count, 5) for count in counts),
        )

    assert_same_rows(
        similarity.threshold_sweep(vectors, [30, 60, 100]),
        map(compute_totals, [30, 60, 100]),
    )


def create_skewed_postings(spark, squared_suffix_norms):
    """Create postings for one hot term, given each vector's squared norm from that term onward."""
    rows = [
        ("hot", n, n, {n + 1: (1 - squared_norm) ** 0.5, 0: squared_norm**0.5}, 1)
        for n, squared_norm in enumerate(squared_suffix_norms)
    ]
    return create_df(
        spark,
        "term string, query bigint, target bigint, vector map<bigint,double>, place int",
        rows,
    )


def test_hot_term_is_split_into_triangular_grid_of_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    tiled_rows = replicate_to_tiles(
        create_skewed_postings(spark, [1.0] * 1000), ["term"], 0.09, symmetric=True
    ).collect()
    left_counts, right_counts = (
        Counter(row.tile for row in tiled_rows if row[side])
        for side in ("is_left", "is_right")
    )
    diagonal_tiles = {row.tile for row in tiled_rows if row.is_left and row.is_right}
    assert max([*left_counts.values(), *right_counts.values()]) < 2 * joins.TILE_SIDE
    assert (
        sum(
            left_counts[tile]
            * right_counts[tile]
            * (1 if tile in diagonal_tiles else 2)
            for tile in left_counts
        )
        == 1000 * 1000
    )
    assert len(tiled_rows) == 1000 * 1000 // joins.TILE_SIDE


def test_low_norm_posting_pairs_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 50)
    tiled_df = replicate_to_tiles(
        create_skewed_postings(spark, [0.2] * 950 + [1.0] * 50),
        ["term"],
        0.09,
        symmetric=True,
    )
    assert tiled_df.count() == 950 + 50 * 1000 // joins.TILE_SIDE
