"""Test tokenization, stemming and language maps on known examples and generated words."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from phraseloom.functions import analysis, languages, stemming
from tests.plain import text
from tests.support import create_df

# Examples from Porter's paper, with all stemming steps applied.
EXPECTED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "feed": "feed",
    "agreed": "agre",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "hopping": "hop",
    "falling": "fall",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "vietnamization": "vietnam",
    "hopefulness": "hope",
    "adoption": "adopt",
    "replacement": "replac",
    "generalizations": "gener",
    "oscillators": "oscil",
    "rate": "rate",
    "roll": "roll",
}


def apply_column_function(spark, function, values):
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


def test_stems_match_published_examples(spark):
    assert (
        apply_column_function(spark, analysis.term_of_word, EXPECTED_STEMS)
        == EXPECTED_STEMS
    )


def test_stems_of_generated_words_match_reference_stemmer(spark):
    rng = random.Random(1)
    suffixes = [
        *stemming.STEP_1A,
        *stemming.STEP_2,
        *stemming.STEP_3,
        *stemming.STEP_4,
        "eed",
        "y",
        "e",
        "ll",
        "at",
    ]
    endings = ["", "", "s", "ed", "ing"]
    roots = (
        "".join(rng.choices("aeyybltswxdzé", k=rng.randint(1, 6)))
        for _ in range(30_000)
    )
    words = {
        root + rng.choice(["", rng.choice(suffixes)]) + rng.choice(endings)
        for root in roots
    }
    assert apply_column_function(spark, analysis.term_of_word, words) == {
        word: text.stem(word) for word in words
    }


def test_terms_preserve_order_duplicates_and_markup(spark):
    expected = {
        "The user's <xref>Policies</xref> were running on v2, node.example": "user xref polici xref were run".split(),
        "It's a no": [],
        "設定 us": ["設", "定", "us"],
        None: [],
    }
    assert apply_column_function(spark, analysis.terms, expected) == expected


def test_upsert_texts_merges_language_maps(spark):
    rows = [
        ({"en": "a", "de": "b"}, {"de": "c", "fr": "d"}),
        (None, {"de": "c"}),
        ({"en": "a"}, None),
    ]
    df = create_df(spark, "txt map<string,string>, updates map<string,string>", rows)
    merged = [
        row[0]
        for row in df.select(
            languages.upsert_texts(col("txt"), col("updates"))
        ).collect()
    ]
    assert merged == [{"en": "a", "de": "c", "fr": "d"}, {"de": "c"}, {"en": "a"}]


def test_missing_language_returns_null_unless_strict(spark):
    df = create_df(spark, "txt map<string,string>", [({"en": "a"},)])
    assert df.select(languages.get_language_text(col("txt"), "ja")).first()[0] is None
    with pytest.raises(SparkRuntimeException, match="no text in language ja"):
        df.select(languages.get_language_text(col("txt"), "ja", strict=True)).collect()
