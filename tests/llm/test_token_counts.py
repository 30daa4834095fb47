"""Tests that the optimised token counter exactly matches counts from the ``tokenizers`` library."""

import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from phraseloom.llm import batches, queries, recipe, token_counts
from phraseloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    TEXTS_SCHEMA,
    create_df_with_conflicting_columns,
    prose,
    read,
)
from tests.support import assert_same_rows, create_df

FRAGMENTS = [
    *(" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x00", "\x1c", "\x7f"),
    *("\x85", "\xa0", "\u1680", "\u2003", "\u3000"),
    *(
        "'s",
        "'",
        "'LL",
        "s",
        "the",
        "The",
        "ab",
        "c",
        "é",
        "e\u0301",
        "ß",
        "×",
        "«",
        "—",
        "語",
        "あ",
        "😀",
        "\U00031350",
    ),
    *("7", "2024", "²", ".", "!!", "$", "<", "<|endoftext|>", "<|endoftext", "Ġ"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE))
    )


def compute_expected_rows(tokenizer, rows):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (i, len((text or "").encode()), len(encoding))
        for (i, text), encoding in zip(rows, encodings, strict=True)
    ]


def generate_texts(count):
    rng = Random(0)
    return [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))) for i in range(count)
    ]


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, library):
    rows = list(
        read(sample_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in compute_expected_rows(library, rows)],
    )


def test_handles_edge_case_texts_with_small_cache_and_batches(
    spark, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "REMEMBERED_CHUNKS", 50)
    monkeypatch.setattr(batches, "SLICE_BYTES", 3000)
    rows = [
        *generate_texts(20_000),
        (None, None),
        (1, ""),
        (1, ""),
        (-1, prose(0, 200_000)),
        (-2, "ab" * 50_000),
    ]
    assert_same_rows(
        count_tokens(
            create_df_with_conflicting_columns(spark, TEXTS_SCHEMA, rows),
            recipe.load_token_counter(),
        ),
        compute_expected_rows(library, rows),
    )
    assert (
        count_tokens(
            create_df(spark, TEXTS_SCHEMA, []), recipe.load_token_counter()
        ).count()
        == 0
    )


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges(spark):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc", "ĠĠ"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c"), ("Ġ", "Ġ")]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|endoftext|>"])
    counter = TokenCounter.from_json(tokenizer.to_str())
    assert set(vocab) - counter.whole_tokens == {"abc"}
    rows = [(-1, "abc"), (-2, "a  <|endoftext|>"), *generate_texts(3000)]
    assert_same_rows(
        count_tokens(create_df(spark, TEXTS_SCHEMA, rows), counter),
        compute_expected_rows(tokenizer, rows),
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file("word_bpe_49k.json")
