"""Exact token counts for a byte-level BPE tokenizer, without running its merges on most of the text.

A vocabulary entry doesn't always encode to one token, because the merges may never produce it. Every
entry is therefore encoded once before the job, and those that encode to their own id are recorded as
*whole tokens*. A pre-token in that set counts as 1; only the others go through BPE merging.

Texts are first split before each space followed by a non-whitespace character, and between a letter and
a punctuation mark. The pre-tokenizer always splits there too and handles each side independently, so
each distinct *chunk* is counted once and its count cached.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from phraseloom.llm.batches import TextBuffer, broadcast_model, slice_text_batch
from phraseloom.llm.expressions import text_or_empty
from phraseloom.session import ensure_parallelism

# The UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A chunk of these letters, with an optional leading space, is a single pre-token.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# Per-task cache limits: the maximum number of chunks and the maximum chunk length in characters.
REMEMBERED_CHUNKS, REMEMBERED_LENGTH = 340_000, 40


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer with its verified single-token strings and its added tokens, which are matched first."""

    tokenizer: Tokenizer
    whole_tokens: frozenset[str]
    added_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "TokenCounter":
        """Load a ``tokenizers`` JSON file from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        return cls.from_json(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @classmethod
    def from_json(cls, definition: str) -> "TokenCounter":
        """Load a tokenizer and precompute its whole tokens. Raise ``ValueError`` if counts would not be exact."""
        if not _is_plain_byte_level_bpe(json.loads(definition)):
            raise ValueError(
                "Only byte-level BPE without normalizer, prefix space or dropout can be counted."
            )
        tokenizer = Tokenizer.from_str(definition)
        tokenize = tokenizer.model.tokenize
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        whole_tokens = frozenset(
            text
            for text, token_id in vocabulary.items()
            if [token.id for token in tokenize(text)] == [token_id]
        )
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return cls(
            tokenizer, whole_tokens, tuple(sorted(added_tokens, key=len, reverse=True))
        )

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the full text without adding special tokens. Null text counts as 0."""
        broadcast_counter = broadcast_model(self)

        @arrow_udf("bigint")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = _TokenCountCache(broadcast_counter.value)
            for texts in batches:
                counts = np.zeros(len(texts), dtype=np.int64)
                for row_slice in slice_text_batch(texts):
                    counts[row_slice] = cache.totals(texts[row_slice])
                yield pa.array(counts)

        return token_count(text)


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, including duplicates and null ids. Null text counts as empty."""
    return ensure_parallelism(documents.select("doc_id", "text"), "doc_id").select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )


class _TokenCountCache(dict):
    """A per-task cache of token counts by chunk, populated on first access."""

    def __init__(self, counter: TokenCounter):
        self._whole_tokens = counter.whole_tokens
        self._pre_tokenize = counter.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = counter.tokenizer.model.tokenize
        self._split_at_added = re.compile(
            "|".join(map(re.escape, counter.added_tokens)) or "(?!)"
        ).split
        self._is_plain_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        self._as_bytes = {
            ord(character): self._pre_tokenize(character)[0][0]
            for character in f" {LATIN_LETTERS}"
        }
        # An added token is never split and ends the preceding segment, so a space before it stays in that segment.
        added_tokens = [token.encode() for token in counter.added_tokens]
        self._visible = _byte_lookup_table(
            {*range(ord("!"), 256)}
            - {*WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)}
        )
        self._letters = _byte_lookup_table({*ascii_letters.encode()})
        self._marks = _byte_lookup_table(
            {*f"{punctuation}\n".encode()} - {*b"".join(added_tokens)}
        )

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        buffer = TextBuffer(texts)
        is_visible = np.append(self._visible[buffer.data], False)
        is_visible[buffer.bounds] = False
        is_boundary = (buffer.data == ord(" ")) & is_visible[1:]
        is_boundary[1:] |= (
            self._letters[buffer.data[:-1]] & self._marks[buffer.data[1:]]
        )
        chunks, text_indices = buffer.cut(np.flatnonzero(is_boundary))
        encoded_chunks = chunks.dictionary_encode()
        counts = np.fromiter(
            map(
                self.__getitem__,
                encoded_chunks.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.int64,
        )
        return np.bincount(
            text_indices, counts[encoded_chunks.indices.to_numpy()], len(texts)
        )

    def __missing__(self, chunk: str) -> int:
        if self._is_plain_word(chunk):
            count = 0
            pre_tokens = [chunk.translate(self._as_bytes)]
        else:
            parts = self._split_at_added(chunk)
            count = len(parts) - 1
            pre_tokens = [
                token for part in parts for token, _ in self._pre_tokenize(part)
            ]
        for pre_token in pre_tokens:
            count += (
                1 if pre_token in self._whole_tokens else len(self._merge(pre_token))
            )
        if len(self) == REMEMBERED_CHUNKS:
            self.clear()
        if len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = count
        return count


def _byte_lookup_table(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            definition["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r" |^\w+$", token["content"])
            for token in definition["added_tokens"]
        )
    )
