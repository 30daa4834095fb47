"""Compute word shingle sets for a batch of texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields
    one shingle containing all of them; a null text or one without words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    is_word = codes != pc.index(words.dictionary, "").as_py()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[codes[is_word]]
    text_indices = word_lists.value_parent_indices().to_numpy()[is_word]

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    n_words = np.bincount(text_indices, minlength=len(texts))
    pad_width = width - 1
    padded = np.zeros(len(hashes) + pad_width * (len(texts) + 1), dtype=np.uint64)
    padded[np.arange(len(hashes)) + pad_width * text_indices] = hashes
    shingles = np.zeros(len(padded) - pad_width, dtype=np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)

    starts = np.cumsum(n_words + pad_width) - (n_words + pad_width)
    stops = starts + np.maximum(n_words - pad_width, np.minimum(n_words, 1))
    return [
        _deduplicate_sorted(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts, stops, strict=True)
    ]


def set_key(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit digest of a shingle set, or None if the set is empty."""
    return xxh3_128_digest(shingles) if len(shingles) else None


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
