"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Approximate bytes of text that a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2**20


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""
    payload = cloudpickle.dumps(model)

    class PickledModel:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (payload,)

    return SparkSession.active().sparkContext.broadcast(PickledModel())


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(np.cumsum(sizes) // SLICE_BYTES))
    )


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each pair of ``starts`` and ``stops``."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)


class TextBuffer:
    """A batch of texts as one contiguous UTF-8 buffer, for vectorised splitting. Nulls become empty strings."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def cut(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split before each byte position and between texts. Return the non-empty segments and their text indices."""
        is_split = np.zeros(len(self.data) + 1, dtype=bool)
        is_split[positions] = is_split[self.bounds] = True
        offsets = np.flatnonzero(is_split)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return segments, np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(offsets, self.bounds)),
        )
