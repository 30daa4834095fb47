"""An exact Jaccard similarity self-join within a single task, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017):

* *Index-level skipping.* Each posting list is split into blocks by set size, each sorted by the token's
  position in the set. A probe scans only blocks that pass the size filter, and stops at the first entry
  in each whose position is too late to reach the required overlap.
* *Answer-level skipping.* A set that is very similar to one whose overlaps are known is neither probed
  nor verified. Its overlaps are derived incrementally from the few tokens in which the two differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from phraseloom.llm.batches import concat_ranges, run_bounds

# At or above this Jaccard similarity, updating overlaps incrementally is much cheaper than recomputing them.
MIN_DERIVATION_SIMILARITY = Fraction(7, 10)


@dataclass(frozen=True)
class RankedSets:
    """Sets sorted by ascending size, with their tokens in a shared global order.

    Tokens unique to one set sort first and are omitted, so a set's size may exceed the length of
    ``tokens[bounds[i]:bounds[i + 1]]``. ``is_entry`` marks the tokens to join on.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray
    is_entry: np.ndarray


class SkippingJoin:
    """Finds pairs with Jaccard similarity of at least ``threshold`` whose first common token is marked ``is_entry``."""

    def __init__(self, sets: RankedSets, threshold: Fraction):
        self._sizes = sets.sizes
        self._bounds = sets.bounds
        self._is_entry = sets.is_entry
        self._threshold = threshold
        set_ids = np.repeat(np.arange(len(sets.sizes)), np.diff(sets.bounds))
        token_order = np.argsort(sets.tokens)
        self._holders = set_ids[token_order]
        self._holder_bounds = run_bounds(sets.tokens[token_order])
        self._tokens = np.empty_like(token_order)
        self._tokens[token_order] = np.repeat(
            np.arange(len(self._holder_bounds) - 1), np.diff(self._holder_bounds)
        )
        self._marks = np.zeros(len(self._holder_bounds), dtype=bool)

        entries = np.flatnonzero(sets.is_entry)
        set_ids = set_ids[entries]
        positions = sets.sizes[set_ids] - (sets.bounds[set_ids + 1] - entries)
        self._index = _BlockIndex(
            self._tokens[entries], sets.sizes[set_ids], positions, set_ids, threshold
        )

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with its matches among the preceding sets. The first set is skipped."""
        is_processed = np.zeros(len(self._sizes), dtype=bool)
        is_processed[:1] = True
        for pivot in reversed(range(len(self._sizes))):
            if is_processed[pivot]:
                continue
            candidates = self._probe(pivot)
            overlaps = self._verify(pivot, candidates)
            matches = candidates[
                self._reach(self._threshold, pivot, candidates, overlaps)
            ]
            yield pivot, self._met_first_here(pivot, matches)

            derivable_ids = candidates[
                self._reach(MIN_DERIVATION_SIMILARITY, pivot, candidates, overlaps)
                & ~is_processed[candidates]
            ]
            is_processed[derivable_ids] = True
            if len(derivable_ids):
                yield from self._derive(pivot, derivable_ids)

    def _probe(self, probe: int) -> np.ndarray:
        start, stop = self._bounds[probe : probe + 2]
        entries = start + np.flatnonzero(self._is_entry[start:stop])
        candidates = self._index.probe(
            self._tokens[entries], stop - entries, self._sizes[probe]
        )
        return np.flatnonzero(np.bincount(candidates)[:probe])

    def _verify(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        starts = self._bounds[candidates]
        stops = self._bounds[candidates + 1]
        is_common = self._is_among(
            self._tokens[concat_ranges(starts, stops)], self._tokens_of(probe)
        )
        return np.diff(np.cumsum(is_common)[np.cumsum(stops - starts) - 1], prepend=0)

    def _derive(
        self, pivot: int, derivable_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Derive matches from the pivot's overlaps with all sets, since a similar set may match ones the pivot misses."""
        pivot_tokens = self._tokens_of(pivot)
        pivot_overlaps = self._count_holders(pivot_tokens)
        for set_id in derivable_ids:
            tokens = self._tokens_of(set_id)
            preceding_ids = np.arange(set_id)
            added = tokens[~self._is_among(tokens, pivot_tokens)]
            removed = pivot_tokens[~self._is_among(pivot_tokens, tokens)]
            overlaps = (
                pivot_overlaps
                + self._count_holders(added)
                - self._count_holders(removed)
            )[:set_id]
            matches = preceding_ids[
                self._reach(self._threshold, set_id, preceding_ids, overlaps)
            ]
            yield set_id, self._met_first_here(set_id, matches)

    def _met_first_here(self, probe: int, matches: np.ndarray) -> np.ndarray:
        """Keep matches whose first token in common with ``probe`` is marked ``is_entry``; other tasks emit the rest."""
        is_pending = np.zeros(len(self._sizes), dtype=bool)
        is_pending[matches] = True
        local_matches = [matches[:0]]
        n_pending = len(matches)
        offset = self._bounds[probe]
        while n_pending:
            token = self._tokens[offset]
            postings = self._holders[
                self._holder_bounds[token] : self._holder_bounds[token + 1]
            ]
            resolved = postings[is_pending[postings]]
            is_pending[resolved] = False
            if self._is_entry[offset]:
                local_matches.append(resolved)
            n_pending = n_pending - len(resolved)
            offset = offset + 1
        return np.concatenate(local_matches)

    def _reach(
        self,
        similarity: Fraction,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return overlaps * similarity.denominator >= union_sizes * similarity.numerator

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        offsets = concat_ranges(
            self._holder_bounds[tokens], self._holder_bounds[tokens + 1]
        )
        return np.bincount(self._holders[offsets], minlength=len(self._sizes))

    def _is_among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marks[other_tokens] = True
        is_member = self._marks[tokens]
        self._marks[other_tokens] = False
        return is_member


class _BlockIndex:
    """An inverted index whose posting lists are split into blocks by set size, each sorted by token position."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        set_ids: np.ndarray,
        threshold: Fraction,
    ):
        self._threshold = threshold
        self._share = threshold / (1 + threshold)
        order = np.lexsort((positions, sizes, tokens))
        # A set is only probed by sets at least as large, so the overlap required at equal size is a lower bound.
        order = order[
            positions[order]
            <= sizes[order] - _ceil_times(self._share, 2 * sizes[order])
        ]
        token_and_size = tokens[order] << 32 | sizes[order]
        bounds = run_bounds(token_and_size)
        self._starts = bounds[:-1]
        self._blocks = token_and_size[bounds[:-1]]
        self._block_and_position = (
            np.repeat(np.arange(len(self._blocks)), np.diff(bounds)) << 32
            | positions[order]
        )
        self._owners = set_ids[order]

    def probe(
        self, tokens: np.ndarray, suffix_lengths: np.ndarray, size: int
    ) -> np.ndarray:
        """Return candidate sets no larger than ``size``, given the length of the probe's suffix starting at each token."""
        min_size = _ceil_times(self._threshold, size)
        max_sizes = np.clip(
            suffix_lengths * self._share.denominator // self._share.numerator - size,
            min_size - 1,
            size,
        )
        blocks = concat_ranges(
            np.searchsorted(self._blocks, tokens << 32 | min_size),
            np.searchsorted(self._blocks, tokens << 32 | max_sizes, side="right"),
        )
        block_sizes = self._blocks[blocks] % 2**32
        max_positions = block_sizes - _ceil_times(self._share, size + block_sizes)
        stops = np.searchsorted(
            self._block_and_position, blocks << 32 | max_positions, side="right"
        )
        return self._owners[concat_ranges(self._starts[blocks], stops)]


def _ceil_times(fraction: Fraction, counts: np.ndarray | int) -> np.ndarray | int:
    return -(-counts * fraction.numerator // fraction.denominator)
