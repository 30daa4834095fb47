"""SimHash fingerprints as column expressions, and a multi-index for exact Hamming radius search.

Bit i of a fingerprint is set if the features whose hash has bit i set carry more than half the total weight.
The 60 tallies are packed four per long, so they are summed and compared in 15 operations instead of 60.
Tallies are additive, so a window's tallies are the difference of two prefix sums.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    flatten,
    lit,
    shiftright,
    transform,
    when,
)

TALLY_BITS, TALLIES_PER_LONG = 15, 4
FINGERPRINT_BITS = TALLY_BITS * TALLIES_PER_LONG
# The maximum total weight that can be summed and fingerprinted without overflow.
MAX_TOTAL_WEIGHT = 2 ** (TALLY_BITS - 1) - 1
_TALLY_LOW_BIT_MASK = sum(1 << TALLY_BITS * tally for tally in range(TALLIES_PER_LONG))


def feature_tallies(feature_hash: Column, weight: Column) -> list[Column]:
    """Return one feature's packed tallies: its integer ``weight`` for each bit that is set in its hash."""
    return [
        shiftright(feature_hash, shift).bitwiseAND(_TALLY_LOW_BIT_MASK) * weight
        for shift in range(TALLY_BITS)
    ]


def fingerprint(tallies: Column, total_weight: Column) -> Column:
    """Compute the SimHash fingerprint from ``tallies``, the element-wise sum of :func:`feature_tallies`."""
    # Adding this bias sets a tally's high bit if and only if the tally exceeds half the total weight.
    bias = (MAX_TOTAL_WEIGHT - shiftright(total_weight, 1)) * _TALLY_LOW_BIT_MASK
    high_bit_mask = _TALLY_LOW_BIT_MASK << TALLY_BITS - 1
    return aggregate(
        tallies,
        lit(0).cast("bigint"),
        lambda acc, packed: shiftright(acc, 1).bitwiseOR(
            (packed + bias).bitwiseAND(high_bit_mask)
        ),
    )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits in at least one block.
    The indexed side gets a key for every block value within that distance of its own, so an equi-join on
    the keys finds all such pairs.
    """

    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if FINGERPRINT_BITS % self.blocks:
            raise ValueError(f"The number of blocks must divide {FINGERPRINT_BITS}.")

    def probe_keys(self, bits: Column) -> Column:
        """Return one join key per block: the block index followed by the block's bits."""
        return array(
            *(
                self._block(bits, block) + (block << self._width)
                for block in range(self.blocks)
            )
        )

    def index_keys(self, bits: Column) -> Column:
        """Return the join keys of all block values within ``radius // blocks`` bits of this fingerprint's blocks."""
        flip_masks = [
            sum(1 << bit for bit in flipped_bits)
            for distance in range(self.radius // self.blocks + 1)
            for flipped_bits in combinations(range(self._width), distance)
        ]
        return flatten(
            transform(
                self.probe_keys(bits),
                lambda key: transform(
                    lit(flip_masks), lambda mask: key.bitwiseXOR(mask)
                ),
            )
        )

    def is_match(self, key: Column, left: Column, right: Column) -> Column:
        """Check whether two fingerprints joined on ``key`` are within the radius; true for only one key per pair."""
        difference = left.bitwiseXOR(right)
        matching_blocks = (
            when(
                bit_count(self._block(difference, block)) <= self.radius // self.blocks,
                block,
            )
            for block in range(self.blocks)
        )
        return (bit_count(difference) <= self.radius) & (
            shiftright(key, self._width) == coalesce(*matching_blocks)
        )

    @property
    def _width(self) -> int:
        return FINGERPRINT_BITS // self.blocks

    def _block(self, bits: Column, block: int) -> Column:
        return shiftright(bits, block * self._width).bitwiseAND(2**self._width - 1)
