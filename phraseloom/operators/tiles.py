"""Partition search postings into *tiles* of bounded size so that each candidate pair is compared once.

The postings of a skewed term are split into blocks, and a tile is a pair of blocks. Two optimizations
reduce the number of tiles without losing any matches:

* A pair's cosine similarity is at most ``sqrt(e1 * e2)``, where ``e`` is a vector's suffix energy (its squared
  norm from the term onward). Postings are ordered by energy *band* and paired only with blocks that can match.
* If every row is both query and target, only one of each two symmetric tiles is built.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_values,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from phraseloom.functions import vectors
from phraseloom.functions.columns import coalesce_zero
from phraseloom.operators import joins
from phraseloom.operators.codebook import Codebook
from phraseloom.session import observe_metrics

BANDS = 16
_SIDES = ("query", "target")


def replicate_to_tiles(
    postings: DataFrame,
    keys: Sequence[str],
    min_energy: float,
    symmetric: bool,
    codebook: Codebook | None = None,
) -> DataFrame:
    """Replicate each posting to every ``tile`` of its key in which it ``is_left``, ``is_right`` or both.

    ``postings`` is read several times. Each row needs a unit ``vector``, its term's position in it (``place``), and
    a ``query`` or ``target`` id (both if ``symmetric``). A pair can match only if the product of its energies
    exceeds ``min_energy``. Packed vectors require their ``codebook``.
    """
    is_skewed = greatest(*_SIDES) > joins.TILE_SIDE
    counts = postings.groupBy(*keys).agg(*(count(side).alias(side) for side in _SIDES))
    counts, (n_keys, n_skewed) = observe_metrics(
        counts.where(is_skewed if symmetric else least(*_SIDES) > 0),
        count("*"),
        count_if(is_skewed),
    )
    if not symmetric and n_keys <= joins.BROADCAST_ROWS:
        # Drop unmatched rows before the shuffle so that a small batch never shuffles a large corpus.
        postings = postings.join(broadcast(counts), list(keys), "left_semi")
    side_flags = {
        "is_left": col("query").isNotNull(),
        "is_right": col("target").isNotNull(),
    }
    if not n_skewed:
        return postings.withColumns({"tile": lit(0), **side_flags})

    banded = postings.withColumn("_band", _energy_band(min_energy, codebook))
    skewed = joins.lookup_join(
        banded,
        joins.materialize_lookup(counts.where(is_skewed).select(*keys)),
        keys,
        "left_semi",
    )
    offsets = joins.materialize_lookup(
        skewed.groupBy(*keys).agg(
            *(_band_offsets(side).alias(f"_{side}") for side in _SIDES)
        )
    )

    band = col("_band")
    is_query = side_flags["is_left"]
    own_offsets, other_offsets = (
        when(is_query, col(f"_{a}")).otherwise(col(f"_{b}"))
        for a, b in (_SIDES, _SIDES[::-1])
    )
    position = own_offsets[band] + pmod(
        xxhash64(*_SIDES), own_offsets[band + 1] - own_offsets[band]
    )
    block = coalesce_zero(floor(position / joins.TILE_SIDE))
    other_block = col("_other")
    n_other_blocks = coalesce(
        ceil(other_offsets[BANDS - band] / joins.TILE_SIDE), lit(1)
    )
    if symmetric:
        side_flags = {"is_left": block <= other_block, "is_right": block >= other_block}
    tile = when(side_flags["is_left"], shiftleft(block, 32) + other_block).otherwise(
        shiftleft(other_block, 32) + block
    )
    return (
        joins.lookup_join(banded, offsets, keys, "left")
        .withColumn(
            "_other",
            explode(when(n_other_blocks > 0, sequence(lit(0), n_other_blocks - 1))),
        )
        .withColumns({"tile": tile, **side_flags})
        .drop("_band", "_other", "_query", "_target")
    )


def _energy_band(min_energy: float, codebook: Codebook | None) -> Column:
    """Bucket energy on a log scale from 1 down to ``min_energy``; bands summing to ``BANDS`` or more cannot match."""
    if min_energy <= 0:
        return lit(0)
    if codebook:
        energy = codebook.energy_from(col("vector"), col("place"))
    else:
        energy = (
            1 - vectors.l2_norm(F.slice(map_values("vector"), 1, col("place"))) ** 2
        )
    return least(floor(BANDS * F.log(energy) / log(min_energy)), lit(BANDS - 1)).cast(
        "int"
    )


def _band_offsets(side: str) -> Column:
    """Return each band's start offset (the count of ``side`` postings in higher-energy bands), then the total."""
    return array(
        *(
            count_if(col(side).isNotNull() & (col("_band") < band))
            for band in range(BANDS + 1)
        )
    )
