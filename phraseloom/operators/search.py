"""Thresholded cosine similarity search that avoids an all-pairs comparison.

Candidate pairs must share a *leading term*, one of each vector's rarest terms (prefix filtering;
Bayardo, Ma and Srikant, 2007). If the squared weights from the first shared term onward sum to ``e``
(the remaining *energy*) in either of two unit vectors, their cosine is at most ``sqrt(e)``. Frequent
terms have low weights, so they rarely generate candidates, and any remaining skewed term is split into tiles.

Short vectors are replicated to each of their leading terms and scored within each tile, so their
candidate pairs are never shuffled. Long vectors are exploded into cells, one row per term, and compared with joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from phraseloom.functions import vectors
from phraseloom.functions.columns import with_pushdown_barrier, coalesce_zero
from phraseloom.operators.codebook import Codebook
from phraseloom.operators.joins import lookup_join, materialize_lookup, tiled_join
from phraseloom.operators.ordering import top_k
from phraseloom.operators.scoring import PairFilter, Tiles, best_per_query, match_struct
from phraseloom.operators.tiles import replicate_to_tiles
from phraseloom.session import materialize

# Vectors with more terms than this count as long and are compared with joins.
MAX_CARRIED_TERMS = 512
# Pruning bounds are relaxed by this amount so that rounding can't drop a valid pair.
_ROUNDING_TOLERANCE = 2 * 10**-vectors.SIMILARITY_DECIMALS
_SIM_SCALE = 10**vectors.SIMILARITY_DECIMALS


@dataclass(frozen=True)
class Search:
    """Similarity search over rows with a ``vector_key``, a unit ``vector``, and a ``query`` or ``target`` id.

    Attributes:
        threshold: Exclusive lower bound on the ``sim`` of a match.
        scope: Columns that must be equal between a query and its targets.
        apart_by: Column that must differ between a query and its targets.
        complete_above: If set, full recall is guaranteed only above this higher threshold, which is cheaper.
        cells: The vectors as ``(vector_key, length, term, band, weight)``, if the rows have no ``vector``.
        symmetric: Whether this is a self-join in which every row has both ids.
        longest: Term count of the longest vector, if known. Saves a pass over the data.
        codebook: The codebook used to pack the vectors, if any.
        query: Optional expression that derives ``query`` from ``target`` and ``vector``, to avoid shuffling it.
        scopes_share_vectors: Whether the same vectors recur across a few scopes, which are then shuffled together.

    Prepare the rows with :meth:`indexed`, then materialize them, since they are read several times.
    Ids are shuffled with every posting and should be small.
    """

    threshold: float
    scope: Sequence[str] = ()
    apart_by: str | None = None
    complete_above: float | None = None
    cells: DataFrame | None = None
    symmetric: bool = False
    longest: int | None = None
    codebook: Codebook | None = None
    query: Column | None = None
    scopes_share_vectors: bool = False

    @property
    def owner(self) -> list[str]:
        """The key columns that identify a query."""
        home_cols = ["home"] if self.codebook else []
        return [
            *home_cols,
            "query",
            *self.scope,
            *([self.apart_by] if self.apart_by else []),
        ]

    @property
    def length(self) -> Column:
        """The number of terms in a row's ``vector``."""
        return self.codebook.length(col("vector")) if self.codebook else size("vector")

    def indexed(self, rows: DataFrame) -> DataFrame:
        """Add the ``leading_terms`` of each ``vector``, plus the ``home`` partition key for packed vectors."""
        if self.cells is not None:
            return rows
        min_energy = (self.complete_above or self.threshold) ** 2 - _ROUNDING_TOLERANCE
        vector = col("vector")
        if self.codebook:
            leading_terms = self.codebook.leading_terms(vector, min_energy)
            return rows.withColumns(
                {
                    "leading_terms": leading_terms,
                    "home": self.codebook.home(vector, vector),
                }
            )
        return rows.withColumn(
            "leading_terms", vectors.leading_terms(vector, min_energy)
        )

    def links(self, rows: DataFrame, keep: PairFilter | None = None) -> DataFrame:
        """Return the matches of a symmetric search as ``(query, target, sim)``, once per pair, including self-matches.

        ``query`` and ``target`` must hold the same id. ``keep`` optionally filters the matches within each tile.
        """
        match_lists = self._scored(
            rows,
            lambda tiles: tiles.lists(self.owner, keep, mirrored=False),
            lambda pairs: self._as_lists(pairs.where(col("query") <= col("target"))),
        )
        return match_lists.select("query", inline("matches")).drop("distance")

    def partner_counts(self, rows: DataFrame, thresholds: Sequence[float]) -> DataFrame:
        """Sum ``target.copies`` per ``query`` over the matches above each threshold, as the array ``partners``."""
        pair_counts = array(
            *(
                when(col("sim") > threshold, col("target.copies")).otherwise(0)
                for threshold in thresholds
            )
        )
        counts = self._scored(
            rows,
            lambda tiles: tiles.partner_counts(thresholds),
            lambda pairs: pairs.select("query", pair_counts.alias("partners")),
        )
        sums = (F.sum(col("partners")[index]) for index in range(len(thresholds)))
        return counts.groupBy("query").agg(array(*sums).alias("partners"))

    def best(self, rows: DataFrame, limit: int) -> DataFrame:
        """Return the :attr:`owner` columns and top ``limit`` ``matches`` of each matched query, best first.

        A row's ``target`` is the sorted array of ids that share its vector, each of which counts as a separate match.
        The top ids always belong to the top vectors, so only those need to be expanded.
        """

        def expand_duplicates(match: Column) -> Column:
            scaled_distance = (match["distance"] * _SIM_SCALE + 0.5).cast("int")
            return transform(
                match["target"],
                lambda target: struct(
                    scaled_distance.alias("steps"), target.alias("target")
                ),
            )

        def merge_top_matches(match_lists: Column) -> Column:
            return F.slice(sort_array(flatten(match_lists)), 1, limit)

        pair_filter = partial(best_per_query, limit=limit)
        match_lists = self._scored(
            rows, lambda tiles: tiles.lists(self.owner, pair_filter), self._as_lists
        )
        # Shuffle matches as flat arrays of ids and integers. Ids repeat within a home partition, so they compress well.
        match_lists = match_lists.withColumn(
            "matches",
            with_pushdown_barrier(
                merge_top_matches(transform("matches", expand_duplicates))
            ),
        )
        match_lists = match_lists.select(*self.owner, "matches.steps", "matches.target")
        if self.codebook:
            match_lists = match_lists.repartition("home")
        # The top matches are in the lists with the best first entries, which bounds the merge regardless of tile count.
        top_lists = top_k(
            match_lists, self.owner, [get("steps", 0), get("target", 0)], limit
        )
        merged = merge_top_matches(collect_list(arrays_zip("steps", "target"))).alias(
            "matches"
        )
        matches = transform(
            "matches",
            lambda m: match_struct(m["target"], (_SIM_SCALE - m["steps"]) / _SIM_SCALE),
        )
        return (
            top_lists.groupBy(*self.owner)
            .agg(merged)
            .withColumn("matches", with_pushdown_barrier(matches))
        )

    def _as_lists(self, pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *self.owner, array(match_struct(col("target"), col("sim"))).alias("matches")
        )

    def _scored(
        self,
        rows: DataFrame,
        process_tiles: Callable[[Tiles], DataFrame],
        process_pairs: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Score short vectors in tiles and pairs involving a long vector with joins, then union the results."""
        if self.cells is not None:
            return process_pairs(
                self._join_cells(
                    rows, self.cells.withColumn("leads", lit(True)), longer_than=0
                )
            )
        if (
            self.longest or rows.agg(F.max(self.length)).first()[0] or 0
        ) <= MAX_CARRIED_TERMS:
            return process_tiles(self._tiles(rows))
        is_long = self.length > MAX_CARRIED_TERMS
        tile_results = process_tiles(self._tiles(rows.where(~is_long)))
        cells = _get_candidate_cells(rows, is_long, self.codebook)
        candidate_keys = materialize_lookup(cells.select("vector_key").distinct())
        candidate_rows = lookup_join(
            rows.drop("vector", "leading_terms"),
            candidate_keys,
            ["vector_key"],
            "left_semi",
        )
        return tile_results.unionByName(
            process_pairs(
                self._join_cells(candidate_rows, cells, longer_than=MAX_CARRIED_TERMS)
            )
        )

    def _tiles(self, rows: DataFrame) -> Tiles:
        keys = ["term", *self.scope]
        postings = rows.select(
            *self.owner,
            "target",
            "vector",
            posexplode("leading_terms").alias("place", "term"),
        )
        tiled = replicate_to_tiles(
            postings,
            keys,
            self.threshold**2 - _ROUNDING_TOLERANCE,
            self.symmetric,
            self.codebook,
        )
        unpack = self.codebook.unpack if self.codebook else None
        tile_keys = [*keys, "tile"]
        partition_cols = ["term", "tile"] if self.scopes_share_vectors else None
        return Tiles(
            tiled,
            tile_keys,
            self.threshold,
            self.symmetric,
            self.apart_by,
            unpack,
            self.query,
            partition_cols,
        )

    def _join_cells(
        self, rows: DataFrame, cells: DataFrame, longer_than: int
    ) -> DataFrame:
        """Return the matches in which at least one vector has more than ``longer_than`` terms."""
        candidates = materialize(self._candidates(rows, cells, longer_than))
        is_same_vector = col("shorter") == col("longer")
        vector_pairs = (
            candidates.where(~is_same_vector).select("shorter", "longer").distinct()
        )
        scored = lookup_join(
            candidates,
            _add_cosine_similarity(vector_pairs, cells),
            ["shorter", "longer"],
            "left",
        )
        pairs = scored.withColumn(
            "sim", when(is_same_vector, 1.0).otherwise(col("sim"))
        )
        return pairs.where(col("sim") > self.threshold)

    def _candidates(
        self, rows: DataFrame, cells: DataFrame, longer_than: int
    ) -> DataFrame:
        """Return the pairs that could exceed the threshold, given their prefix dot product and remaining energy.

        The prefixes are longer than strictly necessary, which prunes most pairs before the expensive scoring step.
        As with short vectors, a pair qualifies only if it shares a term that is leading (``leads``) in both.
        """
        prefix_cells = _leading_cells(
            cells, (self.threshold / 2) ** 2 - _ROUNDING_TOLERANCE
        )
        postings = materialize(prefix_cells.join(rows, "vector_key"))
        group = col(self.apart_by) if self.apart_by else lit(0)

        def select_join_side(
            side: str, lane: Column, *columns: Column | str
        ) -> DataFrame:
            vector = struct("length", "vector_key", "tail").alias(f"{side}_vector")
            cell_cols = (
                col(field).alias(f"{side}_{field}") for field in ("weight", "leads")
            )
            return postings.where(col(side).isNotNull()).select(
                *columns, "term", lane.alias("lane"), vector, *cell_cols
            )

        # The "lane" join key pairs long queries with all targets, and short queries with long targets only.
        is_long = col("length") > longer_than
        queries = select_join_side("query", is_long, *self.owner)
        target_lanes = explode(array_distinct(array(lit(True), ~is_long)))
        targets = select_join_side(
            "target", target_lanes, "target", *self.scope, group.alias("target_group")
        )
        joined = tiled_join(
            queries, targets, ["term", *self.scope, "lane"], "query", "target"
        )
        if self.apart_by:
            joined = joined.where(~group.eqNullSafe(col("target_group")))
        tail_upper_bound = sqrt(greatest("query_vector.tail", "target_vector.tail"))
        return (
            joined.groupBy(*self.owner, "target", "query_vector", "target_vector")
            .agg(
                F.sum(col("query_weight") * col("target_weight")).alias("so_far"),
                bool_or(col("query_leads") & col("target_leads")).alias("counts"),
            )
            .where(
                col("counts")
                & (
                    col("so_far") + tail_upper_bound
                    > self.threshold - _ROUNDING_TOLERANCE
                )
            )
            .select(
                *self.owner,
                "target",
                least("query_vector", "target_vector")["vector_key"].alias("shorter"),
                greatest("query_vector", "target_vector")["vector_key"].alias("longer"),
            )
        )


def _get_candidate_cells(
    rows: DataFrame, is_long: Column, codebook: Codebook | None
) -> DataFrame:
    """Return the cells of the long vectors and of the few short vectors that share a leading term with one."""
    term = explode("leading_terms").alias("term")
    long_vector_terms = materialize_lookup(rows.where(is_long).select(term).distinct())
    columns = "vector_key", "vector", size("leading_terms").alias("n_leading")
    short_candidates = lookup_join(
        rows.where(~is_long).select(*columns, term),
        long_vector_terms,
        ["term"],
        "left_semi",
    )
    candidates = (
        rows.where(is_long)
        .select(*columns)
        .union(short_candidates.drop("term"))
        .dropDuplicates(["vector_key"])
    )
    if codebook:
        candidates = candidates.withColumn("vector", codebook.as_map(col("vector")))
    position = col("place")
    return materialize(
        candidates.withColumn("length", size("vector"))
        .select(
            "vector_key",
            "length",
            "n_leading",
            posexplode("vector").alias("place", "term", "weight"),
        )
        .withColumns(
            {
                "band": vectors.rank_bucket(position + 1),
                "leads": position < col("n_leading"),
            }
        )
        .drop("place", "n_leading")
    )


def _add_cosine_similarity(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``sim`` to each pair of vector keys. The cost per pair is linear in the length of the ``shorter`` vector."""

    def select_weights(side: str) -> DataFrame:
        return cells.select("vector_key", "term", "weight").toDF(
            side, "term", f"{side}_weight"
        )

    return (
        pairs.join(select_weights("shorter"), "shorter")
        .join(select_weights("longer"), ["longer", "term"])
        .groupBy("shorter", "longer")
        .agg(
            vectors.round_similarity(
                F.sum(col("shorter_weight") * col("longer_weight"))
            ).alias("sim")
        )
    )


def _leading_cells(cells: DataFrame, min_energy: float) -> DataFrame:
    """Keep the cells in bands whose suffix energy exceeds ``min_energy``, adding the energy of the rest as ``tail``."""
    suffix_window = Window.partitionBy("vector_key").orderBy(desc("band"))
    band, energy = col("band"), col("energy")
    cutoffs = (
        cells.groupBy("vector_key", "band")
        .agg(F.sum(F.sum(col("weight") ** 2)).over(suffix_window).alias("energy"))
        .groupBy("vector_key")
        .agg(
            F.max(when(energy > min_energy, band)).alias("last_band"),
            coalesce_zero(F.max(when(energy <= min_energy, energy))).alias("tail"),
        )
    )
    return (
        lookup_join(cells, cutoffs, ["vector_key"])
        .where(band <= col("last_band"))
        .drop("band", "last_band")
    )
