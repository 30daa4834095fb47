"""Top-k similar sentences and other operators built on cosine similarity search.

The functions take rows with a unit ``vector`` and a ``vector_key``, as produced by ``TermModel.unit_vectors``.
Vectors are deduplicated before the search: rows with the same ``vector_key`` have the same matches, and
only the few with the lowest ids can appear in any top-k list. A sentence that makes up a third
of the corpus therefore costs no more to search than any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_zero,
    fast_digest,
)
from phraseloom.operators.codebook import Codebook
from phraseloom.operators.joins import (
    lookup_join,
    materialize_lookup,
    salted_lookup_join,
    tiled_join,
)
from phraseloom.operators.ordering import top_k
from phraseloom.operators.search import Search
from phraseloom.operators.weighting import MIN_OCCURRENCE, fit_packed_vectors
from phraseloom.session import materialize, observe_metrics, stored


@dataclass(frozen=True)
class SimilaritySettings:
    """Terms must occur in more than ``min_occurrence`` sentences; lists hold the top matches above ``threshold``."""

    min_occurrence: int = MIN_OCCURRENCE
    threshold: float = 0.3
    list_length: int = 5

    def __post_init__(self) -> None:
        if (
            self.min_occurrence < 0
            or not 0 <= self.threshold <= 1
            or self.list_length < 1
        ):
            raise ValueError(f"Settings out of range: {self}")


DEFAULTS = SimilaritySettings()


def similar_sentences(
    sentences: DataFrame, key: str = "sid", settings: SimilaritySettings = DEFAULTS
) -> DataFrame:
    """Fit a model on the ``terms`` of ``sentences`` and find each sentence's top matches with :func:`most_similar`."""
    vectors, codebook = fit_packed_vectors(sentences, settings.min_occurrence)
    return most_similar(vectors, key, settings, codebook=codebook)


def most_similar(
    rows: DataFrame,
    key: str,
    settings: SimilaritySettings = DEFAULTS,
    complete_above: float | None = None,
    cells: DataFrame | None = None,
    codebook: Codebook | None = None,
) -> DataFrame:
    """Return each row's most similar other rows as ``(key, rank, similar_<key>, sim)``, breaking ties by lowest key.

    The result is exact unless ``complete_above`` is set; see ``Search`` for that option and for ``cells``.
    Vectors packed with a ``codebook`` don't need a ``vector_key``.
    """
    # Fetch one extra match per vector, because each row's self-match is filtered out afterwards.
    match_limit = settings.list_length + 1
    search = Search(
        settings.threshold,
        complete_above=complete_above,
        cells=cells,
        symmetric=True,
        codebook=codebook,
    )
    matched_rows = (_with_packed_matches if codebook else _with_matches)(
        rows, key, search, match_limit
    )
    neighbours = F.slice(
        F.filter("matches", lambda match: match["target"] != col(key)),
        1,
        settings.list_length,
    )
    return _explode_ranked_matches(matched_rows, neighbours, key).withColumnRenamed(
        "target", f"similar_{key}"
    )


def most_similar_elsewhere(
    rows: DataFrame,
    key: str,
    group_col: str,
    settings: SimilaritySettings = DEFAULTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`most_similar`, but exclude matches with the same ``group_col`` value before ranking.

    Matches must have the same ``scope`` values as the row. Returns ``(key, *scope, rank, group_col, similar_<key>,
    similar_<group_col>, sim)``.
    """
    targets = rows.select(
        struct(key, group_col).alias("target"),
        group_col,
        *scope,
        "vector_key",
        "vector",
    )
    search = Search(settings.threshold)
    # Each group's distinct vectors serve as both the queries and the source of the index.
    group_vectors = search.indexed(
        _collect_lowest_targets(targets, settings.list_length, [group_col, *scope])
    )
    group_vectors, (max_length,) = observe_metrics(group_vectors, F.max(search.length))
    # Keep enough groups per vector to fill a list after the query's own group is excluded.
    index = stored(
        top_k(
            group_vectors, ["vector_key", *scope], ["target"], settings.list_length + 1
        ).drop("rank")
    )
    matches = search_index(
        rows,
        index,
        settings,
        scope,
        group_col,
        distinct=group_vectors.drop("target"),
        longest=max_length,
    )
    target_cols = (
        col("target")[name].alias(f"similar_{name}") for name in (key, group_col)
    )
    return matches.select(key, *scope, "rank", group_col, *target_cols, "sim")


def best_matches(
    queries: DataFrame,
    targets: DataFrame,
    settings: SimilaritySettings = DEFAULTS,
    scope: Sequence[str] = (),
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Return the top targets for each query as ``rank``, ``target`` and ``sim``, breaking ties by lowest target.

    ``targets`` are identified by their ``target`` column. Rows match only if their ``scope`` columns are equal.
    If the same vectors recur across a few scopes, such as languages, it is cheaper to pass only ``vector_key``
    on both sides and supply each key's ``vector`` in the ``vectors`` lookup table.
    """
    return search_index(
        queries, build_index(targets, settings, scope), settings, scope, vectors=vectors
    )


def build_index(
    targets: DataFrame,
    settings: SimilaritySettings = DEFAULTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Index the distinct vectors of ``targets``, each with the target ids that can appear in a top-k list."""
    distinct_vectors = _collect_lowest_targets(targets, settings.list_length, scope)
    return stored(
        Search(settings.threshold).indexed(distinct_vectors)
        if "vector" in targets.columns
        else distinct_vectors
    )


def search_index(
    queries: DataFrame,
    index: DataFrame,
    settings: SimilaritySettings = DEFAULTS,
    scope: Sequence[str] = (),
    apart_by: str | None = None,
    vectors: DataFrame | None = None,
    distinct: DataFrame | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Like :func:`best_matches`, but search a reusable index from :func:`build_index`.

    To avoid recomputation, callers can pass ``distinct``, the materialized output of :func:`deduplicate_queries`,
    and ``longest``, the term count of the longest vector on either side.
    """
    search = Search(
        settings.threshold,
        scope,
        apart_by,
        longest=longest,
        scopes_share_vectors=vectors is not None,
    )
    keyed_queries = queries.withColumn("query", col("vector_key"))
    if vectors is None:
        distinct = (
            materialize(deduplicate_queries(queries, search))
            if distinct is None
            else distinct
        )
        search_input = distinct.withColumn("query", col("vector_key")).unionByName(
            index, allowMissingColumns=True
        )
    else:
        vector_refs = keyed_queries.select(*search.owner, "vector_key").unionByName(
            index, allowMissingColumns=True
        )
        search_input = _with_vectors(vector_refs, vectors, search)
    match_lists = search.best(search_input, settings.list_length)
    id_cols = queries.drop("vector_key", "vector").columns
    return _explode_ranked_matches(
        salted_lookup_join(keyed_queries, match_lists, search.owner, id_cols),
        col("matches"),
        *id_cols,
    )


def deduplicate_queries(queries: DataFrame, search: Search) -> DataFrame:
    """Deduplicate ``queries`` by vector within each scope and group of the ``search``, then index them."""
    keys = [
        "vector_key",
        *search.scope,
        *([search.apart_by] if search.apart_by else []),
    ]
    return search.indexed(queries.select(*keys, "vector").dropDuplicates(keys))


def deduplicate_vectors(rows: DataFrame, by: str = "vector_key") -> DataFrame:
    """Return one row per value of ``by``, with its lowest ``sid``, its row count as ``copies``, and its vector."""
    vector_aggs = [
        any_value(name).alias(name) for name in ("vector_key", "vector") if name != by
    ]
    grouped = rows.groupBy(by).agg(
        F.min("sid").alias("sid"), count("*").alias("copies"), *vector_aggs
    )
    return stored(grouped.select("sid", "copies", "vector_key", "vector"))


def find_similar_text_pairs(
    rows: DataFrame, text_col: str, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Find all pairs of distinct ``text_col`` values scoring above ``threshold``, each identified by its lowest sid.

    Returns ``(i, j, sim, copies_i, copies_j)`` with ``i < j``.
    """
    search = Search(threshold, symmetric=True)
    links = search.links(
        _as_counted_nodes(deduplicate_vectors(rows, by=text_col), search)
    )
    low = least("query", "target")
    high = greatest("query", "target")
    pairs = links.select(low["sid"], high["sid"], "sim", low["copies"], high["copies"])
    return pairs.toDF("i", "j", "sim", "copies_i", "copies_j").where(
        col("i") < col("j")
    )


def threshold_sweep(
    rows: DataFrame, percents: Sequence[int], list_length: int = DEFAULTS.list_length
) -> DataFrame:
    """Count the pairs, matched sentences and list entries that ``rows`` would produce at each threshold.

    A single search at the lowest threshold covers all of them. Pairs are pre-aggregated as they are scored.
    """
    thresholds = [percent / 100 for percent in percents]
    search = Search(min(thresholds), symmetric=True)
    counts_by_vector = search.partner_counts(
        _as_counted_nodes(deduplicate_vectors(rows), search), thresholds
    )

    def aggregate_totals(index: int, percent: int) -> Column:
        copies = col("query.copies")
        neighbour_count = greatest(col("partners")[index] - 1, lit(0))
        return struct(
            lit(percent).alias("threshold_percent"),
            coalesce_zero(F.sum(copies.cast("decimal(19,0)") * neighbour_count) / 2)
            .cast("bigint")
            .alias("pair_count"),
            coalesce_zero(F.sum(when(neighbour_count > 0, copies))).alias(
                "matched_sentences"
            ),
            coalesce_zero(
                F.sum(copies * least(neighbour_count, lit(list_length)))
            ).alias("stored_neighbours"),
        )

    sweep = array(
        *(aggregate_totals(index, percent) for index, percent in enumerate(percents))
    )
    return counts_by_vector.agg(sweep.alias("sweep")).select(inline("sweep"))


def cosines_within_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Return the non-zero upper triangle of each group's similarity matrix: ``(i, j, group_col, shared_terms, sim)``.

    The output is quadratic in the group size, so large groups are split across tiles.
    """

    def explode_vectors(side: str) -> DataFrame:
        return rows.select(
            group_col,
            col("sid").alias(side),
            explode("vector").alias("term", f"weight_{side}"),
        )

    return (
        tiled_join(
            explode_vectors("i"), explode_vectors("j"), [group_col, "term"], "i", "j"
        )
        .where(col("i") < col("j"))
        .groupBy("i", "j", group_col)
        .agg(
            count("*").alias("shared_terms"),
            F.sum(col("weight_i") * col("weight_j")).alias("sim"),
        )
    )


def _as_counted_nodes(distinct: DataFrame, search: Search) -> DataFrame:
    node = struct("sid", "copies")
    return search.indexed(
        distinct.withColumns({"query": node, "target": node}).drop("sid", "copies")
    )


def _with_vectors(
    vector_refs: DataFrame, vectors: DataFrame, search: Search
) -> DataFrame:
    """Attach vectors to the distinct ``vector_refs`` (a few per key), shuffling, indexing and storing each vector once."""
    ref_structs = vector_refs.select(
        "vector_key", struct(*vector_refs.drop("vector_key").columns).alias("use")
    )
    grouped = (
        ref_structs.unionByName(
            vectors.select("vector_key", "vector"), allowMissingColumns=True
        )
        .groupBy("vector_key")
        .agg(
            first("vector", ignorenulls=True).alias("vector"),
            collect_set("use").alias("uses"),
        )
    )
    return materialize(search.indexed(grouped)).select("*", inline("uses")).drop("uses")


def _with_matches(rows: DataFrame, key: str, search: Search, places: int) -> DataFrame:
    """Return each ``key`` with the top ``matches`` of its vector, which may include a self-match."""
    distinct_vectors = search.indexed(
        _collect_lowest_targets(rows.withColumnRenamed(key, "target"), places)
    )
    distinct_vectors, (max_length,) = observe_metrics(
        distinct_vectors,
        F.max(search.length if search.cells is None else lit(0)),
        keep=stored,
    )
    match_lists = replace(search, longest=max_length).best(
        distinct_vectors.withColumn("query", col("vector_key")), places
    )
    return salted_lookup_join(
        rows.select(key, col("vector_key").alias("query")),
        match_lists,
        ["query"],
        [key],
    )


def _with_packed_matches(
    rows: DataFrame, key: str, search: Search, places: int
) -> DataFrame:
    """Like :func:`_with_matches`, for packed vectors. Small sets of duplicate ids stay inline; large ones are joined back."""
    rows = rows.select(key, "vector").where(col(key).isNotNull())
    distinct_vectors = _collect_lowest_targets(
        rows.toDF("target", "vector_key"), places
    ).withColumnRenamed("vector_key", "vector")
    distinct_vectors = search.indexed(distinct_vectors).withColumn(
        "length", search.length
    )
    distinct_vectors, (max_length,) = observe_metrics(
        distinct_vectors, F.max("length"), keep=lambda rows: stored(rows, dense=True)
    )
    has_many_duplicates = size("target") == places
    vector_key = fast_digest("vector")
    query = struct(
        when(~has_many_duplicates, col("target")).alias("copies"),
        when(has_many_duplicates, vector_key).alias("digest"),
    )
    keyed_queries = distinct_vectors.withColumns(
        {"query": query, "vector_key": vector_key}
    ).drop("length")
    match_lists = replace(search, longest=max_length, query=query).best(
        keyed_queries, places
    )
    # Block filter pushdown into the search so that both branches reuse the same shuffle.
    match_lists = match_lists.select(
        with_pushdown_barrier(struct("query.*", "matches")).alias("list")
    ).select("list.*")

    vector_hash = xxhash64("vector").alias("_hash")
    frequent_hashes = materialize_lookup(
        distinct_vectors.where(has_many_duplicates).select(vector_hash)
    )
    frequent_rows = lookup_join(
        rows.select("*", vector_hash), frequent_hashes, ["_hash"], "left_semi"
    ).select(key, vector_key.alias("digest"))
    joined = salted_lookup_join(
        frequent_rows, match_lists.drop("copies"), ["digest"], [key]
    ).drop("digest")
    return match_lists.select(explode("copies").alias(key), "matches").unionByName(
        joined
    )


def _collect_lowest_targets(
    targets: DataFrame, limit: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per vector and scope, collecting its lowest ``limit`` ids into a ``target`` array."""
    keys = ["vector_key", *scope]
    top_k_window = (
        Window.partitionBy(*keys)
        .orderBy("target")
        .rowsBetween(Window.unboundedPreceding, limit - 1)
    )
    lowest_targets = top_k(targets, keys, ["target"], limit).withColumn(
        "target", collect_list("target").over(top_k_window)
    )
    return lowest_targets.where(col("rank") == 1).drop("rank")


def _explode_ranked_matches(
    rows: DataFrame, matches: Column, *id_cols: str
) -> DataFrame:
    exploded = rows.select(*id_cols, posexplode(matches).alias("_place", "_match"))
    return exploded.select(
        *id_cols, (col("_place") + 1).alias("rank"), "_match.target", "_match.sim"
    )
