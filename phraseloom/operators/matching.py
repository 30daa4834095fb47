"""Translation memory matching: find known sentences and their translations for untranslated text."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    posexplode,
    size,
    when,
)

from phraseloom.functions import analysis
from phraseloom.functions.columns import coalesce_zero
from phraseloom.functions.languages import TARGET_LANGUAGES
from phraseloom.operators import joins
from phraseloom.operators.corpus import analyse, source_sentences, with_terms
from phraseloom.operators.joins import (
    lookup_join,
    materialize_lookup,
    build_pushdown_filter,
    materialize_lookup_with_stats,
)
from phraseloom.operators.ordering import first_per_key
from phraseloom.operators.search import Search
from phraseloom.operators.similarity import (
    DEFAULTS,
    SimilaritySettings,
    best_matches,
    build_index,
    deduplicate_queries,
    most_similar_elsewhere,
    search_index,
)
from phraseloom.operators.translations import explode_languages
from phraseloom.operators.weighting import TermModel
from phraseloom.session import materialize, observe_metrics, stored

# Minimum similarity for each band that translators use to bill fuzzy matches; anything lower is "low".
FUZZY_BANDS = {"high": 0.95, "medium": 0.75}
# Lower bounds, in percent, of the similarity bands used to backtest suggestions.
TESTED_BANDS = (30, 40, 50, 60, 70, 80, 90)


@dataclass(frozen=True)
class Matcher:
    """Matches new text against a fitted corpus, using its term model, search index and ``(sid, text)`` table."""

    model: TermModel
    index: DataFrame
    texts: DataFrame
    settings: SimilaritySettings

    @classmethod
    def fit(
        cls, corpus: DataFrame, settings: SimilaritySettings = DEFAULTS
    ) -> "Matcher":
        """Weight and index the source sentences of a corpus."""
        model, vectors = fit_corpus_vectors(corpus, settings)
        index = build_index(vectors.withColumnRenamed("sid", "target"), settings)
        return cls(
            model, index, source_sentences(corpus).select("sid", "text"), settings
        )

    def match(self, requests: DataFrame) -> DataFrame:
        """Return the best matches for each distinct request as ``(request_id, rank, sid, sim, matched_text)``."""
        queries = self.model.unit_vectors(extract_request_terms(requests))
        matches = materialize(self._search(queries).withColumnRenamed("target", "sid"))
        return lookup_join(
            matches,
            self._texts_of(materialize_lookup(matches.select("sid").distinct())),
            ["sid"],
        ).select("request_id", "rank", "sid", "sim", col("text").alias("matched_text"))

    def postings(self) -> DataFrame:
        """Return the inverted index for :class:`SavedMatcher`: a posting per row and leading ``term``, sorted by term.

        All but a row's first posting are flagged ``is_repeat`` and sorted last, so readers can skip them.
        """
        postings = self.index.select(
            "*", posexplode("leading_terms").alias("place", "term")
        )
        return (
            postings.withColumn("is_repeat", col("place") > 0)
            .drop("place")
            .orderBy("is_repeat", "term")
        )

    def _search(self, queries: DataFrame) -> DataFrame:
        return search_index(queries, self.index, self.settings)

    def _texts_of(self, sids: DataFrame) -> DataFrame:
        """Filter the texts to ``sids``, so a small batch doesn't shuffle the whole corpus."""
        return self.texts.join(sids, "sid", "left_semi")


class SavedMatcher(Matcher):
    """A matcher backed by sorted :meth:`Matcher.postings` and texts, so a small batch reads only the data it needs."""

    def postings(self) -> DataFrame:
        """Return the saved postings."""
        return self.index

    def _search(self, queries: DataFrame) -> DataFrame:
        search = Search(self.settings.threshold)
        max_length = coalesce_zero(F.max(search.length))
        distinct_queries, (max_query_length,) = observe_metrics(
            deduplicate_queries(queries, search), max_length
        )
        index, (max_target_length,) = observe_metrics(
            self._index_for(distinct_queries), max_length
        )
        return search_index(
            queries,
            index,
            self.settings,
            distinct=distinct_queries,
            longest=max(max_query_length, max_target_length),
        )

    def _index_for(self, queries: DataFrame) -> DataFrame:
        if "leading_terms" not in queries.columns:
            queries = Search(self.settings.threshold).indexed(queries)
        term = explode("leading_terms")
        terms, (term_count,) = materialize_lookup_with_stats(
            queries.select(term.alias("term")).distinct(), count("*")
        )
        # This many terms hit nearly every page, so skipping repeat postings saves more I/O. Older models lack the flag.
        if term_count > joins.LISTED_KEYS and "is_repeat" in self.index.columns:
            postings = self.index.where(~col("is_repeat")).withColumn("term", term)
            # Fewer tasks read these rows, so repartition them before sorting.
            matched_postings = lookup_join(
                postings, terms, ["term"], "left_semi"
            ).repartition("vector_key")
        else:
            matched_postings = lookup_join(
                self.index.where(build_pushdown_filter(terms)),
                terms,
                ["term"],
                "left_semi",
            )
        return first_per_key(matched_postings, ["vector_key"], ["term"]).drop(
            "term", "is_repeat"
        )

    def _texts_of(self, sids: DataFrame) -> DataFrame:
        return super()._texts_of(sids).where(build_pushdown_filter(sids))


def fit_corpus_vectors(
    corpus: DataFrame, settings: SimilaritySettings = DEFAULTS, by: str = "term_key"
) -> tuple[TermModel, DataFrame]:
    """Fit a term model to the corpus, and return it with the ``TermModel.unit_vectors`` of the sentences by ``sid``."""
    sentences = analyse(source_sentences(corpus), "sid")
    model = TermModel.fit(sentences, settings.min_occurrence)
    return model, model.unit_vectors(sentences, by)


def extract_request_terms(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``request_id``, ``extra_columns`` and extracted ``terms`` of each distinct request."""
    return with_terms(requests).select("request_id", *extra_columns, "terms").distinct()


def suggest_translations(
    corpus: DataFrame,
    languages: Sequence[str] = TARGET_LANGUAGES,
    settings: SimilaritySettings = DEFAULTS,
) -> DataFrame:
    """Suggest each missing translation from the most similar sentence translated into that language.

    Returns ``(sid, lang, source_sid, sim, suggestion)``.
    """
    translations = explode_languages(corpus, languages).select(
        "sid", "lang", col("translation").alias("suggestion")
    )
    _, vectors = fit_corpus_vectors(corpus, settings)
    is_translated = col("suggestion").isNotNull()
    translation_status = materialize(
        vectors.drop("vector").join(
            translations.select("sid", "lang", is_translated.alias("filled")), "sid"
        )
    )
    queries = translation_status.where(~col("filled")).drop("filled")
    targets = (
        translation_status.where(col("filled"))
        .drop("filled")
        .withColumnRenamed("sid", "target")
    )
    matches = best_matches(
        queries, targets, replace(settings, list_length=1), ["lang"], vectors
    )
    suggestions = lookup_join(
        matches,
        translations.where(is_translated).withColumnRenamed("sid", "target"),
        ["target", "lang"],
    )
    return suggestions.select(
        "sid", "lang", col("target").alias("source_sid"), "sim", "suggestion"
    )


def backtest_suggestions(
    corpus: DataFrame,
    languages: Sequence[str] = TARGET_LANGUAGES,
    bands: Sequence[int] = TESTED_BANDS,
) -> DataFrame:
    """Compare each known translation with the suggestion from the most similar sentence in another topic.

    Returns ``sentence_count``, ``identical_count``, ``edit_count`` (in code points) and the translations'
    ``char_count`` per ``lang`` and similarity ``band``. Band 0 holds the sentences with no suggestion.
    """
    translations = explode_languages(source_sentences(corpus), languages).dropna(
        subset="translation"
    )
    settings = replace(DEFAULTS, threshold=min(bands) / 100, list_length=1)
    _, vectors = fit_corpus_vectors(corpus, settings)
    translated = stored(
        translations.select("sid", "uri", "lang", "translation").join(
            vectors, "sid", "left"
        )
    )
    vectorized = translated.drop("translation").dropna(subset="vector_key")
    matches = most_similar_elsewhere(vectorized, "sid", "uri", settings, ["lang"])

    # Both joins use the same rows under different aliases, so they share one scan and one shuffle of the translations.
    texts = translated.select("sid", "lang", "translation")
    join_keys = ["own_sid", "own_lang"]
    sources = texts.toDF("similar_sid", "lang", "suggestion")
    references = texts.toDF(*join_keys, "wanted")
    suggestions = lookup_join(
        matches, sources, ["similar_sid", "lang"]
    ).withColumnsRenamed(dict(zip(["sid", "lang"], join_keys)))
    comparisons = lookup_join(
        references.dropna(subset=join_keys), suggestions, join_keys, "left"
    )
    comparisons = comparisons.unionByName(
        references.where(col("own_sid").isNull()), allowMissingColumns=True
    )

    band = greatest(
        lit(0), *(when(col("sim") > percent / 100, percent) for percent in bands)
    )
    return comparisons.groupBy(col("own_lang").alias("lang"), band.alias("band")).agg(
        count("*").alias("sentence_count"),
        count_if(col("suggestion") == col("wanted")).alias("identical_count"),
        F.sum(levenshtein(coalesce("suggestion", lit("")), "wanted")).alias(
            "edit_count"
        ),
        F.sum(length("wanted")).alias("char_count"),
    )


def pretranslate(
    corpus: DataFrame, requests: DataFrame, settings: SimilaritySettings = DEFAULTS
) -> DataFrame:
    """Add ``match_kind``, ``sid``, ``sim`` and the ``translation`` in ``target_lang`` to each distinct request.

    The match is ``exact`` if a translated sentence has identical text, ``fuzzy`` if one is
    similar enough, and ``none`` otherwise. Ties are broken by lowest sid.
    """
    requests = requests.distinct()
    texts = source_sentences(corpus).where(col("text") != "")
    sources = texts.select(
        "sid", "text", explode("txt").alias("target_lang", "translation")
    )
    requested_languages = materialize_lookup(requests.select("target_lang").distinct())
    sources = materialize(
        lookup_join(
            sources.where(col("translation") != ""),
            requested_languages,
            ["target_lang"],
            "left_semi",
        )
    )

    exact_lookup = sources.groupBy("target_lang", "text").agg(
        F.min("sid").alias("exact_sid")
    )
    requests = materialize(
        lookup_join(requests, exact_lookup, ["target_lang", "text"], "left")
    )
    is_exact = col("exact_sid").isNotNull()

    model, vectors = fit_corpus_vectors(corpus, settings)
    queries = model.unit_vectors(
        with_terms(requests.where(~is_exact)).select(
            "request_id", "target_lang", "terms"
        )
    )
    targets = vectors.join(
        sources.select("sid", "target_lang"), "sid"
    ).withColumnRenamed("sid", "target")
    fuzzy_matches = best_matches(
        queries, targets, replace(settings, list_length=1), ["target_lang"]
    )

    matched = requests.join(
        fuzzy_matches.select("request_id", "target", "sim"), "request_id", "left"
    ).select(
        *requests.drop("exact_sid").columns,
        when(is_exact, "exact")
        .when(col("target").isNotNull(), "fuzzy")
        .otherwise("none")
        .alias("match_kind"),
        coalesce("exact_sid", "target").alias("sid"),
        when(is_exact, 1.0).otherwise(col("sim")).alias("sim"),
    )
    return lookup_join(matched, sources.drop("text"), ["sid", "target_lang"], "left")


def summarize_match_bands(pretranslated: DataFrame) -> DataFrame:
    """Aggregate :func:`pretranslate` output into ``request_count`` and ``word_count`` per ``batch_id`` and ``band``."""
    fuzzy_band = coalesce(
        *(when(col("sim") >= min_sim, band) for band, min_sim in FUZZY_BANDS.items()),
        lit("low"),
    )
    band = when(col("match_kind") == "fuzzy", fuzzy_band).otherwise(col("match_kind"))
    return pretranslated.groupBy("batch_id", band.alias("band")).agg(
        count("*").alias("request_count"),
        F.sum(size(analysis.tokenize_words(col("text")))).alias("word_count"),
    )
