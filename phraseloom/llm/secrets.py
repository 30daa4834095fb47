"""Secret detection and redaction, using regexes for known formats and randomness tests for unknown ones.

All operations are row-level expressions, so a scan requires no shuffle. Spans are ``(kind, start, end)``
with zero-based code point offsets and an exclusive end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    concat,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_array,
    coalesce_zero,
)
from phraseloom.llm.expressions import let, prefix_scan, text_or_empty
from phraseloom.llm.randomness import (
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
    filter_random_tokens,
)


@dataclass(frozen=True)
class SecretPattern:
    """A secret format. ``group`` captures the value and must end the match; values under ``min_length`` are ignored."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
_SPAN_FIELDS = ("kind", "start", "end")
_ENCODED_RUNS = SecretPattern("random", "[-+/0-9A-Z_a-z]{16,}")


@dataclass(frozen=True)
class ScanSettings:
    """Known secret patterns and the thresholds for flagging an encoded string as a random secret.

    An encoded string must contain a digit, be long enough to encode ``min_bits`` bits, and pass the randomness tests.
    A pattern's span covers only the value to redact; with ``whole_matches`` it covers the entire match.
    """

    patterns: tuple[SecretPattern, ...] = KNOWN_PATTERNS
    min_bits: float = 96.0
    false_discovery_rate: float = 0.02
    whole_matches: bool = False


def scan_secrets(
    documents: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, including duplicates and null ids; see :func:`secret_spans`."""
    return documents.select(
        "doc_id", with_pushdown_barrier(secret_spans("text", settings)).alias("spans")
    )


def secret_spans(text: Column | str, settings: ScanSettings = ScanSettings()) -> Column:
    """Return all secret spans in the full text, sorted by start and then pattern order. Null text has no spans.

    Each pattern yields its leftmost non-overlapping matches, and spans of different kinds may overlap.
    A random string not covered by any pattern's span gets the kind ``random_<encoding>``.
    """
    text = text_or_empty(text)

    def find_pattern_spans(rank: int, pattern: SecretPattern) -> Column:
        matches = _find_matches(text, pattern, settings.whole_matches)
        return transform(
            matches, lambda match: _ranked_span(match, rank, lit(pattern.kind))
        )

    random_spans = transform(
        _find_random_strings(text, settings),
        lambda match: _ranked_span(
            match, len(settings.patterns), concat(lit("random_"), match["encoding"])
        ),
    )
    sorted_spans = sort_array(
        concat(
            *(find_pattern_spans(*ranked) for ranked in enumerate(settings.patterns)),
            random_spans
        )
    )
    filtered_entries = F.filter(
        _with_previous_max_end(sorted_spans),
        lambda entry: (entry["span"]["rank"] < len(settings.patterns))
        | (entry["span"]["end"] > entry["reach"]),
    )
    return transform(
        filtered_entries["span"],
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )


def redacted(
    text: Column | str,
    settings: ScanSettings = ScanSettings(),
    marker: str = "[SECRET]",
) -> Column:
    """Replace each secret or group of overlapping secrets with one ``marker``. Null text stays null."""

    def build_redacted_segment(entry: Column) -> Column:
        gap = entry["span"]["start"] - entry["reach"]
        return when(
            gap >= 0, concat(substring(text, entry["reach"] + 1, gap), lit(marker))
        )

    def redact_spans(spans: Column) -> Column:
        suffix = substr(text, coalesce_zero(array_max(spans["end"])) + 1)
        return concat(
            array_join(
                transform(_with_previous_max_end(spans), build_redacted_segment), ""
            ),
            suffix,
        )

    return let(secret_spans(text, settings), redact_spans)


def _find_matches(
    text: Column, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return ``(value, length, start, end)`` per matched value; ``whole_matches`` uses the start of the full match.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        def build_match_struct(entry: Column) -> Column:
            value, end = entry["value"], entry["end"]
            start = end - F.length(entry["match"] if whole_matches else value)
            length = F.length(value)
            return struct(
                value.alias("value"),
                length.alias("length"),
                start.alias("start"),
                end.alias("end"),
            )

        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        values = (
            regexp_extract_all(text, lit(pattern.regex), pattern.group)
            if pattern.group
            else matches
        )
        match_structs = transform(
            arrays_zip(
                matches.alias("match"), values.alias("value"), ends.alias("end")
            ),
            build_match_struct,
        )
        return when(
            size(matches) > 0,
            F.filter(
                match_structs, lambda match: match["length"] >= pattern.min_length
            ),
        )

    return coalesce_array(
        let(regexp_extract_all(text, lit(pattern.regex), 0), add_offsets)
    )


def _find_random_strings(text: Column, settings: ScanSettings) -> Column:
    """Return the encoded strings that pass the randomness tests, controlling the false discovery rate per text."""

    def score_randomness(match: Column) -> Column:
        def with_p_value(encoding: Column) -> Column:
            p_value = combine_p_values(
                run_randomness_tests(match["value"], encoding["alphabet"])
            )
            scored_match = match.withField("encoding", encoding["name"]).withField(
                "p", p_value
            )
            return when(
                match["length"] * encoding["bits"] >= settings.min_bits, scored_match
            )

        return when(
            match["value"].rlike("[0-9]"),
            let(infer_encoding(match["value"]), with_p_value),
        )

    scored_matches = F.filter(
        transform(_find_matches(text, _ENCODED_RUNS), score_randomness),
        lambda match: match.isNotNull(),
    )
    return filter_random_tokens(scored_matches, settings.false_discovery_rate)


def _ranked_span(match: Column, rank: int, kind: Column) -> Column:
    start, end = match["start"], match["end"]
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
    )


def _with_previous_max_end(sorted_spans: Column) -> Column:
    """Pair each ``span`` with ``reach``, the maximum end offset of the preceding spans (0 for the first)."""

    def zip_with_max_end(spans: Column, ends: Column) -> Column:
        return transform(
            spans,
            lambda s, i: struct(
                s.alias("span"), coalesce_zero(get(ends, i - 1)).alias("reach")
            ),
        )

    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda ends: zip_with_max_end(spans, ends),
        ),
    )
