"""Statistical tests for whether a string could have been drawn at random from its encoding's alphabet.

Keys and tokens are random; identifiers, paths and placeholders in the same alphabets are not. Three
one-sided tests detect structure: chi-squared for non-uniform symbol frequencies, a runs test for long
runs in one half of the alphabet, and serial correlation for adjacent symbols that are too similar.
"""

from collections.abc import Callable
from math import log2, pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    btrim,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    length,
    lit,
    signum,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from phraseloom.llm.expressions import let

# The alphabet of each encoding, smallest first.
ENCODINGS = (
    ("decimal", digits),
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", "234567" + ascii_uppercase),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "+/" + digits + ascii_uppercase + ascii_lowercase),
    ("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase),
)


def infer_encoding(token: Column) -> Column:
    """Return ``(name, alphabet, bits)`` for the smallest encoding that covers the token, or null if none does."""
    structs = (
        struct(lit(name), lit(symbols), lit(log2(len(symbols))))
        for name, symbols in ENCODINGS
    )
    encodings = array(*structs).cast(
        "array<struct<name:string,alphabet:string,bits:double>>"
    )
    return get(
        F.filter(encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""),
        0,
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return the p-values ``[uniformity, runs, serial correlation]`` for a token of two or more ``alphabet`` symbols."""
    n, k = length(token), length(alphabet)

    def sum_adjacent_pairs(
        values: Column, term: Callable[[Column, Column], Column]
    ) -> Column:
        return _array_sum(
            zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), term)
        )

    def compute_p_values(values: Column) -> Column:
        counts = transform(
            array_distinct(values), lambda value: n - size(array_remove(values, value))
        )
        chi_squared = k / n * _array_sum(transform(counts, lambda count: count**2)) - n
        # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is approximately normal.
        variance = 2 / (9 * (k - 1))
        uniformity_z = (cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance)
        runs_z = sum_adjacent_pairs(values, lambda a, b: signum(a * b)) / F.sqrt(n - 1)
        serial_z = sum_adjacent_pairs(values, lambda a, b: a * b) / (
            (k * k - 1) / 12 * F.sqrt(n - 1)
        )
        return transform(array(uniformity_z, runs_z, serial_z), _normal_upper_tail)

    return let(
        transform(
            split(token, ""), lambda symbol: instr(alphabet, symbol) - (k + 1) / 2
        ),
        compute_p_values,
    )


def combine_p_values(p_values: Column) -> Column:
    """Combine p-values with the Simes method, which remains valid for positively dependent tests."""
    return let(
        sort_array(p_values),
        lambda ps: array_min(transform(ps, lambda p, i: p * size(ps) / (i + 1))),
    )


def filter_random_tokens(tested_tokens: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs with ``p`` and ``length`` to the tokens for which randomness is not rejected.

    Uses the weighted Benjamini-Hochberg procedure: among the tokens rejected as structured, the expected
    fraction that is actually random is at most ``false_discovery_rate``. Short tokens provide only weak
    evidence, so the weights are inversely proportional to length.
    """

    def drop_rejected(tokens: Column, total_weight: Column) -> Column:
        def weight_p_value(token: Column) -> Column:
            return token["p"] * token["length"] * total_weight

        sorted_p_values = sort_array(transform(tokens, weight_p_value))
        significant_p_values = F.filter(
            sorted_p_values, lambda p, i: p <= (i + 1) * false_discovery_rate
        )
        cutoff = coalesce(array_max(significant_p_values), lit(-1.0))
        return let(
            cutoff,
            lambda threshold: F.filter(
                tokens, lambda token: weight_p_value(token) > threshold
            ),
        )

    def apply_fdr_control(tokens: Column) -> Column:
        return let(
            _array_sum(transform(tokens, lambda t: 1 / t["length"])),
            lambda total: drop_rejected(tokens, total),
        )

    return let(tested_tokens, apply_fdr_control)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3% (Börjesson and Sundberg)."""
    tail_prob = (
        exp(-z * z / 2)
        / sqrt(2 * pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return when(z >= 0, tail_prob).otherwise(1 - tail_prob)
