"""Tests for secret scanning against Python regexes and reference statistics. All credentials are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import erfc, sqrt
from random import Random

import pytest
from pyspark.sql.functions import col

from phraseloom.llm import queries
from phraseloom.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    filter_random_tokens,
)
from phraseloom.llm.secrets import redacted, scan_secrets
from tests.llm.support import (
    TEXTS_SCHEMA,
    assert_no_python_udfs,
    create_df_with_conflicting_columns,
    prose,
    read,
)
from tests.support import assert_same_rows, create_df, to_tuples

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "toKen",
        "to\u212aen",
        "api_key",
        "APIKEY",
        "=",
        " = ",
        ":",
        '"',
        "'",
    ),
    *(
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "0123456789abcde",
        "short",
        "x.y/z+1-",
    ),
    "token=",
]
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
KEY = "q7ZpL2xVw9RkT4mYb8NcE1uHs6JdA3fG"


def find_expected_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(spark, texts):
    spans_by_id = dict(
        to_tuples(scan_secrets(create_df(spark, TEXTS_SCHEMA, enumerate(texts))))
    )
    return [list(spans_by_id[i]) for i in range(len(texts))]


def test_sample_findings_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = find_expected_spans(text, whole_matches=True)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            doc_id,
            *(counts[kind] for kind in SECRET_PATTERNS),
            sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    findings = queries.secret_findings(spark, sample_dir)
    documents = read(sample_dir, "documents")
    assert_no_python_udfs(findings)
    assert findings.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_same_rows(
        findings, map(build_expected_row, documents.doc_id, documents.text)
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX}"',
        "password=1234567",
        "api_key:AKIA000000000000 secret='12345678",
    ]
    create_df(spark, TEXTS_SCHEMA, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:51,hex:11:51"),
        (1, 0, 0, 0, ""),
        (2, 2, 1, 0, "assign:0:24,access:8:24,assign:25:41"),
    ]
    expected_with_digests = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]
    assert_same_rows(
        queries.secret_findings(spark, str(tmp_path)), expected_with_digests
    )


def test_detects_known_patterns_in_edge_case_texts(spark):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        None,
        "",
        HEX,
        f"é token={HEX} " * 20_000,
        "a" * 500_000,
        "token" + " " * 500_000,
    ]
    for text, spans in zip(texts, collect_detected_spans(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] in SECRET_PATTERNS
        ] == find_expected_spans(text)


def test_detects_random_strings_in_every_encoding(spark):
    rng = Random(1)
    keys = [
        (name, "".join(rng.choices(alphabet, k=31)))
        for name, alphabet in ENCODINGS
        for _ in range(200)
    ]
    detected = collect_detected_spans(spark, [f"😀 use {key} here" for _, key in keys])
    for start in range(0, len(keys), 200):
        assert (
            sum(
                [span[1:] for span in spans] == [(6, 37)]
                for spans in detected[start : start + 200]
            )
            >= 185
        )
    assert {span[0] for spans in detected for span in spans} == {
        f"random_{name}" for name, _ in ENCODINGS
    }


def test_structured_strings_are_not_flagged(spark):
    texts = [
        *(
            "/usr/lib/python3/site-packages/something/else",
            "convertUtf8StringToInternalRepresentation",
        ),
        *(
            "the-10-best-places-to-visit-in-the-summer",
            "MAX_RETRIES_BEFORE_HTTP2_CONNECTION_RESET",
        ),
        *(
            "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX1",
            "1z1z1z1z1z1z1z1z1z1z1z1z1z",
        ),
        *("4000123456789010", "Donaudampfschifffahrtsgesellschaft", prose(0, 5000)),
    ]
    assert collect_detected_spans(spark, texts) == [[]] * len(texts)


def test_randomness_p_values_match_reference_formulas(spark):
    def compute_p_values(token, alphabet):
        n, k = len(token), len(alphabet)
        values = [alphabet.index(symbol) - (k - 1) / 2 for symbol in token]
        chi_squared = sum(
            (token.count(symbol) - n / k) ** 2 / (n / k) for symbol in alphabet
        )
        sign_changes = sum((a < 0) != (b < 0) for a, b in pairwise(values))
        z_scores = (
            ((chi_squared / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1)))
            / sqrt(2 / (9 * (k - 1))),
            ((n - 1) / 2 - sign_changes) / sqrt((n - 1) / 4),
            sum(a * b for a, b in pairwise(values)) / ((k * k - 1) / 12) / sqrt(n - 1),
        )
        return tuple(erfc(z / sqrt(2)) / 2 for z in z_scores)

    rng = Random(2)
    rows = [
        ("".join(rng.choices(alphabet, k=n)), alphabet)
        for _, alphabet in ENCODINGS
        for n in (20, 45, 300)
    ]
    tokens = create_df(spark, "token string, alphabet string", rows)
    for token, alphabet, actual in to_tuples(
        tokens.withColumn("p", run_randomness_tests(col("token"), col("alphabet")))
    ):
        assert actual == pytest.approx(compute_p_values(token, alphabet), rel=0.004)


def test_fdr_control_uses_step_up_procedure_and_favours_short_strings(spark):
    def get_retained_p_values(*candidates):
        df = create_df(
            spark, "tested array<struct<p double, length int>>", [(list(candidates),)]
        )
        return [
            p
            for p, _ in to_tuples(df.select(filter_random_tokens(col("tested"), 0.1)))[
                0
            ][0]
        ]

    assert get_retained_p_values((0.06, 20), (0.05, 20), (0.9, 20)) == [0.9]
    assert get_retained_p_values((0.05, 20), (0.5, 20), (0.9, 20)) == [0.05, 0.5, 0.9]
    assert get_retained_p_values((0.07, 20), (0.06, 80)) == [0.06]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'😀 token = "{HEX}" and {KEY}, then\n{HEX}': '😀 token = "[SECRET]" and [SECRET], then\n[SECRET]',
        f"secret=x.{HEX}.{KEY}.z é": "secret=[SECRET] é",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    assert (
        dict(
            to_tuples(
                create_df(spark, TEXTS_SCHEMA, enumerate(expected_by_text)).select(
                    "text", redacted("text").alias("clean")
                )
            )
        )
        == expected_by_text
    )


def test_scan_returns_one_row_per_input_row(spark):
    rows = [(None, HEX), (1, None), (1, None)]
    assert_same_rows(
        scan_secrets(create_df_with_conflicting_columns(spark, TEXTS_SCHEMA, rows)),
        [(None, [("hex", 0, 40)]), (1, []), (1, [])],
    )
    assert scan_secrets(create_df(spark, TEXTS_SCHEMA, [])).count() == 0
