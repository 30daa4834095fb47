"""Test that valid JSON exceeding typical parser limits is parsed correctly and that edits preserve unrelated content."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from phraseloom.functions import json_text
from phraseloom.operators import documents, entries, similarity_lists, trees
from phraseloom.sources.tables import STORE_ENTRIES
from tests.support import assert_same_rows, create_df

EDGE_CASE_JSON_FIELD = '"extra": [1234567890123456789012345678901234567890123, 1e400, "\\ud800", 1.10, {"id": 0, "title": ",]"}]'


def document(extra_fields='"extra": 0', text="Hi", sid=7):
    return (
        f'{{"uri": "u", "title": "t", {extra_fields}, "sentences": [{{"pos": 0, "id": {sid}, "txt": {{"en": "{text}"}}}}],'
        ' "_type": "document", "_createdAt": 1, "_updatedAt": 2}'
    )


def build_nested_json(depth):
    return '{"name":"n","children":[' * depth + '],"map":{}}' * depth


def test_bodies_exceeding_parser_limits_get_correct_status(spark):
    many_fields = ", ".join(
        f'"{prefix}{i}": true' for prefix in "z😀￿" for i in range(200)
    )
    valid_bodies = {
        "deep": document(f'"extra": {"[" * 30_000}{"]" * 30_000}'),
        "number": document(f'{many_fields}, "extra": {"9" * 5000}'),
        "name": document(f'"{"n" * 60_000}": 0'),
        "text": document(text="x" * 21_000_000),
    }
    other_bodies = {
        "tree": build_nested_json(600),
        "cut": valid_bodies["deep"][:-1],
        "id": document(sid="9" * 1200),
        "digits": "9" * 1200,
    }
    store_df = create_df(
        spark, STORE_ENTRIES.schema, (valid_bodies | other_bodies).items()
    )
    decoded_df = documents.decode_documents(store_df).selectExpr(
        "doc_key", "status", "length(sentences[0].txt.en)"
    )
    assert_same_rows(
        decoded_df,
        [
            *(
                (key, "valid", 21_000_000 if key == "text" else 2)
                for key in valid_bodies
            ),
            *[("tree", "other", None), ("cut", "not_json", None)],
            *[("id", "bad_sentences", None), ("digits", "other", None)],
        ],
    )
    assert_same_rows(
        documents.select_documents(store_df).select("doc_key", "uri"),
        [(key, "u") for key in [*valid_bodies, "id"]],
    )
    assert_same_rows(
        entries.summarise_entries(store_df).select("shape", "entry_type", "entries"),
        [
            ("object", "document", 5),
            ("object", None, 1),
            ("not_json", None, 1),
            ("scalar", None, 1),
        ],
    )


def test_bottom_up_parser_matches_json_module():
    def try_parse(parse, body):
        try:
            return parse(body)
        except ValueError:
            return ValueError

    rng = random.Random(0)
    tokens = [*'[][]{},:1-"\\ ', '{"a":', '"]N"', "null", "NaN", "-Infinity"]
    for body in (
        "".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(100_000)
    ):
        assert try_parse(json_text._parse_bottom_up, body) == try_parse(
            json_text.parse, body
        )


def test_flatten_trees_handles_deep_nesting_and_skips_malformed_json(spark):
    store_df = create_df(
        spark,
        STORE_ENTRIES.schema,
        [("tree", build_nested_json(20_000)), ("junk", '{"children":' + "[" * 20_000)],
    )
    summary_df = (
        trees.flatten_trees(store_df)
        .groupBy("doc_key")
        .agg(count("*"), F.max("depth"), F.sum("child_count"))
    )
    assert_same_rows(summary_df, [("tree", 20_000, 19_999, 19_999)])


def test_deep_and_wide_trees_round_trip(spark):
    leaves = [
        {"name": f'["{n}\n]', "children": [], "map": {"a": "}", "b": "{"}}
        for n in range(25)
    ]
    wide_json = json.dumps(
        {"name": None, "children": leaves, "map": {}}, separators=(",", ":")
    )
    nodes_df = trees.flatten_trees(
        create_df(
            spark,
            STORE_ENTRIES.schema,
            [("deep", build_nested_json(1500)), ("wide", wide_json)],
        )
    )
    assert_same_rows(
        trees.nest_trees(nodes_df),
        [("deep", 1500, 1499, build_nested_json(1500)), ("wide", 26, 1, wide_json)],
    )


def test_updating_ids_and_titles_preserves_other_values(spark):
    body = document(f'"sentences": 1, {EDGE_CASE_JSON_FIELD}', sid=0)
    store_df = create_df(spark, STORE_ENTRIES.schema, [("key", body)])
    changes_df = create_df(
        spark, "doc_key string, ord int, new_sid bigint", [("key", 0, 2**62)]
    )
    renumbered = documents.with_sentence_ids(store_df, changes_df).first().body
    assert renumbered == body.replace('"id": 0, "txt', f'"id":{2**62}, "txt')
    retitled = store_df.select(documents.with_title(col("body"), lit('A "b"'))).first()[
        0
    ]
    assert retitled == body.replace('"title": "t"', '"title":"A \\"b\\""')


def test_pruning_similarity_list_preserves_other_values(spark):
    body = f'{{"_type": "sim", "sims": [{{"id": "9"}},{{"id": "2", {EDGE_CASE_JSON_FIELD}}}, 3], {EDGE_CASE_JSON_FIELD}}}'
    store_df = create_df(spark, STORE_ENTRIES.schema, [("sim::1", body)])
    pruned_df = similarity_lists.prune_lists(store_df, spark.range(3).toDF("sid"))
    assert (
        pruned_df.first().body
        == f'{{"_type": "sim", "sims":[{{"id": "2", {EDGE_CASE_JSON_FIELD}}}], {EDGE_CASE_JSON_FIELD}}}'
    )


@pytest.mark.parametrize(("title", "expected"), [(None, "/a.dita"), ("A", "A")])
def test_document_title_defaults_to_uri(spark, title, expected):
    body = documents.build_document_body(
        lit("/a.dita"), array(), lit(1), lit(2), title and lit(title)
    )
    assert json.loads(spark.range(1).select(body).first()[0])["title"] == expected
