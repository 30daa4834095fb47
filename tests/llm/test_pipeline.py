"""Tests that each corpus pipeline stage handles injected defects and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from phraseloom.llm.tables import DOCUMENTS
from phraseloom.session import stored
from tests.llm.support import (
    create_df_with_conflicting_columns,
    apply_random_edits,
    read,
)
from tests.support import assert_same_rows, create_df, to_tuples


def collect_stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, data_dir))
    return results


def test_stages_filter_or_redact_injected_documents(spark, sample_dir):
    sample = read(sample_dir, "documents")
    benchmark_text = read(sample_dir, "benchmark").text[0]
    high_quality_texts = (
        sample.merge(read(sample_dir, "labels"))
        .query("quality == 1 and n_chars > 2000")
        .text.drop_duplicates()
    )
    clean_texts = [
        " ".join(reversed(text.split(" ")))
        for text in high_quality_texts[~high_quality_texts.str.contains("token")][:4]
    ]
    # The corrupted text and the credential are synthetic test data.
    injected = {
        -9: clean_texts[0],
        -8: " ".join(
            word + 3 * "#$%&*"[index % 5]
            for index, word in enumerate(clean_texts[0].split())
        ),
        -7: clean_texts[1],
        -6: clean_texts[1],
        -5: apply_random_edits(clean_texts[1], 0, 3),
        -4: f"{clean_texts[2]} {benchmark_text}",
        -3: f"{clean_texts[3]} password: hunter2hunter2",
    }
    rows = [
        *sample.itertuples(index=False),
        *((i, text, "en", None, len(text)) for i, text in injected.items()),
    ]
    docs = create_df_with_conflicting_columns(spark, DOCUMENTS.schema, rows)
    *filtered, packed = collect_stage_results(spark, docs, sample_dir).values()

    assert all(result.dtypes == docs.dtypes for result in filtered)
    retained_ids = [
        {doc_id for (doc_id,) in to_tuples(result.select("doc_id"))}
        for result in filtered
    ]
    assert [injected.keys() - ids for ids in retained_ids] == [
        {-8},
        {-8, -6, -5},
        {-8, -6, -5, -4},
        {-8, -6, -5, -4},
    ]
    assert retained_ids[3] == retained_ids[2] and len(retained_ids[3]) > 0.7 * len(
        sample
    )
    final_rows = {row.doc_id: row for row in filtered[3].where("doc_id < 0").collect()}
    assert (
        final_rows[-9].text == clean_texts[0]
        and final_rows[-3].text == f"{clean_texts[3]} password: [SECRET]"
    )
    assert final_rows[-3].n_chars == len(final_rows[-3].text)
    assert {doc_id for (doc_id,) in to_tuples(packed.select("doc_id"))} == retained_ids[
        3
    ]


def test_publish_writes_all_stages_and_matches_run_output(spark, sample_dir, tmp_path):
    corpus_pipeline.publish(spark, sample_dir, str(tmp_path))
    assert {stage_dir.name for stage_dir in tmp_path.iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/packing"),
        corpus_pipeline.run(spark, sample_dir),
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality", [None, -1, -1, -2, -2, -3]),
        ("near_duplicates", [-1, -2, -3]),
        ("decontamination", [None, -1, -1, -2, -2, -3]),
        ("secrets", [None, -1, -1, -2, -2, -3]),
        ("packing", [None, -1, -1, -2, -2, -3]),
    ],
)
def test_handles_edge_case_rows(spark, sample_dir, name, ids):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        (-2, ""),
        (-2, "other"),
        (-3, None),
    ]
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS.schema, [(*row, None, None, None) for row in rows]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in ids])


def test_handles_empty_input(spark, sample_dir):
    results = collect_stage_results(
        spark, create_df(spark, DOCUMENTS.schema, []), sample_dir
    )
    assert [result.count() for result in results.values()] == [0] * 5
