"""Tests that jobs report rejected and skipped records along with the reason."""

import re
from xml.etree import ElementTree

import pytest

from phraseloom.plans import loading, maintenance, models, translating, writes
from phraseloom.sources import exchange_files, tables
from phraseloom.sources.journal import Journal
from phraseloom.sources.store import Store
from tests.plain import store as plain
from tests.plain import topics
from tests.support import (
    assert_same_rows,
    read_bodies,
    create_topic_files_df,
    create_df,
    read_records,
    to_tuples,
)

CORPUS_SCHEMA = "sid bigint, txt map<string,string>"


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return Store.create(
        spark, f"{tmp_path}/store", tables.STORE_ENTRIES.read(spark, awkward_dir)
    )


@pytest.fixture
def output(spark, tmp_path):
    return Journal(spark, f"{tmp_path}/output")


@pytest.fixture
def translated_files(spark):
    return create_topic_files_df(
        spark,
        {
            "/docs/en/a.dita": "<p>Start Kalo. Wait. Stop Tevo.</p>",
            "/docs/fr/a.dita": "<p>Lancez Kalo. Attendez. Quittez Tevo.</p>",
            "/docs/de/a.dita": "<p>Kalo starten. Tevo stoppen.</p>",
            "/docs/ja/a.dita": "<p>待ちます。</p>",
            "/docs/de/b.dita": "<p>Allein.</p>",
            "/docs/de/c.dita": "<p>",
        },
    )


@pytest.mark.parametrize("job", [loading.validate_topics, loading.save_topics_by_uri])
def test_unparsable_files_are_quarantined_once(spark, awkward_dir, store, job):
    for _ in range(2):
        job(tables.TOPIC_FILES.read(spark, awkward_dir), store)
    file_statuses = [
        (file.file_id, file.content, topics.status(file.content))
        for file in read_records(awkward_dir, "topic_files")
    ]
    rejected_df = (
        store.read("rejected_files")
        .dropna(subset="reason")
        .select("file_id", "content", "status")
    )
    assert_same_rows(rejected_df, [row for row in file_statuses if row[2] != "ok"])


@pytest.mark.parametrize(
    ("job", "op"),
    [
        (writes.upsert_entries, "set"),
        (writes.insert_absent_entries, "add"),
        (writes.save_json_entries, "set"),
    ],
)
def test_invalid_writes_are_quarantined(spark, sample_dir, store, job, op):
    def get_rejection_reason(write):
        if write.doc_key is None or write.body is None:
            return "no key" if write.doc_key is None else "no body"
        is_rejected = job is writes.save_json_entries and plain.shape(
            write.body
        ) not in ("object", "array")
        return "not an object or array" if is_rejected else None

    job(store, tables.STORE_WRITES.read(spark, sample_dir))
    expected = [
        (w.write_id, get_rejection_reason(w))
        for w in read_records(sample_dir, "store_writes")
        if w.op == op and get_rejection_reason(w)
    ]
    assert expected
    assert_same_rows(
        store.read("rejected_writes").select("write_id", "problem"), expected
    )


def test_dense_matrix_shape_is_reported(spark, output):
    matrix_df = create_df(
        spark, "weights array<double>", [([1.0, 2.0, 0.0],), (None,), ([1.0],), ([],)]
    )
    models.compare_dense_columns(matrix_df, output)
    assert to_tuples(output.read("shape")) == [(4, 3, 3, 3)]


def test_alignment_reports_unaligned_files_and_unpaired_sentences(
    translated_files, output
):
    translating.align_topics(translated_files, output)
    assert_same_rows(
        output.read("unaligned_files").drop("uri"),
        [(2, "diverged", 3, 2), (3, "diverged", 3, 1), (4, "unpaired", None, 1)],
    )
    assert translating.align_diverged_topics(translated_files, output).count() == 2
    assert_same_rows(
        output.read("unpaired_sentences").selectExpr(
            "lang", "side", "ord", "reason LIKE '%no anchor%'"
        ),
        [
            ("de", "source", 1, False),
            ("ja", "translation", 0, True),
            *(("ja", "source", n, True) for n in range(3)),
        ],
    )


def test_multilingual_load_stores_or_reports_every_translation(
    spark, translated_files, tmp_path
):
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        loading.load_translated_topics(translated_files, store)
    assert {
        row.sid: row.txt for row in loading.loaded_sentence_maps(store).collect()
    } == {
        1: {"en": "Start Kalo.", "de": "Kalo starten.", "fr": "Lancez Kalo."},
        2: {"en": "Wait.", "fr": "Attendez."},
        3: {"en": "Stop Tevo.", "de": "Tevo stoppen.", "fr": "Quittez Tevo."},
    }
    assert store.entries().count() == 2
    assert_same_rows(
        store.read("unplaced_translations").dropna().select("text"),
        [("待ちます。",), ("Allein.",)],
    )
    assert to_tuples(store.read("rejected_files").select("uri")) == [
        ("/docs/de/c.dita",)
    ]


def test_late_arriving_translation_is_reported(spark, translated_files, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_df in (
        translated_files.where("uri NOT LIKE '/docs/fr/%'"),
        translated_files,
    ):
        loading.load_translated_topics(batch_df, store)
    late_df = store.read("unplaced_translations").where(
        "reason = 'its source was loaded before'"
    )
    assert_same_rows(
        late_df.select("lang", "ord"), [("fr", position) for position in range(3)]
    )


def test_alignment_recovers_pairs_when_sentences_are_removed_or_merged(
    spark, large_dir, output
):
    def build_topic_xml(sentences):
        return f"<t>{''.join(f'<p>{sentence}</p>' for sentence in sentences)}</t>"

    pairs_by_file = {}
    aligned_df = translating.align_topics(
        tables.TOPIC_FILES.read(spark, large_dir), output
    )
    for path, lang, _, _, *pair in sorted(to_tuples(aligned_df)):
        pairs_by_file.setdefault((path, lang), []).append(
            [re.sub(r"[<>&.。！？]", " ", text) + "x" for text in pair]
        )
    files, expected = {}, set()
    for file_index, pairs in enumerate(
        pairs for pairs in pairs_by_file.values() if len(pairs) >= 6
    ):
        # Remove one sentence from each translation. In odd-numbered files, merge it into the previous sentence.
        removed_index, translations = 1 + file_index % (len(pairs) - 1), [
            translation for _, translation in pairs
        ]
        translations[removed_index - 1] += f" {translations.pop(removed_index)}" * (
            file_index % 2
        )
        files |= {
            f"/docs/en/{file_index}": build_topic_xml(text for text, _ in pairs),
            f"/docs/xx/{file_index}": build_topic_xml(translations),
        }
        expected |= {
            (str(file_index), i, i - (i >= removed_index))
            for i in range(len(pairs))
            if i != removed_index or file_index % 2
        }
    realigned_df = translating.align_diverged_topics(
        create_topic_files_df(spark, files), output
    )
    actual = set(to_tuples(realigned_df.select("topic_path", "ord", "translation_ord")))
    assert len(expected) > 500
    assert len(actual & expected) >= 0.99 * len(actual) and len(
        actual & expected
    ) >= 0.93 * len(expected)


def test_rebuild_reports_unplaced_translations(spark, output, tmp_path):
    split_sentence = "See <xref>this</xref> now."
    files_df = create_topic_files_df(
        spark,
        {"/docs/en/a.dita": "<t><p>Hello. See</p><p><xref>this</xref> now.</p></t>"},
    )
    translations = [
        {"en": "Hello.", "de": "Hallo."},
        {"en": split_sentence, "de": "Siehe <xref>da</xref>."},
    ]
    corpus_df = create_df(spark, CORPUS_SCHEMA, enumerate(translations))
    assert (
        translating.rebuild_topics(
            files_df, corpus_df, f"{tmp_path}/out", output, ["de"]
        )
        .first()
        .translated_count
        == 1
    )
    unplaced_df = output.read("unplaced_sentences").select(
        "source_uri", "lang", "text", "reason"
    )
    assert to_tuples(unplaced_df) == [
        (
            "/docs/en/a.dita",
            "de",
            split_sentence,
            "other markup interrupts the sentence",
        )
    ]


def test_tmx_export_round_trips_all_valid_xml_text(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(exchange_files, "BYTES_PER_FILE", 2000)
    texts = [
        " ",
        "\r\n\t",
        " a\rb\n",
        "<b>&amp;]]>",
        "100%s \x85 😀",
        "﻿x",
        "&" * 20_000,
        "\x00",
        "a￾",
    ]
    corpus_df = create_df(
        spark,
        CORPUS_SCHEMA,
        enumerate({"en": text, "de": text * 2, "ja": "訳"} for text in texts * 2),
    )
    units = [
        (sid, *pair, 2)
        for sid, text in enumerate(texts)
        for pair in (("de", text, text * 2), ("ja", text, "訳"))
    ]
    exported_df = translating.export_units(corpus_df, f"{tmp_path}/units", output)
    assert_same_rows(exported_df, units[:-4])
    assert_same_rows(
        output.read("rejected_units").select(*exported_df.columns), units[-4:]
    )
    files = list(tmp_path.glob("units/*/*.tmx"))
    assert len(files) > 2
    for file in files:
        languages = {
            lang
            for variant in ElementTree.parse(file).iter("tuv")
            for lang in variant.attrib.values()
        }
        assert languages == {"en", file.parent.name}


def test_set_titles_updates_only_titles_and_is_idempotent(spark, sample_dir, tmp_path):
    store = Store.create(
        spark, str(tmp_path), tables.STORE_ENTRIES.read(spark, sample_dir)
    )
    files_df = tables.TOPIC_FILES.read(spark, sample_dir)
    titles = dict(
        to_tuples(maintenance.set_titles(store, files_df).select("doc_key", "title"))
    )
    final = dict(to_tuples(store.entries()))
    original = read_bodies(sample_dir)
    assert final.keys() == original.keys() and final != original
    for key, body in original.items():
        assert final[key] == body or plain.parse(final[key]) == plain.parse(body) | {
            "title": titles[key]
        }
    maintenance.set_titles(store, files_df)
    assert dict(to_tuples(store.entries())) == final
