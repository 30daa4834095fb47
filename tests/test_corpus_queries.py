"""Test the corpus queries that can't be expressed in SQL against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np

from phraseloom.queries import similarity, translation
from tests.plain import text, topics
from tests.support import assert_same_rows, read_english_texts, read_records


def test_edits_apply_in_order(spark, data_dir):
    corpus = {
        row.sid: row.txt or {} for row in read_records(data_dir, "corpus_sentences")
    }
    texts = {
        (sid, lang): value
        for sid, txt in corpus.items()
        for lang, value in txt.items()
        if value is not None
    }
    edit_counts = Counter()
    for edit in sorted(
        read_records(data_dir, "translation_edits"),
        key=lambda edit: (edit.edited_at, edit.edit_id),
    ):
        key = edit.sid, edit.lang
        prefix = {"put": "", "append": texts.get(key)}.get(edit.op)
        if edit.sid in corpus and None not in (edit.lang, edit.text, prefix):
            texts[key] = prefix + edit.text
            edit_counts[key] += 1
    expected = [(*key, value, edit_counts[key]) for key, value in texts.items()]
    assert_same_rows(translation.apply_translation_edits(spark, data_dir), expected)


def test_sentence_groups_are_connected_components(spark, data_dir):
    neighbours = text.compute_text_similarities(read_english_texts(data_dir), 0.7)
    groups = {}
    for root_sid in sorted(neighbours):
        stack = [root_sid]
        while stack:
            sid = stack.pop()
            if sid not in groups:
                groups[sid] = root_sid
                stack += [other_sid for other_sid, _ in neighbours[sid]]
    sizes = Counter(groups.values())
    expected = [(sid, group, sizes[group]) for sid, group in groups.items()]
    assert_same_rows(similarity.similar_sentence_groups(spark, data_dir), expected)


def test_lead_sentences_are_chosen_in_id_order(spark, data_dir):
    lead_sids, expected = set(), []
    for sid, matches in sorted(
        text.compute_text_similarities(read_english_texts(data_dir), 0.7).items()
    ):
        lead_sid, sim = next(
            (match for match in matches if match[0] in lead_sids), (sid, None)
        )
        lead_sids.add(lead_sid)
        expected.append((sid, lead_sid, sim))
    assert_same_rows(similarity.choose_lead_sentences(spark, data_dir), expected)


def test_suggestion_backtest_matches_reference(spark, data_dir):
    def compute_edit_distance(left, right):
        positions = np.arange(len(right) + 1)
        code_points = np.array([*map(ord, right)])
        row = positions
        for code_point in map(ord, left):
            row = np.append(
                row[0] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (code_points != code_point)),
            )
            row = np.minimum.accumulate(row - positions) + positions
        return int(row[-1])

    corpus = {row.sid: row for row in read_records(data_dir, "corpus_sentences")}
    bands = defaultdict(list)
    for sid, matches in text.compute_text_similarities(
        read_english_texts(data_dir)
    ).items():
        sentence = corpus[sid]
        for lang in filter(sentence.txt.get, ("ja", "de", "fr")):
            candidates = (
                (corpus[other].txt.get(lang), sim)
                for other, sim in matches
                if corpus[other].uri != sentence.uri
            )
            suggestion, sim = next(
                (candidate for candidate in candidates if candidate[0]), ("", 0)
            )
            band = max(
                (band for band in range(30, 100, 10) if sim > band / 100), default=0
            )
            reference = sentence.txt[lang]
            bands[lang, band].append(
                (
                    1,
                    suggestion == reference,
                    compute_edit_distance(suggestion, reference),
                    len(reference),
                )
            )
    expected = [(*key, *map(sum, zip(*counts))) for key, counts in bands.items()]
    assert_same_rows(
        translation.backtest_translation_suggestions(spark, data_dir), expected
    )


def test_plain_text_similar_sentences_match_reference(spark, data_dir):
    documents = {
        row.doc_id: topics.normalise(row.text or "")
        for row in read_records(data_dir, "documents")
    }
    texts = {
        (doc_id, n): sentence
        for doc_id, body in documents.items()
        if body
        for n, sentence in enumerate(topics.cut(body))
    }
    expected = [
        (*key, rank, *other, sim)
        for key, rank, other, sim in text.get_top_k_rows(
            text.compute_text_similarities(texts)
        )
    ]
    assert_same_rows(similarity.plain_text_similar_sentences(spark, data_dir), expected)
