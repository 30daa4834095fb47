"""Tests for topic segmentation, alignment and rebuilding against hand-written expected results."""

import pytest

from phraseloom.functions.markup import MarkupVocabulary
from phraseloom.operators import alignment, segmentation
from phraseloom.plans import translating
from phraseloom.sources.journal import Journal
from phraseloom.sources.topic_folder import read_topic_folder, write_topic_folder
from tests.support import assert_same_rows, create_topic_files_df, create_df

MENU_XML = "<menucascade> <uicontrol>File</uicontrol> <uicontrol>Open</uicontrol></menucascade>"
EXPECTED_SENTENCES = {
    "<p>One. Two</p>": [(0, "One."), (0, "Two")],
    '<p>Send it to <xref href="x">support</xref> today.</p>': [
        (2, 'Send it to <xref href="x">support</xref> today.')
    ],
    "<p>Click <uicontrol>OK</uicontrol>.</p>": [
        (2, "Click <uicontrol>OK</uicontrol> .")
    ],
    '<p>A</p><p><xref href="x">B</xref> c</p>': [(2, 'A <xref href="x">B</xref> c')],
    "<p>Run it.</p><codeblock>ls x. y</codeblock><p>Done. Bye.</p>": [
        (0, "Run it."),
        (1, "Done."),
        (1, "Bye."),
    ],
    f"<p>Go {MENU_XML.replace(' ', '')} now. Then stop.</p>": [
        (3, f"Go {MENU_XML} now."),
        (3, "Then stop."),
    ],
    '<p>see <xref href="x"></xref> ok</p>': [(1, 'see <xref href="x"/> ok')],
    "<p>a &amp; b</p>": [(0, "a"), (1, "b")],
    "<p>very <b>bold</b> text</p>": [(0, "very"), (1, "bold"), (2, "text")],
    "<p>End. <xref>r</xref></p>": [(0, "End. <xref>r</xref>")],
    "<p>End. <xref>r</xref> more</p>": [(2, "End."), (2, "<xref>r</xref> more")],
    "<p>see <xref><xref/></xref> x</p>": [(1, "see <xref> <xref/></xref> x")],
    "<p>a <xref>b</xref><codeblock>c</codeblock> d</p>": [(2, "a <xref>b</xref> d")],
    "<p>a</p><codeblock>x <codeph>y</codeph> z</codeblock><p>b</p>": [
        (0, "a <codeph/>"),
        (1, "b"),
    ],
    "<p>a <xref>b</xref></p> tail": [(2, "a <xref>b</xref> tail")],
    "<p><xref>b</xref></p>": [(0, "<xref>b</xref>")],
}


def test_segments_topics_into_expected_sentences(spark):
    validated_df = segmentation.check_topics(
        create_topic_files_df(
            spark, {body: f"<topic>{body}</topic>" for body in EXPECTED_SENTENCES}
        )
    )
    expected = [
        (file_id, n, *sentence)
        for file_id, sentences in enumerate(EXPECTED_SENTENCES.values())
        for n, sentence in enumerate(sentences)
    ]
    assert_same_rows(segmentation.segment_topics(validated_df), expected)


def test_entity_names_must_be_valid_xml_names(spark):
    valid_names = ["a·b", "नाम", "e\u0301", "_a:b-1.c", "𐌰"]
    invalid_names = ["a²", "1a", "·a", "a×b", "ª"]
    validated_df = segmentation.check_topics(
        create_topic_files_df(
            spark, {name: f"<p>&{name};</p>" for name in valid_names + invalid_names}
        )
    )
    expected = dict.fromkeys(valid_names, "ok") | dict.fromkeys(
        invalid_names, "malformed"
    )
    assert_same_rows(validated_df.select("uri", "status"), expected.items())


def test_heading_is_extracted_from_first_top_level_title(spark):
    expected = {
        "<t>x<p><title>no</title></p><title>A <b>b</b>&amp;c<br/>d</title>y<title>later</title></t>": "A b c d",
        "<t><title/>after<title>later</title></t>": "",
        "<title>root <Title>case</Title></title>": "",
        "<t/>": "",
    }
    headings_df = segmentation.extract_headings(
        segmentation.check_topics(
            create_topic_files_df(spark, {body: body for body in expected})
        )
    )
    assert_same_rows(headings_df, enumerate(expected.values()))


def test_custom_markup_vocabulary(spark):
    page_df = create_topic_files_df(
        spark,
        {
            "page": "<html><script>a. b</script><p>See <a>this</a> <xref>too</xref></p></html>"
        },
    )
    sentences_df = segmentation.segment_topics(
        segmentation.check_topics(page_df), MarkupVocabulary(("a",), ("script",))
    )
    assert_same_rows(
        sentences_df.select("ord", "text"), [(0, "See <a>this</a>"), (1, "too")]
    )


def test_diverged_files_are_aligned_by_anchor_tokens(spark):
    files = {
        "/docs/en/a.dita": "<t><p>Start Kalo. Wait. Use port 81. Read about Miru. Stop Tevo.</p></t>",
        "/docs/ja/a.dita": "<t><p>Kaloを起動します。待ちます。ポート81を使います。Tevoを停止します。</p></t>",
        "/docs/de/a.dita": "<t><p>Starten Sie Kalo.</p><p>Stoppen Sie Tevo.</p></t>",
    }
    pairs_df = alignment.realign_sentences(
        alignment.pair_files(
            segmentation.check_topics(create_topic_files_df(spark, files))
        )
    )
    expected = [
        ("Start Kalo.", "Kaloを起動します。"),
        ("Wait.", "待ちます。"),
        ("Use port 81.", "ポート81を使います。"),
        ("Stop Tevo.", "Tevoを停止します。"),
        ("Start Kalo.", "Starten Sie Kalo."),
        ("Stop Tevo.", "Stoppen Sie Tevo."),
    ]
    assert_same_rows(pairs_df.select("text", "translation"), expected)


def test_rebuild_replaces_only_sentences_with_translations(spark, tmp_path):
    template = '<topic xml:lang="{}">\n <!-- note -->\n <p>{} Unknown. {}</p><codeblock>Hello.</codeblock></topic>'
    files_df = create_topic_files_df(
        spark,
        {
            "/docs/en/a.dita": template.format(
                "en", "Hello.", "Click <codeph>OK</codeph> now."
            )
        },
    )
    translations = {
        "Hello.": "Hallo & willkommen.",
        "Click <codeph>OK</codeph> now.": "Jetzt <codeph>OK</codeph> klicken.",
    }
    rows = [
        (sid, {"en": text, "de": translations[text]})
        for sid, text in enumerate(translations)
    ]
    corpus_df = create_df(spark, "sid bigint, txt map<string,string>", rows)
    translating.rebuild_topics(
        files_df, corpus_df, f"{tmp_path}/out", Journal(spark, f"{tmp_path}/reports")
    )
    expected = template.format(
        "de", "Hallo &amp; willkommen.", "Jetzt <codeph>OK</codeph> klicken.  "
    )
    assert (tmp_path / "out/docs/de/a.dita").read_text() == expected


def test_folder_round_trip_preserves_bytes(spark, tmp_path):
    files = {"a/b/1.dita": "\N{BYTE ORDER MARK}<a>é\r\n</a>", "c d/2.dita": "not XML"}
    files_df = create_df(
        spark,
        "relative_path string, content string",
        [*files.items(), ("3.txt", "passed over")],
    )
    assert write_topic_folder(files_df, f"{tmp_path}/tree") == 3
    actual_df = read_topic_folder(spark, f"{tmp_path}/tree").select(
        "content", "byte_count"
    )
    assert_same_rows(
        actual_df, [(content, len(content.encode())) for content in files.values()]
    )


def test_folder_writer_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    traversal_df = create_df(
        spark, "relative_path string, content string", [("../outside.dita", "<a/>")]
    )
    with pytest.raises(FileExistsError):
        write_topic_folder(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="outside the folder"):
        write_topic_folder(traversal_df, f"{tmp_path}/tree")
