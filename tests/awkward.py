"""Generators for small input tables that cover edge cases.

All data is synthetic, and the malformed XML and JSON are intentional.
"""

import json
import random

import pyarrow.parquet as pq

from tests.support import TABLES, create_arrow_table, make_timestamp

BOM = "\N{BYTE ORDER MARK}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
HIGH_BMP_CHAR = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
NON_BMP_CHAR = "\N{MATHEMATICAL BOLD CAPITAL A}"

COMMON_WORDS = "server servers node running policies the cluster's backup restored indexing of user relational".split()
RARE_WORDS = [
    first + second + "k"
    for first in ("ba", "do", "fi", "gu", "le")
    for second in ("ma", "no", "pi", "ru")
]
SAMPLE_TRANSLATIONS = [
    None,
    "",
    " ",
    "Eins zwei",
    "Auf <uicontrol>Anwenden</uicontrol> .",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "42",
    "the of and",
    "___ _a_ v2 node.example a:b it's It’s O'Neil's x's's",
    "İSTANBUL ΟΔΟΣ Straße naïve cafe\N{COMBINING ACUTE ACCENT}",
    f"設定を保存 サーバー server設定server 々〇 {HIGH_BMP_CHAR}",
    f"{NON_BMP_CHAR}s {NON_BMP_CHAR}:{NON_BMP_CHAR} {NON_BMP_CHAR * 255} ٣ x{NO_BREAK_SPACE}y",
    "a" * 255 + " " + "b" * 256 + " " + "c" * 254 + "'s",
    'Open <xref href="a>b">the node</xref> <xref/> <xrefs> <XREF> <codeph "never ends> <b>user</b>',
    'Say "no" \\ to\ttabs\n\x01\x1f\x7f </uicontrol/>',
]

MALFORMED_TOPICS = [
    "Export failed.",
    "<a><b></a></b>",
    "<a>cut off",
    "<a></A>",
    "<a/><a/>",
    "<a>this & that</a>",
    "<a b=c/>",
    '<a b="1" b="2"/>',
    '<a b="<"/>',
    "<a>&#0;</a>",
    "<a>]]></a>",
    "<a><!-- a -- b --></a>",
    "<a>\x01</a>",
    "<a/>&amp;",
    ' <?xml version="1.0"?><a/>',
    f"{BOM}{BOM}<a/>",
    NO_BREAK_SPACE,
]
XML_PROLOGS = [
    "",
    BOM,
    f"{BOM}\r\n",
    '<?xml version="1.0" encoding="UTF-16"?>\n',
    '<!DOCTYPE topic SYSTEM "a>b.dtd">\n<!-- before -->',
    '<!DOCTYPE topic [<!-- it\'s ]> here --><!ENTITY product "<b>]>"><?note ]> ?>]>',
]
XML_LEAF_NODES = [
    "<!-- <p>gone. Really</p> -->",
    "<?review <later> ?>",
    "<![CDATA[ a < b. And & c ]]>",
    "<![CDATA[]]>",
    "&amp;",
    "&nbsp;",
    "&#8482;",
    "&#x1F600;",
    "&#0000000046;",
    "&#xFEFF;",
    "&#x20;",
    " \r\n\t ",
    NO_BREAK_SPACE,
    ".",
    ". ",
    " . . ",
    "e.g. a > b",
]
ELEMENTS = [
    "p",
    "b",
    "codeblock",
    "xref",
    "xref",
    "uicontrol",
    "menucascade",
    "codeph",
    "Xref",
    "x:xref",
]
ATTRIBUTES = [
    "",
    "",
    "",
    ' href="a>b/"',
    '  scope=\'say "x"\'\r\n id = "a. b.  c&amp;d" ',
    ' a=" b=\'c\'" d=""',
]

EDGE_CASE_BODIES = [
    "",
    " ",
    "null",
    '"document"',
    " 7 ",
    "007",
    "1 2",
    "1,2",
    "1]",
    "NaN",
    "[1,]",
    "[]",
    '[{"_type":"document"}]',
    "{}",
    "{'a':1}",
    '{"a":1} x',
    f"{BOM}{{}}",
    '{"a":"raw\ttab"}',
    '{"a":1,"a":2,"b":[]}',
    '{"_type":7}',
    '{"_type":"Document"}',
    '{"inner":{"_type":"document"}}',
    '{"_type":"document","_type":"sim"}',
    '{"_type":"sim","_type":"document","uri":7}',
    '{"click":"a","memo":"b","click":"c\\n","more":1}',
    '{"click":"a","memo":7}',
    '{"children":[]}',
    '{"children":{}}',
    '{"children":[1],"x":NaN}',
    '{"name":1,"children":[7,{"name":"a","children":null,"map":[]},null,{"children":[{}],"map":{"b":"1","a":2}}]}',
    json.dumps(
        {"children": [], "map": {NON_BMP_CHAR: "1", HIGH_BMP_CHAR: "2", "": ""}}
    ),
    '{"children":[' * 150 + "{}" + "]}" * 150,
]
JSON_CORRUPTIONS = [
    ('"title": "t"', '"title": null'),
    ('"_createdAt": 1', '"_createdAt": 1.0'),
    ('"_createdAt": 1', '"_createdAt": "1"'),
    ('"_createdAt": 1', '"_createdAt": 1e0'),
    ('"_createdAt": 1', f'"_createdAt": {2**63}'),
    ('"pos": 0', f'"pos": {2**31}'),
    ('"txt": {', '"txt": {"xx": null, '),
    ('"txt": {', '"txt": {"xx": 1, '),
    ('"txt": {', '"txt": [], "was": {'),
    ('"sentences": [', '"sentences": [null, '),
    ('"sentences": [', '"sentences": null, "was": ['),
    (
        '"title": "t"',
        '"title": 1, "title": "again", "more": {"kept": [1.25, null, true]}',
    ),
    (
        '"document"',
        '"' + "".join(f"\\u{ord(letter):04x}" for letter in "document") + '"',
    ),
]
COUNTERS = {
    "sentenceId": "40",
    "counter::1": "-007",
    "counter::2": "9" * 17 + "0",
    "counter::3": "5\n",
}


def generate_sentence(rng):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS)
    if rng.random() < 0.25:
        return "Click <uicontrol>Apply</uicontrol> ."
    words = rng.choices(COMMON_WORDS, k=rng.randint(0, 4)) + rng.choices(
        RARE_WORDS, k=rng.randint(0, 2)
    )
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def generate_markup(rng, depth=0):
    parts = []
    for _ in range(rng.randint(0, 8 if depth == 0 else 3)):
        random_value = rng.random()
        name = rng.choice(ELEMENTS)
        if random_value < 0.3:
            parts.append(
                " ".join(
                    rng.choices(
                        [*COMMON_WORDS, *RARE_WORDS, "end.", "end.", "\n"],
                        k=rng.randint(1, 4),
                    )
                )
            )
        elif random_value < 0.5 or depth > 3:
            parts.append(rng.choice(XML_LEAF_NODES))
        elif random_value < 0.6:
            parts.append(f"<{name}{rng.choice(ATTRIBUTES)}/>")
        else:
            parts.append(
                f"<{name}{rng.choice(ATTRIBUTES)}>{generate_markup(rng, depth + 1)}</{name}{rng.choice(['', ' '])}>"
            )
    return "".join(parts)


def generate_topic(rng):
    return f"{rng.choice(XML_PROLOGS)}<topic>{generate_markup(rng)}</topic>\n"


def to_log_with_duplicates(rng, rows):
    """Assign IDs to the rows, duplicate some of them and shuffle the result."""
    log_rows = [(3 * i - 5, *row) for i, row in enumerate(rows)]
    log_rows += rng.choices(log_rows, k=len(rows) // 8)
    return rng.sample(log_rows, len(log_rows))


def topic_files(rng):
    contents = [generate_topic(rng) for _ in range(60)]
    uris = [
        f"/docs/{lang}/p/{name}.dita"
        for lang in ("en", "de", "EN")
        for name in "abcdef"
    ]
    uris += ["/docs/en", "sentenceId"]
    rows = [
        (rng.choice(uris), make_timestamp(rng.randint(0, 9)), c)
        for c in [*contents, *MALFORMED_TOPICS, None, "", BOM + " \n"]
    ]
    rows += [
        (
            "/docs/en/hot.dita",
            make_timestamp(rng.randint(0, 20)),
            rng.choice([*contents[:2], "<a>"]),
        )
        for _ in range(30)
    ]
    shared_topic = (
        '<topic xml:lang="en"><p>Click <uicontrol>Apply</uicontrol>. Bye.</p></topic>'
    )
    return to_log_with_duplicates(
        rng,
        rows
        + [
            (f"/docs/{lang}/é ../b%20c.dita", make_timestamp(1), shared_topic)
            for lang in ("en", "de", "ja")
        ],
    )


def corpus_sentences(rng):
    rows = []
    for sid in rng.sample(range(-20, 900), 320):
        doc_id = rng.choice([7, rng.randint(1, 60), rng.randint(1, 60)])
        uri = (
            "/docs/en/hot.dita"
            if doc_id % 3 == 0
            else f"/docs/en/{doc_id % 25 + (rng.random() < 0.03)}.dita"
        )
        texts = (
            {"en": generate_sentence(rng)}
            if rng.random() < 0.92
            else rng.choice([{}, {"en": None}, {"EN": "Server node."}])
        )
        for lang in rng.sample(["ja", "de", "fr"], rng.randint(0, 2)):
            texts[lang] = rng.choice([*SAMPLE_TRANSLATIONS, generate_sentence(rng)])
        guide = rng.choice([None, "api", "admin"])
        loaded_at = make_timestamp(rng.uniform(-3e6, 2e7))
        rows.append(
            (
                sid,
                doc_id,
                uri,
                rng.randint(0, 3),
                texts if sid % 40 else None,
                guide,
                loaded_at,
            )
        )
    return rows


def document(rng):
    sentences = [
        {
            "pos": i // 2,
            "id": rng.choice([0, -1, 2**40 + i, *rng.choices(range(1, 400), k=12)]),
            "txt": rng.choice(
                [{"ja": "設定", "EN": ""}, *[{"en": generate_sentence(rng)}] * 9]
            ),
        }
        for i in range(rng.randint(0, 7))
    ]
    fields = {
        "uri": f"/docs/é/{rng.randint(0, 25)}",
        "title": "t",
        "sentences": sentences,
        "_type": "document",
    }
    timestamps = {"_createdAt": 1, "_updatedAt": rng.choice([-(2**63), 1, 2])}
    return json.dumps(fields | timestamps, ensure_ascii=rng.random() < 0.5)


def generate_similarity_list(rng):
    edge_cases = [
        7,
        None,
        {"id": 7, "sim": "0.5"},
        {"id": "007", "sim": 1},
        {"id": str(2**40), "sim": 1e-3, "note": []},
    ]
    elements = [
        {"id": str(rng.randint(1, 400)), "sim": round(rng.random(), 5)}
        for _ in range(rng.randint(0, 6))
    ]
    sims = rng.choice(
        [
            None,
            {},
            *[elements + rng.sample(edge_cases, rng.randint(0, 2))] * 8,
            [{"id": str(2**40 + 1)}] * 2,
        ]
    )
    return json.dumps({"_type": "sim", "sims": sims, "by": "batch"})


def store_entries(rng):
    entries = {f"doc-{rng.random()}": document(rng) for _ in range(45)}
    entries |= {
        key: document(rng) for key in ("", "Doc", "doc ", NON_BMP_CHAR, HIGH_BMP_CHAR)
    }
    entries |= {
        f"damaged-{i}": document(rng).replace(*corruption)
        for i, corruption in enumerate(JSON_CORRUPTIONS * 2)
    }
    entries |= {
        f"sim::{suffix}": generate_similarity_list(rng)
        for suffix in [*range(0, 400, 5), "", "007", 2**40]
    }
    entries |= {f"misc::{i}": body for i, body in enumerate(EDGE_CASE_BODIES)}
    return list(
        {
            **entries,
            **COUNTERS,
            "stray list": generate_similarity_list(rng),
            "sim::3": "[]",
        }.items()
    )


def store_writes(rng, keys):
    keys = [
        None,
        *[*COUNTERS, "counter::new"] * 8,
        *rng.sample(keys, 40),
        *(f"new::{i}" for i in range(25)),
    ]
    rows = [
        ("counter::2", "incr", None, amount, make_timestamp(-9 + step))
        for step, amount in enumerate([5, 5, -20])
    ]
    rows += [
        ("counter::full", "incr", None, amount, make_timestamp(step))
        for step, amount in enumerate([10**18 - 1, 1, -5, 2])
    ]
    rows += [(None, op, "1", 1, make_timestamp(0)) for op in ("set", "add", "incr")]
    for _ in range(400):
        op = rng.choice(["incr"] * 8 + ["set"] * 3 + ["add"] * 3 + ["SET", None])
        body = rng.choice(
            [None, "12", "-0", rng.choice(EDGE_CASE_BODIES), document(rng)]
        )
        rows.append(
            (
                rng.choice(keys),
                op,
                body,
                rng.choice([None, 0, 1, 1, 7, -30]),
                make_timestamp(rng.randint(0, 30)),
            )
        )
    return to_log_with_duplicates(rng, rows)


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    corpus = corpus_sentences(rng)
    entries = store_entries(rng)
    keys = [key for key, _ in entries]
    sids = [row[0] for row in corpus]
    langs = ["ja", "de", "de", "fr", "en", "EN", "DE", None]
    edits = [
        (
            rng.choice(
                [
                    None,
                    5000,
                    *[sids[0]] * 15,
                    *sids[:30],
                    *(sid for sid in sids if sid % 40 == 0),
                ]
            ),
            rng.choice(langs),
            rng.choice(["put", "put", *["append"] * 5, "PUT", None]),
            rng.choice([None, "", *RARE_WORDS]),
            make_timestamp(rng.randint(0, 30)),
        )
        for _ in range(400)
    ]
    requests = [
        (
            rng.choice([None, 1, 2]),
            rng.choice(langs),
            text,
            make_timestamp(rng.randint(-2, 9) * 43_200 - rng.randint(0, 1)),
        )
        for text in [
            None,
            "Unheard wordings, unheard.",
            *EDGE_CASE_TEXTS,
            *(generate_sentence(rng) for _ in range(120)),
        ]
    ]
    phrases = [
        None,
        "",
        " ",
        "the",
        "Servers",
        "servers",
        "servers",
        "server of nodes",
        "apply uicontrol",
        "unheard",
    ]
    weights = [0.0] * 6 + [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -1.5,
        0.25,
        2.0,
        3.0,
    ]
    return {
        "corpus_sentences": corpus,
        "topic_files": topic_files(rng),
        "store_entries": entries,
        "spare_entries": [
            (key, rng.choice([body, "[]"])) for key, body in rng.sample(entries, 60)
        ]
        + [("new::1", "1")],
        "store_writes": store_writes(rng, keys),
        "key_requests": to_log_with_duplicates(
            rng,
            [
                (key, make_timestamp(0))
                for key in [None, "DOC", "unknown", *["Doc"] * 40, *keys[10:]]
            ],
        ),
        "translation_edits": to_log_with_duplicates(rng, edits),
        "match_requests": to_log_with_duplicates(rng, requests),
        "glossary_terms": list(
            zip(
                rng.sample(range(999), 99),
                [*phrases, *(generate_sentence(rng) for _ in range(40))],
            )
        ),
        "dense_term_rows": list(
            enumerate(
                [None, *(rng.choices(weights, k=rng.randint(0, 9)) for _ in range(40))]
            )
        ),
        "documents": list(
            enumerate(
                [
                    None,
                    "",
                    "\x01 \n",
                    f"\x00See e.g. this. . Why?\x0bNo.{NO_BREAK_SPACE}Yes.\n",
                ]
                + [
                    rng.choice([" ", "\r\n "]).join(
                        generate_sentence(rng) for _ in range(12)
                    )
                    for _ in range(12)
                ]
            )
        ),
    }


def write_tables(folder, rows_by_table):
    """Write all input tables as Parquet, leaving unspecified ones empty. Requires an active Spark session."""
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)
