"""Plain Python reference implementation of topic parsing and sentence extraction, using an event-based XML parser."""

import re
from dataclasses import dataclass, field
from xml.parsers import expat

from phraseloom.functions.markup import DITA

TRIM_CHARS = "".join(map(chr, range(0x21)))


def normalise(text):
    return re.sub(r"\s+", " ", text.strip(TRIM_CHARS), flags=re.ASCII)


def cut(text):
    return re.split(r"(?<=\.) ", text)


def parse_xml_events(content):
    """Return ``(event_type, value, raw_xml)`` for each start tag, end tag, text node and text boundary."""
    data = content.encode()
    parser = expat.ParserCreate("utf-8")
    parser.UseForeignDTD(True)
    events, in_cdata = [], False

    def peek_raw_xml():
        return data[parser.CurrentByteIndex : parser.CurrentByteIndex + 2000].decode(
            errors="ignore"
        )

    def add_boundary(*_):
        events.append(("boundary", None, None))

    def toggle_cdata():
        nonlocal in_cdata
        in_cdata = not in_cdata
        add_boundary()

    def handle_text(text):
        if peek_raw_xml().startswith("&") and not in_cdata:
            events.append(
                ("text", text if peek_raw_xml().startswith("&#") else "", None)
            )
            add_boundary()
        else:
            events.append(
                (
                    "text",
                    (events.pop()[1] if events[-1][0] == "text" else "") + text,
                    None,
                )
            )

    parser.StartElementHandler = lambda name, _: events.append(
        ("start", name, peek_raw_xml())
    )
    parser.EndElementHandler = lambda name: events.append(("end", name, None))
    parser.CharacterDataHandler = handle_text
    parser.StartCdataSectionHandler = parser.EndCdataSectionHandler = toggle_cdata
    parser.DefaultHandler = add_boundary
    parser.Parse(data, True)
    return events


def status(content):
    if not (content or "").removeprefix("\N{BYTE ORDER MARK}").strip(" \t\r\n"):
        return "empty"
    try:
        parse_xml_events(content)
    except expat.ExpatError:
        return "malformed"
    return "ok"


def extract_heading(content):
    path, texts = [], []
    for event_type, value, _ in parse_xml_events(content):
        if event_type == "end" and path[1:] == ["title"]:
            break
        path = (
            [*path, value]
            if event_type == "start"
            else path[:-1] if event_type == "end" else path
        )
        if event_type == "text" and path[1:2] == ["title"] and "codeblock" not in path:
            texts.append(normalise(value))
    return " ".join(filter(None, texts))


def serialise_start_tag(name, raw_xml):
    tag, rest = f"<{name}", raw_xml[len(name) + 1 :]
    while attribute := re.match(
        r"""\s+([^\s=/>]+)\s*=\s*(["'])(.*?)\2""", rest, re.DOTALL
    ):
        tag = f'{tag} {attribute[1]}="{attribute[3]}"'
        rest = rest[attribute.end() :]
    return tag + ">"


@dataclass
class Topic:
    nodes: list = field(default_factory=list)
    runs: list = field(default_factory=list)
    sentences: list = field(default_factory=list)

    def add_run(self, run):
        self.runs.append(run)
        pos, text = self.sentences.pop() if self.sentences else (0, None)
        self.sentences.append((pos, run if text is None else f"{text} {run}"))


def parse(content):
    topic, run, depth = Topic(), "", 0
    in_code = after_run = is_empty_tag = False
    for event_type, value, raw_xml in parse_xml_events(content):
        if event_type == "text":
            text = normalise(value)
            if in_code or not text:
                continue
            if depth:
                run, is_empty_tag = run + text, False
            else:
                merged_text = (
                    f"{topic.sentences.pop()[1]} {text}" if after_run else text
                )
                topic.sentences += [
                    (len(topic.nodes), sentence) for sentence in cut(merged_text)
                ]
                after_run = False
            topic.nodes.append((text, depth > 0))
        elif value in DITA.ignored:
            in_code = event_type == "start"
        elif value not in DITA.inline:
            after_run = after_run and event_type != "start"
        elif event_type == "start":
            run = (f"{run} " if depth else "") + serialise_start_tag(value, raw_xml)
            depth = depth + 1
            is_empty_tag = True
        else:
            run = f"{run[:-1]}/>" if is_empty_tag else f"{run}</{value}>"
            depth = depth - 1
            is_empty_tag = False
            if depth == 0:
                topic.add_run(run)
                after_run = True
    return topic
