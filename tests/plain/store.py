"""Reference key-value store: a dict of key to body, parsed with the json module and updated sequentially."""

import json
import re
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.plain import text

INVALID_JSON = object()


def parse(body):
    try:
        return json.loads(body, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def get_typed_field(value, name, *allowed_types):
    field_value = value.get(name) if isinstance(value, dict) else None
    return field_value if type(field_value) in allowed_types else None


def shape(body):
    value = parse(body)
    return (
        "not_json"
        if value is INVALID_JSON
        else {dict: "object", list: "array"}.get(type(value), "scalar")
    )


def entry_type(body):
    return get_typed_field(parse(body), "_type", str)


def has_integer(value, name, bits=64):
    number = get_typed_field(value, name, int)
    return number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)


def is_sentence(value):
    texts = get_typed_field(value, "txt", dict)
    has_texts = texts is not None and all(
        isinstance(translation, str) for translation in texts.values()
    )
    return has_texts and has_integer(value, "pos", 32) and has_integer(value, "id")


def status(body):
    value = parse(body)
    if value is INVALID_JSON:
        return "not_json"
    if get_typed_field(value, "_type", str) != "document":
        return "other"
    has_uri_and_title = all(
        get_typed_field(value, name, str) is not None for name in ("uri", "title")
    )
    if not (
        has_uri_and_title
        and has_integer(value, "_createdAt")
        and has_integer(value, "_updatedAt")
    ):
        return "bad_header"
    sentences = get_typed_field(value, "sentences", list)
    return (
        "valid"
        if sentences is not None and all(map(is_sentence, sentences))
        else "bad_sentences"
    )


def get_valid_documents(store):
    return {
        key: parse(body)
        for key, body in sorted(store.items())
        if status(body) == "valid"
    }


def get_sentence_counter(store):
    value = parse(store.get("sentenceId", ""))
    return value if type(value) is int else 0


def get_sentence_rows(store):
    rows, seen_ids = [], set()
    for key, document in get_valid_documents(store).items():
        for index, sentence in enumerate(document["sentences"]):
            sid = sentence["id"]
            english_text = sentence["txt"].get("en")
            violations = {
                "unassigned": sid < 1,
                "repeated_id": sid in seen_ids,
                "no_english": english_text is None,
            }
            rows.append(
                SimpleNamespace(
                    doc_key=key,
                    ord=index,
                    uri=document["uri"],
                    pos=sentence["pos"],
                    sid=sid,
                    text=english_text,
                    langs=sorted(sentence["txt"]),
                    status=next(filter(violations.get, violations), "usable"),
                )
            )
            seen_ids.add(sid)
    return rows


def get_usable_rows(store):
    return {row.sid: row for row in get_sentence_rows(store) if row.status == "usable"}


def get_latest_keys(store):
    newest_first = sorted(
        get_valid_documents(store).items(), key=lambda item: -item[1]["_updatedAt"]
    )
    return set(
        {document["uri"]: key for key, document in reversed(newest_first)}.values()
    )


def find_similar_sentences(store):
    return text.compute_text_similarities(
        {sid: row.text for sid, row in get_usable_rows(store).items()}
    )


def walk_tree(node, path="$"):
    children = [
        (i, child)
        for i, child in enumerate(get_typed_field(node, "children", list) or [])
        if isinstance(child, dict)
    ]
    attributes = sorted(
        item
        for item in (get_typed_field(node, "map", dict) or {}).items()
        if isinstance(item[1], str)
    )
    yield path, path.count("/"), get_typed_field(node, "name", str), len(
        children
    ), attributes
    for index, child in children:
        yield from walk_tree(child, f"{path}/{index}")


def replay_writes(store, writes):
    """Apply writes in timestamp order and return the updated store and the last applied write ID for each key."""
    store, last_write_ids = dict(store), {}
    for write in sorted(writes, key=lambda write: (write.written_at, write.write_id)):
        key, body = write.doc_key, None
        if write.op == "set" or (write.op == "add" and key not in store):
            body = write.body
        elif (
            write.op == "incr"
            and write.amount is not None
            and re.fullmatch("-?[0-9]{1,18}", store.get(key, "0"))
        ):
            body = str(int(store.get(key, "0")) + write.amount)
        if key is not None and body is not None:
            store[key], last_write_ids[key] = body, write.write_id
    return store, last_write_ids


def build_document_body(rows):
    """Build a document's JSON body from its corpus rows, preserving row order."""
    uri = min(row.uri for row in rows)
    timestamps_ms = [
        (row.loaded_at - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)
        for row in rows
    ]
    texts = (
        {
            lang: text
            for lang, text in sorted((row.txt or {}).items())
            if text is not None
        }
        for row in rows
    )
    sentences = [
        {"pos": row.pos, "id": row.sid, "txt": txt} for row, txt in zip(rows, texts)
    ]
    document = {"uri": uri, "title": uri, "sentences": sentences, "_type": "document"}
    document |= {"_createdAt": min(timestamps_ms), "_updatedAt": max(timestamps_ms)}
    return json.dumps(document, ensure_ascii=False, separators=(",", ":")).replace(
        "\\u001f", "\\u001F"
    )
