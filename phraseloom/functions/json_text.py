"""JSON operations that Spark's built-ins lack: parsing without depth or size limits, and editing raw text."""

import json
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_BRACKET = re.compile(rf"{_STRING}|([][{{}}NI])")
_PUNCTUATION = re.compile(rf"{_STRING}|([][{{}}:,])")
# No accessor reads a variant beyond this depth, so deeper values are encoded as null.
_VARIANT_DEPTH = 64
# Header bytes of the variant encoding, with four-byte sizes and offsets.
_NULL = 0
_TRUE = 4
_FALSE = 8
_INTEGER = 24
_DOUBLE = 28
_TEXT = 64
_ARRAY = 31
_OBJECT = 126
_NAMES = 193


def parse(body: str) -> object:
    """Parse ``body`` as a single strict JSON value of any depth. Raise ``ValueError`` if it is invalid."""
    try:
        return json.loads(
            body, parse_int=_parse_number, parse_constant=_reject_constant
        )
    except RecursionError:
        return _parse_bottom_up(body)


def as_text(value: object) -> str | None:
    """Replace unpaired surrogates with ``?`` to match Spark's JSON string decoding. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def as_variant(value: object) -> dict[str, bytes]:
    """Encode a parsed JSON value in Spark's binary VARIANT format."""
    key_to_id: dict[str, int] = {}

    def pack_container(header: int, parts: list[bytes], field_ids: list[int]) -> bytes:
        header_fields = [
            len(parts),
            *field_ids,
            *accumulate(map(len, parts), initial=0),
        ]
        return b"".join(
            [struct.pack(f"<B{len(header_fields)}I", header, *header_fields), *parts]
        )

    def encode(value: object, depth: int) -> bytes:
        match value if depth < _VARIANT_DEPTH else None:
            case dict():
                members = {as_text(key): member for key, member in value.items()}
                sorted_keys = sorted(members, key=lambda key: key.encode("utf-16-be"))
                field_ids = [
                    key_to_id.setdefault(key, len(key_to_id)) for key in sorted_keys
                ]
                return pack_container(
                    _OBJECT,
                    [encode(members[key], depth + 1) for key in sorted_keys],
                    field_ids,
                )
            case list():
                return pack_container(
                    _ARRAY, [encode(element, depth + 1) for element in value], []
                )
            case str():
                encoded = value.encode(errors="replace")
                return struct.pack("<BI", _TEXT, len(encoded)) + encoded
            case bool():
                return bytes([_TRUE if value else _FALSE])
            case int() if -(2**63) <= value < 2**63:
                return struct.pack("<Bq", _INTEGER, value)
            case int() | float():
                return struct.pack("<Bd", _DOUBLE, value)
        return bytes([_NULL])

    return {
        "value": encode(value, 0),
        "metadata": pack_container(_NAMES, [key.encode() for key in key_to_id], []),
    }


def find_member_span(body: str, name: str, start: int = 0) -> slice:
    """Return the value span of the last member named ``name`` in the valid JSON object at offset ``start``."""
    return [span for key, span in _iter_child_spans(body, start) if key == name][-1]


def find_element_spans(body: str, start: int) -> list[slice]:
    """Return the span of each element in the valid JSON array at offset ``start``."""
    return [span for _, span in _iter_child_spans(body, start)]


def replace_spans(body: str, replacements: Iterable[tuple[slice, str]]) -> str:
    """Replace the given spans in ``body``, leaving all other characters unchanged."""
    parts, offset = [], 0
    for span, text in sorted(replacements):
        parts += body[offset : span.start], text
        offset = span.stop
    return "".join([*parts, body[offset:]])


def _iter_child_spans(body: str, start: int) -> Iterator[tuple[str | None, slice]]:
    depth, key = 0, None
    for match in _PUNCTUATION.finditer(body, start):
        delimiter = match[1]
        if depth == 1 and delimiter == ":":
            key = json.loads(body[start : match.start()])
            start = match.end()
        elif depth == 1 and delimiter in (",", "]", "}"):
            if body[start : match.start()].strip():
                yield key, slice(start, match.start())
            if delimiter != ",":
                return
            start = match.end()
        elif delimiter in ("[", "{"):
            depth, start = depth + 1, start if depth else match.end()
        elif delimiter in ("]", "}"):
            depth -= 1


def _parse_bottom_up(body: str) -> object:
    """Parse containers innermost first, using ``NaN`` (never valid JSON) as a placeholder for nested containers."""

    def parse_container(parts: list[str], children: list[object]) -> object:
        values = iter(children)
        return json.loads(
            " NaN ".join(parts),
            parse_int=_parse_number,
            parse_constant=lambda _: next(values),
        )

    stack, offset = [([], [])], 0
    for match in _BRACKET.finditer(body):
        if match[1] in ("[", "{"):
            stack[-1][0].append(body[offset : match.start()])
            stack.append(([], []))
            offset = match.start()
        elif match[1] in ("]", "}") and len(stack) > 1:
            parts, children = stack.pop()
            stack[-1][1].append(
                parse_container([*parts, body[offset : match.end()]], children)
            )
            offset = match.end()
        elif match[1]:
            _reject_constant(match[1])
    if len(stack) > 1:
        _reject_constant("An unclosed bracket")
    parts, children = stack.pop()
    return parse_container([*parts, body[offset:]], children)


def _parse_number(digits: str) -> int | float:
    return int(digits) if len(digits) <= len(str(-(2**63))) else float(digits)


def _reject_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")
