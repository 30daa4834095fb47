"""XML helpers for tokenization, well-formedness checks and inline tag handling."""

import re
from dataclasses import dataclass
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from phraseloom.functions.text import normalise_whitespace


@dataclass(frozen=True)
class MarkupVocabulary:
    """Names of elements that appear inline within a sentence, and of those with non-translatable text."""

    inline: tuple[str, ...]
    ignored: tuple[str, ...]


# DITA elements for UI labels, links, file paths and code.
DITA = MarkupVocabulary(
    inline=("uicontrol", "wintitle", "xref", "filepath", "codeph", "menucascade"),
    ignored=("codeblock",),
)

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_COMMENT = r"<!--.*?-->"
_INSTRUCTION = r"<\?.*?\?>"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_INTERNAL_SUBSET = rf"\[(?:{_COMMENT}|{_INSTRUCTION}|{_QUOTED}|[^\]])*+\]"
_DOCTYPE = rf"<!DOCTYPE(?:{_QUOTED}|{_INTERNAL_SUBSET}|[^>])*+>"
_TAG = rf"""<(?:[^>"']++|{_QUOTED})*+>"""
_TOKEN = rf"(?s)[^<&]++|&[^;]*+;|{_COMMENT}|{_INSTRUCTION}|{_CDATA}|{_DOCTYPE}|{_TAG}"
_ATTRIBUTE = r"""\s++([^\s=]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)')"""
# XML 1.0 name characters: NameStartChar, and the additional characters allowed by NameChar.
_NAME_START = (
    r":A-Z_a-z\xC0-\xD6\xD8-\xF6\xF8-˿Ͱ-ͽͿ-῿‌-‍⁰-↏"
    r"Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000EFFFF"
)
_NAME_INSIDE = r"\-.0-9\xB7̀-ͯ‿-⁀"
_NAMED_ENTITY = re.compile(f"&[{_NAME_START}][{_NAME_START}{_NAME_INSIDE}]*;")


def tokenize_xml(content: Column) -> Column:
    """Split well-formed XML into tags, text, entities, comments and other tokens that concatenate to the input."""
    return regexp_extract_all(content, lit(_TOKEN), 0)


def tag_name(token: Column) -> Column:
    """Return the element name of a start, end or self-closing tag, or null for other tokens."""
    return nullif(regexp_extract(token, r"^</?+([^\s/>!?]++)", 1), lit(""))


def token_text(token: Column) -> Column:
    """Return the normalised text of a plain-text, CDATA or numeric entity token, or null if there is none."""
    raw_text = (
        when(token.startswith("<![CDATA["), token.substr(lit(10), length(token) - 12))
        .when(token.startswith("&#"), _decode_numeric_entity(token))
        .when(~token.startswith("<") & ~token.startswith("&"), token)
    )
    return nullif(normalise_whitespace(raw_text), lit(""))


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, "^&#x?0*(.+);", 1)
    code_point = when(entity.startswith("&#x"), digits).otherwise(conv(digits, 10, 16))
    return decode(unhex(concat(lit("0000FEFF"), lpad(code_point, 8, "0"))), "UTF-32")


def normalise_start_tag(tag: Column) -> Column:
    """Normalise a start tag to ``<name a="v"``: single spaces, double-quoted values and no closing bracket."""
    return regexp_replace(
        regexp_replace(tag, r"\s*+/?>\z", ""), _ATTRIBUTE, ' $1="$2$3"'
    )


def xml_syntax_error(content: Column) -> Column:
    """Return the XML parse error message, or null if ``content`` is well-formed or null.

    External resources are not fetched and entities are not expanded; all named entities are treated as declared.
    """
    return arrow_udf(_check_syntax_batch, StringType())(content)


def _check_syntax_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_check_syntax(content.as_py()) for content in contents], pa.string()
    )


def _check_syntax(content: str | None) -> str | None:
    if content is None:
        return None
    try:
        expat.ParserCreate("utf-8").Parse(_NAMED_ENTITY.sub("&amp;", content), True)
    except expat.ExpatError as error:
        return str(error)
    return None


def strip_inline_tags(text: Column, vocabulary: MarkupVocabulary = DITA) -> Column:
    """Replace each inline tag with a space, leaving other tags and unterminated tags unchanged."""
    return regexp_replace(text, _inline_tag_pattern(vocabulary), " ")


def count_inline_tags(text: Column, vocabulary: MarkupVocabulary = DITA) -> Column:
    """Count the tags that :func:`strip_inline_tags` would replace."""
    return regexp_count(text, lit(_inline_tag_pattern(vocabulary)))


def count_elements(text: Column, name: str) -> Column:
    """Count the start tags, including self-closing tags, of elements named ``name``."""
    return regexp_count(text, lit(f"<{re.escape(name)}[ />]"))


def _inline_tag_pattern(vocabulary: MarkupVocabulary) -> str:
    return rf'</?(?:{"|".join(map(re.escape, vocabulary.inline))})(?=[ />])(?:[^>"]++|"[^"]*+")*+>'
