"""Read and write translation units as TMX 1.4 (Translation Memory eXchange) files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    format_string,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    replace,
    when,
    xxhash64,
)

from phraseloom import __version__
from phraseloom.functions.columns import collect_sorted_structs
from phraseloom.functions.languages import SOURCE_LANGUAGE
from phraseloom.sources.topic_folder import read_topic_folder, write_topic_folder

BYTES_PER_FILE = 4 * 2**20

_TMX_FILE_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<tmx version="1.4">\n'
    f'<header creationtool="phraseloom" creationtoolversion="{__version__}" segtype="sentence" o-tmf="phraseloom"'
    f' adminlang="en" srclang="{SOURCE_LANGUAGE}" datatype="plaintext"/>\n<body>\n%s</body>\n</tmx>\n'
)
_TMX_UNIT_TEMPLATE = (
    f'<tu tuid="%d" usagecount="%d"><tuv xml:lang="{SOURCE_LANGUAGE}"><seg>%s</seg></tuv>'
    '<tuv xml:lang="%s"><seg>%s</seg></tuv></tu>\n'
)
# Characters to escape in XML text. Parsers would normalise an unescaped carriage return to a line feed.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHAR_PATTERN = (
    r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)


def is_valid_xml_text(text: Column) -> Column:
    """Check that ``text`` is valid UTF-8 and contains only characters allowed in XML 1.0."""
    return is_valid_utf8(text) & ~text.rlike(_INVALID_XML_CHAR_PATTERN)


def write_units(units: DataFrame, folder: str) -> None:
    """Write ``(first_sid, lang, text, translation, sentence_count)`` to ``<lang>/<number>.tmx`` in a new directory.

    Scans ``units`` twice in order to split each language into files of about ``BYTES_PER_FILE``.
    """
    unit_xml = format_string(
        _TMX_UNIT_TEMPLATE,
        "first_sid",
        "sentence_count",
        _escape_xml("text"),
        "lang",
        _escape_xml("translation"),
    )
    rendered = units.select("lang", "first_sid", unit_xml.alias("unit"))
    file_counts = (
        rendered.groupBy("lang")
        .agg(ceil(F.sum(octet_length("unit")) / BYTES_PER_FILE))
        .collect()
    )
    num_files = coalesce(
        *(when(col("lang") == lang, count) for lang, count in file_counts), lit(1)
    )
    tmx_files = rendered.groupBy(
        "lang", pmod(xxhash64("first_sid"), num_files).alias("number")
    ).agg(
        format_string(
            _TMX_FILE_TEMPLATE,
            array_join(collect_sorted_structs("first_sid", "unit")["unit"], ""),
        ).alias("content")
    )
    write_topic_folder(
        tmx_files.withColumn(
            "relative_path", format_string("%s/%05d.tmx", "lang", "number")
        ),
        folder,
    )


def read_units(spark: SparkSession, folder: str) -> DataFrame:
    """Read translation units from TMX files written by :func:`write_units`."""
    xpaths = {
        "first_sid": "@tuid",
        "lang": "tuv[2]/@*",
        "text": "tuv[1]/seg/text()",
        "translation": "tuv[2]/seg/text()",
        "sentence_count": "@usagecount",
    }
    field_arrays = (
        F.xpath("content", lit(f"/tmx/body/tu/{xpath}")).alias(name)
        for name, xpath in xpaths.items()
    )
    units = (
        read_topic_folder(spark, folder, "*.tmx")
        .select(inline(arrays_zip(*field_arrays)))
        .toDF(*xpaths)
    )
    return units.withColumns(
        {name: col(name).cast("bigint") for name in ("first_sid", "sentence_count")}
    )


def _escape_xml(name: str) -> Column:
    text = col(name)
    for character, replacement in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(replacement))
    return text
