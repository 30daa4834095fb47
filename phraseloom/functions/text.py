"""Whitespace normalisation and sentence splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, split

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def normalise_whitespace(text: Column) -> Column:
    """Trim characters up to U+0020 and collapse consecutive ASCII whitespace into a single space."""
    return regexp_replace(
        btrim(text, lit(_SPACE_AND_CONTROLS)), r"\s(?:\s++|(?<! ))", " "
    )


def split_into_sentences(text: Column) -> Column:
    """Split on each space that follows a period, dropping the space. No other sentence boundaries are detected."""
    return split(text, r" (?<=\. )")
