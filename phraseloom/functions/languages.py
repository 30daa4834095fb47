"""Helpers for language maps, which store a sentence's texts as ``map<language, text>``. Keys must match exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    nullif,
    raise_error,
    sort_array,
    when,
)

SOURCE_LANGUAGE = "en"
TARGET_LANGUAGES = ("ja", "de", "fr")


def get_language_text(
    texts: Column, language: Column | str, strict: bool = False
) -> Column:
    """Return the text for ``language``. If it is missing, return null, or raise an error when ``strict`` is set."""
    text = texts[language]
    if strict:
        return coalesce(
            text,
            raise_error(
                concat(lit("Sentence has no text in language "), lit(language))
            ),
        )
    return text


def get_non_empty_text(texts: Column, language: Column | str) -> Column:
    """Return the text for ``language``, or null if it is missing or empty."""
    return nullif(get_language_text(texts, language), lit(""))


def drop_null_texts(texts: Column) -> Column:
    """Drop entries with null text and sort by language. A null map yields an empty map."""
    entries = F.filter(map_entries(texts), lambda entry: entry["value"].isNotNull())
    return map_from_entries(sort_array(coalesce(entries, array())))


def upsert_texts(texts: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the language map. Return the map unchanged if ``updates`` is null."""
    unchanged = map_filter(
        texts, lambda language, _: ~map_contains_key(updates, language)
    )
    return (
        when(updates.isNull(), texts)
        .when(texts.isNull(), updates)
        .otherwise(map_concat(unchanged, updates))
    )
