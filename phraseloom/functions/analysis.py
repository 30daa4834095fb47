"""English text analysis: tokenization, stop word removal and stemming for term weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from phraseloom.functions.stemming import stem_words

# Standard English stop words used by search engines.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these "
    "they this to was will with"
).split()
MAX_WORD_LENGTH = 255

# The character classes check ASCII first because Unicode script lookups are slow.
_SINGLE_CHAR_WORD_SCRIPTS = r"\p{IsHan}\p{IsHiragana}"
_LETTER = rf"[a-z[\p{{L}}\p{{M}}&&[^{_SINGLE_CHAR_WORD_SCRIPTS}]]]"
_WORD = rf"(?:{_LETTER}++(?:[.:'’](?={_LETTER}))?+|[\p{{Nd}}_]++)++|[\P{{ASCII}}&&[{_SINGLE_CHAR_WORD_SCRIPTS}]]"


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words, in order, removing possessives and stop words. Null yields an empty array.

    A word is a sequence of letters, digits and underscores, and may include a single period, colon or
    apostrophe between letters. Each Han or Hiragana character is a separate word.
    """
    tokens = regexp_extract_all(_simple_lower(coalesce(text, lit(""))), lit(_WORD), 0)
    words = transform(F.filter(tokens, _is_valid_word), _strip_possessive)
    return call_function(
        "filter", words, expr(f"word -> word NOT IN {tuple(STOP_WORDS)}")
    )


def terms(text: Column) -> Column:
    """Tokenize and stem text, preserving order and duplicates. Words containing a digit or period are dropped."""
    return _words_to_terms(tokenize_words(text))


def term_of_word(word: Column) -> Column:
    """Return the term for one word from :func:`tokenize_words`, or null if the word is filtered out."""
    return get(_words_to_terms(array(word)), 0)


def _words_to_terms(words: Column) -> Column:
    return stem_words(F.filter(words, lambda word: word.rlike("^[^0-9.]*+$")))


def _is_valid_word(run: Column) -> Column:
    only_underscores = run.startswith("_") & run.rlike("^_++$")
    # Check the byte length first because it is much cheaper than counting characters.
    too_long = (octet_length(run) > MAX_WORD_LENGTH) & (length(run) > MAX_WORD_LENGTH)
    return ~(too_long | only_underscores)


def _strip_possessive(word: Column) -> Column:
    return when(
        word.endswith("'s") | word.endswith("’s"), substring(word, 1, length(word) - 2)
    ).otherwise(word)


def _simple_lower(text: Column) -> Column:
    """Lowercase per character, special-casing the only two capitals with expanding or context-sensitive mappings."""
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))
