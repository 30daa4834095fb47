"""Porter stemmer (1980, commonly distributed version) implemented as Spark expressions over an array of words.

Each step of the algorithm is one ``transform``. Its ``CASE`` selects the rule for the longest matching
suffix using string comparisons, so a regex only runs on the few words with that suffix. Stemming
runs entirely in the JVM and needs no shuffle. The steps are built as SQL strings, which take one
call to Spark instead of several hundred.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr

# Suffix replacements, named after the steps of the published algorithm.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Maximal consonant and vowel sequences. "y" is a vowel after a consonant, and a consonant otherwise.
_CONSONANTS = "[^aeiou][^aeiouy]*+"
_VOWELS = "[aeiouy][aeiou]*+"
_ONSET = f"(?:{_CONSONANTS})?+"

# Stem conditions for the rules. A stem's measure is its number of vowel-to-consonant transitions.
_HAS_VOWEL = f"{_ONSET}[aeiouy].*"
_MEASURE_ABOVE_0 = f"{_ONSET}{_VOWELS}[^aeiou].*"
_MEASURE_ABOVE_1 = f"{_ONSET}{_VOWELS}{_CONSONANTS}{_VOWELS}[^aeiou].*"
_ONE_SHORT_SYLLABLE = f"{_CONSONANTS}[aeiouy][^aeiouwxy]"


def stem_words(words: Column) -> Column:
    """Stem each word in an array of lowercase words."""
    plural_sql = _longest_suffix_sql(_build_unconditional_rules(STEP_1A))
    steps = (
        # Leave one- and two-letter words unchanged: a temporary trailing space stops the s and y rules from matching.
        f"if((endswith(word, 's') OR endswith(word, 'y')) AND length(word) <= 2, word || ' ', {plural_sql})",
        _longest_suffix_sql(
            _build_conditional_rules({"eed": "ee"}, _MEASURE_ABOVE_0)
            | {suffix: _strip_verb_suffix_sql(suffix) for suffix in ("ed", "ing")}
        ),
        _longest_suffix_sql(_build_conditional_rules({"y": "i"}, _HAS_VOWEL)),
        _longest_suffix_sql(_build_conditional_rules(STEP_2, _MEASURE_ABOVE_0)),
        _longest_suffix_sql(_build_conditional_rules(STEP_3, _MEASURE_ABOVE_0)),
        _longest_suffix_sql(
            _build_conditional_rules(STEP_4, _MEASURE_ABOVE_1)
            | _build_conditional_rules({"ion": ""}, f"{_MEASURE_ABOVE_1}(?<=[st])")
        ),
        _longest_suffix_sql(
            _build_conditional_rules(
                {"e": ""}, f"(?!{_ONE_SHORT_SYLLABLE}e$){_MEASURE_ABOVE_0}"
            )
        ),
        _longest_suffix_sql(
            _build_conditional_rules({"l": ""}, f"{_MEASURE_ABOVE_1}(?<=l)")
            | _build_unconditional_rules({" ": ""})
        ),
    )
    for step in steps:
        words = call_function("transform", words, expr(f"word -> {step}"))
    return words


def _longest_suffix_sql(rules: Mapping[str, str]) -> str:
    """Build SQL that applies the longest matching suffix rule to ``word``. Large rule sets get an early exit."""
    suffixes = sorted(rules, key=len, reverse=True)
    cases = [
        f"WHEN endswith(word, '{suffix}') THEN {rules[suffix]}" for suffix in suffixes
    ]
    if len(suffixes) > 4:
        min_length = len(suffixes[-1])
        endings = ", ".join(
            sorted({f"'{suffix[-min_length:]}'" for suffix in suffixes})
        )
        cases.insert(
            0, f"WHEN substring(word, -{min_length}) NOT IN ({endings}) THEN word"
        )
    return f"CASE {' '.join(cases)} ELSE word END"


def _build_unconditional_rules(replacements: Mapping[str, str]) -> dict[str, str]:
    return {
        old: f"substring(word, 1, length(word) - {len(old)}) || '{new}'"
        for old, new in replacements.items()
    }


def _build_conditional_rules(
    replacements: Mapping[str, str], stem_pattern: str
) -> dict[str, str]:
    """Map each suffix to SQL that replaces it if the rest of ``word`` fully matches ``stem_pattern``."""
    return {
        old: f"regexp_replace(word, r'^({stem_pattern}){old}$', '$1{new}')"
        for old, new in replacements.items()
    }


def _strip_verb_suffix_sql(suffix: str) -> str:
    """Build SQL that strips -ed or -ing, restoring a silent e or undoubling the final consonant where needed."""
    silent_e_sql = _build_conditional_rules(
        {suffix: "e"}, f"{_HAS_VOWEL}(?<=at|bl|iz)|{_ONE_SHORT_SYLLABLE}"
    )[suffix]
    double_consonant = (
        rf"{_HAS_VOWEL}([^aeiouylsz])(?=\2)|{_ONSET}(?:{_VOWELS}{_CONSONANTS})*y(?=y)"
    )
    return f"regexp_replace({silent_e_sql}, r'^(?:({double_consonant}).|({_HAS_VOWEL})){suffix}$', '$1$3')"
