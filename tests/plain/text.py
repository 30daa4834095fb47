"""Plain Python reference implementations of tokenization, Porter stemming, TF-IDF and cosine similarity."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import regex

from phraseloom.functions.analysis import STOP_WORDS
from phraseloom.functions.stemming import STEP_2, STEP_3, STEP_4


def tokenize(text):
    spaced = regex.sub(r"[\p{sc=Han}\p{sc=Hiragana}]", r" \g<0> ", text or "")
    tokens = regex.findall(
        r"(?:[\pL\pM\p{Nd}_]|(?<=[\pL\pM])[.:'’](?=[\pL\pM]))+|[\p{sc=Han}\p{sc=Hiragana}]",
        spaced,
    )
    lowered = (
        "".join(c.lower()[0] for c in word)
        for word in tokens
        if len(word) <= 255 and word.strip("_")
    )
    stripped = (regex.sub(r"['’]s\Z", "", word) for word in lowered)
    return [word for word in stripped if word not in STOP_WORDS]


def terms(text):
    return [
        term for term in map(stem, tokenize(text)) if not regex.search("[0-9.]", term)
    ]


def get_consonant_vowel_pattern(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def measure(word):
    return get_consonant_vowel_pattern(word).count("vc")


def is_short_syllable(word):
    return (
        measure(word) == 1
        and get_consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def strip_ed_or_ing(word):
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) else word
    base = regex.sub(r"(ed|ing)\Z", "", word)
    if base == word or "v" not in get_consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:-1] == base[-1] and get_consonant_vowel_pattern(base)[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if is_short_syllable(base) else base


@cache
def stem(word):
    if len(word) <= 2:
        return word
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")
    word = strip_ed_or_ing(word)
    if word.endswith("y") and "v" in get_consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2)):
        suffix = max(filter(word.endswith, rules), key=len, default="")
        base = word.removesuffix(suffix)
        if (
            suffix
            and measure(base) >= min_measure
            and (suffix != "ion" or base.endswith(("s", "t")))
        ):
            word = base + rules[suffix]
    if word.endswith("e") and measure(word[:-1]) and not is_short_syllable(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def unit_vectors(term_lists, min_occurrence=1):
    doc_freqs = Counter(
        term for doc_terms in term_lists.values() for term in set(doc_terms)
    )
    vectors = {}
    for key, doc_terms in term_lists.items():
        vocab_terms = [term for term in doc_terms if doc_freqs[term] > min_occurrence]
        weights = {
            t: n / len(vocab_terms) * len(term_lists) / doc_freqs[t]
            for t, n in Counter(vocab_terms).items()
        }
        norm = math.hypot(*weights.values())
        vectors[key] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def compute_similarities(vectors, threshold):
    """Map each key to its neighbours above the cosine threshold as ``(other_key, sim)``, most similar first."""
    keys = list(vectors)
    inverted_index = defaultdict(dict)
    for row, vector in enumerate(vectors.values()):
        for term, weight in vector.items():
            inverted_index[term][row] = weight
    columns = {
        term: (np.array(list(postings)), np.array(list(postings.values())))
        for term, postings in inverted_index.items()
    }
    neighbours = {}
    for key, vector in vectors.items():
        cosines = np.zeros(len(keys))
        for term, weight in vector.items():
            rows, weights = columns[term]
            cosines[rows] += weight * weights
        candidates = (
            (keys[row], round(float(cosines[row]), 6))
            for row in np.flatnonzero(cosines > threshold / 2)
        )
        matches = [
            (other_key, sim)
            for other_key, sim in candidates
            if other_key != key and sim > threshold
        ]
        neighbours[key] = sorted(matches, key=lambda match: (-match[1], match[0]))
    return neighbours


def compute_text_similarities(texts, threshold=0.3):
    return compute_similarities(
        unit_vectors({key: terms(text) for key, text in texts.items()}), threshold
    )


def get_top_k_rows(neighbours, k=5):
    return [
        (key, rank, *match)
        for key, matches in neighbours.items()
        for rank, match in enumerate(matches[:k], 1)
    ]
