"""English stemming based on M. F. Porter, "An algorithm for suffix stripping" (1980).

Spark has no stemmer, so this is the only text processing step that runs outside the JVM. Words are
transferred in Arrow batches, and each task caches stems to avoid recomputing repeated words.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix rules from the paper, as suffix -> replacement.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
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

_LONGEST_SUFFIX = max(map(len, STEP_2))
_STEMMABLE = re.compile("[a-z]{3,}")
_STEM_CACHE_SIZE = 1 << 18


def _consonant_vowel_pattern(letters: str) -> str:
    """Map each vowel to `v` and each consonant to `c`. A `y` after a consonant is a vowel."""
    pattern = ""
    for letter in letters:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
        pattern += "v" if is_vowel else "c"
    return pattern


def _measure(letters: str) -> int:
    """Return Porter's measure: the number of vowel-consonant sequences (roughly, syllables)."""
    return _consonant_vowel_pattern(letters).count("vc")


def _is_one_short_syllable(letters: str) -> bool:
    return (
        _measure(letters) == 1
        and _consonant_vowel_pattern(letters).endswith("cvc")
        and letters[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule for the longest matching suffix if the remaining stem meets `min_measure`."""
    for suffix_start in range(max(len(word) - _LONGEST_SUFFIX, 0), len(word)):
        base = word[:suffix_start]
        suffix = word[suffix_start:]
        if suffix in rules:
            allowed = suffix != "ion" or base.endswith(("s", "t"))
            return (
                base + rules[suffix]
                if allowed and _measure(base) >= min_measure
                else word
            )
    return word


def _strip_participle_suffix(word: str) -> str:
    """Step 1b: strip -ed or -ing and adjust the ending (`hoping` -> `hope`, `hopping` -> `hop`)."""
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = word.removesuffix("ing" if word.endswith("g") else "ed")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_one_short_syllable(base):
        return base + "e"
    has_double_consonant = (
        _consonant_vowel_pattern(base).endswith("cc") and base[-1] == base[-2]
    )
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


def _normalize_ending(word: str) -> str:
    """Step 5: remove a silent -e and reduce -ll to -l in longer words."""
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem_word(word: str) -> str:
    """Stem a word. Words under three letters or with characters outside a-z are left unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle_suffix(_replace_suffix(word, STEP_1A, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2)):
        word = _replace_suffix(word, rules, min_measure)
    return _normalize_ending(word)


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(_STEM_CACHE_SIZE)(stem_word)
    for batch in batches:
        words = batch.values.dictionary_encode()
        stems = pa.array(
            map(cached_stem, words.dictionary.to_numpy(False)), pa.string()
        )
        stemmed_words = stems.take(words.indices)
        yield pa.ListArray.from_arrays(
            batch.offsets, stemmed_words, mask=batch.is_null()
        )


def stem_all(words: Column) -> Column:
    """Stem an array of lowercase words, preserving order."""
    return F.arrow_udf(_stem_batches, "array<string>")(words)


def stem(word: Column) -> Column:
    """Stem a single lowercase word."""
    return stem_all(F.array(word))[0]
