"""Estimate password strength by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

import heapq
import re
from array import array
from collections.abc import Iterator, Mapping
from math import log2
from operator import itemgetter

# US keyboard rows, unshifted and shifted. Each is offset half a key to the right of the one above.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
MIN_WORD, MAX_WORD = 3, 16

_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 2), (0, -2), (1, 1), (1, -1), (-1, 1), (-1, -1)}
_OFFSET_BY_KEY_PAIR = {
    first + second: step
    for first, a in _KEY_POSITIONS.items()
    for second, b in _KEY_POSITIONS.items()
    if (step := (b[0] - a[0], b[1] - a[1])) in _ADJACENT_KEY_OFFSETS
}
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_SEPARATOR = "[-./_]?"
_DAY_OF_YEAR = f"(?:{_DAY}{_DATE_SEPARATOR}{_MONTH}|{_MONTH}{_DATE_SEPARATOR}{_DAY})"
# Each date format with its cost, based on the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), log2(n_dates))
    for pattern, n_dates in (
        (_YEAR, 200),
        (f"{_DAY_OF_YEAR}{_DATE_SEPARATOR}[0-9]{{2}}", 2 * 366 * 100),
        (f"{_DAY_OF_YEAR}{_DATE_SEPARATOR}{_YEAR}", 2 * 366 * 200),
        (f"{_YEAR}{_DATE_SEPARATOR}{_MONTH}{_DATE_SEPARATOR}{_DAY}", 366 * 200),
    )
]
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD}}})\1+", re.DOTALL)
# Cost of encoding which of the four pattern types comes next.
_CHOICE_BITS = 2.0
_SEGMENT_KINDS = ("brute", "word", "date", "repeat", "walk")

Segment = tuple[int, int, str, float]


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in range(start + MIN_WORD, min(start + MAX_WORD, len(value)) + 1):
            token = value[start:end]
            lower = token.lower()
            if rank := ranks.get(lower) or ranks.get(
                lower.translate(_LEET_TRANSLATION)
            ):
                n_uppercase = sum(map(str.isupper, token))
                case_bits = 1 if token.isupper() or token.istitle() else 2 * n_uppercase
                leet_bits = (
                    0
                    if lower in ranks
                    else sum(map(LEET_SUBSTITUTIONS.__contains__, lower))
                )
                yield start, end, "word", log2(rank) + case_bits + leet_bits


def _match_dates(value: str, pattern: re.Pattern, bits: float) -> Iterator[Segment]:
    return ((*match.span(1), "date", bits) for match in pattern.finditer(value))


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit = match[1][: (match[1] * 2).index(match[1], 1)]
        start, end = match.span()
        while value.startswith(unit, end):
            end += len(unit)
        yield start, end, "repeat", estimate_guess_cost(unit, ranks)[0] + log2(
            (end - start) / len(unit)
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the start key, length and direction changes."""
    for start in range(len(value)):
        n_turns, direction = 0, None
        for pos in range(start, start + MAX_WORD):
            if not (step := _OFFSET_BY_KEY_PAIR.get(value[pos : pos + 2])):
                break
            n_turns = n_turns + (step != direction)
            direction = step
            if (length := pos - start + 2) >= MIN_WORD:
                bits = log2(len(_KEY_POSITIONS) * length) + n_turns * log2(
                    len(_ADJACENT_KEY_OFFSETS)
                )
                yield start, start + length, "walk", bits


def _brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, given the character classes in `value`."""
    classes = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[^0-9a-zA-Z]": 33}
    return log2(
        sum(size for pattern, size in classes.items() if re.search(pattern, value)) or 1
    )


def estimate_guess_cost(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[str]]:
    """Return the cost in bits and the segment kinds of the minimum-cost segmentation of `value`.

    `ranks` maps lowercase words to ranks, with 1 the most likely. Patterns have bounded length or
    are found in a single scan, so runtime is linear in the length of `value`. Matches are processed
    by start position, and only the best final segment of each prefix is stored, in five bytes.
    """
    dates = (_match_dates(value, *date_pattern) for date_pattern in _DATE_PATTERNS)
    match_iters = (
        _words(value, ranks),
        *dates,
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )
    matches = heapq.merge(*match_iters, key=itemgetter(0))
    match = next(matches, None)
    character_bits = _brute_force_bits(value)
    cost = 0.0
    starts = array("I")
    last_kinds = bytearray()
    candidates: dict[int, list[tuple[float, int, str]]] = {}
    for i in range(len(value)):
        while match and match[0] == i:
            _, end, kind, bits = match
            candidates.setdefault(end, []).append(
                (cost + (bits + _CHOICE_BITS), i, kind)
            )
            match = next(matches, None)
        cost, start, kind = min(
            [(cost + character_bits, i, "brute"), *candidates.pop(i + 1, ())]
        )
        starts.append(start)
        last_kinds.append(_SEGMENT_KINDS.index(kind))
    kinds, end = [], len(value)
    while end:
        end, kind = starts[end - 1], _SEGMENT_KINDS[last_kinds[end - 1]]
        if kind != "brute" or kinds[-1:] != ["brute"]:
            kinds.append(kind)
    return cost, kinds[::-1]
