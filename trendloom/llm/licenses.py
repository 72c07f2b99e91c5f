"""Fuzzy matching of short license notices, tolerant of typos, line breaks and punctuation.

A phrase that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match
contains at least one unchanged seed. An Aho-Corasick automaton finds all seeds in a single pass,
and a fuzzy regular expression with bounded edit distance verifies the text around each hit.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import DataFrame

from trendloom.llm.steps import make_elementwise_udf
from trendloom.llm.texts import normalize_text, sanitized_text

_MATCHES_TYPE = (
    "array<struct<word: long, start: long, end: long, notice: int, label: string, edits: int, "
    "similarity: double>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the license `label`, matched within `max_edits` character edits."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < len(self.wording):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    @property
    def wording(self) -> str:
        """The normalized search phrase: lowercase words separated by single spaces."""
        return b" ".join(normalize_text(self.phrase.encode()).split()).decode()

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the normalized phrase into `max_edits + 1` seeds, as (offset, seed) pairs."""
        phrase, n_seeds = self.wording, self.max_edits + 1
        boundaries = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return (
            (start, phrase[start:end]) for start, end in zip(boundaries, boundaries[1:])
        )


# Phrases that identify the most common license terms and must match exactly.
EXACT_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Names and opening words of well-known licenses. Longer phrases tolerate more edits.
FUZZY_NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 0),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "under the mit license", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
)
NOTICES = EXACT_NOTICES + FUZZY_NOTICES


class NoticeSearch:
    """Match notices using one automaton for all seeds and a verification regex per notice."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.lengths = [len(notice.wording) for notice in notices]
        self.patterns = [
            regex.compile(
                rf"(?<= )(?:{regex.escape(notice.wording)}){{e<={notice.max_edits}}}(?= )",
                regex.BESTMATCH,
            )
            for notice in notices
        ]
        seed_index: dict[str, list[tuple[int, int]]] = {}
        for notice_id, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                seed_index.setdefault(seed, []).append(
                    (notice_id, offset + len(seed) - 1)
                )
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def _verified(self, line: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (notice index, start, end, edit count) for the best match around each seed hit."""
        for position, postings in self.seeds.iter(line):
            for notice_id, end_offset in postings:
                # The margin allows for the edits and the spaces that mark word boundaries.
                start = position - end_offset
                margin = self.notices[notice_id].max_edits + 1
                bounds = (
                    max(start - margin, 0),
                    start + self.lengths[notice_id] + margin,
                )
                if match := self.patterns[notice_id].search(line, *bounds):
                    yield notice_id, *match.span(), sum(match.fuzzy_counts)

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = normalize_text(text)
        words = normalized.split()
        hits = set(self._verified(f" {b' '.join(words).decode()} "))
        if not hits:
            return len(words), []
        word_spans = [word.span() for word in re.finditer("[^ ]+", normalized.decode())]
        offsets = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        matches = []
        for notice_id, start, end, edits in hits:
            first = bisect_right(offsets, start) - 1
            last = bisect_right(offsets, end) - 1
            label = self.notices[notice_id].label
            similarity = 1 - edits / self.lengths[notice_id]
            location = (first, word_spans[first][0], word_spans[last][1])
            matches.append((*location, notice_id, label, edits, similarity))
        return len(words), sorted(matches)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches`, in text order, for each input row.

    Each match has the zero-based index of its first `word`, `start` and `end` code point offsets,
    the `notice` index and `label`, the number of `edits`, and a `similarity` from 0 to 1. Matches
    cover whole words. ASCII case, whitespace and ASCII punctuation do not count as edits.
    Overlapping notices are all reported. Null texts have no words; ids may be null or duplicated.
    """
    if not notices:
        raise ValueError("there must be a notice to search for")
    scan = make_elementwise_udf(
        NoticeSearch(notices), f"struct<n_words: long, matches: {_MATCHES_TYPE}>"
    )
    scanned = docs.select("doc_id", scan(sanitized_text().cast("binary")).alias("scan"))
    return scanned.select("doc_id", "scan.*")
