"""Test substring deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    stored,
)
from trendloom.llm.queries import repeated_span_report
from trendloom.llm.repeated_spans import remove_repeated_spans
from trendloom.llm.suffix_sort import BASES, Suffixes


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[doc_id, len(text), spans, deduped] += 1
    return results


def removed(spark, rows: list[tuple], **options) -> Counter:
    return Counter(
        (doc_id, n_bytes, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in remove_repeated_spans(
            documents(spark, rows), **options
        ).collect()
    )


def all_suffixes(text: bytes, groups: list[int]) -> Suffixes:
    starts = np.arange(len(text))
    return Suffixes(
        np.frombuffer(text, np.uint8), starts, len(text) - starts, np.array(groups)
    )


@given(st.text("ab\0", min_size=1, max_size=70), st.integers(1, 70))
def test_suffixes_are_sorted_within_groups(text, group_size):
    groups = [start // group_size for start in range(len(text))]
    order, lcp_lengths = all_suffixes(text.encode(), groups).sort()
    assert list(order) == sorted(range(len(text)), key=lambda i: (groups[i], text[i:]))
    assert list(lcp_lengths[1:]) == [
        len(commonprefix([text[a:], text[b:]])) if groups[a] == groups[b] else -1
        for a, b in zip(order, order[1:])
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, all permutations of a string have the same hash.
    text = b"abbabaabbaababbabaababba"
    suffixes = all_suffixes(text, [0] * len(text))
    with pytest.raises(ArithmeticError):
        suffixes.sort([1])
    assert list(suffixes.sort([1, *BASES])[0]) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=399))
    long_span = letters[:200]
    short_span = letters[200:]
    rows = [(1, f"<{long_span}>{short_span}."), (2, f"({long_span}){short_span}!")]
    assert removed(spark, rows) == Counter(
        [
            (1, 402, ((1, 201),), f"<>{short_span}.".encode()),
            (2, 402, ((1, 201),), f"(){short_span}!".encode()),
        ]
    )


@pytest.mark.parametrize("max_group", [4096, 3])
def test_matches_brute_force_on_shared_periodic_long_and_edge_case_texts(
    spark, max_group
):
    passage = generate_text(1, 90)
    line = generate_text(2, 25)
    long_text = generate_text(3, 30_000)
    rows = [
        (n, f"{generate_text(n, 30)} {passage[n:]} {generate_text(-n, n)} {line}")
        for n in range(10, 40)
    ]
    rows += [
        (1, "a" * 200),
        (2, "b" * 201),
        (3, f"{generate_text(4, 50)} {'é ha' * 40_000} end"),
    ]
    rows += [
        (4, long_text),
        (5, long_text[62_000:64_500]),
        (6, f"{passage[:230]}|" * 2),
        *edge_case_rows(passage),
    ]
    assert removed(spark, rows, max_group=max_group) == brute_force(rows, 200)


@pytest.mark.parametrize(("length", "max_group"), [(1, 50), (13, 4096), (14, 8)])
def test_matches_brute_force_on_dense_random_repeats(spark, length, max_group):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    assert removed(spark, rows, length=length, max_group=max_group) == brute_force(
        rows, length
    )


def test_empty_input_returns_no_rows(spark):
    assert not removed(spark, [])


def test_report_matches_brute_force_on_stored_corpus(spark):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force(
            stored("documents", "doc_id", "text"), 200
        )
    )
    assert collect_row_counts(repeated_span_report(spark, folder())) == expected
