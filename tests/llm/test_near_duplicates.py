"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    folder,
    lowercase_ascii,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    word_ngrams,
    whitespace_tokens,
    stored,
)
from trendloom.llm.minhash import MinHash
from trendloom.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from trendloom.llm.queries import near_duplicate_report


def brute_force(rows: list[tuple]) -> Counter:
    words_by_id = {
        doc_id: whitespace_tokens(lowercase_ascii(text)) for doc_id, text in rows
    }
    shingles = {
        key: set(word_ngrams(words, min(5, len(words)))) if words else set()
        for key, words in words_by_id.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (key, len(shingles[key]), min(group), key == min(group))
        for key, group in groups.items()
    )


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_posterior_bounds_match_numerical_integration():
    minhash = MinHash(miss_probability=1e-3)
    similarity = np.linspace(0, 1, 200_001)

    def prob_above_threshold(matches: int, n_hashes: int) -> float:
        density = similarity**matches * (1 - similarity) ** (n_hashes - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    for step, min_matches in enumerate(minhash.least_matches, 1):
        assert (
            prob_above_threshold(min_matches - 1, 32 * step)
            < 1e-3
            <= prob_above_threshold(min_matches, 32 * step)
        )


@pytest.mark.parametrize(("shift", "survivors"), [(20, 300), (60, 0)])
def test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(shift, survivors):
    # Two sets of 140 shingles have a Jaccard similarity of 0.75 at a shift of 20, and 0.4 at 60.
    minhash = MinHash()
    starts = [1000 * pair + offset for pair in range(300) for offset in (0, shift)]
    sketches = [
        minhash.sketch(numbered_words(start, start + 144).encode()) for start in starts
    ]
    signatures = np.array([np.frombuffer(sketch[2], np.uint8) for sketch in sketches])
    left = np.arange(0, 600, 2)
    candidate_indices = minhash.surviving(signatures, left, left + 1)
    assert len(candidate_indices) == survivors
    assert all(
        set(sketches[a][3]) & set(sketches[a + 1][3]) for a in left[candidate_indices]
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rows = [
        (1, numbered_words(0, 104)),
        (2, numbered_words(0, 79)),
        (3, numbered_words(0, 61)),
    ]
    rows += [(4, numbered_words(200, 304)), (5, numbered_words(200, 278))]
    rows += [
        (6, "Two  WORDS"),
        (7, "two\nwords"),
        (8, "two words more"),
        (9, "É"),
        (10, "é"),
    ]
    result_rows = (
        group_near_duplicates(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_shingles for row in result_rows] == [
        100,
        75,
        57,
        100,
        74,
        1,
        1,
        1,
        1,
        1,
    ]
    assert [row.component_id for row in result_rows] == [1, 1, 1, 4, 5, 6, 6, 8, 9, 10]


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(block=4, crowd=1), TilingConfig(4, crowd=1000)],
)
def test_large_clusters_near_threshold_match_brute_force(spark, tiling):
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 40_000)
    rows = [(n, apply_random_edits(base_text, n, 1 + n % 9)) for n in range(120)]
    rows += [(200 + n, apply_random_edits(rows[n][1], 200 + n, 4)) for n in range(120)]
    rows += [(400 + n, numbered_words(9 * n, 9 * n + 80)) for n in range(40)]
    rows += [(600 + n, rows[n][1][n : 1150 - 2 * n]) for n in range(120)]
    rows += [
        (500, long_text),
        (501, apply_random_edits(long_text, 1, 900)),
        (502, None),
        (503, ""),
        (504, ""),
    ]
    result_df = group_near_duplicates(documents(spark, rows), tiling=tiling)
    assert collect_row_counts(result_df) == brute_force(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    docs = documents(
        spark, [(9999, text.upper().replace("Ü", "ü")), *edge_case_rows(text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df) == collect_row_counts(
        documents(spark, set(edge_case_rows(text)) - {(None, text)})
    )


def test_returns_result_for_every_edge_case_row(spark):
    row_counts = collect_row_counts(
        group_near_duplicates(documents(spark, edge_case_rows(numbered_words(0, 14))))
    )
    assert row_counts.total() == 11
    assert row_counts[None, 10, 9004, False] == row_counts[9004, 10, 9004, True] == 1
    assert row_counts[9005, 56, 9005, True] == 3


def test_empty_input_returns_no_rows(spark):
    assert not collect_row_counts(group_near_duplicates(documents(spark, [])))


def test_report_matches_brute_force_on_stored_corpus(spark):
    expected = brute_force(stored("documents", "doc_id", "text"))
    assert collect_row_counts(near_duplicate_report(spark, folder())) == expected
