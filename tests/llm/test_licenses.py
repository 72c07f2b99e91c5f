"""Test license notice search against a reference edit distance. Misspelt notices are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    alphanumeric_tokens,
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    word_ngrams,
    stored,
)
from trendloom.llm.licenses import EXACT_NOTICES, Notice, NoticeSearch, find_notices
from trendloom.llm.queries import license_report

NOTICE = Notice("reserved", "all rights reserved", 2)
# Each edit is (position, whether to delete the character there, text to insert).
EDIT_STRATEGY = st.tuples(
    st.integers(0, 19), st.booleans(), st.text("alr x", max_size=1)
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def expected_exact_matches(doc_id: int | None, text: str | None) -> tuple:
    words = alphanumeric_tokens(text)
    matches = [
        (start, notice.label)
        for notice in EXACT_NOTICES
        for start, ngram in enumerate(word_ngrams(words, len(notice.phrase.split())))
        if " ".join(ngram) == notice.phrase
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), min(starts), max(starts), labels


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(EDIT_STRATEGY, max_size=4),
    st.sampled_from(["", "a ", "all "]),
    st.sampled_from(["", " d", " reserved"]),
)
def test_finds_best_match_within_max_edit_distance(edits, prefix, suffix):
    text = NOTICE.phrase
    for position, delete_char, insertion in edits:
        text = text[:position] + insertion + text[position + delete_char :]
    text = prefix + text + suffix
    words = text.split()
    candidates = (
        " ".join(ngram) for size in range(1, 7) for ngram in word_ngrams(words, size)
    )
    min_distance = min(
        edit_distance(candidate, NOTICE.phrase) for candidate in candidates
    )
    matches = NoticeSearch([NOTICE])(text.encode())[1]
    assert [match[5] for match in matches] == (
        [min_distance] if min_distance <= 2 else []
    )
    for _, start, end, *_ in matches:
        assert (
            edit_distance(" ".join(text[start:end].split()), NOTICE.phrase)
            == min_distance
        )


def test_span_offsets_refer_to_original_text(spark):
    text = "Été 😀: GNU Genral  Public\nLicence; ALL-RIGHTS reserved. Overall rights reserved."
    matches = find_notices(documents(spark, [(1, text)])).first().matches
    assert [(m.word, text[m.start : m.end], m.label, m.edits) for m in matches] == [
        (3, "Genral  Public\nLicence", "gpl", 2),
        (6, "ALL-RIGHTS reserved", "reserved", 0),
        (6, "ALL-RIGHTS reserved", "reserved", 0),
    ]


def test_report_handles_long_texts_and_edge_case_rows(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1, 100_000)} CC BY-NC cc by"),
        (2, "acc by cc bye"),
        (3, "Apache Licence"),
    ]
    rows += edge_case_rows("cc by cc_by. All rights reserved")
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in report) == Counter(
        expected_exact_matches(*row) for row in rows
    )
    labels_and_scores = {
        row.doc_id: (row.labels, round(row.score, 2)) for row in report
    }
    assert [labels_and_scores[n] for n in (1, 2, 3)] == [
        ("cc-by,cc-by-nc", 1),
        ("", 0),
        ("apache", 0.93),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_row_counts(find_notices(documents(spark, [])))


def test_rejects_phrase_too_short_for_max_edit_distance():
    with pytest.raises(ValueError):
        Notice("mit", "MIT", 2)


def test_report_finds_exact_matches_in_stored_corpus(spark):
    expected = Counter(
        expected_exact_matches(*row) for row in stored("documents", "doc_id", "text")
    )
    assert (
        collect_row_counts(license_report(spark, folder()).drop("labels", "score"))
        == expected
    )
