"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    alphanumeric_tokens,
    digest,
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    word_ngrams,
    stored,
    table,
)
from trendloom.llm.decontamination import drop_contaminated, find_contamination
from trendloom.llm.queries import contamination_report

QUESTION = "One two three four five six seven eight nine ten eleven twelve?"


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        if words := alphanumeric_tokens(text):
            for ngram in word_ngrams(words, min(10, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    expected = Counter()
    for doc_id, text in rows:
        words = alphanumeric_tokens(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        expected[
            doc_id,
            len(words),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_ids - {None})),
        ] += 1
    return expected


def benchmark(spark, items: list[tuple]):
    return table(spark, "item_id long, text string", items)


def found(spark, rows: list[tuple], items: list[tuple], **options) -> Counter:
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return Counter(
        (
            doc_id,
            n_words,
            tuple(pos for span in spans for pos in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, spans, item_ids in result_df.collect()
    )


def test_matches_ten_word_overlap_but_not_nine(spark):
    rows = [
        (1, "so: TWO three, four_five six\nseven eight nine ten eleven. Yes"),
        (2, "two three four five six seven eight nine ten twelve"),
    ]
    expected = [(1, 12, tuple(range(1, 11)), (7,)), (2, 10, (), ())]
    assert found(spark, rows, [(7, QUESTION)]) == Counter(expected)


def test_handles_short_items_long_documents_and_edge_cases(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "rare"),
        (3, "x y z"),
        (None, "no id here"),
    ]
    items += [(4, None), (5, "?!"), (10, QUESTION[4:]), (6, "la " * 12)]
    rows = [
        (1, f"{generate_text(1, 50_000)} {QUESTION}"),
        (2, "x y"),
        (3, "x y z x y z rare"),
    ]
    rows += [
        (4, "No ID here"),
        (5, "la " * 30),
        (6, "la " * 9),
        *edge_case_rows(QUESTION),
    ]
    assert found(spark, rows, items) == brute_force(rows, items)


@pytest.mark.parametrize("gram", [2, 7, 10])
def test_finds_all_matches_with_many_tied_hashes(spark, gram):
    rng = random.Random(gram)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(7, 20)))) for n in range(12)
    ]
    assert found(spark, rows, items, gram=gram) == brute_force(rows, items)


def test_ignores_nine_word_boilerplate_shared_by_all_items_and_documents(spark):
    phrase = "which of the following is the best answer to"
    items = [(n, f"item{n} {phrase} question{n}") for n in range(20_000)]
    rows = [(n, f"page{n} {phrase} riddle{n}") for n in range(20_000)] + [
        (-1, items[5][1])
    ]
    assert found(spark, rows, items) == brute_force(rows, items)


def test_handles_single_repeated_word_in_item_and_document(spark):
    rows = [(1, "la " * 20_000)]
    items = [(1, "la " * 20_000)]
    assert found(spark, rows, items) == brute_force(rows, items)


def test_keeps_uncontaminated_rows_and_preserves_columns(spark):
    docs = documents(spark, edge_case_rows(QUESTION))
    expected_df = documents(
        spark, [row for row in edge_case_rows(QUESTION) if row[1] != QUESTION]
    )
    result_df = drop_contaminated(docs, benchmark(spark, [(1, QUESTION)]))
    assert result_df.columns == docs.columns
    assert collect_row_counts(result_df) == collect_row_counts(expected_df)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert not found(spark, [], [(1, QUESTION)])
    assert found(spark, [(1, QUESTION)], []) == Counter([(1, 12, (), ())])


def test_report_matches_brute_force_on_stored_corpus(spark):
    rows = stored("documents", "doc_id", "text")
    items = stored("benchmark", "item_id", "text")
    expected = Counter(
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            digest(",".join(sorted(map(str, ids)))),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force(rows, items)
    )
    assert any(row[-1] for row in expected)
    assert collect_row_counts(contamination_report(spark, folder())) == expected
