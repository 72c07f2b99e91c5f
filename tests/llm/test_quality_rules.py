"""Test text statistics against a Python reference and the likelihood ratio on held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    word_ngrams,
    whitespace_tokens,
    stored,
    table,
)
from tests.support import get_physical_plan
from trendloom.llm.quality_rules import (
    LikelihoodRatio,
    QualityRules,
    calibrate_limit,
    drop_low_quality,
    fit_likelihood_ratio,
    fit_to_labels,
    evaluate_quality,
    trusted_documents,
)
from trendloom.llm.queries import quality_rule_report, read_table

NEUTRAL_MODEL = LikelihoodRatio((0.0,))


def expected_base_rule_result(doc_id: int | None, text: str | None) -> tuple:
    words = whitespace_tokens(text)
    lines = [line for line in (text or "").split("\n") if whitespace_tokens(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(8)})
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def distinct_words(n_words: int) -> str:
    return " ".join(f"w{i}" for i in range(n_words))


def test_statistics_match_reference_on_edge_cases(spark):
    rows = [
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "x\n\nx\n \nx \n\nX\r\nx"),
        (4, "<😀\u00a0#> |\x0b$"),
    ]
    rows += [
        (5, f"{generate_text(1, 30_000)}\n{generate_text(1, 100)}"),
        *edge_case_rows("a b c d e f g . " * 3),
    ]
    stats_df = evaluate_quality(documents(spark, rows), NEUTRAL_MODEL).drop(
        "kept", "log_ratio"
    )
    assert collect_row_counts(stats_df) == Counter(
        expected_base_rule_result(*row) for row in rows
    )


def test_thresholds_are_inclusive(spark):
    repeated_phrase = "a b c d e f g h i"
    rows = [(1, distinct_words(20)), (2, distinct_words(19))]
    rows += [
        (n, f"{repeated_phrase} {distinct_words(n)} {repeated_phrase}")
        for n in (41, 42)
    ]
    docs = documents(spark, [*rows, *edge_case_rows("short")])
    filtered_df = drop_low_quality(docs, NEUTRAL_MODEL)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        1: 1,
        42: 1,
        None: 1,
        9004: 1,
        9005: 3,
    }


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(spark, [(1, "good text"), (2, "Good###"), (3, None)])
    model = fit_likelihood_ratio(docs, docs.filter("doc_id = 1"))
    # Half of all n-grams are trusted, so the expected trusted count is 1 for "good", 0.5 otherwise.
    scores = {
        row.doc_id: row.log_ratio for row in evaluate_quality(docs, model).collect()
    }
    expected = {1: 2 * math.log(2 / 1.5) / 3, 2: 2 * math.log(1 / 1.5) / 3, 3: 0}
    assert scores == pytest.approx(expected, abs=1e-4)


def test_model_is_neutral_without_trusted_text_or_documents(spark):
    docs = documents(spark, edge_case_rows("text"))
    empty_df = documents(spark, [])
    assert not any(fit_likelihood_ratio(docs, empty_df).log_ratios)
    assert not collect_row_counts(
        evaluate_quality(empty_df, fit_likelihood_ratio(empty_df, empty_df))
    )


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = table(spark, "doc_id long, quality int, toxic int", label_rows)
    docs = documents(spark, [(doc_id, "text") for doc_id in [None, *range(7)]])
    assert sorted(row.doc_id for row in trusted_documents(docs, labels).collect()) == [
        1,
        2,
    ]


def test_single_pass_fit_matches_two_pass_fit(spark):
    label_rows = [(9004, 1, 0), (9004, 1, 0), (9000, 1, 0), (9005, 1, 1), (None, 1, 0)]
    labels = table(spark, "doc_id long, quality int, toxic int", label_rows)
    docs = documents(spark, edge_case_rows("One, two"))
    model = fit_to_labels(docs, labels)
    assert any(model.log_ratios)
    assert model == fit_likelihood_ratio(docs, trusted_documents(docs, labels))


@pytest.mark.parametrize("window", [1, 3, 8, 11])
def test_counts_repeated_words_for_any_window_size(spark, window):
    rng = random.Random(window)
    token_lists = [rng.choices("ab", k=n_words) for n_words in range(60)]
    docs = documents(spark, enumerate(map(" ".join, token_lists)))
    for row in evaluate_quality(
        docs, NEUTRAL_MODEL, QualityRules(repeat_window=window)
    ).collect():
        ngrams = word_ngrams(token_lists[row.doc_id], window)
        starts = [
            start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        ]
        assert row.n_repeat_words == len(
            {start + n for start in starts for n in range(window)}
        )


@pytest.mark.parametrize("max_loss", [0, 0.1, 0.5])
def test_calibration_picks_strictest_threshold_within_max_loss(spark, max_loss):
    docs = documents(
        spark,
        [*((n, generate_text(n, 40)) for n in range(200)), *edge_case_rows("###")],
    )
    model = fit_likelihood_ratio(docs, docs.filter("doc_id < 100"))
    holdout_df = docs.filter("(doc_id < 100) IS NOT TRUE")
    threshold = calibrate_limit(holdout_df, model, max_loss)
    scores = sorted(
        row.log_ratio for row in evaluate_quality(holdout_df, model).collect()
    )
    assert threshold <= scores[int(max_loss * len(scores))] < threshold + 0.001


def test_threshold_calibrated_on_empty_input_rejects_nothing(spark):
    rules = QualityRules(
        min_log_ratio=calibrate_limit(documents(spark, []), NEUTRAL_MODEL)
    )
    docs = documents(spark, [(1, distinct_words(20))])
    assert drop_low_quality(docs, LikelihoodRatio((-9.0,)), rules).count() == 1


def test_model_classifies_holdout_documents_that_pass_base_rules(spark):
    docs, labels = (
        read_table(spark, folder("sf0.1"), name) for name in ("documents", "labels")
    )
    docs = docs.repartition(8)
    model = fit_likelihood_ratio(
        docs, trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    holdout_df = evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        holdout_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_report_matches_reference_without_python_udfs_or_shuffle(spark):
    report = quality_rule_report(spark, folder())
    expected = Counter(
        expected_base_rule_result(*row) for row in stored("documents", "doc_id", "text")
    )
    assert collect_row_counts(report.drop("kept", "log_ratio")) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
