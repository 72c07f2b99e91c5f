"""Test the pairwise ranker on synthetic preferences and held-out labels."""

from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    stored,
    table,
)
from trendloom.llm.quality_ranking import (
    fit_ranker,
    preferences_from_labels,
    rank_documents,
)
from trendloom.llm.queries import quality_ranking_report, read_table


def generate_noisy_text(seed: int, noise_percent: int) -> str:
    """Generate low-quality text by appending symbols to `noise_percent` percent of the words."""
    words = generate_text(seed, 100).split()
    return " ".join(
        word + "###" * (index < noise_percent) for index, word in enumerate(words)
    )


def create_preferences_df(spark, pairs: list[tuple]):
    return table(spark, "winner long, loser long", pairs)


@pytest.fixture(scope="module")
def ranker(spark):
    docs = documents(
        spark,
        [(n, generate_noisy_text(n, n)) for n in range(100)] + edge_case_rows("text"),
    )
    pairs = [(n, n + gap) for gap in (15, 30, 60) for n in range(100 - gap)]
    return fit_ranker(
        docs, create_preferences_df(spark, [*pairs, (None, 1), (9004, 99), (1, 12345)])
    )


def test_learns_ranking_from_pairwise_preferences(spark, ranker):
    docs = documents(
        spark, [(n, generate_noisy_text(1000 + n, n)) for n in range(0, 100, 20)]
    )
    ranked_df = rank_documents(docs, ranker).orderBy("score", ascending=False)
    assert [row.doc_id for row in ranked_df.collect()] == [0, 20, 40, 60, 80]


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_quantile_threshold_determines_kept_rows(spark, ranker, share):
    docs = documents(spark, [(n, generate_noisy_text(n, 5 * n)) for n in range(20)])
    ranked = (
        rank_documents(docs, ranker, drop_share=share).orderBy("strength").collect()
    )
    assert [row.kept for row in ranked] == [rank >= 20 * share for rank in range(20)]
    assert all(row.kept == (row.score >= 0.7) for row in ranked)


def test_scores_edge_case_and_long_texts_and_treats_ties_equally(spark, ranker):
    rows = [(1, generate_text(1, 100_000)), *edge_case_rows(generate_noisy_text(1, 90))]
    ranked = rank_documents(documents(spark, rows), ranker, drop_share=0.5).collect()
    assert len(ranked) == len(rows) and all(0 <= row.score <= 1 for row in ranked)
    assert len({row.score for row in ranked if row.doc_id in (9000, 9001)}) == 1
    assert len({row for row in ranked if row.doc_id == 9005}) == 1


def test_untrained_ranker_keeps_all_rows_and_handles_empty_input(spark):
    docs = documents(spark, edge_case_rows("text"))
    single_class_df = table(spark, "doc_id long, quality int", [(9004, 1)])
    untrained_ranker = fit_ranker(docs, preferences_from_labels(single_class_df))
    assert all(row.kept for row in rank_documents(docs, untrained_ranker).collect())
    assert not collect_row_counts(
        rank_documents(documents(spark, []), untrained_ranker)
    )


def test_builds_pairs_from_bounded_sample_per_label(spark):
    labels = [(n, n % 2) for n in range(100)] + [(None, 1), (101, None), (1, 1)]
    pairs = preferences_from_labels(
        table(spark, "doc_id long, quality int", labels), 10
    ).collect()
    winners, losers = map(set, zip(*pairs))
    assert len(set(pairs)) == 40 and len(winners) == len(losers) == 10
    assert {n % 2 for n in winners} == {1} and {n % 2 for n in losers} == {0}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicts_held_out_labels(spark, scale):
    labels = dict(stored("labels", "doc_id", "quality", scale=scale))
    report = quality_ranking_report(spark, folder(scale)).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in report
    )
    held_out = [row for row in report if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs, labels_df = (
        read_table(spark, folder("sf0.001"), name) for name in ("documents", "labels")
    )
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.selectExpr("doc_id", flip_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    baseline_df = quality_ranking_report(spark, folder("sf0.001"))
    assert collect_row_counts(
        quality_ranking_report(spark, str(tmp_path))
    ) == collect_row_counts(baseline_df)
