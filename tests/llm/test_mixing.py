"""Test source targets against hand-computed values, and hash thresholds against a full sort."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    folder,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    whitespace_tokens,
    stored,
    table,
)
from tests.support import as_dicts, group_rows
from trendloom.llm.mixing import Mixture, count_copies, cyclic_weights, mix_sources
from trendloom.llm.queries import source_mix_report


def corpus(spark, rows: list[tuple]):
    return table(spark, "doc_id long, text string, source string", rows)


def weights(spark, rows: list[tuple]):
    return table(spark, "source string, weight double", rows)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, [(1, "x", source) for source in (None, "é", "b", "a10", "a2", "B", "b")]
    )
    expected = {"B": 1, "a10": 2, "a2": 3, "b": 1, "é": 2, None: 3}
    assert dict(cyclic_weights(docs, (1, 2, 3)).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-word budget, "a" is capped immediately and "b" only after redistribution.
    sizes = {"a": 10, "b": 90, "c": 400, None: 490, "unwanted": 10, "blank": 0}
    docs = corpus(spark, [(1, "w " * size, source) for source, size in sizes.items()])
    weight_rows = [
        ("a", 3),
        ("b", 2),
        ("b", 1),
        ("c", 1),
        (None, 3),
        ("unwanted", None),
        ("blank", 1),
    ]
    targets = (
        count_copies(docs, weights(spark, weight_rows))
        .select("source", "target")
        .collect()
    )
    assert dict(targets) == {
        "a": 30,
        "b": 270,
        "c": 175,
        None: 525,
        "unwanted": 0,
        "blank": 0,
    }


def test_hash_thresholds_match_optimal_cutoff_and_samples_nest_across_budgets(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 10 = 0, 'small', 'hot') AS source",
        "id % 97 AS n",
    )
    mixture = Mixture(budgets=(0.01, 0.3, 1.0), seed=7)
    hash_by_id = dict(docs.select("doc_id", mixture.draw()).collect())
    copies_df = count_copies(
        docs, weights(spark, [("small", 1), ("hot", 1)]), mixture, F.col("n")
    )
    rows = as_dicts(copies_df.orderBy("budget"))
    for group in group_rows(rows, "source", "budget").values():
        group.sort(key=lambda row: hash_by_id[row["doc_id"]])
        target, copies = round(group[0]["target"]), [row["copies"] for row in group]
        cumulative_sizes = accumulate([row["size"] for row in group] * 3, initial=0)
        sampled_size = sum(row["copies"] * row["size"] for row in group)
        assert abs(sampled_size - target) == min(
            abs(size - target) for size in cumulative_sizes
        )
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
    for small, medium, large in group_rows(rows, "doc_id").values():
        assert small["copies"] <= medium["copies"] <= large["copies"] <= 3


def test_mix_replicates_edge_case_and_long_rows_by_copy_count(spark):
    rows = [
        (*row, [None, "a"][n % 2]) for n, row in enumerate(edge_case_rows("a text"))
    ]
    docs = corpus(spark, [*rows, (1, generate_text(1, 100_000), "b")])
    weights_df = cyclic_weights(docs, (1, 2, 3))
    expected = Counter()
    for row in count_copies(docs, weights_df).collect():
        expected.update(
            (row.doc_id, row.source, epoch + 1) for epoch in range(row.copies)
        )
    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == [*docs.columns, "_budget", "_epoch"]
    assert collect_row_counts(mixed_df.select("doc_id", "source", "_epoch")) == expected
    assert expected.total() == 3 * len(rows) + 1


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert not collect_row_counts(count_copies(docs, cyclic_weights(docs, (1, 2))))


def test_report_meets_targets_and_is_deterministic_on_stored_corpus(spark):
    report = as_dicts(source_mix_report(spark, folder()).orderBy("doc_id"))
    texts = dict(stored("documents", "doc_id", "text"))
    assert [row["size"] for row in report] == [
        len(whitespace_tokens(texts[n])) for n in sorted(texts)
    ]
    source_groups = group_rows(report, "source").values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        sum(r["size"] for r in report)
    )
    for group in source_groups:
        abs_error = abs(sum(row["taken"] for row in group) - group[0]["target"])
        assert group[0]["source_size"] == sum(row["size"] for row in group)
        assert abs_error <= max(row["size"] for row in group) / 2 + 1
    assert report == as_dicts(source_mix_report(spark, folder()).orderBy("doc_id"))
