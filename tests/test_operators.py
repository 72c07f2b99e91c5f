"""Test generic operators against brute-force results, forcing their large-data code paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import as_dicts, as_tuples, group_rows, get_physical_plan
from trendloom.operators.cooccurrence import count_frequent_pairs
from trendloom.operators.frames import (
    join_skewed,
    top_n_per_group,
    with_preceding_aggregate,
)
from trendloom.operators.graphs import connected_components, find_roots, page_rank
from trendloom.operators.neighbours import nearest_neighbours
from trendloom.operators.ridge import fit_term_weights
from trendloom.session import temporary_settings


@pytest.fixture
def many_partitions(spark):
    """Keep small inputs in multiple shuffle partitions to simulate large inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "6",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def test_skew_join_splits_hot_key_between_aggregations(spark, many_partitions):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "hash(id) AS n"
    )
    totals_df = skewed_df.groupBy("key").agg(F.count("*").alias("total"))
    result_df = (
        join_skewed(skewed_df, totals_df, ["key"])
        .groupBy("key", "total")
        .agg(F.sum("n"))
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with temporary_settings(spark, skew_settings):
        assert sum(row.total for row in result_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(result_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    input_df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_n_df = top_n_per_group(input_df, ["key"], [F.desc("id")], 2)
    assert as_tuples(top_n_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)


@pytest.mark.parametrize("block_sizes", [(), (7,), (3, 4)])
def test_running_totals_are_independent_of_block_sizes(spark, block_sizes):
    positions = sorted(random.Random(0).sample(range(-100, 100), 60))
    input_df = spark.createDataFrame(
        product(("a", None), positions), "key string, at bigint"
    )
    result_df = with_preceding_aggregate(
        input_df,
        ["key"],
        F.col("at"),
        F.col("at"),
        F.sum,
        into="before",
        block_sizes=block_sizes,
    )
    totals = list(zip(positions, [None, *accumulate(positions)]))
    assert set(as_tuples(result_df)) == {
        (key, *total) for key in ("a", None) for total in totals
    }


def test_counts_frequent_pairs_in_short_and_long_arrays(spark):
    rng = random.Random(0)
    itemsets = [
        rng.sample(range(120), size) for size in (0, 1, 2, 9, 30, 64, 65, 100)
    ] * 2 + [[1, 2]]
    itemsets_df = spark.createDataFrame(
        [(items,) for items in itemsets], "items array<int>"
    )
    pair_counts = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in itemsets for item in items)
    expected = {
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    }
    assert set(as_tuples(count_frequent_pairs(itemsets_df, "items", 3))) == expected


def test_finds_roots_of_deep_chain_and_wide_tree_across_partitions(
    spark, many_partitions
):
    chain = random.Random(0).sample(range(300), 300)
    parents = {child: parent for parent, child in pairwise(chain)}
    parents |= dict.fromkeys(range(1001, 1400), 1000)
    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    )
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain[1:], 1)]
    expected += [(node, 1000, 1) for node in range(1001, 1400)]
    assert sorted(as_tuples(roots_df)) == sorted(expected)


def test_finds_connected_components_across_partitions(spark, many_partitions):
    nodes = [f"n{node_id}" for node_id in random.Random(0).sample(range(500), 500)]
    path = nodes[:200]
    ring = nodes[200:230]
    star = nodes[230:499]
    isolated = nodes[499:]
    edges = [
        *pairwise(path),
        *pairwise(ring + ring),
        *((star[0], leaf) for leaf in star),
    ]
    edges_df = spark.createDataFrame(
        [*edges, tuple(isolated * 2)], ["a", "b"]
    ).repartition(6)
    components_df = connected_components(edges_df, links_at_a_time=20)
    expected = [
        (node, min(component))
        for component in (path, ring, star, isolated)
        for node in component
    ]
    assert sorted(as_tuples(components_df)) == sorted(expected)


@pytest.mark.parametrize("max_links_per_task", [1000, 5])
def test_page_rank_with_and_without_hubs(spark, max_links_per_task):
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [(1, 2, 5), (12, 13, 1)]
    weights = np.zeros((14, 14))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(14, 1 / 14)
    for _ in range(3):
        expected = 0.15 / 14 + 0.85 * weights @ (expected / weights.sum(axis=0))
    edges_df = spark.createDataFrame(edges, ["a", "b", "weight"])
    ranks_df = page_rank(edges_df, 3, max_links_per_task=max_links_per_task).orderBy(
        "node"
    )
    assert [row.score for row in ranks_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("max_broadcast_terms", [100, 1])
def test_both_ridge_solvers_match_closed_form_solution(spark, max_broadcast_terms):
    rng = np.random.default_rng(0)
    features = rng.random((80, 4)) < [1, 0.5, 0.3, 0.2]
    labels = np.sign(features @ [0.2, 1, -2, 0] + rng.normal(0, 0.5, 80))
    examples = [
        (
            example_id,
            [f"t{term}" for term in np.flatnonzero(row)] + [f"rare{example_id}"],
            int(label),
        )
        for example_id, (row, label) in enumerate(zip(features, labels))
    ]
    train_df = spark.createDataFrame(
        examples, "example int, terms array<string>, label int"
    )
    weights_df = fit_term_weights(train_df, 3, 10.0, max_broadcast_terms).orderBy(
        "term"
    )
    expected = np.linalg.solve(
        features.T @ features.astype(float) + 10 * np.eye(4), features.T @ labels
    )
    assert [row.weight for row in weights_df.collect()] == pytest.approx(
        expected, abs=5e-3
    )


def test_approximate_nearest_neighbours_recall_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.gamma(0.3, size=(12, 16))[rng.integers(12, size=600)]
        + rng.random((600, 16)) / 5
    )
    vectors[:200] = vectors[0]
    profiles_df = spark.createDataFrame(
        [
            (str(item), list(enumerate(vector.tolist())))
            for item, vector in enumerate(vectors)
        ],
        "item string, vector array<struct<index:int,value:double>>",
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(600)
    top_k_thresholds = np.sort(cosines)[:, -5]

    rows = as_dicts(
        nearest_neighbours(profiles_df, profiles_df, 16, 5, n_sampled=100, tile_rows=64)
    )
    assert (
        len(group_rows(rows, "item", "neighbour"))
        == len(group_rows(rows, "item", "place"))
        == 3000
    )
    assert set(group_rows(rows, "place")) == {1, 2, 3, 4, 5}
    expected = [cosines[int(row["item"]), int(row["neighbour"])] for row in rows]
    assert [row["similarity"] for row in rows] == pytest.approx(expected)
    in_top_k = [
        row["similarity"] >= top_k_thresholds[int(row["item"])] - 1e-9 for row in rows
    ]
    assert np.mean(in_top_k) >= 0.95
