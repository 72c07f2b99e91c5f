"""Graph algorithms as iterative joins. Each pass is written to the workspace to truncate lineage.

Each partition is processed locally first, so joins are only needed across partitions.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.frames import coalesce_by_workload, join_skewed
from trendloom.sources.workspace import (
    IterationCheckpoint,
    materialize,
    materialize_with_count,
)

# A node with more edges than this is a hub: its edges must be split across several tasks.
MAX_EDGES_PER_TASK = 100_000
# Number of edges a task holds in memory during path compression or star contraction.
EDGES_PER_BATCH = 1_000_000

_JUMPS_PER_PASS = 3
_PAGE_RANK_STEPS_PER_PASS = 10


def _map_partition_batches(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], batch_size: int
) -> DataFrame:
    """Apply a schema-preserving `transform` to each partition, about `batch_size` rows at a time."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < batch_size
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            yield from transform(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(transform_batches, df.schema.toNullable())


def _compress_paths(paths: pa.Table) -> pa.Table:
    """Point each node at its furthest ancestor reachable within this table, accumulating depth."""
    starts, ends = (
        pd.MultiIndex.from_frame(paths.select([name]).flatten().to_pandas())
        for name in ("node", "root")
    )
    next_index = starts.get_indexer(ends)
    last_index = np.arange(len(paths))
    depth = paths["depth"].to_numpy().copy()
    while (active := np.flatnonzero(next_index >= 0)).size:
        targets = next_index[active]
        depth[active], last_index[active], next_index[active] = (
            depth[active] + depth[targets],
            last_index[targets],
            next_index[targets],
        )
    return pa.table(
        {"node": paths["node"], "root": paths["root"].take(last_index), "depth": depth}
    )


def _jump_pointers(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each active path by the path starting at its end, or mark it done if there is none."""
    next_paths = paths.selectExpr("node AS root", "struct(root, depth, done) AS onward")
    return join_skewed(active_paths, next_paths, ["root"], "left").selectExpr(
        "node",
        "coalesce(onward.root, root) AS root",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.done, true) AS done",
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` that has a `parent` in a forest.

    Nodes are range-partitioned, since a parent is usually close to its child. Paths that cross
    partitions are resolved by pointer jumping: each pass quadruples their length and writes only
    the nodes that were still unresolved.
    """
    initial_paths = parents.selectExpr(
        "node", "parent AS root", "1 AS depth"
    ).repartitionByRange("node")
    compressed = _map_partition_batches(initial_paths, _compress_paths, EDGES_PER_BATCH)
    active_paths, n_active = materialize_with_count(
        compressed.withColumn("done", F.lit(False))
    )
    # Most paths have already reached their root, and a single jump is enough to detect that.
    finished, n_jumps = [active_paths.limit(0)], 1
    while n_active:
        paths = reduce(DataFrame.unionByName, finished, active_paths)
        for _ in range(n_jumps):
            active_paths = _jump_pointers(active_paths, paths)
        extended, n_active = materialize_with_count(active_paths, ~F.col("done"))
        finished.append(extended.where("done"))
        active_paths = extended.where("NOT done")
        n_jumps = _JUMPS_PER_PASS
    return reduce(DataFrame.unionByName, finished).drop("done")


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Reduce each component to a star, with edges from its smallest node `a` to all the others."""
    nodes = pa.chunked_array([*links["a"].chunks, *links["b"].chunks]).unique().sort()
    endpoints = np.stack(
        [pc.index_in(links[column], nodes).to_numpy() for column in ("a", "b")]
    )
    labels = np.arange(len(nodes))
    while np.ptp(labels[endpoints], axis=0).any():
        np.minimum.at(
            labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    is_leaf = labels != np.arange(len(nodes))
    return pa.table({"a": nodes.take(labels[is_leaf]), "b": nodes.filter(is_leaf)})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no leaf has a second edge, meaning that every star is a whole component."""
    endpoints = stars.selectExpr("stack(2, a, false, b, true) AS (node, is_leaf)")
    is_shared_leaf = (F.count("*") > 1) & F.bool_or("is_leaf")
    return (
        endpoints.groupBy("node")
        .agg(is_shared_leaf.alias("shared"))
        .where("shared")
        .isEmpty()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), "root")
    joined = join_skewed(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def connected_components(
    links: DataFrame, links_at_a_time: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with the smallest node of its `component`.

    Each task reduces its edges to stars. While stars overlap, every node is attached to its
    smallest neighbour, the resulting trees are contracted to their roots, and the edges between
    roots are reduced again. The number of nodes with edges at least halves every two passes, and
    partitions are coalesced as the edge count drops.
    """
    links, n_edges = materialize_with_count(links.select("a", "b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while True:
        coalesced = coalesce_by_workload(
            links.where("a != b"), n_edges, links_at_a_time
        )
        stars = materialize(
            _map_partition_batches(coalesced, _contract_to_stars, links_at_a_time)
        )
        if _are_stars_disjoint(stars):
            return _relabel(
                labels, "component", stars.selectExpr("b AS node", "a AS root")
            )
        parents = stars.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parents)
        labels = _relabel(labels, "component", roots)
        root_edges = _relabel(_relabel(stars, "a", roots), "b", roots).where("a != b")
        links, n_edges = materialize_with_count(root_edges.distinct())


def page_rank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_links_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute weighted PageRank over the undirected edges `(a, b, weight)`.

    Returns each `node` with its `strength`, the sum of its edge weights, and its `score`. Without
    hubs, the join reuses the aggregation's partitioning, so an iteration takes a single shuffle.
    """
    directed_edges = materialize(
        links.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight").hint(
            "rebalance"
        )
    )
    strength = F.sum("weight").alias("strength")
    nodes = directed_edges.groupBy("node").agg(strength, F.count("*").alias("n_links"))
    n_nodes, n_hubs = nodes.agg(
        F.count("*"), F.count_if(F.col("n_links") > max_links_per_task)
    ).first()

    def join_scores(scores: DataFrame) -> DataFrame:
        if n_hubs:
            return join_skewed(directed_edges, scores, ["node"])
        return directed_edges.join(scores.hint("shuffle_hash"), "node")

    uniform_score = 1 / max(n_nodes, 1)
    checkpoint = IterationCheckpoint()
    scores = nodes.withColumn("score", F.lit(uniform_score))
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so a node's incoming weights sum to its own strength.
        scores = (
            join_scores(scores)
            .groupBy(F.col("target").alias("node"))
            .agg(strength, new_score)
        )
        if iteration % _PAGE_RANK_STEPS_PER_PASS == 0 and iteration < iterations:
            scores = checkpoint.replace(scores)
    return scores
