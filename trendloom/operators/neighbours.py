"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Candidates are clustered into cells by k-means, and each query probes only its nearest cells. The
probe count is calibrated on a sample of queries, whose exact neighbours are found by one
brute-force scan. Reported similarities are always exact.

Profiles have the columns `item` and `vector`, a sparse array of `index` and `value` entries.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import SCORE_DECIMALS, round_score
from trendloom.operators.frames import top_n_per_group
from trendloom.sources.workspace import materialize, materialize_with_count

# Number of queries sampled to estimate how many cells must be probed.
RECALL_SAMPLE_SIZE = 256
# Large cells are split into tiles of about this many queries by this many candidates.
TILE_ROWS = 2048

_KMEANS_ITERATIONS = 2
_MATCH_SCHEMA = "item string, neighbour string, similarity double"


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, TILE_ROWS) for start in range(0, len(batch), TILE_ROWS)
        )


def _to_unit_vectors(profiles: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    rows = pc.list_parent_indices(profiles["vector"]).to_numpy()
    indices, values = pc.list_flatten(profiles["vector"]).flatten()
    vectors = np.zeros((profiles.num_rows, dim))
    vectors[rows, indices.to_numpy()] = values.to_numpy()
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of each row's top `k` finite scores.

    Ties are broken by the lowest column index. Overwrites `scores` in place.
    """
    rows = np.arange(len(scores))
    selected = np.zeros(scores.shape, bool)
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        selected[rows, best] |= np.isfinite(scores[rows, best])
        scores[rows, best] = -np.inf
    return np.nonzero(selected)


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's top `k` candidates, excluding itself. Ties go to the smaller name."""
    candidates = candidates.sort_by("item")
    similarities = _to_unit_vectors(queries, dim) @ _to_unit_vectors(candidates, dim).T
    scores = similarities.round(SCORE_DECIMALS)
    self_idx = pc.index_in(queries["item"], candidates["item"].combine_chunks())
    scores[self_idx.is_valid().to_numpy(), self_idx.drop_null().to_numpy()] = -np.inf
    query_idx, neighbour_idx = _top_k_per_row(scores, k)
    return pa.table(
        {
            "item": queries["item"].take(query_idx),
            "neighbour": candidates["item"].take(neighbour_idx),
            "similarity": similarities[query_idx, neighbour_idx],
        }
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        matches, ["item"], [round_score("similarity").desc(), "neighbour"], k
    )
    return ranked.select("item", "place", "neighbour", "similarity")


def _scan(queries: pa.Table, candidates: DataFrame, dim: int, k: int) -> DataFrame:
    """Find the exact neighbours of a small query set in one pass over the candidates."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            yield from _find_top_matches(queries, pa.table(tile), dim, k).to_batches()

    return _rank_matches(candidates.mapInArrow(match_partition, _MATCH_SCHEMA), k)


def _sample_profiles(profiles: DataFrame, sample_size: int, salt: str) -> pa.Table:
    """Collect a hash-based sample of profiles. Different salts give independent samples."""
    return (
        profiles.orderBy(F.xxhash64(F.lit(salt), "item")).limit(sample_size).toArrow()
    )


def _fit_centroids(candidates: DataFrame, n_cells: int, dim: int) -> np.ndarray:
    """Run a few k-means iterations on all candidates. Rough centroids reduce speed, not recall."""
    centroids = _to_unit_vectors(_sample_profiles(candidates, n_cells, "centres"), dim)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for tile in _iter_tiles(batches):
            points = _to_unit_vectors(tile, dim)
            np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        yield pa.record_batch({"place": np.flatnonzero(sums), "part": sums[sums != 0]})

    for _ in range(_KMEANS_ITERATIONS):
        partial_sums = candidates.mapInArrow(sum_by_cell, "place long, part double")
        flat_idx, totals = partial_sums.groupBy("place").sum("part").toArrow().columns
        centroids.flat[flat_idx.to_numpy()] += totals.to_numpy()
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def _rank_cells_by_distance(
    profiles: pa.Table | pa.RecordBatch, centroids: np.ndarray
) -> np.ndarray:
    similarities = _to_unit_vectors(profiles, centroids.shape[1]) @ centroids.T
    return np.argsort(-similarities, axis=1, kind="stable").astype(np.int32)


class _CellAssignment(NamedTuple):
    """Profiles with one row per assigned `cell`, and the row count of each cell."""

    rows: DataFrame
    cell_sizes: list[int]


def _assign_to_nearest_cells(
    profiles: DataFrame, centroids: np.ndarray, n_nearest: int
) -> _CellAssignment:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            nearest = _rank_cells_by_distance(tile, centroids)[:, :n_nearest]
            yield tile.append_column("nearest", pa.array(list(nearest)))

    assigned = profiles.mapInArrow(
        assign_cells, f"{profiles.schema.toDDL()}, nearest array<int>"
    )
    exploded = materialize(assigned).select(
        "item", "vector", F.explode("nearest").alias("cell")
    )
    sizes = dict(exploded.groupBy("cell").count().collect())
    return _CellAssignment(
        exploded, [sizes.get(cell, 0) for cell in range(len(centroids))]
    )


def _estimate_probe_count(
    sample: pa.Table,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells the sampled queries must probe to reach the target `recall`."""
    neighbour_cells = candidates.selectExpr("item AS neighbour", "cell")
    ground_truth = (
        _scan(sample, candidates, centroids.shape[1], k)
        .join(neighbour_cells, "neighbour")
        .toArrow()
    )
    query_idx = pc.index_in(
        ground_truth["item"], sample["item"].combine_chunks()
    ).to_numpy()
    ranks = np.argsort(_rank_cells_by_distance(sample, centroids), axis=1)[
        query_idx, ground_truth["cell"].to_numpy()
    ]
    return int(np.quantile(ranks, recall, method="higher")) + 1 if len(ranks) else 1


def _search_cells(
    query_cells: _CellAssignment,
    candidate_cells: _CellAssignment,
    dim: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Compare the queries and candidates of each cell, cogrouped into tiles of bounded size."""
    n_row_buckets, n_column_buckets = (
        F.lit([size // tile_rows + 1 for size in side.cell_sizes])[F.col("cell")]
        for side in (query_cells, candidate_cells)
    )

    def hash_to_bucket(n_buckets: Column) -> Column:
        return F.pmod(F.hash("item"), n_buckets)

    def explode_buckets(n_buckets: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_buckets - 1))

    tile_keys = ("cell", "row", "column")
    queries = query_cells.rows.withColumn(
        "row", hash_to_bucket(n_row_buckets)
    ).withColumn("column", explode_buckets(n_column_buckets))
    candidates = candidate_cells.rows.withColumn(
        "row", explode_buckets(n_row_buckets)
    ).withColumn("column", hash_to_bucket(n_column_buckets))
    tiles = queries.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    return tiles.applyInArrow(
        lambda q, c: _find_top_matches(q, c, dim, k), _MATCH_SCHEMA
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    dim: int,
    k: int,
    recall: float = 0.98,
    n_sampled: int = RECALL_SAMPLE_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `k` neighbours per query `item`, with columns `place`, `neighbour` and `similarity`.

    Self-matches are excluded. Vectors must be non-zero and have `dim` dimensions. The search
    reaches roughly the target `recall`, as measured on `n_sampled` queries. The number of cells is
    the square root of the candidate count, and their centroids are sent to every task. Both inputs
    may be read several times.
    """
    # Among candidates with identical vectors, only the first by name can be selected as neighbours.
    candidates, n_candidates = materialize_with_count(
        top_n_per_group(candidates, ["vector"], ["item"], k + 1).drop("place")
    )
    if not n_candidates:
        return _rank_matches(queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)
    centroids = _fit_centroids(candidates, math.isqrt(n_candidates), dim)
    candidate_cells = _assign_to_nearest_cells(candidates, centroids, 1)
    sample = _sample_profiles(queries, n_sampled, "recall")
    recall_probes = _estimate_probe_count(
        sample, candidate_cells.rows, centroids, k, recall
    )
    # Probe enough cells that even the smallest together hold `k` candidates besides the query.
    min_probes = (
        int(np.searchsorted(np.cumsum(sorted(candidate_cells.cell_sizes)), k + 1)) + 1
    )
    query_cells = _assign_to_nearest_cells(
        queries, centroids, max(recall_probes, min_probes)
    )
    return _rank_matches(
        _search_cells(query_cells, candidate_cells, dim, k, tile_rows), k
    )
