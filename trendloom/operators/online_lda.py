"""Online LDA updates (Hoffman, Blei and Bach, 2010), within a task or across the cluster.

MLlib fits one model at a time, always from scratch, and samples with replacement, which skips some
documents. This implementation reads every document, fits many models in the same Spark jobs, and
can update a model incrementally across batches.

Documents can be encoded as token IDs once per fit. Those with the same number of in-vocabulary
tokens form a block, a matrix with one row per document, so an update needs only dense products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.lots import locate_words
from trendloom.sources.workspace import save_table, scratch_folder

# Short messages usually have one dominant topic, so the document-topic prior is small.
DOCUMENT_PRIOR = 0.1
# The learning rate at iteration t is (offset + t) ** -decay. Ten iterations need a high rate.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# Below this many token occurrences, task startup takes longer than the computation.
OCCURRENCES_PER_TASK = 50_000

_E_STEP_ITERATIONS = 12
# The arrays for this many short documents fit in the CPU cache.
_DOCUMENTS_PER_BATCH = 1000
# Number of (occurrence, topic) pairs per block slice, also sized to fit in the CPU cache.
_CELLS_PER_SLICE = 40_000
# Documents plus tokens buffered before packing into blocks, and token occurrences per stored row.
_PACKING_BATCH_SIZE = 4_000_000
_OCCURRENCES_PER_ROW = 2048


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) to five digits: three recurrence steps, then an asymptotic series."""
    y = x + 2.5
    series = y + 1 / (24 * y) - 37 / (5760 * y * y * y)
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _fast_exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute `_exp_digamma` with two divisions instead of five. Rounding differs."""
    y, product = x + 2.5, x * (x + 2)
    inverse = 1 / y
    y += inverse * (1 / 24 - 37 / 5760 * inverse * inverse)
    y *= np.exp((-2 - 3 * product) / (product * (x + 1)))
    return y


def _iter_slices(block: np.ndarray, size: int) -> Iterator[np.ndarray]:
    n_rows = size // block.shape[1] + 1
    return (block[start : start + n_rows] for start in range(0, len(block), n_rows))


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _token_index_dtype(vocabulary: list[str]) -> np.dtype:
    return np.min_scalar_type(len(vocabulary))


def encode_blocks(
    documents: pa.Array | pa.ChunkedArray, vocabulary: list[str]
) -> list[np.ndarray]:
    """Encode in-vocabulary tokens as IDs, returning one block per encoded document length."""
    doc_idx, token_ids = locate_words(documents, pa.array(vocabulary, pa.string()))
    lengths, token_ids = np.bincount(doc_idx), token_ids.astype(
        _token_index_dtype(vocabulary)
    )
    starts = np.cumsum(lengths) - lengths
    return [
        token_ids[starts[indices, None] + np.arange(n)]
        for n, indices in _group_indices_by_value(lengths)
        if n
    ]


@dataclass(frozen=True)
class TopicWeights:
    """Topic-by-token `weights` over a bounded vocabulary."""

    vocabulary: list[str]
    weights: np.ndarray

    @classmethod
    def random(cls, vocabulary: list[str], n_topics: int, seed: int) -> TopicWeights:
        """Initialise a model with near-uniform random weights."""
        shape = (n_topics, len(vocabulary))
        return cls(
            vocabulary, np.random.default_rng(abs(seed)).gamma(100.0, 0.01, shape)
        )

    @property
    def probabilities(self) -> np.ndarray:
        """The weights, normalised to sum to 1 per topic."""
        return self.weights / self.weights.sum(axis=1, keepdims=True)

    def _affinities(self) -> np.ndarray:
        totals = self.weights.sum(axis=1, keepdims=True)
        return _exp_digamma(self.weights) / _exp_digamma(totals) + 1e-100

    def _share_out(
        self, documents: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, ...]:
        """Run the E-step on the in-vocabulary tokens.

        Returns the document index, token ID and topic responsibilities of each occurrence.
        """
        token_ids = pc.index_in(pc.list_flatten(documents), pa.array(self.vocabulary))
        doc_idx = (
            pc.list_parent_indices(documents).filter(token_ids.is_valid()).to_numpy()
        )
        token_ids = token_ids.drop_null().to_numpy()

        affinity = self._affinities().take(token_ids, axis=1)
        responsibilities = affinity / affinity.sum(axis=0)
        for _ in range(_E_STEP_ITERATIONS):
            topic_counts = np.stack(
                [np.bincount(doc_idx, topic) for topic in responsibilities]
            )
            responsibilities = affinity * _exp_digamma(
                topic_counts + DOCUMENT_PRIOR
            ).take(doc_idx, axis=1)
            responsibilities /= responsibilities.sum(axis=0)
        return doc_idx, token_ids, responsibilities

    def expected_counts(self, documents: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Compute expected topic-token counts for token lists. Counts are additive over batches."""
        counts = np.zeros_like(self.weights)
        for start in range(0, len(documents), _DOCUMENTS_PER_BATCH):
            _, token_ids, responsibilities = self._share_out(
                documents.slice(start, _DOCUMENTS_PER_BATCH)
            )
            counts += [
                np.bincount(token_ids, topic, len(self.vocabulary))
                for topic in responsibilities
            ]
        return counts

    def expected_block_counts(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Compute `expected_counts` from encoded blocks. Faster, and equal up to rounding."""
        counts = np.zeros_like(self.weights)
        affinities = self._affinities()
        size = _CELLS_PER_SLICE // len(counts)
        for block_slice in (
            block_slice for block in blocks for block_slice in _iter_slices(block, size)
        ):
            # Axes: t = topic, p = position within a document, d = document.
            token_ids = np.ascontiguousarray(block_slice.T, np.intp)
            affinity = affinities.take(token_ids, axis=1)
            doc_weights = np.ones((len(counts), len(block_slice)))
            scale = 1 / affinity.sum(axis=0)
            for _ in range(_E_STEP_ITERATIONS):
                doc_weights *= np.einsum("tpd,pd->td", affinity, scale)
                doc_weights = _fast_exp_digamma(doc_weights + DOCUMENT_PRIOR)
                scale = 1 / np.einsum("tpd,td->pd", affinity, doc_weights)
            for total, weights in zip(counts, doc_weights):
                total += np.bincount(
                    token_ids.ravel(), (scale * weights).ravel(), len(total)
                )
        return counts * affinities

    def mixtures(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's in-vocabulary token count and topic distribution."""
        if not self.vocabulary:
            return np.zeros(len(documents), np.int64), np.empty((len(documents), 0))
        doc_idx, _, responsibilities = self._share_out(documents)
        weights = np.stack(
            [np.bincount(doc_idx, topic, len(documents)) for topic in responsibilities]
        )
        weights = weights + DOCUMENT_PRIOR
        return (
            np.bincount(doc_idx, minlength=len(documents)),
            (weights / weights.sum(axis=0)).T,
        )

    def step_towards(self, counts: np.ndarray, iteration: int) -> TopicWeights:
        """Return weights updated towards the prior plus expected counts. `iteration` is 0-based."""
        learning_rate = (LEARNING_OFFSET + iteration + 1) ** -LEARNING_DECAY
        target = 1 / len(self.weights) + counts
        return TopicWeights(
            self.vocabulary, (1 - learning_rate) * self.weights + learning_rate * target
        )

    def ranked_tokens(self, limit: int | None = None) -> pa.Table:
        """Return `topic`, `place`, `token`, `term_index` and `weight` for top tokens per topic."""
        probabilities = self.probabilities
        order = np.argsort(-probabilities, axis=1, kind="stable")[:, :limit]
        topic, rank = np.indices(order.shape, dtype=np.int32)
        return pa.table(
            {
                "topic": topic.ravel() + 1,
                "place": rank.ravel() + 1,
                "token": pa.array(self.vocabulary, pa.string()).take(order.ravel()),
                "term_index": order.ravel().astype(np.int32),
                "weight": probabilities[topic, order].ravel(),
            }
        )


@contextmanager
def packed(
    documents: DataFrame, vocabularies: Sequence[list[str]]
) -> Iterator[DataFrame]:
    """Yield the documents as a temporary table of blocks, written once and reused during a fit.

    Documents have the columns `tokens` and `model`, an index into `vocabularies`.
    """

    def pack_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        for model_idx, indices in _group_indices_by_value(table["model"].to_numpy()):
            rows = [
                {
                    "model": model_idx,
                    "length": block.shape[1],
                    "block": block_slice.tobytes(),
                }
                for block in encode_blocks(
                    table["tokens"].take(indices), vocabularies[model_idx]
                )
                for block_slice in _iter_slices(block, _OCCURRENCES_PER_ROW)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += len(batch) + len(batch["tokens"].flatten())
            if size >= _PACKING_BATCH_SIZE:
                yield from pack_buffer(buffer)
                buffer, size = [], 0
        if buffer:
            yield from pack_buffer(buffer)

    schema = "model bigint, length bigint, block binary"
    with scratch_folder(documents.sparkSession, "blocks") as folder:
        yield save_table(
            documents.select("model", "tokens").mapInArrow(pack_partition, schema),
            folder,
        )


def gather_expected_counts(
    documents: DataFrame, models: Sequence[TopicWeights]
) -> list[np.ndarray]:
    """Compute the expected counts of all models in one pass over the documents.

    Documents are either `packed` or have `tokens` and a `model` index. Each task emits one
    model-sized array per model in its partition, regardless of the number of documents.
    """

    def unpack_blocks(
        batch: pa.RecordBatch, model: TopicWeights
    ) -> Iterator[np.ndarray]:
        for length, indices in _group_indices_by_value(batch["length"].to_numpy()):
            block_bytes = b"".join(batch["block"].take(indices).to_pylist())
            yield np.frombuffer(
                block_bytes, _token_index_dtype(model.vocabulary)
            ).reshape(-1, length)

    def compute_counts(batch: pa.RecordBatch, model: TopicWeights) -> np.ndarray:
        if "tokens" in batch.schema.names:
            return model.expected_counts(batch["tokens"])
        return model.expected_block_counts(unpack_blocks(batch, model))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for model_idx, indices in _group_indices_by_value(
                batch["model"].to_numpy()
            ):
                counts = compute_counts(batch.take(indices), models[model_idx])
                totals[model_idx] = totals.get(model_idx, 0.0) + counts
        for model_idx, total in totals.items():
            yield pa.record_batch({"model": [model_idx], "counts": [total.ravel()]})

    sums = (
        documents.mapInArrow(aggregate_partition, "model bigint, counts array<double>")
        .select("model", F.posexplode("counts").alias("cell", "count"))
        .groupBy("model", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    flat_counts = np.zeros((len(models), max(model.weights.size for model in models)))
    flat_counts[sums["model"].to_numpy(), sums["cell"].to_numpy()] = sums[
        "count"
    ].to_numpy()
    return [
        np.resize(row, model.weights.shape) for row, model in zip(flat_counts, models)
    ]


def fit_models(
    blocks: DataFrame, models: Sequence[TopicWeights], iterations: int
) -> list[TopicWeights]:
    """Train all models with one pass over their `packed` documents per iteration."""
    for iteration in range(iterations):
        counts = gather_expected_counts(blocks, models)
        models = [
            model.step_towards(model_counts, iteration)
            for model, model_counts in zip(models, counts)
        ]
    return list(models)
