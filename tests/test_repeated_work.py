"""Inputs shared across fits or iterations are computed only once. All tokens are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import at, create_df
from trendloom.operators import lda
from trendloom.operators.online_lda import (
    DOCUMENT_PRIOR,
    TopicWeights,
    gather_expected_counts,
    packed,
)
from trendloom.operators.vocabulary import Corpus
from trendloom.sinks.batch_table import BatchTable
from trendloom.streaming.jobs import create_append_job, cached
from trendloom.streaming.recovery import run_with_restart


def test_packed_documents_yield_same_expected_counts_as_token_lists(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(300)]
    token_lists = [
        rng.choices([*vocabulary, "unknown"], k=rng.randrange(9)) for _ in range(3000)
    ]
    token_lists += [vocabulary * 20, ["unknown"], None]
    model = TopicWeights.random(vocabulary, 3, 1)
    df = spark.createDataFrame(
        pa.table({"model": [0] * len(token_lists), "tokens": token_lists})
    )
    n_known, mixtures = model.mixtures(pa.array(token_lists))
    with packed(df, [vocabulary]) as blocks_df:
        assert (
            blocks_df.selectExpr("sum(length(block))").first()[0] == 2 * n_known.sum()
        )
        [counts] = gather_expected_counts(blocks_df, [model])
    doc_topic_counts = (
        mixtures * (n_known[:, None] + 3 * DOCUMENT_PRIOR) - DOCUMENT_PRIOR
    )
    assert counts.sum(axis=1) == pytest.approx(doc_topic_counts.sum(axis=0), rel=1e-9)
    tokens = np.concatenate([doc_tokens for doc_tokens in token_lists if doc_tokens])
    assert counts.sum(axis=0) == pytest.approx(
        [np.sum(tokens == token) for token in vocabulary]
    )


def test_batch_stays_cached_until_outermost_context_exits(spark):
    batch_df = spark.range(7)
    with cached(batch_df):
        with cached(batch_df):
            batch_df.count()
        assert batch_df.storageLevel.useMemory
    assert not batch_df.storageLevel.useMemory


def test_batch_written_twice_is_computed_once(spark):
    n_read = spark.sparkContext.accumulator(0)
    table = BatchTable.new(spark, "records")

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def build_job(topic):
        offsets = topic.stream().select("record_offset")
        return create_append_job(
            table, "records", offsets.mapInArrow(count_rows, offsets.schema)
        )

    records = [
        {"record_offset": offset, "record_ts": at(offset)} for offset in range(10)
    ]
    run_with_restart(create_df(spark, "message_log", records), table, build_job)
    assert n_read.value == table.read().count() == 10


def test_fitting_multiple_topic_counts_packs_documents_once(spark, monkeypatch):
    packed_row_counts = []

    def packed_spy(documents, vocabularies):
        packed_row_counts.append(documents.count())
        return packed(documents, vocabularies)

    monkeypatch.setattr(lda, "packed", packed_spy)
    rng = random.Random(0)
    settings = lda.TopicSettings(n_topics=4, iterations=2)
    token_lists = [rng.choices("abcdefgh", k=5) for _ in range(100)]
    corpus = Corpus.of(spark.createDataFrame(pa.table({"tokens": token_lists})))
    models = lda.TopicModel.fit_each(corpus, [2, 3, 4], settings)
    assert packed_row_counts == [100]
    assert models[-1].weights == pytest.approx(
        lda.TopicModel.fit(corpus, settings).weights
    )
