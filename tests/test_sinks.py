"""Tests for sink idempotency, failed writes and workspace cleanup."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows
from trendloom.plans import stores
from trendloom.sinks.audit import RowCountMismatch, check_row_counts
from trendloom.sinks.batch_table import BatchTable
from trendloom.sinks.connector import Connector
from trendloom.sinks.keyed_table import MergeOnReadTable, KeyedTable
from trendloom.sources.workspace import (
    WORK_FOLDER_SETTING,
    IterationCheckpoint,
    materialize,
    save_table,
    work_area,
)

SCHEMA = "key bigint, value double"


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, SCHEMA).coalesce(1)


def add_up(stored, changes):
    return stored.union(changes).groupBy("key").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_retried_batch_overwrites_only_its_own_rows(spark, tmp_path, file_format):
    first_run, second_run = (
        BatchTable(spark, str(tmp_path), file_format, run) for run in (1, 2)
    )
    first_run.declare(SCHEMA)
    assert first_run.read().isEmpty()
    first_run.append(rows(spark, (1, 1.0)), 0)
    first_run.append(rows(spark, (2, 1.0), (3, 1.0)), 1)
    second_run.append(rows(spark, (4, 1.0)), 1)
    first_run.append(rows(spark, (5, 1.0)), 1)
    assert as_tuples(first_run.read_batches()) == [
        (1, 1.0, 1, 0),
        (4, 1.0, 2, 1),
        (5, 1.0, 1, 1),
    ]
    with pytest.raises(ValueError, match="other columns"):
        second_run.declare("token string")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_connector_reads_latest_complete_write_attempt(spark, tmp_path, file_format):
    connector = Connector(file_format, {"path": f"{tmp_path}/{{table}}"}, "unused")
    sink = connector.open(spark, "rows", SCHEMA)
    assert sink.read().isEmpty()
    sink.append(rows(spark, (1, 1.0), (2, 1.0)), 9)
    sink.append(rows(spark, (1, 7.0)), 10)
    sink.append(rows(spark, (2, 2.0), (3, 2.0)), 9)
    stored_df = spark.read.load(str(tmp_path / "rows"), file_format)
    partial_write_df = stored_df.filter("key = 3").withColumn(
        "attempt", F.col("attempt") + 1
    )
    partial_write_df.write.save(str(tmp_path / "rows"), file_format, "append")
    assert as_tuples(sink.read_batches()) == [
        (1, 7.0, 1, 10),
        (2, 2.0, 1, 9),
        (3, 2.0, 1, 9),
    ]
    with pytest.raises(ValueError, match="other columns"):
        sink.declare("token string")


def test_merge_on_read_table_limits_write_amplification_across_restarts(
    spark, tmp_path
):
    def reopen() -> MergeOnReadTable:
        return MergeOnReadTable(
            spark, str(tmp_path), SCHEMA, lambda df: add_up(df, df.limit(0)), 3
        )

    for version in [*range(14), 13]:
        reopen().add(rows(spark, (version, 1.0), (-1, 1.0)), version)
    assert dict(as_tuples(reopen().read())) == dict.fromkeys(range(14), 1.0) | {
        -1: 14.0
    }
    # Ten updates wrote only their two rows, three compacted three updates, and one compacted nine.
    row_counts = sorted(
        pq.read_table(folder).num_rows for folder in tmp_path.glob("rows-*")
    )
    assert row_counts == [2] * 10 + [4] * 3 + [10]
    in_use = {Path(file).parent.name for file in reopen().read().inputFiles()}
    unused = {Path(folder).name for folder in reopen().unused_folders()}
    assert len(in_use) == 4 and len(unused - in_use) == len(unused) == 10


def test_distant_bucket_ids_use_separate_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    table.merge(rows(spark, (1, 1.0), (1025, 1.0)), add_up, F.col("key"))
    assert as_tuples(table.read([1025])) == [(1025, 1.0)]


def test_iteration_checkpoint_keeps_only_latest_table(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.replace(rows(spark, (1, 1.0)))
    file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert as_tuples(checkpoint.replace(first_df)) == [(1, 1.0)] and not file.exists()


def test_merge_is_idempotent_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    table.merge(rows(spark, (1, 1.0), (2, 1.0)), add_up, F.col("key"), version=0)
    files_before = set(table.read().inputFiles())
    for writer in (table, KeyedTable(spark, str(tmp_path), SCHEMA)):
        writer.merge(rows(spark, (2, 1.0), (-3, 1.0)), add_up, F.col("key"), version=1)
    assert as_tuples(table.read()) == [(-3, 1.0), (1, 1.0), (2, 2.0)]
    [unchanged_file] = files_before & set(table.read().inputFiles())
    assert Path(unchanged_file).parent.name == "bucket=1"


def test_table_removes_only_its_own_superseded_files(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, (0, 1.0)), 0)
    [previous_run_folder] = tmp_path.glob("rows-*")
    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    for version in range(1, 6):
        table.replace(rows(spark, (version, 1.0)), version)
    assert as_tuples(table.read()) == [(5, 1.0)]
    assert previous_run_folder.exists() and len(list(tmp_path.glob("rows-*"))) == 4


def test_backfill_is_atomic_and_idempotent(spark, odd, tmp_path):
    table = stores.SentimentTable(spark, str(tmp_path))
    table.start_from(odd.tables.sentiment_store)
    backfill_df = materialize(
        stores.recompute_window_sentiment(odd.tables.posts, odd.tables.lexicon)
    )
    initial_rows = table.read().toArrow()
    failing_df = backfill_df.withColumn(
        "n_messages", F.raise_error("made-up failure").cast("bigint")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing_df)
    assert_same_rows(table.read(), initial_rows)

    table.upsert(backfill_df)
    merged_rows = table.read().drop("outcome").toArrow()
    table.upsert(backfill_df)
    assert_same_rows(table.read().drop("outcome"), merged_rows)


def test_compaction_is_idempotent(odd):
    sentiment_df = stores.get_latest_sentiment_rows(odd.tables.sentiment_store).drop(
        "n_versions"
    )
    assert_same_rows(
        stores.get_latest_sentiment_rows(sentiment_df).drop("n_versions"), sentiment_df
    )
    topics_df = stores.get_latest_topic_fits(odd.tables.topic_store)
    assert_same_rows(stores.get_latest_topic_fits(topics_df), topics_df)


def test_missing_rows_fail_row_count_audit():
    check_row_counts(3, kept=2, dropped=1)
    with pytest.raises(RowCountMismatch):
        check_row_counts(3, kept=2)


def test_save_table_does_not_overwrite_existing_table(spark, tmp_path):
    save_table(rows(spark, (1, 1.0)), str(tmp_path / "table"))
    with pytest.raises(Exception, match="already exists"):
        save_table(rows(spark, (2, 1.0)), str(tmp_path / "table"))


def test_work_area_deletes_only_its_own_tables_on_exit(spark):
    def get_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_input_file(materialize(rows(spark, (1, 1.0))))
    with work_area(spark):
        inner_file = get_input_file(materialize(rows(spark, (1, 1.0))))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get(WORK_FOLDER_SETTING)
        )
    assert outer_file.exists() and not inner_file.exists()
