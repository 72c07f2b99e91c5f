"""Sentiment store retention: limit growth by rolling up expired windows into hourly aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import DAY, HOUR, time_bucket_index, time_bucket_start
from trendloom.plans.stores import get_latest_sentiment_rows
from trendloom.sinks.audit import check_row_counts
from trendloom.sinks.keyed_table import KeyedTable, get_affected_buckets
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import new_work_path

_PERIOD_KEY = ["period_start", "hashtag"]
_PERIOD_SCHEMA = (
    "period_start timestamp, hashtag string, n_windows bigint, n_scored bigint, "
    "avg_polarity double, n_messages bigint"
)


def _day() -> Column:
    return time_bucket_index("period_start", DAY)


def _aggregate_by_hour(windows: DataFrame) -> DataFrame:
    return windows.groupBy(
        time_bucket_start("period_start", HOUR).alias("period_start"), "hashtag"
    ).agg(
        F.count("*").alias("n_windows"),
        F.count("avg_polarity").alias("n_scored"),
        F.avg("avg_polarity").alias("avg_polarity"),
        F.sum("n_messages").alias("n_messages"),
    )


def _upsert_hours(stored: DataFrame, hours: DataFrame) -> DataFrame:
    return stored.join(hours, _PERIOD_KEY, "left_anti").unionByName(hours)


class TieredSentimentStore:
    """A `live` table of recent windows and an `archive` of hourly rollups, both bucketed by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.live = KeyedTable(spark, f"{path}/live", _PERIOD_SCHEMA)
        self.archive = KeyedTable(spark, f"{path}/archive", _PERIOD_SCHEMA)

    def expire(self, store: DataFrame, retention_hours: int = 24) -> None:
        """Archive old windows, retaining the last write's hour and the `retention_hours` before it.

        A new live table is initialized from the store's latest rows. Complete hours are upserted
        into the archive before being deleted from the live table, so a failed run is safe to retry.
        """
        windows = get_latest_sentiment_rows(store).selectExpr(
            "window_start AS period_start",
            "hashtag",
            "1L AS n_windows",
            "bigint(avg_polarity IS NOT NULL) AS n_scored",
            "avg_polarity",
            "n_messages",
        )
        self.live.rewrite([], windows, _day(), version=0)
        [last_write_hour] = store.agg(
            time_bucket_index(F.max_by("stored_at", "row_id"), HOUR)
        ).first()
        if last_write_hour is None:
            return
        # Also expire hours archived by an earlier run, even if retention has since been increased.
        hour = time_bucket_index("period_start", HOUR)
        [last_archived_hour] = self.archive.read().agg(F.max(hour)).first()
        is_expired = hour <= F.greatest(
            F.lit(last_write_hour - retention_hours - 1), F.lit(last_archived_hour)
        )
        expired = self.live.read().filter(is_expired)
        if days := get_affected_buckets(expired, _day()):
            self.archive.merge(_aggregate_by_hour(expired), _upsert_hours, _day())
            self.live.rewrite(days, self.live.read(days).filter(~is_expired), _day())
        totals = dict(self.read().groupBy("grain").sum("n_windows").collect())
        check_row_counts(windows.count(), **totals)

    def read(self) -> DataFrame:
        """Return the union of both tables, with `grain` set to 'window' or 'hour'."""
        live = self.live.read().selectExpr("'window' AS grain", "*")
        return live.unionByName(self.archive.read().withColumn("grain", F.lit("hour")))


def expire_sentiment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and return the last day's windows plus hourly rollups of older ones."""
    tiered_store = TieredSentimentStore(spark, new_work_path(spark, "expiring-moods"))
    tiered_store.expire(Tables(spark, data_dir).sentiment_store)
    return tiered_store.read()
