"""Event-time windows: aggregation for the consumers and window bounds for the stores."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.clock import HOUR
from trendloom.operators.frames import with_preceding_aggregate


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows over `record_ts` with duration `length` and slide interval `slide`.

    A window closes once its end is at least `watermark` behind the latest event time. All three are
    intervals such as '5 seconds'. The trigger interval is configured separately.
    `in_panes` controls whether `count_copies` uses pane-based state.
    """

    length: str
    slide: str
    watermark: str
    in_panes: bool = False

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *aggregations: Column
    ) -> DataFrame:
        """Aggregate to one row per closed `window` and keys.

        In streaming mode, each row is emitted when its window closes. In batch mode, the result
        matches what the stream would emit if all rows were available at startup.
        """
        window = F.window("record_ts", self.length, self.slide)
        if df.isStreaming:
            watermarked = df.withWatermark("record_ts", self.watermark)
            return watermarked.groupBy(window, *keys).agg(*aggregations)
        delay = F.lit(self.watermark).cast("interval")
        watermark = df.agg(F.max("record_ts") - delay).scalar()
        return (
            df.groupBy(window, *keys)
            .agg(*aggregations)
            .filter(F.col("window.end") <= watermark)
        )

    def count_copies(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count rows as `n_copies` per closed `window` and keys, which may be entire texts.

        By default, streaming state stores the keys once per overlapping window. With `in_panes`,
        they are stored once until the watermark passes, and only then assigned to their windows.
        That costs a second shuffle, and late rows are dropped even from windows that are still open.
        """
        n_copies = F.count("*").alias("n_copies")
        if not (self.in_panes and df.isStreaming):
            return self.aggregate(df, keys, n_copies)
        panes = self._panes(df.sparkSession).aggregate(df, keys, n_copies)
        window = F.window("window", self.length, self.slide)
        return panes.groupBy(window, *keys).agg(F.sum("n_copies").alias("n_copies"))

    def _panes(self, spark: SparkSession) -> "Windows":
        """Return the longest tumbling windows that evenly divide both `length` and `slide`."""
        epoch = F.timestamp_micros(F.lit(0))
        ends = (
            epoch + F.lit(duration).cast("interval")
            for duration in (self.length, self.slide)
        )
        micros = math.gcd(
            *spark.sql("VALUES (0)").select(*map(F.unix_micros, ends)).first()
        )
        return Windows(
            f"{micros} microseconds", f"{micros} microseconds", self.watermark
        )


SENTIMENT_WINDOWS = Windows(
    length="5 seconds", slide="5 seconds", watermark="5 seconds"
)
TOPIC_WINDOWS = Windows(length="1 minute", slide="20 seconds", watermark="1 minute")
MINUTE_WINDOWS = Windows(length="1 minute", slide="1 minute", watermark="1 minute")

WINDOW_BOUNDS = ["window_start", "window_end"]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with the leading columns `window_start` and `window_end`."""
    bounds = ("window.start AS window_start", "window.end AS window_end")
    return df.selectExpr(*bounds, "*").drop("window")


def with_previous_window_start(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous_start`: the preceding `window_start` for the same keys.

    Windows must be distinct. They are processed in hourly blocks.
    """
    return with_preceding_aggregate(
        windows,
        keys,
        F.unix_micros("window_start"),
        F.col("window_start"),
        F.max,
        into="previous_start",
        block_sizes=(HOUR * 1_000_000,),
    )
