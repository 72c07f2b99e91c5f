"""Hashtag volume forecasts, and backtests that measure their accuracy.

A tag's hourly forecast is its daily level times its hour-of-day share. The level is an
exponentially weighted mean of its past daily volume. Hourly shares are shrunk towards the global
profile, which dominates for tags with few posts. Bursts are capped first, because they rarely
recur at the same hour.

With several weeks of history, the next week is forecast by day: a tag's recent share of total
volume, times its weekday seasonality factor, times the baseline volume for that weekday. Outages
affect all tags proportionally, so they leave the shares unchanged.
"""

from datetime import datetime
from statistics import median

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.clock import DAY, HOUR, time_bucket_index
from trendloom.operators.posts import distinct_posts, explode_post_tags
from trendloom.sources.tables import Tables
from trendloom.sources.workspace import materialize

HOURS_PER_DAY = 24
# Exponential decay factor: the weight of each day relative to the following day.
DAILY_DECAY = 0.8
# Weight of the global hourly profile, as a pseudo-count of posts.
PRIOR_POSTS = 200.0
# Cap hourly counts at this multiple of the tag's mean over its active hours.
BURST_FACTOR = 3.0
# A tag is active if it has at least `MIN_ACTIVE_POSTS` posts in the last `ACTIVE_DAYS` days.
MIN_ACTIVE_POSTS = 3
ACTIVE_DAYS = 3
# Maximum fraction of posts treated as timestamp outliers. One outlier is always allowed.
MAX_OUTLIER_SHARE = 0.005

DAYS_PER_WEEK = 7
# Equivalent of `DAILY_DECAY` for the tag shares in the weekly forecast.
SHARE_DECAY = 0.9
# Pseudo-count of posts that shrinks a tag's weekday seasonality towards the global pattern.
WEEKDAY_PRIOR_POSTS = 50.0
# A weekday's baseline volume is its median over this many trailing weeks.
BASELINE_WEEKS = 3


def count_tag_hours(posts: DataFrame) -> DataFrame:
    """Return `n_posts` per `tag` and `hour` (hours since the epoch)."""
    hour = time_bucket_index("posted_at", HOUR).alias("hour")
    return (
        explode_post_tags(posts).groupBy("tag", hour).agg(F.count("*").alias("n_posts"))
    )


def _last_non_outlier_hour(hour_counts: list[Row]) -> int:
    """Return the last hour in sorted `(hour, count)` rows, ignoring isolated trailing outliers."""
    outlier_budget = max(1, MAX_OUTLIER_SHARE * sum(count for _, count in hour_counts))
    end = len(hour_counts) - 1
    while end and (outlier_budget := outlier_budget - hour_counts[end][1]) >= 0:
        end -= 1
    while (
        end + 1 < len(hour_counts)
        and abs(hour_counts[end + 1][0] - hour_counts[end][0]) == 1
    ):
        end += 1
    return hour_counts[end][0]


def _observed_hours(posts: DataFrame, as_of: datetime | None) -> range:
    """Return the feed's hour range up to `as_of`, ignoring timestamp outliers at either end."""
    hour_counts = sorted(
        distinct_posts(posts)
        .groupBy(time_bucket_index("posted_at", HOUR))
        .count()
        .collect()
    )
    if not hour_counts:
        return range(0)
    stop = (
        int(as_of.timestamp() // HOUR)
        if as_of
        else _last_non_outlier_hour(hour_counts) + 1
    )
    return range(min(_last_non_outlier_hour(hour_counts[::-1]), stop - 1), stop)


def forecast_next_day(hourly: DataFrame, history: range) -> DataFrame:
    """Forecast `expected_posts` per active `tag` and `hour` for the 24 hours after `history`."""
    age_in_days = F.floor((history.stop - 1 - F.col("hour")) / HOURS_PER_DAY)
    hourly_mean = F.avg("n_posts").over(Window.partitionBy("tag"))
    by_hour_of_day = (
        hourly.filter(F.col("hour").between(history.start, history.stop - 1))
        .withColumn("damped", F.least("n_posts", BURST_FACTOR * hourly_mean))
        .groupBy(
            "tag", F.pmod(F.col("hour") - history.stop, HOURS_PER_DAY).alias("ahead")
        )
        .agg(
            F.sum("damped").alias("own"),
            F.sum(F.col("damped") * F.pow(DAILY_DECAY, age_in_days)).alias("weighted"),
            F.sum(F.when(age_in_days < ACTIVE_DAYS, F.col("n_posts"))).alias("recent"),
        )
    )
    global_counts = dict(by_hour_of_day.groupBy("ahead").sum("own").collect())
    smoothed = [
        global_counts.get(hours_ahead, 0.0) + 1 for hours_ahead in range(HOURS_PER_DAY)
    ]
    global_share = F.lit([count / sum(smoothed) for count in smoothed])[F.col("ahead")]

    full_days, extra_hours = divmod(len(history), HOURS_PER_DAY)
    oldest_weight = DAILY_DECAY**full_days
    total_weight = (1 - oldest_weight) / (
        1 - DAILY_DECAY
    ) + oldest_weight * extra_hours / HOURS_PER_DAY
    tag_stats = by_hour_of_day.groupBy("tag").agg(
        F.try_divide(F.sum("weighted"), F.lit(total_weight)).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("ahead", "own"))).alias("profile"),
        F.sum("own").alias("total"),
        F.sum("recent").alias("recent"),
    )
    observed = F.coalesce(
        F.try_element_at("profile", F.col("ahead").cast("bigint")), F.lit(0.0)
    )
    share = (observed + PRIOR_POSTS * global_share) / (F.col("total") + PRIOR_POSTS)
    return (
        tag_stats.filter(F.col("recent") >= MIN_ACTIVE_POSTS)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .select(
            "tag",
            (F.col("ahead").cast("bigint") + history.stop).alias("hour"),
            (F.col("level") * share).alias("expected_posts"),
        )
    )


def forecast_tag_volume(posts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Forecast 24 hours of posts per active tag, from the hour of `as_of` or the end of the feed."""
    history = _observed_hours(posts, as_of)
    forecast = forecast_next_day(materialize(count_tag_hours(posts)), history)
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")
    return forecast.select("tag", hour_start, "expected_posts")


def forecast_hashtag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active hashtag's hourly volume for the next day."""
    return forecast_tag_volume(Tables(spark, data_dir).read("posts"))


def _compute_forecast_errors(
    forecast: DataFrame, actuals: DataFrame, time_col: str, period: int
) -> DataFrame:
    """Compute per-tag RMSE of the forecast and of a seasonal naive baseline lagged by `period`."""
    naive_forecast = actuals.selectExpr(
        "tag", f"{time_col} + {period} AS {time_col}", "n_posts AS naive"
    )
    rmse_cols = [
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("n_posts"), 2))).alias(name)
        for prediction_col, name in (
            ("expected_posts", "model_error"),
            ("naive", "naive_error"),
        )
    ]
    return (
        forecast.join(actuals, ["tag", time_col], "left")
        .join(naive_forecast, ["tag", time_col], "left")
        .fillna(0, ["n_posts", "naive"])
        .groupBy("tag")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_posts", "expected_posts")),
            *rmse_cols,
        )
    )


def backtest_last_day(posts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Forecast the feed's last 24 hours from earlier data and compare with actuals per tag.

    `model_error` is the RMSE of the hourly forecast. `naive_error` is the RMSE of a seasonal naive
    baseline that repeats the same hour of the previous day.
    """
    hourly = materialize(count_tag_hours(posts))
    forecast = forecast_next_day(hourly, _observed_hours(posts, as_of)[:-HOURS_PER_DAY])
    return _compute_forecast_errors(forecast, hourly, "hour", HOURS_PER_DAY)


def hashtag_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each hashtag's hourly volume forecast on the last day of the feed."""
    return backtest_last_day(Tables(spark, data_dir).read("posts"))


def count_tag_days(posts: DataFrame) -> DataFrame:
    """Return `n_posts` per `tag` and UTC `day` (days since the epoch)."""
    day = time_bucket_index("posted_at", DAY).alias("day")
    return (
        explode_post_tags(posts).groupBy("tag", day).agg(F.count("*").alias("n_posts"))
    )


def _observed_days(posts: DataFrame, as_of: datetime | None) -> range:
    """Return the feed's day range, up to but excluding the day of `as_of`."""
    hours = _observed_hours(posts, as_of)
    stop = (
        hours.stop // HOURS_PER_DAY if as_of else (hours.stop - 1) // HOURS_PER_DAY + 1
    )
    return range(hours.start // HOURS_PER_DAY, stop)


def forecast_next_week(daily: DataFrame, history: range) -> DataFrame:
    """Forecast daily `expected_posts` for 7 days after `history`, for tags active in its last week.

    Weekdays missing from the history fall back to the median daily volume.
    """
    daily_median = F.median("n_posts").over(Window.partitionBy("tag"))
    capped = materialize(
        daily.filter(F.col("day").between(history.start, history.stop - 1))
        .withColumn("age", history.stop - 1 - F.col("day"))
        .withColumn("n", F.least("n_posts", BURST_FACTOR * daily_median))
    )
    totals_by_age = dict(capped.groupBy("age").sum("n").collect())
    daily_totals = [totals_by_age.get(age, 0.0) for age in range(max(len(history), 1))]
    weighted_total = sum(n * SHARE_DECAY**age for age, n in enumerate(daily_totals))
    share = F.try_divide(
        F.sum(F.col("n") * F.pow(SHARE_DECAY, "age")), F.lit(weighted_total)
    )

    def forecast_day(days_ahead: int) -> Column:
        min_age = DAYS_PER_WEEK - 1 - days_ahead
        weekday_totals = daily_totals[min_age::DAYS_PER_WEEK]
        observed = F.sum(
            F.when(F.col("age") % DAYS_PER_WEEK == min_age, F.col("n")).otherwise(0)
        )
        expected = F.sum("n") * (sum(weekday_totals) / max(sum(daily_totals), 1))
        weekday_factor = (observed + WEEKDAY_PRIOR_POSTS) / (
            expected + WEEKDAY_PRIOR_POSTS
        )
        return (
            share
            * weekday_factor
            * median(weekday_totals[:BASELINE_WEEKS] or daily_totals)
        )

    tag_forecasts = capped.groupBy("tag").agg(
        F.array(*map(forecast_day, range(DAYS_PER_WEEK))).alias("week"),
        F.sum(F.when(F.col("age") < DAYS_PER_WEEK, F.col("n_posts"))).alias("recent"),
    )
    return (
        tag_forecasts.filter(F.col("recent") >= MIN_ACTIVE_POSTS)
        .select("tag", F.posexplode("week").alias("ahead", "expected_posts"))
        .selectExpr("tag", f"bigint(ahead) + {history.stop} AS day", "expected_posts")
    )


def forecast_tag_week(posts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Forecast 7 days of posts per active tag, from the day of `as_of` or the end of the feed."""
    forecast = forecast_next_week(count_tag_days(posts), _observed_days(posts, as_of))
    return forecast.withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def forecast_hashtag_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active hashtag's daily volume for the week after the stored history."""
    return forecast_tag_week(Tables(spark, data_dir).read("post_history"))


def backtest_last_week(posts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Backtest the last 7 days like `backtest_last_day`, by day and with a prior-week baseline."""
    daily = materialize(count_tag_days(posts))
    forecast = forecast_next_week(daily, _observed_days(posts, as_of)[:-DAYS_PER_WEEK])
    return _compute_forecast_errors(forecast, daily, "day", DAYS_PER_WEEK)


def weekly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each hashtag's daily volume forecast on the last week of the history."""
    return backtest_last_week(Tables(spark, data_dir).read("post_history"))
