"""General DataFrame transformations that perform well on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_PARTITIONS = (1 << 31) - 1


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    Catalyst inlines a column's expression into every filter on that column, including the filters
    that it infers for `explode`. Wrapping the expression in a generator blocks this pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def coalesce_by_workload(
    df: DataFrame, total_work: int, work_per_task: int
) -> DataFrame:
    """Coalesce to match the workload, since an iterative fit pays the task overhead many times."""
    return df.coalesce(min(total_work // work_per_task + 1, _MAX_PARTITIONS))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`.

    Spark limits each group to `limit` rows in every task before the shuffle, so no task receives a
    whole group.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` with one row per key.

    Adaptive execution broadcasts `lookup` if it turns out to be small, and otherwise splits the
    skewed partitions of `df`. It skips the split when the join shares its partitioning with an
    aggregation before or after it, so the keys are packed into a struct that nothing else is
    partitioned by. As a consequence, null keys match each other.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    aggregate: Callable[[Column], Column],
    *,
    into: str,
    block_sizes: Sequence[int],
    finish: Callable[[Column], Column] = lambda total: total,
) -> DataFrame:
    """Add the aggregate of `value` over all rows with the same keys and an earlier `position`.

    This is an exclusive prefix scan (e.g. a running total) that never sorts a whole group in one
    task. `position` is an integer that is unique within each group. Positions are split into blocks
    of `block_sizes[0]`, and each block is seeded with the aggregate of the preceding blocks,
    computed recursively with the remaining sizes. `finish(aggregate(...))` must be associative.
    """
    df = df.withColumns({"_position": position, "_value": value})
    partition_cols = list(keys)
    if block_sizes:
        partition_cols.append("_block")
        df = df.withColumn("_block", F.expr(f"_position div {block_sizes[0]}"))
        block_totals = df.groupBy(*keys, F.col("_block").alias("block")).agg(
            finish(aggregate(F.col("_value"))).alias("total")
        )
        block_prefixes = with_preceding_aggregate(
            block_totals,
            keys,
            F.col("block"),
            F.col("total"),
            aggregate,
            into="carried",
            block_sizes=block_sizes[1:],
            finish=finish,
        )
        # Seed each block with its prefix aggregate. The seed row's null position sorts first.
        seed_rows = block_prefixes.selectExpr(
            *keys, "block AS _block", "carried AS _value"
        )
        df = df.unionByName(seed_rows, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(into, finish(aggregate(F.col("_value")).over(preceding_window)))
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_value", "_block")
    )
