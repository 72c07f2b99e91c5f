"""Mix sources to target weights using hash thresholds, without sorting any documents.

Each document has a uniform, deterministic sampling hash (`draw`). A source is repeated for as many
full epochs as its target allows, and documents whose hash is below a threshold get one extra copy.
To find the threshold, sizes are summed by source and hash prefix. The cumulative sum identifies the
bucket in which the budget is exhausted, and only that bucket is refined with a longer prefix.
Samples are nested as the budget grows, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.steps import store, store_and_count, unique_column_name
from trendloom.llm.texts import WHITESPACE_TOKEN_PATTERN, sanitized_text
from trendloom.operators.frames import join_skewed, with_preceding_aggregate

_DRAW_BITS, _BITS_PER_PASS = 60, 12


@dataclass(frozen=True)
class Mixture:
    """Mix settings: `budgets` are fractions of corpus size; `max_epochs` caps document copies."""

    budgets: Sequence[float] = (1.0,)
    max_epochs: int = 3
    seed: int = 0

    def draw(self) -> Column:
        """Return the hash that determines a document's sampling order within its source."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 64 - _DRAW_BITS
        )


def word_count() -> Column:
    """Count the words in a document, splitting on ASCII whitespace."""
    return F.regexp_count(sanitized_text(), F.lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # These ids increase with the sort order, and the bits above the 33rd hold the partition id.
    numbered = store(sorted_sources.withColumn("id", F.monotonically_increasing_id()))
    ranked = with_preceding_aggregate(
        numbered,
        [],
        F.col("id"),
        F.lit(1),
        F.sum,
        into="n_before",
        block_sizes=[1 << 33],
    )
    index = (F.coalesce("n_before", F.lit(0)) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(weight) for weight in cycle])[index].alias("weight")
    )


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    prev_n_capped = None
    while True:
        is_capped = F.col("weight") * scale >= cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap.cast("double"), F.col("weight") * scale)
        scale = max(scale, (budget * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _find_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each threshold search to the bucket that exhausts its `remaining` budget."""
    bucket = F.shiftright("draw", shift)
    prefixed = doc_sizes.filter("size > 0").withColumn(
        "prefix", F.shiftright(bucket, _BITS_PER_PASS)
    )
    histogram = (
        join_skewed(
            prefixed,
            searches["source", "prefix", "aim", "remaining"],
            ["source", "prefix"],
        )
        .groupBy("source", "aim", "remaining", bucket.alias("prefix"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "aim").orderBy("prefix")
    )
    return (
        histogram.withColumn(
            "remaining", F.col("remaining") - cumulative_size + F.col("size")
        ).filter("remaining >= 0 AND remaining < size")
        # When a single hash remains, include its document if that gets closer to the target.
        .withColumn(
            "threshold",
            F.expr("if(low = high, low + int(2 * remaining >= size), NULL)"),
        )
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and `threshold` per `source` and `budget`."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    sources = store(
        join_skewed(source_sizes, source_weights, ["source"], "left").withColumn(
            "weight", weight
        )
    )
    targets = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            _target_size(sources, budget, mixture.max_epochs).alias("target"),
        )
        for budget in sorted(set(mixture.budgets))
    ]
    searches = sources.select("*", F.inline(F.array(*targets))).selectExpr(
        "source",
        "bigint(round(target)) AS words",
        "struct(budget, source_size, target, words div greatest(source_size, 1) AS epochs) AS aim",
        "words % greatest(source_size, 1) AS remaining",
        "0L AS prefix",
    )
    resolved = [
        searches.filter("remaining = 0").selectExpr("source", "aim", "0L AS threshold")
    ]
    searches = searches.filter("remaining > 0")
    for shift in range(_DRAW_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        is_pending = F.col("threshold").isNull()
        narrowed, n_pending = store_and_count(
            _find_boundary_buckets(doc_sizes, searches, shift), is_pending
        )
        resolved.append(
            narrowed.filter(~is_pending).select("source", "aim", "threshold")
        )
        searches = narrowed.filter(is_pending)
        if not n_pending:
            break
    return reduce(DataFrame.unionByName, resolved).select(
        "source", "aim.*", "threshold"
    )


def _materialize_sampling_inputs(
    docs: DataFrame, mixture: Mixture, size: Column | None
) -> DataFrame:
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    return store(
        docs.select(
            "doc_id", "source", size.alias("size"), mixture.draw().alias("draw")
        )
    )


def count_copies(
    docs: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    size: Column | None = None,
) -> DataFrame:
    """Count the copies of each document in each budget's mix, given a `weight` per `source`.

    Returns `doc_id`, `source`, `size`, `budget`, `source_size`, `target` and `copies` per input row
    and budget. `size` can be a token count; it defaults to the word count, or 0 for null texts.
    Documents are never split, so a source misses its target by at most half a document.

    A null source is treated like any other. Sources with no positive weight or no words are
    excluded, and if a source has several weights the largest is used. Ids may be null or
    duplicated; exact duplicate rows share a sampling hash and count as one larger document.
    """
    doc_sizes = _materialize_sampling_inputs(docs, mixture, size)
    planned = join_skewed(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, mixture), ["source"]
    )
    copies = F.expr("epochs + int(draw < threshold) AS copies")
    return planned.select(
        "doc_id", "source", "size", "budget", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    mixture: Mixture = Mixture(),
    size: Column | None = None,
) -> DataFrame:
    """Build the mix by repeating each row according to `count_copies`, adding `budget` and `epoch`.

    Epochs start at 1. If `docs` already has these columns, the new ones get leading underscores.
    """
    rule_col, budget_col, epoch_col = (
        unique_column_name(docs, name) for name in ("rule", "budget", "epoch")
    )
    plan = _build_sampling_plan(
        _materialize_sampling_inputs(docs, mixture, size), weights, mixture
    )
    rules = store(
        plan.select(F.struct("source", "budget", "epochs", "threshold").alias(rule_col))
    )
    rule = F.col(rule_col)
    copies = rule["epochs"] + (mixture.draw() < rule["threshold"]).cast("int")
    epochs = F.slice(
        F.lit(list(range(1, mixture.max_epochs + 1))), 1, copies.cast("int")
    )
    return (
        docs.join(rules, F.col("source").eqNullSafe(rule["source"]))
        .select(
            "*", rule["budget"].alias(budget_col), F.explode(epochs).alias(epoch_col)
        )
        .drop(rule_col)
    )
