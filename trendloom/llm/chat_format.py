"""Format conversations with an arbitrary chat template and locate each turn's span.

The template is treated as a black box. It is rendered on successively longer prefixes of the
conversation, and the text appended at each step is the latest turn's span. Rendering that turn with
two placeholder texts identifies its content within the span. If an output does not start with the
previous one, the template rewrites history, and the affected spans are treated as unreliable.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.chat_templates import Template, Turn, render_chatml
from trendloom.llm.steps import (
    with_join_hint,
    make_elementwise_udf,
    store,
    store_and_count,
)
from trendloom.operators.frames import join_skewed, with_preceding_aggregate

_FORMATTED_PART_TYPE = (
    "struct<text: string, rewrites_history: boolean, lacks_context: boolean, turns: array<struct<"
    "role: string, start: long, end: long, content: struct<start: long, end: long>>>>"
)
# Turns are numbered in buckets of this many turn numbers, so no task sorts a whole conversation.
_TURN_BUCKET_SIZE = 1024
# A bucket can only exceed this size if it has duplicate or null turn numbers.
_SKEW_THRESHOLD = 4 * _TURN_BUCKET_SIZE
_STRETCH_KEY = ["conv_id", "stretch"]
_TURN_ORDER = ["turn", "role", "text"]


def _common_prefix_length(a: str, b: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a.startswith(b[low:middle], low) else (low, middle - 1)
        )
    return low


def _content_span(
    template: Template, turns: list[Turn], output: str
) -> tuple[int, int] | None:
    """Locate the last turn's text in `output` from the prefix and suffix independent of it."""
    output_a, output_b = (
        template([*turns[:-1], (turns[-1][0], probe)]) for probe in "01"
    )
    start = _common_prefix_length(output_a, output_b)
    suffix_length = _common_prefix_length(
        output_a[start:][::-1], output_b[start:][::-1]
    )
    prefix = output_a[:start]
    suffix = output_a[len(output_a) - suffix_length :]
    found = (
        output_a != output_b
        and output.startswith(prefix)
        and output.endswith(suffix, start)
    )
    return (start, len(output) - suffix_length) if found else None


def _needs_more_context(
    template: Template, turns: list[Turn], context_turns: int
) -> bool:
    """Check whether the last turns render differently without the turns before their context."""
    later_turns = turns[context_turns:]
    if len(later_turns) <= context_turns:
        return False
    truncated = template(later_turns)
    added = truncated[
        _common_prefix_length(template(later_turns[:context_turns]), truncated) :
    ]
    return not template(turns).endswith(added)


def _format_part(rows: list[dict], template: Template, context_turns: int) -> tuple:
    """Render one part, excluding its leading context, and compute the span of each turn."""
    turns = [(row["role"], row["text"]) for row in rows]
    n_context = sum(row["is_context"] for row in rows)
    full_output = template(turns)
    prev_output = template(turns[:n_context]) if n_context else ""
    offset = _common_prefix_length(prev_output, full_output)
    spans, rewrites = [], False
    for n_turns in range(n_context + 1, len(turns) + 1):
        output = template(turns[:n_turns])
        role = turns[n_turns - 1][0]
        start = _common_prefix_length(prev_output, output)
        rewrites |= start < len(prev_output)
        stable_end = _common_prefix_length(output, full_output)
        content = _content_span(template, turns[:n_turns], output)
        if content and offset <= content[0] and content[1] <= stable_end:
            content = (content[0] - offset, content[1] - offset)
            spans.append((role, max(start - offset, 0), stable_end - offset, content))
        else:
            spans.append((role, None, None, None))
        prev_output = output
    return (
        full_output[offset:],
        rewrites,
        _needs_more_context(template, turns, context_turns),
        spans,
    )


def _number_skewed_buckets(turns: DataFrame) -> DataFrame:
    """Add `place`, each row's zero-based index within its bucket, using a distributed sort.

    Duplicate rows are collapsed before sorting, then expanded again in chunks of bounded size.
    """
    distinct = turns.groupBy(*_STRETCH_KEY, *_TURN_ORDER, "n_before").count()
    # The ids increase with the sort order, and the bits above the low 33 hold the partition id.
    ordered = distinct.orderBy(*_STRETCH_KEY, *_TURN_ORDER)
    ordered = store(ordered.withColumn("id", F.monotonically_increasing_id()))
    with_offsets = with_preceding_aggregate(
        ordered,
        _STRETCH_KEY,
        F.col("id"),
        F.col("count"),
        F.sum,
        into="at",
        block_sizes=[1 << 33],
    )
    return (
        with_offsets.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {_TURN_BUCKET_SIZE}L)) AS run"
        )
        .repartition("id", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_TURN_BUCKET_SIZE}, count) - 1)) AS copy",
        )
        .selectExpr("*", "coalesce(at, 0) + copy AS place")
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position` within its conversation."""
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / _TURN_BUCKET_SIZE))
    bucket_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("stretch"))
    n_before = F.sum("count").over(bucket_window) - F.col("count")
    sizes = turns.groupBy(*_STRETCH_KEY).count().withColumn("n_before", n_before)
    sizes = sizes.selectExpr(
        *_STRETCH_KEY, "n_before", f"count > {_SKEW_THRESHOLD} AS crowded"
    )
    bucket_stats, n_skewed = store_and_count(
        sizes.filter("n_before > 0 OR crowded"), F.col("crowded")
    )
    turns = join_skewed(turns, bucket_stats, _STRETCH_KEY, "left")
    row_index = (
        F.row_number().over(Window.partitionBy(*_STRETCH_KEY).orderBy(*_TURN_ORDER)) - 1
    )
    numbered = turns.filter("crowded IS NOT TRUE").withColumn("place", row_index)
    if n_skewed:
        skewed = _number_skewed_buckets(turns.filter("crowded"))
        numbered = numbered.unionByName(skewed, allowMissingColumns=True)
    return numbered.selectExpr(
        "conv_id", "coalesce(n_before, 0) + place AS position", "role", "text"
    )


def _collect_sorted_turns(
    order_by: Sequence[Column | str], is_context: Column
) -> Column:
    """Collect a group's turns into a sorted array in the format `_format_part` expects."""
    row = F.struct("role", "text", is_context.alias("is_context")).alias("row")
    return F.sort_array(F.collect_list(F.struct(*order_by, row)))["row"].alias("rows")


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group short conversations without numbering turns, so their text is shuffled only once."""
    rows = _collect_sorted_turns([F.col("turn").isNull(), "turn"], F.lit(False))
    return (
        turns.groupBy("conv_id")
        .agg(rows)
        .selectExpr("*", "0L AS part", "true AS is_whole")
    )


def _split_long_conversations(
    turns: DataFrame, turns_per_part: int, context_turns: int
) -> DataFrame:
    primary_part = F.expr(f"position div {turns_per_part}")
    last_part = F.expr(f"(position + {context_turns}) div {turns_per_part}")
    return (
        _with_turn_positions(turns)
        .withColumn("part", F.explode(F.sequence(primary_part, last_part)))
        .groupBy("conv_id", "part")
        .agg(_collect_sorted_turns(["position"], F.col("part") != primary_part))
        .filter(~F.element_at("rows", -1)["is_context"])
        .withColumn("is_whole", F.lit(False))
    )


def _loss_spans(turns: Column, roles: Sequence[str]) -> Column:
    return F.array_compact(
        F.filter(turns, lambda turn: turn["role"].isin(list(roles)))["content"]
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = render_chatml,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Render rows `(conv_id, turn, role, text)` as training text with a loss mask.

    Returns `conv_id`, `part`, the formatted `text`, `rewrites_history`, the `turns` with their
    spans and content spans in code points, and `loss_spans`, the content spans of `loss_roles`. A
    turn whose content the template drops or later moves has null spans and is not in `loss_spans`.

    Conversations longer than `turns_per_part` are split into parts, numbered from 0 and rendered in
    parallel, each with the preceding `context_turns` as context; all others have `is_whole` set.
    Concatenating the parts gives the full text if the template looks no further back and does not
    rewrite history. If a longer lookback is detected, e.g. in a template that numbers its turns,
    the part has `lacks_context` set; increase `turns_per_part` to the length of that conversation.

    Rows are ordered by `turn`, nulls last, then by role and text; duplicates become repeated turns.
    Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation.
    """
    if not 0 < context_turns <= turns_per_part:
        raise ValueError("context_turns must lie between 1 and turns_per_part")
    sanitized = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select("conv_id", "turn", *sanitized)
    lengths = turns.groupBy("conv_id").count()
    long_ids = with_join_hint(
        lengths.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    short, long = (
        join_skewed(turns, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    parts = _group_short_conversations(short).unionByName(
        _split_long_conversations(long, turns_per_part, context_turns)
    )
    format_part = partial(_format_part, template=template, context_turns=context_turns)
    return (
        parts.withColumn(
            "formatted", make_elementwise_udf(format_part, _FORMATTED_PART_TYPE)("rows")
        )
        .select("conv_id", "part", "is_whole", "formatted.*")
        .withColumn("lacks_context", F.col("lacks_context") & ~F.col("is_whole"))
        .withColumn("loss_spans", _loss_spans(F.col("turns"), loss_roles))
    )
