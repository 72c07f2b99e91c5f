"""Small array expressions used by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` uses it."""
    return F.transform(F.array(value), func)[0]


def zip_with_next(items: Column) -> Column:
    """Pair each element with the next as `(item, following)`. The last `following` is null."""
    following = F.slice(items, 2, F.array_size(items))
    return F.arrays_zip(items.alias("item"), following.alias("following"))


def null_if_empty(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return bind_once(items, lambda arr: F.when(F.size(arr) > 0, arr))


def append_null(items: Column | str) -> Column:
    """Append a null to the array. After `explode`, the null group contains each input row once."""
    return F.array_append(items, F.lit(None))
