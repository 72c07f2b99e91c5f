"""Numeric helpers for comparisons that must not be affected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimal places so summation order cannot change a sign or a tie."""
    return F.round(score, SCORE_DECIMALS)


def exact_fraction(numerator: Column, denominator: Column) -> Column:
    """Divide to 25 decimal places, enough to distinguish all ratios of counts below 10^12."""
    return numerator.cast("decimal(13,0)") / denominator.cast("decimal(24,0)")


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid overflow."""
    return left.cast("decimal(15,0)") * right.cast("decimal(15,0)")
