"""Correlation and regression aggregates that return null instead of failing when undefined.

A variable is treated as constant when its min equals its max. A zero-variance check is unreliable
because merging partial aggregates introduces floating-point error.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over the rows in a group where both values are non-null."""
    both_vary = has_multiple_values(F.when(y.isNotNull(), x)) & has_multiple_values(
        F.when(x.isNotNull(), y)
    )
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(both_vary, F.try_divide(F.regr_sxy(y, x), denominator))


def pearson_from_sums(
    n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column
) -> Column:
    """Compute Pearson's r from the count, sums, sums of squares and sum of products."""
    return F.try_divide(n * xy - x * y, F.sqrt((n * xx - x * x) * (n * yy - y * y)))


def delay_summary_aggregates() -> list[Column]:
    """Return aggregates that compute mergeable summary statistics of ``delay_minutes``.

    Scores have low cardinality, so partial aggregation reduces a fact table of any size to a few
    dozen summaries before the first shuffle. Most score statistics can be derived from these alone.
    """
    delay = F.col("delay_minutes").cast("double")
    return [
        F.count(delay).alias("delay_count"),
        F.sum(delay).alias("delay_sum"),
        F.sum(delay * delay).alias("delay_squares"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
    ]


def mean_delay_from_summaries() -> Column:
    """Aggregate delay summaries into the mean delay, or null if there are no observations."""
    return F.try_divide(F.sum("delay_sum"), F.sum("delay_count"))


def profile_correlation(feature: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate delay summaries into Pearson's r between the delay and a feature.

    The feature must be constant within each summary; summaries where it is null are excluded.
    If ``window`` is given, aggregate over the window frame instead of the group.
    """
    x = feature.cast("double")
    count = F.col("delay_count")
    has_pairs = x.isNotNull() & (count > 0)

    def merge_summaries(agg_func: Callable[[Column], Column], value: Column) -> Column:
        agg_expr = agg_func(F.when(has_pairs, value))
        return agg_expr if window is None else agg_expr.over(window)

    feature_varies = merge_summaries(F.min, x) < merge_summaries(F.max, x)
    delay_varies = merge_summaries(F.min, F.col("min_delay")) < merge_summaries(
        F.max, F.col("max_delay")
    )
    correlation = pearson_from_sums(
        n=merge_summaries(F.sum, count),
        x=merge_summaries(F.sum, count * x),
        y=merge_summaries(F.sum, F.col("delay_sum")),
        xx=merge_summaries(F.sum, count * x * x),
        yy=merge_summaries(F.sum, F.col("delay_squares")),
        xy=merge_summaries(F.sum, x * F.col("delay_sum")),
    )
    return F.when(feature_varies & delay_varies, correlation)
