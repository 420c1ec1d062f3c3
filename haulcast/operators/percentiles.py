"""Exact delay percentiles computed from a histogram.

Delays are integer minutes, so a group of any size reduces to one row per distinct delay before
sorting. A histogram contains the grouping keys, ``delay_minutes`` and ``delay_count``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulcast.operators.hot_keys import running_total


def delay_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null delay per group."""
    non_null_delays = df.filter(F.col("delay_minutes").isNotNull())
    return non_null_delays.groupBy(*keys, "delay_minutes").agg(
        F.count("*").alias("delay_count")
    )


def rank_histogram_groups(histogram: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Add cumulative and total counts, then group by ``keys`` for the percentile aggregates."""
    count = F.col("delay_count")
    rank_columns = {
        "delays_below": running_total(count, keys, ["delay_minutes"]) - count,
        "group_delays": F.sum(count).over(Window.partitionBy(*keys)),
    }
    return histogram.withColumns(rank_columns).groupBy(*keys)


def delay_percentile_cont(fraction: float) -> Column:
    """Build an aggregate that interpolates the delay at zero-based rank ``fraction * (n - 1)``."""
    rank = fraction * (F.col("group_delays") - 1)
    lower = _delay_at_rank(F.floor(rank)).cast("double")
    upper = _delay_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def delay_percentile_disc(fraction: float) -> Column:
    """Build an aggregate for the smallest delay with a cumulative distribution >= ``fraction``."""
    return _delay_at_rank(F.ceil(fraction * F.col("group_delays")) - 1)


def _delay_at_rank(rank: Column) -> Column:
    return F.max(F.when(F.col("delays_below") <= rank, F.col("delay_minutes")))
