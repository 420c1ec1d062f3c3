"""Joins, deduplication and running totals that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.schemas import DATE
from haulcast.session import get_setting
from haulcast.workspace import ScratchFolder

HOT_GROUP_ROWS = 10_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join whose skewed partitions AQE can always split.

    Spark splits a skewed join only if its shuffles aren't shared with an upstream or downstream
    aggregation on the join keys. Partitioning by a hash of the keys gives the join dedicated
    shuffles, and a single long sorts faster than strings. The keys themselves are compared with
    ``between``, which Spark evaluates without using them as partitioning keys. Only date keys keep
    plain equality, so that a date filter on one side still prunes files on the other.

    No broadcast hint is set. Spark broadcasts a side if it is under the session's threshold.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    hash_condition = F.xxhash64(*right_aliases) == F.xxhash64(*right_aliases.values())
    key_conditions = [
        (
            F.col(key) == F.col(right_key)
            if right.schema[key].dataType == DATE
            else F.col(key).between(F.col(right_key), F.col(right_key))
        )
        for key, right_key in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [hash_condition, *key_conditions], how
    )
    return joined.drop(*right_aliases.values())


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns. Null sorts lowest and NaN highest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_row")
    )
    return latest.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


class HotGroups:
    """All groups too large to sort in one task: those above ``spark.haulcast.hotGroupRows``.

    Their keys are a table in ``folder``, so there may be any number of them.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], scratch_folder: ScratchFolder
    ) -> None:
        threshold = int(
            get_setting(rows.sparkSession, "hotGroupRows") or HOT_GROUP_ROWS
        )
        self._group = F.xxhash64(*keys)
        sizes = rows.groupBy(self._group.alias("_hot_group")).count()
        self._hot = scratch_folder.store(
            sizes.filter(F.col("count") > threshold).drop("count")
        )
        self._none = self._hot.isEmpty()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in regular groups and those in hot groups, in that order."""
        if self._none:
            return rows, rows.filter(F.lit(False))
        is_hot = self._group == F.col("_hot_group")
        return rows.join(self._hot, is_hot, "left_anti"), rows.join(
            self._hot, is_hot, "left_semi"
        )


def running_total(
    value: Column, keys: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Return the cumulative sum of ``value`` per group. Each group is sorted in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window)


def with_bucketed_running_total(
    rows: DataFrame,
    output_column: str,
    value: Column,
    *,
    keys: Sequence[str],
    slices: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a running total ordered by ``slices`` and then ``order``, for groups of any size.

    ``slices`` assigns rows to buckets. Each bucket is summed independently, then offset by the
    totals of the preceding buckets. Only those totals are processed in a single task. Neither
    ``keys`` nor ``slices`` may be null.
    """
    bucketed = rows.withColumn("_slice", slices)
    bucket_keys = [*keys, "_slice"]
    total = F.col("_total")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *bucket_keys,
            (running_total(total, keys, ["_slice"]) - total).alias("_offset"),
        )
    )
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn(
            output_column, F.col("_offset") + running_total(value, bucket_keys, order)
        )
        .drop("_slice", "_offset")
    )
