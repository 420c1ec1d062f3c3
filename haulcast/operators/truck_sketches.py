"""Estimate distinct truck counts over any date range from daily theta sketches.

Each sketch stores the 8,192 smallest truck ID hashes in at most 64 KB. It is exact up to that many
trucks and has a standard error of 1.1% beyond. Unlike a HyperLogLog estimate, the result depends
only on the set of trucks, not on row order or duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.schemas import ORIGIN_DAY_KEYS

_SKETCH_LOG2_SIZE = 13


def build_daily_truck_sketches(shipments: DataFrame) -> DataFrame:
    """Compute the shipment count and a theta sketch of truck IDs for each origin and day."""
    # Sketches ignore empty strings, so hash the IDs to integers first.
    sketch = F.theta_sketch_agg(F.xxhash64("truck_id"), _SKETCH_LOG2_SIZE)
    return (
        shipments.dropna(subset=[*ORIGIN_DAY_KEYS, "truck_id"])
        .groupBy(*ORIGIN_DAY_KEYS)
        .agg(F.count("*").alias("day_rows"), sketch.alias("trucks"))
    )


def rolling_truck_counts(sketches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Estimate distinct trucks per origin for each day, alone and with the prior ``lookback_days``."""
    window = Window.partitionBy("origin").orderBy(F.unix_date("event_date"))
    merged = F.theta_union_agg("trucks", _SKETCH_LOG2_SIZE).over(
        window.rangeBetween(-lookback_days, 0)
    )
    return sketches.select(
        *ORIGIN_DAY_KEYS,
        "day_rows",
        F.theta_sketch_estimate("trucks").alias("day_trucks"),
        F.theta_sketch_estimate(merged).alias("window_trucks"),
    )


def estimate_distinct_trucks(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct trucks departing each origin in an inclusive date range."""
    merged = F.theta_union_agg("trucks", _SKETCH_LOG2_SIZE)
    return (
        sketches.filter(F.col("event_date").between(start_date, end_date))
        .groupBy("origin")
        .agg(F.theta_sketch_estimate(merged).alias("truck_count"))
    )
