"""Synthetic shipments for demos and load tests.

Delay depends on route difficulty and not on weather, so the analyses have a known ground truth.
Every value is deterministic given the seed and row ID, regardless of partitioning.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.draws import integer_draw, uniform_draw
from haulcast.functions.wall_time import timestamp_ntz_literal
from haulcast.operators.hot_keys import skew_join, with_bucketed_running_total
from haulcast.schemas import ROUTE_KEYS
from haulcast.workspace import materialize

# Inclusive sampling ranges, and the fraction of shipments with zero delay.
LOOKBACK_DAYS = 30
EXTRA_HOURS = (0, 23)
TRUCK_NUMBERS = (100, 999)
NOISE_MINUTES = (0, 15)
MINUTES_PER_DIFFICULTY = (5, 12)
PERFECT_RUN_RATE = 0.15

_NUMBERING_BUCKETS = 1024


def generate_shipments(
    routes: DataFrame, as_of: datetime, num_rows: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate bronze shipments on ``routes``, departing in the month up to the ``as_of`` date."""
    row_id = F.col("id")

    def draw_int(salt: str, bounds: tuple[int, int]) -> Column:
        return integer_draw(row_id, salt, seed, bounds).cast("int")

    departure = event_time(
        as_of, draw_int("day", (0, LOOKBACK_DAYS)), draw_int("hour", EXTRA_HOURS)
    )
    delay = synthetic_delay(
        F.col("difficulty"),
        draw_int("noise", NOISE_MINUTES),
        draw_int("pace", MINUTES_PER_DIFFICULTY),
    )
    return assign_routes(
        routes.sparkSession.range(num_rows), row_id, routes, seed
    ).select(
        shipment_id(row_id).alias("shipment_id"),
        departure.alias("event_timestamp"),
        departure.cast("date").alias("event_date"),
        truck_id(draw_int("truck", TRUCK_NUMBERS)).alias("truck_id"),
        *ROUTE_KEYS,
        F.col("difficulty").alias("route_difficulty_index"),
        apply_perfect_runs(delay, uniform_draw(row_id, "luck", seed)).alias(
            "delay_minutes"
        ),
    )


def assign_routes(
    df: DataFrame, key: Column, routes: DataFrame, seed: int
) -> DataFrame:
    """Join each row to one route sampled uniformly from the catalog."""
    bucket = F.pmod(F.xxhash64("route_id"), F.lit(_NUMBERING_BUCKETS))
    numbered_routes = materialize(
        with_bucketed_running_total(
            routes, "route_no", F.lit(1), keys=[], slices=bucket, order=["route_id"]
        )
    )
    route_count = numbered_routes.count()
    if not route_count and not df.isEmpty():
        raise ValueError("There are no routes to draw from")
    assigned_df = df.withColumn(
        "route_no", integer_draw(key, "route", seed, (1, route_count))
    )
    return skew_join(assigned_df, numbered_routes, ["route_no"], "left").drop(
        "route_no"
    )


def event_time(as_of: datetime, days: Column, hours: Column) -> Column:
    """Return the lookback window's start plus ``days`` and ``hours``, truncated to seconds."""
    window_start = as_of.replace(microsecond=0, tzinfo=None) - timedelta(
        days=LOOKBACK_DAYS
    )
    return timestamp_ntz_literal(window_start) + F.make_dt_interval(days, hours)


def shipment_id(row_id: Column) -> Column:
    """Format a row ID as at least eight hex digits. Random IDs would quickly collide."""
    hex_id = F.lower(F.hex(row_id))
    return F.lpad(hex_id, F.greatest(F.length(hex_id), F.lit(8)), "0")


def truck_id(truck_number: Column) -> Column:
    """Format a truck number as ``TRK-<number>``."""
    return F.concat(F.lit("TRK-"), truck_number.cast("string"))


def synthetic_delay(
    difficulty: Column, noise: Column, minutes_per_difficulty: Column
) -> Column:
    """Compute the delay in minutes as a linear function of route difficulty plus noise."""
    return difficulty * minutes_per_difficulty + noise


def apply_perfect_runs(
    delay: Column, random_value: Column, rate: float = PERFECT_RUN_RATE
) -> Column:
    """Set the delay to zero for a fraction ``rate`` of shipments, regardless of route."""
    return F.when(random_value < rate, 0).otherwise(delay)
