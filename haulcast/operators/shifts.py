"""Sessionize each truck's departures into work shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.wall_time import HOUR, hours_interval, time_slot
from haulcast.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema

MAX_GAP_HOURS = 8
SHIFTS_SCHEMA = build_schema(
    truck_id=STRING,
    shift_start=TIMESTAMP_NTZ,
    shift_end=TIMESTAMP_NTZ,
    shipment_rows=LONG,
    delay_sum=LONG,
)


def build_partial_shifts(
    shipments: DataFrame, gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Pre-aggregate departures per truck into tumbling windows of ``gap_hours``.

    A window never spans two shifts, and each truck yields only a few rows per day at any volume.
    """
    departure_time = F.col("event_timestamp")
    return (
        shipments.dropna(subset=["truck_id", "event_timestamp"])
        .groupBy("truck_id", time_slot(departure_time, gap_hours * HOUR))
        .agg(
            F.min(departure_time).alias("shift_start"),
            F.max(departure_time).alias("shift_end"),
            F.count("*").alias("shipment_rows"),
            F.coalesce(F.sum("delay_minutes"), F.lit(0)).alias("delay_sum"),
        )
        .select(*SHIFTS_SCHEMA.names)
    )


def find_affected_shifts(
    stored_shifts: DataFrame, partial_shifts: DataFrame, gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Return the stored shifts within ``gap_hours`` of a new partial shift for the same truck."""
    max_gap = hours_interval(gap_hours)
    bounds = partial_shifts.select(
        "truck_id", F.col("shift_start") - max_gap, F.col("shift_end") + max_gap
    )
    join_conditions = [
        F.col("truck_id") == F.col("truck"),
        F.col("shift_end") >= F.col("earliest"),
        F.col("shift_start") <= F.col("latest"),
    ]
    return stored_shifts.join(
        bounds.toDF("truck", "earliest", "latest"), join_conditions, "left_semi"
    )


def merge_shifts(shifts: DataFrame, gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Merge each truck's partial or full shifts that overlap or are at most ``gap_hours`` apart."""
    truck_window = Window.partitionBy("truck_id").orderBy("shift_start")
    previous_end = F.max("shift_end").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        shifts.withColumn(
            "after_rest",
            F.col("shift_start") - previous_end > hours_interval(gap_hours),
        )
        .withColumn("shift_no", F.count_if("after_rest").over(truck_window))
        .groupBy("truck_id", "shift_no")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("shipment_rows").alias("shipment_rows"),
            F.sum("delay_sum").alias("delay_sum"),
        )
        .select(*SHIFTS_SCHEMA.names)
    )
