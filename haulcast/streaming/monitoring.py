"""Live reports and alerts from the shipment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.wall_time import hours_interval, week_start, interval_to_seconds
from haulcast.operators import shifts, streaks
from haulcast.operators.facts import with_risk_labels
from haulcast.operators.hot_keys import get_latest_per_key
from haulcast.schemas import (
    DATE,
    INT,
    LONG,
    ROUTE_KEYS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from haulcast.sources.batch_table import BatchTable, KeyedState
from haulcast.sources.lake import Lake
from haulcast.sources.merged_table import UpsertTable
from haulcast.sources.tables import InputTables
from haulcast.streaming.job import StreamJob
from haulcast.streaming.replay import replay, table_feed
from haulcast.streaming.scoring import score_batch
from haulcast.workspace import cached

__all__ = [
    "stream_bucket_windows",
    "stream_late_arrivals",
    "stream_route_delay_alerts",
    "stream_truck_shifts",
]


class RiskBucketWindows(StreamJob):
    """Maintains the risk bucket report over 24-hour departure windows that slide by six hours."""

    name = "bucket_windows"
    _KEYS = build_schema(window_start=TIMESTAMP_NTZ, risk_bucket=STRING)
    _TOTALS = ("fact_count", "delayed_count", "delay_count", "delay_sum")

    def __init__(self, lake: Lake, weather: DataFrame) -> None:
        super().__init__(lake)
        self.weather = weather
        schema = build_schema(self._KEYS, **dict.fromkeys(self._TOTALS, LONG))
        week = week_start(F.col("window_start"))
        self.report = UpsertTable(self.spark, self.path("report"), schema, week)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            with_risk_labels(score_batch(batch_df, self.weather))
            .groupBy(F.window("event_timestamp", "24 hours", "6 hours"), "risk_bucket")
            .agg(
                F.count("*").alias("fact_count"),
                F.count_if("is_delayed").alias("delayed_count"),
                F.count("delay_minutes").alias("delay_count"),
                F.sum("delay_minutes").alias("delay_sum"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        with cached(totals_df):
            self.report.merge(totals_df, self._add_up, batch_id)

    def result(self) -> DataFrame:
        avg_delay = F.try_divide("delay_sum", "delay_count").alias("avg_delay_mins")
        return self.report.read().select(
            *self._KEYS.names, "fact_count", "delayed_count", avg_delay
        )

    def _add_up(self, totals_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._TOTALS]
        return totals_df.groupBy(*self._KEYS.names).agg(*sum_exprs)


class LateArrivals(StreamJob):
    """Counts shipments by event date and arrival lag in days, where 0 means on time."""

    name = "late_arrivals"
    output_mode = "update"
    # State is one row per (event_date, days_late) at any volume; only partial aggregates shuffle.
    query_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        schema = build_schema(
            event_date=DATE, days_late=INT, shipment_rows=LONG, max_lag_seconds=LONG
        )
        week = week_start(F.col("event_date"))
        self.counts = UpsertTable(self.spark, self.path("counts"), schema, week)

    def transform(self, shipments_df: DataFrame) -> DataFrame:
        landed_at = F.col("landed_at")
        return (
            shipments_df.dropna(subset="event_date")
            .groupBy(
                "event_date",
                F.datediff(landed_at.cast("date"), "event_date").alias("days_late"),
            )
            .agg(
                F.count("*").alias("shipment_rows"),
                interval_to_seconds(F.max(landed_at - F.col("event_timestamp"))).alias(
                    "max_lag_seconds"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.counts.merge(batch_df, self._newest_totals)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _newest_totals(totals_df: DataFrame) -> DataFrame:
        """Return the latest totals per key. Counts only increase, so the highest is the latest."""
        return get_latest_per_key(
            totals_df, ["event_date", "days_late"], ["shipment_rows"]
        )


class RouteAlerts(StreamJob):
    """Emits an alert as soon as five consecutive reports on a route are significantly delayed.

    The stream must be ordered by ``landed_at``, with equal timestamps in the same batch.
    """

    name = "route_alerts"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.alerts = BatchTable(self.spark, self.path("alerts"), streaks.ALERTS_SCHEMA)
        state_table = BatchTable(
            self.spark, self.path("route_states"), streaks.ROUTE_STATE_SCHEMA
        )
        self.states = KeyedState(state_table, ROUTE_KEYS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_state_df = self.states.read(batch_id, wanted=batch_df)
        with streaks.advance_streaks(batch_df, prior_state_df) as (
            alerts_df,
            new_state_df,
        ):
            self.alerts.write(alerts_df, batch_id)
            self.states.write(new_state_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class TruckShifts(StreamJob):
    """Sessionizes each truck's reports into shifts. A late report may extend one or merge two."""

    name = "truck_shifts"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        path = self.path("shifts")
        week = week_start(F.col("shift_end"))
        self.shifts = UpsertTable(
            self.spark, path, shifts.SHIFTS_SCHEMA, week, keys=["truck_id"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, sorting only the affected shifts and rewriting only their partitions."""
        if self.shifts.has_batch(batch_id):
            return
        with (
            cached(shifts.build_partial_shifts(batch_df)) as partial_df,
            cached(
                shifts.find_affected_shifts(self._within_reach(partial_df), partial_df)
            ) as affected_df,
            cached(
                shifts.merge_shifts(affected_df.unionByName(partial_df))
            ) as merged_df,
        ):
            if partitions := self.shifts.parts_of(affected_df.unionByName(merged_df)):
                existing_df = self.shifts.read(partitions)
                unchanged_df = existing_df.join(
                    affected_df, ["truck_id", "shift_end"], "left_anti"
                )
                self.shifts.replace(
                    unchanged_df.unionByName(merged_df), partitions, batch_id
                )

    def _within_reach(self, partial_df: DataFrame) -> DataFrame:
        """Read stored shifts in the partial shifts' buckets, pruning weeks too early to merge."""
        earliest_end = F.col("shift_start") - hours_interval(shifts.MAX_GAP_HOURS)
        start_partitions = self.shifts.parts_of(
            partial_df.withColumn("shift_end", earliest_end)
        )
        first_week_by_bucket = {
            bucket: week for week, bucket in sorted(start_partitions, reverse=True)
        }
        partitions = [
            p for p in self.shifts.parts() if p.bucket in first_week_by_bucket
        ]
        return self.shifts.read(
            {p for p in partitions if p.day >= first_week_by_bucket[p.bucket]}
        )

    def result(self) -> DataFrame:
        return self.shifts.read()


def stream_bucket_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk bucket report incrementally over sliding 24-hour windows of departure time."""
    job = RiskBucketWindows(Lake.scratch(spark), InputTables(spark, data_dir).weather)
    return _replay_shipments(job, data_dir)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's shipments miss the nightly refresh, and how late they land."""
    return _replay_shipments(LateArrivals(Lake.scratch(spark)), data_dir)


def stream_route_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a bottleneck alert for every streak of five significantly delayed reports on a route."""
    return _replay_shipments(RouteAlerts(Lake.scratch(spark)), data_dir)


def stream_truck_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each truck's streamed departures into shifts, with the delay per shift."""
    return _replay_shipments(TruckShifts(Lake.scratch(spark)), data_dir)


def _replay_shipments(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        job, table_feed(InputTables(job.spark, data_dir).shipments, "landed_at")
    )
