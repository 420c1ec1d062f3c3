"""Streaming ingestion of drop zone files, weather responses and shipment reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.operators import csv_records, readings
from haulcast.operators.facts import with_weather_severity
from haulcast.schemas import (
    BRONZE_SHIPMENTS_SCHEMA,
    DATE,
    INT,
    LONG,
    RESPONSES_SCHEMA,
    STRING,
    WEATHER_HISTORY_SCHEMA,
    build_schema,
)
from haulcast.sources.batch_table import BatchTable, DailyBatchTable
from haulcast.sources.bronze import SHIPMENT_LAYOUT
from haulcast.sources.lake import Lake
from haulcast.sources.merged_table import UpsertTable
from haulcast.sources.tables import InputTables
from haulcast.streaming.job import StreamJob, days_of
from haulcast.streaming.replay import drop_feed, replay, table_feed
from haulcast.workspace import cached

__all__ = ["stream_csv_drop_ingest", "stream_shipment_dedup", "stream_weather_latest"]

_REJECTED_LINES_SCHEMA = build_schema(
    file_name=STRING, line_text=STRING, reject_reason=STRING
)
_LEDGER_SCHEMA = build_schema(
    file_name=STRING,
    accepted_rows=LONG,
    rejected_rows=LONG,
    first_event_date=DATE,
    last_event_date=DATE,
    delay_sum=LONG,
)


class DropZoneIngestion(StreamJob):
    """Ingests each shipment file in the drop zone once and records per-file stats in a ledger."""

    name = "drop_ingestion"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        bronze_schema = build_schema(BRONZE_SHIPMENTS_SCHEMA, file_name=STRING)
        self.bronze = BatchTable(self.spark, self.path("bronze"), bronze_schema)
        self.quarantine = BatchTable(
            self.spark, self.path("quarantine"), _REJECTED_LINES_SCHEMA
        )
        self.ledger = BatchTable(self.spark, self.path("ledger"), _LEDGER_SCHEMA)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return csv_records.parse_records(lines_df, SHIPMENT_LAYOUT)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = csv_records.is_rejected()
        with cached(batch_df) as parsed_df:
            accepted_df = self.bronze.write(parsed_df.filter(~is_rejected), batch_id)
            quarantined_df = self.quarantine.write(
                parsed_df.filter(is_rejected), batch_id
            )
        file_stats_df = (
            accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count_if(~is_rejected).alias("accepted_rows"),
                F.count_if(is_rejected).alias("rejected_rows"),
                F.min("event_date").alias("first_event_date"),
                F.max("event_date").alias("last_event_date"),
                F.coalesce(F.sum("delay_minutes"), F.lit(0)).alias("delay_sum"),
            )
        )
        self.ledger.write(file_stats_df, batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()


class LatestWeather(StreamJob):
    """Keeps the latest reading and its severity per city and date, regardless of arrival order."""

    name = "latest_weather"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        scored_schema = build_schema(WEATHER_HISTORY_SCHEMA, weather_severity_score=INT)
        path = self.path("weather")
        self.weather = UpsertTable(
            self.spark, path, scored_schema, "weather_date", keys=["city"]
        )
        quarantine_schema = build_schema(RESPONSES_SCHEMA, outcome=STRING)
        self.quarantine = BatchTable(
            self.spark, self.path("quarantine"), quarantine_schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(readings.parse_responses(batch_df)) as parsed_df:
            self.quarantine.write(parsed_df.filter(~readings.is_usable()), batch_id)
            scored_df = with_weather_severity(readings.explode_daily_weather(parsed_df))
            self.weather.merge(scored_df, readings.latest_readings)

    def result(self) -> DataFrame:
        return self.weather.read().drop("fetched_at")


class ReportDeduplication(StreamJob):
    """Deduplicates shipment reports, no matter how late a duplicate arrives.

    Corrections and id collisions differ in at least one column, so they are kept. The output table
    doubles as the deduplication state: a duplicate has the same ``event_date`` as its original, so
    only the dates in the batch are read.
    """

    name = "distinct_reports"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self.reports = DailyBatchTable(
            self.spark, self.path("reports"), BRONZE_SHIPMENTS_SCHEMA
        )

    def transform(self, shipments_df: DataFrame) -> DataFrame:
        return shipments_df.select(*BRONZE_SHIPMENTS_SCHEMA.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_batch_ids = range(batch_id)
        # Collecting the dates scans the batch. Skip it for the first, which is often a backlog.
        seen_df = self.reports.read(
            days_of(batch_df) if prior_batch_ids else [], prior_batch_ids
        )
        join_condition = [
            batch_df[c].eqNullSafe(seen_df[c]) for c in BRONZE_SHIPMENTS_SCHEMA.names
        ]
        new_reports_df = batch_df.distinct().join(seen_df, join_condition, "left_anti")
        self.reports.write(new_reports_df, batch_id)

    def result(self) -> DataFrame:
        return self.reports.read()


def stream_csv_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived shipment file once as it appears in a drop zone; return the ledger."""
    file_feed = drop_feed(InputTables(spark, data_dir).shipment_lines, SHIPMENT_LAYOUT)
    return replay(DropZoneIngestion(Lake.scratch(spark)), file_feed)


def stream_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched readings from the response stream, with severity scores."""
    response_feed = table_feed(InputTables(spark, data_dir).responses, "fetched_at")
    return replay(LatestWeather(Lake.scratch(spark)), response_feed)


def stream_shipment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove redelivered duplicate reports from the shipment stream."""
    shipment_feed = table_feed(InputTables(spark, data_dir).shipments, "landed_at")
    return replay(ReportDeduplication(Lake.scratch(spark)), shipment_feed)
