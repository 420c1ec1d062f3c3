"""Incremental loads and upserts that update stored tables without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.frames import create_empty_dataframe, aggregate_scalar
from haulcast.functions.scoring import delay_risk_score
from haulcast.functions.wall_time import timestamp_ntz_literal
from haulcast.operators import readings
from haulcast.operators.batches import split_in_order
from haulcast.operators.facts import (
    rename_to_shipment_keys,
    city_day_severity,
    with_weather_severity,
    join_origin_weather,
    score_shipments,
    with_risk_score,
)
from haulcast.operators.hot_keys import HotGroups, skew_join, get_latest_per_key
from haulcast.operators.shipment_quality import is_identified, latest_reports
from haulcast.operators.weather_history import build_revision_history
from haulcast.schemas import (
    CITY_DAY_KEYS,
    DATE,
    FACT_SCHEMA,
    INT,
    WEATHER_MEASURES,
    ORIGIN_DAY_KEYS,
    SHIPMENTS_SCHEMA,
    TRIP_KEYS,
    WEATHER_HISTORY_SCHEMA,
    build_schema,
)
from haulcast.sources.lake import Lake
from haulcast.sources.merged_table import UpsertTable
from haulcast.sources.parquet import replace_partitions, scan_parquet, write_parquet
from haulcast.sources.tables import InputTables
from haulcast.workspace import ScratchFolder, cached, materialize

__all__ = [
    "shipments_latest_upsert",
    "silver_incremental_load",
    "silver_rescore_revised_weather",
    "weather_history_upsert",
    "weather_revision_history",
]

DATED_FACT_SCHEMA = build_schema(FACT_SCHEMA, event_date=DATE)

# Size tasks by response count, since readings are much larger than their compressed responses.
_RESPONSES_PER_TASK = 5_000


class DailySilverTable:
    """Silver table partitioned by ``event_date`` and loaded incrementally by ``landed_at``.

    Each load writes its own ``load=<number>`` subpartition under the affected dates, so earlier
    files are never rewritten. A load's ``landed_at`` range is journaled before its files are
    written, so an interrupted load is retried with the same range and overwrites its partial output.

    ``landed_at`` is coarse-grained, so more rows may still arrive with the latest timestamp. A load
    that reaches it is marked open and snapshots those boundary rows so the next load can skip them.
    """

    def __init__(self, lake: Lake) -> None:
        self.path = lake.path("silver/shipment_risk_by_day")
        self._lake = lake
        self._begun = lake.journal("silver_by_day/begun")
        self._finished = lake.journal("silver_by_day/finished")

    def read(self) -> DataFrame:
        schema = build_schema(DATED_FACT_SCHEMA, load=INT)
        if not self._lake.exists(self.path):
            return create_empty_dataframe(self._lake.spark, schema)
        return scan_parquet(self._lake.spark, self.path, schema)

    def loaded_until(self) -> datetime:
        """Return the high-water mark: all rows that landed before it have been loaded."""
        last_committed = self._finished.latest()
        return (
            datetime.fromisoformat(last_committed["until"])
            if last_committed
            else datetime.min
        )

    def load(
        self, shipments: DataFrame, weather: DataFrame, until: datetime | None = None
    ) -> int:
        """Score and append the shipments that landed since the last load and before ``until``.

        Returns a load number. Facts with that number or higher were added by this call.
        """
        last_started = self._begun.latest()
        last_committed = self._finished.latest()
        if last_started != last_committed:
            self._write(shipments, weather, last_started)
        max_landed_at = aggregate_scalar(shipments, F.max("landed_at")) or datetime.min
        is_open = until is None or max_landed_at < until
        since = self.loaded_until()
        until = max_landed_at if is_open else until
        if since < until or (since == until and is_open):
            load_number = last_started["load"] + 1 if last_started else 0
            load_spec = {
                "load": load_number,
                "since": since,
                "until": until,
                "open": is_open,
            }
            self._begun.put(f"{load_number:09d}", load_spec)
            self._write(shipments, weather, load_spec)
        return last_committed["load"] + 1 if last_committed else 0

    def _write(self, shipments: DataFrame, weather: DataFrame, load_spec: dict) -> None:
        since = timestamp_ntz_literal(load_spec["since"])
        until = timestamp_ntz_literal(load_spec["until"])
        shipments = shipments.select(*SHIPMENTS_SCHEMA.names)
        landed_at = F.col("landed_at")
        new_rows = shipments.filter((landed_at >= since) & (landed_at < until))
        if load_spec["open"]:
            new_rows = new_rows.union(
                write_parquet(
                    shipments.filter(landed_at == until), self._edge(load_spec)
                )
            )
        if (previous := self._finished.latest()) and previous.get("open"):
            already_loaded = scan_parquet(
                self._lake.spark, self._edge(previous), SHIPMENTS_SCHEMA
            )
            new_rows = new_rows.filter(landed_at > since).union(
                new_rows.filter(landed_at == since).exceptAll(already_loaded)
            )
        facts = score_shipments(new_rows, weather).select(
            *DATED_FACT_SCHEMA.names, F.lit(load_spec["load"]).alias("load")
        )
        replace_partitions(
            facts.hint("rebalance", "event_date"), self.path, ["event_date", "load"]
        )
        self._finished.put(f"{load_spec['load']:09d}", load_spec)

    def _edge(self, load_spec: dict) -> str:
        """Return the path of an open load's snapshot of the rows at its latest ``landed_at``."""
        return self._lake.path(f"silver/newest_landed/{load_spec['load']:09d}")


def get_latest_rain_and_wind(responses: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the latest precipitation and wind reading per city-day from the raw ``responses``.

    A city's responses mostly cover the same days. After repartitioning by city, duplicate and
    superseded readings are dropped without another shuffle. Hot cities stay spread across tasks.
    """
    regular_responses, hot_responses = HotGroups(responses, ["city"], scratch).split(
        responses
    )
    by_city = regular_responses.repartition(
        1 + responses.count() // _RESPONSES_PER_TASK, "city"
    )

    def extract_latest_readings(df: DataFrame) -> DataFrame:
        extracted = readings.extract_weather_readings(df).drop(
            "max_temp_c", "filled_values"
        )
        return readings.latest_readings(extracted)

    return extract_latest_readings(by_city).union(
        extract_latest_readings(hot_responses)
    )


def apply_revised_weather(
    table: UpsertTable, shipments: DataFrame, latest_weather: DataFrame
) -> DataFrame:
    """Rescore facts whose severity is new or changed in ``latest_weather`` and return the changes.

    Severities are compared per city-day, so only the shipments of changed days are read and only
    those days are rewritten. This is idempotent: a second call makes no changes.
    """
    severity = F.col("weather_severity_score")
    with cached(
        rename_to_shipment_keys(with_weather_severity(latest_weather)).select(
            *ORIGIN_DAY_KEYS, severity
        )
    ) as latest_severity:
        stored = table.read(table.parts_of(latest_severity)).groupBy(*ORIGIN_DAY_KEYS)
        revised = materialize(
            latest_severity.join(
                stored.agg(F.max(severity).alias("old_severity")),
                list(ORIGIN_DAY_KEYS),
                "left",
            ).filter(~severity.eqNullSafe(F.col("old_severity")))
        )
    partitions = table.parts_of(revised)
    candidate_shipments = shipments.filter(
        F.col("event_date").isin([partition.day for partition in partitions])
    )
    rescored = materialize(
        with_risk_score(skew_join(candidate_shipments, revised, ORIGIN_DAY_KEYS))
    )
    if partitions:
        unchanged = skew_join(
            table.read(partitions), revised, ORIGIN_DAY_KEYS, "left_anti"
        )
        table.replace(
            unchanged.unionByName(rescored.select(*unchanged.columns)), partitions
        )

    old_severity = F.col("old_severity")
    return rescored.select(
        F.when(old_severity.isNull(), "insert")
        .otherwise("update")
        .alias("change_type"),
        *TRIP_KEYS,
        "origin",
        old_severity,
        severity.alias("new_severity"),
        delay_risk_score(old_severity, F.col("route_difficulty_index")).alias(
            "old_score"
        ),
        F.col("delay_risk_score").alias("new_score"),
    )


def weather_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's rolling 31 days into a history table, retaining weather for old shipments.

    Each row records its source fetch, so runs can safely be merged twice or out of order.
    """
    tables = InputTables(spark, data_dir)
    path = Lake.from_session(spark).path("silver/weather_history")
    history = UpsertTable(
        spark, path, WEATHER_HISTORY_SCHEMA, "weather_date", keys=["city"]
    )
    if not history.parts():
        seed_weather = get_latest_per_key(
            tables.weather.dropna(subset=CITY_DAY_KEYS), CITY_DAY_KEYS, WEATHER_MEASURES
        )
        history.replace(
            history.read().unionByName(seed_weather, allowMissingColumns=True)
        )
    with ScratchFolder(spark, "readings") as scratch:
        staged_readings = scratch.store(
            readings.extract_weather_readings(tables.responses), partition_by="run_date"
        )
        for run_date in readings.list_run_dates(tables.responses):
            history.merge(
                staged_readings.filter(F.col("run_date") == run_date),
                readings.latest_readings,
            )
    return history.read().drop("fetched_at")


def shipments_latest_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert late, duplicate and corrected shipment records in batches, keeping one row per trip."""
    lake = Lake.from_session(spark)
    shipments = InputTables(spark, data_dir).shipments
    write_parquet(
        shipments.filter(~is_identified()),
        lake.path("quarantine/unidentified_shipments"),
    )
    path = lake.path("silver/current_shipments")
    table = UpsertTable(
        spark, path, SHIPMENTS_SCHEMA, "event_timestamp", keys=["shipment_id"]
    )
    for batch in split_in_order(
        shipments.filter(is_identified()), F.col("landed_at"), num_batches
    ):
        table.merge(batch, latest_reports)
    return table.read()


def silver_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Load silver up to ``cutoff``, append later rows, and report daily counts before and after."""
    tables = InputTables(spark, data_dir)
    silver = DailySilverTable(Lake.from_session(spark))
    silver.load(tables.shipments, tables.weather, until=cutoff)
    is_added = F.col("load") >= silver.load(tables.shipments, tables.weather)
    return (
        silver.read()
        .groupBy("event_date")
        .agg(
            F.count_if(~is_added).alias("facts_before"),
            F.count("*").alias("facts_after"),
            F.bool_or(is_added).alias("touched"),
            F.coalesce(F.sum("delay_risk_score"), F.lit(0.0)).alias("score_sum"),
        )
    )


def silver_rescore_revised_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored shipments whose weather was revised or newly fetched; return the changes."""
    tables = InputTables(spark, data_dir)
    path = Lake.from_session(spark).path("silver/rescored_risk")
    table = UpsertTable(spark, path, DATED_FACT_SCHEMA, "event_date", keys=["origin"])
    if not table.parts():
        shipments_with_severity = join_origin_weather(
            tables.shipments, city_day_severity(tables.weather)
        )
        table.replace(with_risk_score(shipments_with_severity))
    with ScratchFolder(spark, "table") as scratch:
        latest_weather = get_latest_rain_and_wind(tables.responses, scratch)
        return apply_revised_weather(table, tables.shipments, latest_weather)


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each city-day's weather with its validity range (SCD Type 2)."""
    versions = build_revision_history(InputTables(spark, data_dir).responses)
    return write_parquet(
        versions, Lake.from_session(spark).path("silver/weather_versions")
    )
