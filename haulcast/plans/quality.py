"""Data quality checks for the input tables and the weather join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.operators import coverage, shipment_quality
from haulcast.operators.name_repair import repair_origins
from haulcast.operators.readings import extract_weather_readings
from haulcast.operators.weather_history import compute_forecast_accuracy
from haulcast.sources.lake import Lake
from haulcast.sources.parquet import write_with_quarantine
from haulcast.sources.tables import InputTables

__all__ = [
    "city_name_repair",
    "forecast_severity_accuracy",
    "layer_reconciliation",
    "route_catalog_check",
    "route_delay_outliers",
    "shipment_id_collisions",
    "shipment_quality_gate",
    "shipments_without_weather",
    "weather_coverage_gaps",
    "weather_repeated_days",
]


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver per day: shipments kept, dropped or duplicated by the join."""
    tables = InputTables(spark, data_dir)
    return coverage.reconcile_layers(tables.shipments, tables.weather)


def shipments_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that the weather join silently drops, with the reason for each."""
    tables = InputTables(spark, data_dir)
    return coverage.shipments_without_weather(
        tables.shipments, tables.weather, tables.cities
    )


def weather_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate city-days in the weather table and the extra facts caused by join fan-out."""
    tables = InputTables(spark, data_dir)
    return coverage.find_duplicate_weather_days(tables.shipments, tables.weather)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's missing weather date ranges and the affected shipments, for backfilling."""
    tables = InputTables(spark, data_dir)
    return coverage.find_weather_gaps(tables.shipments, tables.weather, tables.cities)


def forecast_severity_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the same-day forecast used for scoring differs from the final severity."""
    return compute_forecast_accuracy(
        extract_weather_readings(InputTables(spark, data_dir).responses)
    )


def shipment_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify non-unique shipment IDs as true collisions, corrections or duplicates."""
    return shipment_quality.id_collisions(InputTables(spark, data_dir).shipments)


def shipment_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shipments into a clean and a quarantine table, and count the failures per rule."""
    tables = InputTables(spark, data_dir)
    validated = write_with_quarantine(
        shipment_quality.with_broken_rules(tables.shipments, tables.cities),
        Lake.from_session(spark).path("screened/shipments"),
        is_faulty=F.col("broken_rules") != "",
    )
    return shipment_quality.rule_failures(validated.all_rows)


def route_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check shipments against the catalog for unused or unlisted routes and difficulty mismatches."""
    tables = InputTables(spark, data_dir)
    return shipment_quality.check_route_catalog(tables.shipments, tables.routes)


def city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled origins to known cities to recover shipments dropped by the weather join."""
    tables = InputTables(spark, data_dir)
    return repair_origins(tables.shipments, tables.cities)


def route_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with outlier delays for their route, such as breakdowns or data entry errors."""
    return shipment_quality.delay_outliers(InputTables(spark, data_dir).shipments)
