"""Row-level weather severity and delay risk scoring."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators import facts, other_scores
from haulcast.operators.nearest_weather import fill_from_nearest_city
from haulcast.schemas import TRIP_KEYS
from haulcast.sources.tables import InputTables

__all__ = [
    "both_ends_weather_scores",
    "last_known_weather_scores",
    "nearest_city_weather_fill",
    "point_in_time_scores",
    "route_risk_outlook",
    "shipment_risk_labels",
    "weather_severity_grades",
]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipments and score them with the stored weather. Most analyses start from this."""
    tables = InputTables(spark, data_dir)
    return facts.score_shipments(tables.shipments, tables.weather)


def weather_severity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures and add a severity score from 1 to 5 to every stored weather row."""
    return facts.with_weather_severity(
        facts.fill_missing_weather(InputTables(spark, data_dir).weather)
    )


def shipment_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every fact with its risk bucket and whether it was significantly delayed."""
    return facts.with_risk_labels(read_facts(spark, data_dir)).select(
        *TRIP_KEYS, "delay_minutes", "delay_risk_score", "risk_bucket", "is_delayed"
    )


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score shipments using only the weather known at departure, to avoid data leakage."""
    tables = InputTables(spark, data_dir)
    return other_scores.point_in_time_scores(tables.shipments, tables.responses)


def last_known_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each shipment exactly once, using its origin's latest weather up to three days old."""
    tables = InputTables(spark, data_dir)
    return other_scores.last_known_weather_scores(tables.shipments, tables.weather)


def nearest_city_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather for shipments from the nearest city with data within 15 km."""
    tables = InputTables(spark, data_dir)
    return fill_from_nearest_city(tables.shipments, tables.weather, tables.cities)


def both_ends_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score shipments by the worse of origin and destination weather, alongside the standard score."""
    tables = InputTables(spark, data_dir)
    return other_scores.score_with_destination_weather(tables.shipments, tables.weather)


def route_risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's delay risk per catalog route from the latest forecast, for dispatchers."""
    tables = InputTables(spark, data_dir)
    return other_scores.forecast_route_risk(tables.routes, tables.responses)
