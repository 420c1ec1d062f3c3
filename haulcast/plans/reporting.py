"""Reports on routes, origins, trucks and the road network."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators import network, reports, truck_sketches
from haulcast.plans.scoring import read_facts
from haulcast.sources.lake import Lake
from haulcast.sources.parquet import write_parquet
from haulcast.sources.tables import InputTables

__all__ = [
    "approx_active_trucks",
    "approx_delay_quantiles",
    "approx_heavy_delay_origins",
    "city_flow_rank",
    "delay_summary_cube",
    "least_risk_paths",
    "origin_rolling_delay",
    "riskiest_routes_per_day",
    "route_network_components",
    "route_scorecard",
    "severe_weather_spells",
    "severity_difficulty_grid",
    "truck_excess_delay",
]


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, delay and risk for every route with shipments."""
    return reports.route_scorecard(read_facts(spark, data_dir))


def origin_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay and risk per origin over a rolling 31-day window."""
    return reports.rolling_origin_delay(read_facts(spark, data_dir))


def delay_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the dashboard table of delay totals by origin, month and bucket, with subtotals."""
    cube = reports.build_delay_cube(read_facts(spark, data_dir))
    return write_parquet(cube, Lake.from_session(spark).path("gold/delay_summary"))


def severity_difficulty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delay by route difficulty and weather severity to show how they interact."""
    return reports.severity_difficulty_grid(read_facts(spark, data_dir))


def riskiest_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest active routes per day to identify likely bottlenecks."""
    return reports.find_riskiest_routes(read_facts(spark, data_dir))


def truck_excess_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each truck's delays with the baseline for shipments of the same risk."""
    return reports.truck_excess_delay(read_facts(spark, data_dir))


def severe_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's severe weather streaks and the delays of shipments departing during them."""
    tables = InputTables(spark, data_dir)
    return reports.find_severe_weather_streaks(tables.shipments, tables.weather)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay per risk bucket, by origin and overall."""
    return reports.delay_quantiles(read_facts(spark, data_dir))


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a truck sketch per origin and day, and estimate distinct trucks per 31-day window."""
    sketches = truck_sketches.build_daily_truck_sketches(
        InputTables(spark, data_dir).shipments
    )
    saved_sketches = write_parquet(
        sketches, Lake.from_session(spark).path("gold/truck_sketches")
    )
    return truck_sketches.rolling_truck_counts(saved_sketches)


def approx_heavy_delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the origins that account for at least 0.1% of all significantly delayed shipments."""
    return reports.find_heavy_hitter_origins(InputTables(spark, data_dir).shipments)


def least_risk_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-risk path from the busiest origin to every reachable city."""
    tables = InputTables(spark, data_dir)
    source = network.find_busiest_origin(tables.shipments)
    return network.least_risk_paths(tables.routes, tables.weather, source)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route catalog's connected components, with and without the hardest routes."""
    tables = InputTables(spark, data_dir)
    return network.find_route_networks(tables.routes, tables.cities)


def city_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by inbound delayed traffic, both direct and through other cities."""
    tables = InputTables(spark, data_dir)
    return network.rank_cities_by_delayed_flow(tables.shipments, tables.cities)
