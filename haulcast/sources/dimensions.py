"""Seed data for Moroccan cities and routes. Any tables with the same schemas can replace it."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.frames import create_dataframe
from haulcast.schemas import CITIES_SCHEMA, ROUTES_SCHEMA

# City, latitude and longitude.
_CITIES = (
    ("Casablanca", 33.5898, -7.6038),
    ("Rabat", 34.0208, -6.8416),
    ("Tangier", 35.7594, -5.8339),
    ("Marrakech", 31.6294, -7.9810),
    ("Fes", 34.0331, -5.0002),
    ("Oujda", 34.6867, -1.9113),
    ("Agadir", 30.4201, -9.5981),
    ("Laayoune", 27.1252, -13.1625),
)
# Origin, destination and difficulty, from 1 for a flat highway to 5 for mountains or port traffic.
_ROUTES = (
    ("Casablanca", "Rabat", 1),
    ("Rabat", "Tangier", 2),
    ("Marrakech", "Fes", 3),
    ("Casablanca", "Oujda", 4),
    ("Tangier", "Agadir", 5),
    ("Agadir", "Laayoune", 4),
    ("Casablanca", "Marrakech", 2),
)


def build_city_dim(spark: SparkSession) -> DataFrame:
    """Build the city dimension from the seed data."""
    return create_dataframe(
        spark, [(city_id, *city) for city_id, city in enumerate(_CITIES)], CITIES_SCHEMA
    )


def build_route_dim(spark: SparkSession) -> DataFrame:
    """Build the route dimension from the seed data."""
    return create_dataframe(
        spark,
        [(route_id, *route) for route_id, route in enumerate(_ROUTES)],
        ROUTES_SCHEMA,
    )
