"""Impute missing weather from the nearest city with a reading on the same day."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.frames import aggregate_scalar
from haulcast.functions.geo import (
    neighbor_cells,
    great_circle_km,
    grid_cell,
    is_valid_coordinate,
)
from haulcast.operators.coverage import find_origin_days_without_weather
from haulcast.operators.facts import city_day_severity
from haulcast.operators.hot_keys import skew_join
from haulcast.schemas import ORIGIN_DAY_KEYS
from haulcast.workspace import materialize

_DENSE_CELL_THRESHOLD = 64
_RADIUS_STEP = 4
_FINEST_STEP = 10


def fill_from_nearest_city(
    shipments: DataFrame, weather: DataFrame, cities: DataFrame, max_km: float = 15.0
) -> DataFrame:
    """Find a donor city for each known origin and day that has shipments but no weather.

    The donor is the nearest city within ``max_km`` with weather on that day, with ties broken by
    the smallest id. The donor columns are null if no city qualifies.

    Only locations in neighbouring grid cells are compared. If any cell is dense, the search starts
    with a small radius and expands it for the origin-days that remain unmatched.
    """
    geocoded_cities = cities.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))
    origins = cities.withColumnRenamed("city", "origin")
    missing_days = materialize(
        find_origin_days_without_weather(shipments, weather).join(
            origins, "origin", "left_semi"
        )
    )
    unmatched = missing_days.join(
        geocoded_cities.select(F.col("city").alias("origin"), "lat", "lon"), "origin"
    )
    donors = _get_donors(weather, geocoded_cities)
    if inner_radii := _get_inner_radii(geocoded_cities, max_km):
        donors_by_location = donors.groupBy("event_date", "donor_lat", "donor_lon")
        donors = materialize(donors_by_location.agg(F.max("donor").alias("donor")))

    matches = []
    for radius in inner_radii:
        matches.append(materialize(_find_nearest_donors(unmatched, donors, radius)))
        unmatched = materialize(
            unmatched.join(matches[-1], list(ORIGIN_DAY_KEYS), "left_anti")
        )
    matches.append(_find_nearest_donors(unmatched, donors, max_km))
    return missing_days.join(
        reduce(DataFrame.union, matches), list(ORIGIN_DAY_KEYS), "left"
    )


def _get_donors(weather: DataFrame, geocoded_cities: DataFrame) -> DataFrame:
    """Return geocoded city-days with weather. A ``donor`` with a smaller city id sorts higher."""
    donor = F.struct(
        F.bitwise_not("city_id").alias("priority"), "city", "weather_severity_score"
    )
    return skew_join(city_day_severity(weather), geocoded_cities, ["city"]).select(
        F.col("weather_date").alias("event_date"),
        F.col("lat").alias("donor_lat"),
        F.col("lon").alias("donor_lon"),
        donor.alias("donor"),
    )


def _get_inner_radii(geocoded_cities: DataFrame, max_km: float) -> list[float]:
    """Return ascending search radii below ``max_km``, starting at one with no dense cells."""
    step = F.col("step")
    cell = grid_cell(
        F.col("lat"), F.col("lon"), max_km / F.pow(F.lit(_RADIUS_STEP), step)
    )
    # No finer grid can separate cities with identical coordinates, so they count once after step 0.
    occupancy = F.sum(F.when(step == 0, F.col("count")).otherwise(1))
    dense_cells = (
        geocoded_cities.groupBy("lat", "lon")
        .count()
        .withColumn("step", F.explode(F.lit(list(range(_FINEST_STEP)))))
        .groupBy(step, cell)
        .agg(occupancy.alias("occupants"))
        .filter(F.col("occupants") > _DENSE_CELL_THRESHOLD)
    )
    num_levels = aggregate_scalar(dense_cells, F.max(step) + 1) or 0
    return [max_km / _RADIUS_STEP**level for level in range(num_levels, 0, -1)]


def _find_nearest_donors(
    missing_days: DataFrame, donors: DataFrame, radius_km: float
) -> DataFrame:
    origin_coords = (F.col("lat"), F.col("lon"))
    donor_coords = (F.col("donor_lat"), F.col("donor_lon"))
    search_cells = missing_days.withColumn(
        "cell", F.explode(neighbor_cells(*origin_coords, F.lit(radius_km)))
    )
    donor_cells = donors.withColumn("cell", grid_cell(*donor_coords, F.lit(radius_km)))
    distance = F.col("distance_km")
    return (
        skew_join(search_cells, donor_cells, ["event_date", "cell"])
        .withColumn("distance_km", great_circle_km(*origin_coords, *donor_coords))
        .filter(distance <= radius_km)
        .groupBy(*ORIGIN_DAY_KEYS)
        .agg(
            F.max(F.struct((-distance).alias("nearness"), "donor", distance)).alias(
                "best"
            )
        )
        .select(
            *ORIGIN_DAY_KEYS,
            F.col("best.donor.city").alias("donor_city"),
            "best.distance_km",
            "best.donor.weather_severity_score",
        )
    )
