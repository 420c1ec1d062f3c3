"""Diagnostics for shipments dropped or duplicated by the weather join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.facts import (
    rename_to_weather_keys,
    rename_to_shipment_keys,
    with_weather_severity,
    join_origin_weather,
)
from haulcast.operators.hot_keys import skew_join
from haulcast.schemas import CITY_DAY_KEYS, WEATHER_MEASURES, ORIGIN_DAY_KEYS, TRIP_KEYS


def reconcile_layers(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the shipments matched, dropped and duplicated by the weather join for each day.

    Both sides are pre-aggregated by city and day to avoid building the fact table.
    """
    weather_counts = weather.groupBy(*CITY_DAY_KEYS).agg(
        F.count("*").alias("weather_rows")
    )
    row_count = F.col("shipment_rows")
    fanout = F.coalesce("weather_rows", F.lit(0))
    matched_rows = F.sum(F.when(fanout > 0, row_count).otherwise(0))
    fact_rows = F.sum(row_count * fanout)
    return (
        _count_shipments_per_city_day(shipments)
        .join(weather_counts, list(CITY_DAY_KEYS), "left")
        .groupBy(F.col("weather_date").alias("event_date"))
        .agg(
            F.sum(row_count).alias("shipment_rows"),
            matched_rows.alias("matched_rows"),
            (F.sum(row_count) - matched_rows).alias("dropped_rows"),
            fact_rows.alias("fact_rows"),
            (fact_rows - matched_rows).alias("surplus_rows"),
        )
    )


def shipments_without_weather(
    shipments: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return shipments dropped by the weather join, each with the first applicable ``reason``."""
    date_ranges = weather.groupBy("city").agg(
        F.min("weather_date").alias("first_day"),
        F.max("weather_date").alias("last_day"),
    )
    known_origins = (
        cities.select("city", F.lit(True).alias("is_known"))
        .distinct()
        .join(date_ranges, "city", "left")
        .withColumnRenamed("city", "origin")
    )
    day = F.col("event_date")
    reason = (
        F.when(F.col("origin").isNull() | day.isNull(), "missing_key")
        .when(F.col("is_known").isNull(), "unknown_city")
        .when(F.col("first_day").isNull(), "no_weather")
        .when(~day.between(F.col("first_day"), F.col("last_day")), "outside_range")
        .otherwise("gap")
    )
    unmatched = join_origin_weather(
        shipments, weather.select(*CITY_DAY_KEYS).distinct(), "left_anti"
    )
    return skew_join(unmatched, known_origins, ["origin"], "left").select(
        *TRIP_KEYS, day, "origin", reason.alias("reason")
    )


def find_origin_days_without_weather(
    shipments: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the distinct origin-days that have shipments but no weather."""
    shipment_keys = shipments.select(*ORIGIN_DAY_KEYS).dropna().distinct()
    weather_keys = rename_to_shipment_keys(weather).select(*ORIGIN_DAY_KEYS).distinct()
    return shipment_keys.join(weather_keys, list(ORIGIN_DAY_KEYS), "left_anti")


def find_duplicate_weather_days(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Report duplicate city-days, whether their readings conflict, and the fact rows they add."""
    weather_rows = F.col("weather_rows")
    duplicates = (
        with_weather_severity(
            weather.dropna(subset=CITY_DAY_KEYS)
            .groupBy(*CITY_DAY_KEYS, *WEATHER_MEASURES)
            .count()
        )
        .groupBy(*CITY_DAY_KEYS)
        .agg(
            F.sum("count").alias("weather_rows"),
            F.count("*").alias("distinct_readings"),
            F.min("weather_severity_score").alias("min_severity"),
            F.max("weather_severity_score").alias("max_severity"),
        )
        .filter(weather_rows > 1)
    )
    return (
        duplicates.join(
            _count_shipments_per_city_day(shipments), list(CITY_DAY_KEYS), "left"
        )
        .fillna(0, ["shipment_rows"])
        .withColumn("surplus_facts", F.col("shipment_rows") * (weather_rows - 1))
    )


def find_weather_gaps(
    shipments: DataFrame, weather: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find each city's consecutive days without weather, within the weather table's date range."""
    day = F.col("weather_date")
    is_stored = F.col("is_stored")
    first_day, last_day = (
        F.lit(bound).cast("date")
        for bound in weather.agg(F.min(day), F.max(day)).first()
    )
    # A gap ends at the next day with weather. A sentinel day per city closes any trailing gap.
    gap_boundaries = (
        weather.select(*CITY_DAY_KEYS)
        .union(cities.select("city", F.date_add(last_day, 1)))
        .filter(day.isNotNull())
    )
    departures = (
        rename_to_weather_keys(shipments)
        .select(*CITY_DAY_KEYS)
        .filter(day.between(first_day, last_day))
    )
    preceding_window = (
        Window.partitionBy("city")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_after_last_reading = F.date_add(
        F.max(F.when(is_stored, day)).over(preceding_window), 1
    )
    return (
        gap_boundaries.withColumn("is_stored", F.lit(True))
        .union(departures.withColumn("is_stored", F.lit(False)))
        .groupBy(*CITY_DAY_KEYS)
        .agg(
            F.bool_or(is_stored).alias("is_stored"),
            F.count_if(~is_stored).alias("shipment_rows"),
        )
        .withColumn("gap_start", F.coalesce(day_after_last_reading, first_day))
        .groupBy("city", "gap_start")
        .agg(
            F.date_sub(F.max(day), 1).alias("gap_end"),
            F.datediff(F.max(day), "gap_start").alias("gap_days"),
            F.sum(F.when(is_stored, 0).otherwise(F.col("shipment_rows"))).alias(
                "shipment_rows"
            ),
        )
        .filter(F.col("gap_days") > 0)
        .join(cities, "city", "left_semi")
    )


def _count_shipments_per_city_day(shipments: DataFrame) -> DataFrame:
    return (
        rename_to_weather_keys(shipments)
        .groupBy(*CITY_DAY_KEYS)
        .agg(F.count("*").alias("shipment_rows"))
    )
