"""Forecast accuracy and revision history of each city-day's weather across fetches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.scoring import weather_severity
from haulcast.functions.wall_time import MINUTE, time_slot
from haulcast.operators.hot_keys import HotGroups, running_total
from haulcast.operators.readings import FETCH_ORDER, extract_weather_readings
from haulcast.schemas import CITY_DAY_KEYS, WEATHER_MEASURES
from haulcast.workspace import ScratchFolder


def compute_forecast_accuracy(readings: DataFrame) -> DataFrame:
    """Build a severity confusion matrix: first same-day forecast vs. last reading after the day."""
    reading = F.struct(*FETCH_ORDER, "precipitation_mm", "max_wind_kmh")
    run_date = F.col("run_date")
    weather_date = F.col("weather_date")

    def severity(reading_col: str) -> Column:
        rain = F.col(f"{reading_col}.precipitation_mm")
        wind = F.col(f"{reading_col}.max_wind_kmh")
        return weather_severity(rain, wind).alias(f"{reading_col}_severity")

    def mean_absolute_error(measure: str) -> Column:
        return F.avg(F.abs(F.col(f"forecast.{measure}") - F.col(f"final.{measure}")))

    return (
        readings.groupBy(*CITY_DAY_KEYS)
        .agg(
            F.min(F.when(run_date == weather_date, reading)).alias("forecast"),
            F.max(F.when(run_date > weather_date, reading)).alias("final"),
        )
        .dropna(subset=["forecast", "final"])
        .groupBy(severity("forecast"), severity("final"))
        .agg(
            F.count("*").alias("city_days"),
            mean_absolute_error("precipitation_mm").alias("rain_error_mm"),
            mean_absolute_error("max_wind_kmh").alias("wind_error_kmh"),
        )
    )


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city-day's weather.

    Each version is valid from its fetch time until the next version's. Hot cities have too many
    readings per day to sort in one task, so they are versioned per minute and then merged.
    """
    hot_cities = HotGroups(
        responses, ["city"], ScratchFolder(responses.sparkSession, "table")
    )
    regular_responses, hot_responses = hot_cities.split(responses)
    regular_versions = _versions(
        extract_weather_readings(regular_responses), CITY_DAY_KEYS
    )
    hot_readings = extract_weather_readings(hot_responses).withColumn(
        "minute", time_slot(F.col("fetched_at"), MINUTE)
    )
    hot_versions = _merge_versions_across_minutes(
        _versions(hot_readings, [*CITY_DAY_KEYS, "minute"])
    )
    return regular_versions.union(hot_versions.select(*regular_versions.columns))


def _versions(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate readings per key, then add version numbers and validity ranges."""
    fetch_window = Window.partitionBy(*keys).orderBy(*FETCH_ORDER)
    values = F.struct(*WEATHER_MEASURES)
    return (
        readings.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(fetch_window))
        )
        .filter(~F.col("unchanged"))
        .select(
            *keys,
            F.row_number().over(fetch_window).alias("version_no"),
            *WEATHER_MEASURES,
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(fetch_window).alias("valid_to"),
        )
    )


def _merge_versions_across_minutes(versions: DataFrame) -> DataFrame:
    """Merge versions that are unchanged across a minute boundary and renumber per city-day."""
    values = F.struct(*WEATHER_MEASURES)
    is_continuation = F.col("continues")
    new_version_count = F.col("opened")
    city_day_window = Window.partitionBy(*CITY_DAY_KEYS)
    later_minutes_window = city_day_window.orderBy(F.desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_values = F.lag("last_values").over(city_day_window.orderBy("minute"))
    first_change_at = F.when(is_continuation, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    minute_boundaries = (
        versions.groupBy(*CITY_DAY_KEYS, "minute")
        .agg(
            F.count("*").alias("versions"),
            F.min_by(values, "version_no").alias("first_values"),
            F.max_by(values, "version_no").alias("last_values"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
        .withColumn("continues", F.col("first_values").eqNullSafe(previous_values))
        .withColumn("opened", F.col("versions") - is_continuation.cast("int"))
        .select(
            *CITY_DAY_KEYS,
            "minute",
            is_continuation,
            (
                running_total(new_version_count, CITY_DAY_KEYS, ["minute"])
                - F.col("versions")
            ).alias("shift"),
            F.min(first_change_at).over(later_minutes_window).alias("next_change"),
        )
    )
    return (
        versions.join(minute_boundaries, [*CITY_DAY_KEYS, "minute"])
        .filter(~is_continuation | (F.col("version_no") > 1))
        .withColumns(
            {
                "version_no": (F.col("version_no") + F.col("shift")).cast("int"),
                "valid_to": F.coalesce("valid_to", "next_change"),
            }
        )
    )
