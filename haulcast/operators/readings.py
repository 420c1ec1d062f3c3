"""Parse raw weather API responses into daily readings."""

import math
from datetime import date
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.frames import aggregate_scalar, with_expensive_columns
from haulcast.functions.csv_text import strict_cast
from haulcast.functions.weather_api import API_MEASURE_FIELDS, parse_weather_json
from haulcast.operators.facts import fill_missing_weather
from haulcast.operators.hot_keys import skew_join, get_latest_per_key
from haulcast.schemas import CITY_DAY_KEYS, DATE, WEATHER_MEASURES, RESPONSES_SCHEMA

HTTP_OK = 200
# Sort order for selecting the latest response or reading when deduplicating.
FETCH_ORDER = ("fetched_at", "response_id")
_RESPONSE_KEYS = ("response_id", "run_date", "city", "fetched_at")


def get_latest_run_date(responses: DataFrame) -> date | None:
    """Return the latest run date, or None if there are no runs."""
    return aggregate_scalar(responses, F.max("run_date"))


def list_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates in ascending order."""
    return sorted(
        row.run_date for row in responses.select("run_date").distinct().collect()
    )


def filter_responses_by_run(responses: DataFrame, run_date: date | None) -> DataFrame:
    """Return the responses for the given run date."""
    return responses.filter(F.col("run_date") == F.lit(run_date))


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200, without validating the body."""
    return responses.filter(F.col("status_code") == HTTP_OK)


def is_usable() -> Column:
    """Return a predicate for parsed responses that contain valid readings."""
    return F.col("outcome") == "ok"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse distinct responses into an ``outcome`` and arrays of ``weather_date`` and each measure.

    The outcome is the first matching case:

    * ``no_answer``: the status code is null.
    * ``rejected``: the status code is not 200.
    * ``invalid_json``: the body is not a single complete JSON object.
    * ``malformed``: a date is invalid, duplicated, or has no numeric or null entry for a measure.
    * ``empty``: there are no dates.
    * ``ok``.
    """
    return _with_outcomes(responses.select(*RESPONSES_SCHEMA.names).distinct())


def build_request_log(raw_responses: DataFrame) -> DataFrame:
    """Return each request's attempt number, status code and ``day_count`` (0 if unusable)."""
    day_count = (
        F.when(is_usable(), F.size("weather_date")).otherwise(0).alias("day_count")
    )
    request_columns = ("run_date", "city", "attempt_no", "response_id", "status_code")
    return _with_outcomes(raw_responses).select(*request_columns, day_count)


def _with_outcomes(responses: DataFrame) -> DataFrame:
    status = F.col("status_code")
    parsed = with_expensive_columns(
        responses, daily=F.when(status == HTTP_OK, parse_weather_json(F.col("body")))
    )
    day_count = F.coalesce(F.array_size("daily.time"), F.lit(0))
    measures = {
        name: F.slice(F.coalesce(f"daily.{api_field}", F.array()), 1, day_count)
        for name, api_field in API_MEASURE_FIELDS.items()
    }
    dates = F.transform("daily.time", lambda text: strict_cast(text, DATE))
    aligned = with_expensive_columns(parsed, weather_date=dates, **measures)

    malformed_conditions = [
        F.col("weather_date").isNull(),
        F.size(F.array_distinct(F.array_compact("weather_date"))) < day_count,
        *[
            (F.size(name) < day_count) | F.array_contains(name, math.nan)
            for name in WEATHER_MEASURES
        ],
    ]
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "rejected")
        .when(F.col("daily").isNull(), "invalid_json")
        .when(reduce(or_, malformed_conditions), "malformed")
        .when(day_count == 0, "empty")
        .otherwise("ok")
    )
    return aligned.withColumn("outcome", outcome).drop("daily")


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the unusable responses, with ``city_skipped`` set if the city has no usable one."""
    covered_cities = (
        parsed.filter(is_usable())
        .select("city", F.lit(True).alias("is_served"))
        .distinct()
    )
    return skew_join(
        parsed.filter(~is_usable()), covered_cities, ["city"], "left"
    ).select(
        *RESPONSES_SCHEMA.names, "outcome", F.isnull("is_served").alias("city_skipped")
    )


def explode_daily_weather(parsed: DataFrame) -> DataFrame:
    """Explode each usable response into one reading per date.

    Null measures are filled with 0.0 and counted per reading in ``filled_values``.
    """
    null_count = reduce(
        add, [F.col(name).isNull().cast("int") for name in WEATHER_MEASURES]
    )
    return (
        parsed.filter(is_usable())
        .select(
            *_RESPONSE_KEYS, F.inline(F.arrays_zip("weather_date", *WEATHER_MEASURES))
        )
        .withColumn("filled_values", null_count)
        .transform(fill_missing_weather)
    )


def extract_weather_readings(responses: DataFrame) -> DataFrame:
    """Extract all daily readings from the raw ``responses``."""
    return explode_daily_weather(
        parse_responses(filter_successful_responses(responses))
    )


def get_latest_response_readings(parsed: DataFrame) -> DataFrame:
    """Return the readings from each city's latest usable response."""
    usable = parsed.filter(is_usable()).drop("body")
    return explode_daily_weather(get_latest_per_key(usable, ["city"], FETCH_ORDER))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each city and day."""
    return get_latest_per_key(readings, CITY_DAY_KEYS, FETCH_ORDER)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, day count and null count (both counts are 0 if unusable)."""
    null_count = reduce(
        add, [F.size(name) - F.size(F.array_compact(name)) for name in WEATHER_MEASURES]
    )
    return parse_responses(responses).select(
        "response_id",
        "run_date",
        "city",
        "status_code",
        "outcome",
        F.when(is_usable(), F.size("weather_date")).otherwise(0).alias("day_count"),
        F.when(is_usable(), null_count).otherwise(0).alias("null_values"),
    )


def find_cities_to_refetch(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the cities with no readings in the latest run, including those not requested."""
    latest_run_date = F.lit(get_latest_run_date(responses)).cast("date")
    is_latest_run = F.col("run_date") == latest_run_date
    history = (
        parse_responses(responses)
        .groupBy("city")
        .agg(
            F.count_if(is_latest_run).alias("attempts"),
            F.max(F.when(is_latest_run, F.struct(*FETCH_ORDER, "status_code"))).alias(
                "last_attempt"
            ),
            F.max(F.when(is_usable(), F.col("run_date"))).alias("last_good_run"),
        )
    )
    return (
        cities.join(history, "city", "left")
        .filter(
            F.col("last_good_run").isNull() | (F.col("last_good_run") < latest_run_date)
        )
        .select(
            "city",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last_attempt.status_code").alias("last_status_code"),
            "last_good_run",
        )
    )
