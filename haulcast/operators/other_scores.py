"""Alternative risk scores using point-in-time, forward-filled, destination or forecast weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.frames import aggregate_scalar
from haulcast.functions.scoring import delay_risk_score, risk_bucket
from haulcast.operators.facts import (
    rename_to_shipment_keys,
    city_day_severity,
    with_weather_severity,
    join_origin_weather,
    with_risk_score,
)
from haulcast.operators.hot_keys import skew_join
from haulcast.operators.readings import (
    latest_readings,
    get_latest_run_date,
    extract_weather_readings,
)
from haulcast.schemas import ORIGIN_DAY_KEYS, ROUTE_KEYS, TRIP_KEYS, TIMESTAMP_NTZ


def point_in_time_scores(shipments: DataFrame, responses: DataFrame) -> DataFrame:
    """Score each shipment with the latest reading fetched at or before departure, if any.

    This as-of join unions departures and fetches into one timeline per city and day, with one row
    per distinct timestamp. Each shipment matches at most one reading.
    """
    first_fetch = aggregate_scalar(responses, F.min("fetched_at").cast("string"))
    departures = shipments.filter(
        F.col("event_timestamp") >= F.lit(first_fetch).cast(TIMESTAMP_NTZ)
    )
    join_keys = [*ORIGIN_DAY_KEYS, "event_timestamp"]
    fetches = rename_to_shipment_keys(
        with_weather_severity(extract_weather_readings(responses))
    ).select(
        *ORIGIN_DAY_KEYS,
        F.col("fetched_at").alias("event_timestamp"),
        F.struct("response_id", "weather_severity_score").alias("reading"),
    )
    as_of_window = Window.partitionBy(*ORIGIN_DAY_KEYS).orderBy("event_timestamp")
    as_of_readings = (
        fetches.unionByName(departures.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.max("reading").alias("reading"),
            F.bool_or(F.isnull("reading")).alias("departure"),
        )
        .withColumn("reading", F.last("reading", ignorenulls=True).over(as_of_window))
        .filter(F.col("departure") & F.col("reading").isNotNull())
        .select(*join_keys, "reading.*")
    )
    return with_risk_score(skew_join(departures, as_of_readings, join_keys)).select(
        *TRIP_KEYS,
        "origin",
        "delay_minutes",
        "response_id",
        "weather_severity_score",
        "delay_risk_score",
    )


def last_known_weather_scores(
    shipments: DataFrame, weather: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Score every shipment once, with its origin's latest weather up to ``max_age_days`` old.

    Weather is forward-filled over missing days so that the lookup is a plain equi-join.
    """
    next_date = F.lead("weather_date").over(
        Window.partitionBy("city").orderBy("weather_date")
    )
    fill_days = F.least(F.datediff(next_date, "weather_date") - 1, F.lit(max_age_days))
    filled_weather = (
        city_day_severity(weather)
        .withColumn("reach", fill_days)
        .withColumn("weather_age_days", F.explode(F.sequence(F.lit(0), "reach")))
        .withColumn("weather_date", F.date_add("weather_date", "weather_age_days"))
    )
    return with_risk_score(
        join_origin_weather(shipments, filled_weather, "left")
    ).select(
        *TRIP_KEYS,
        "event_date",
        "origin",
        "weather_age_days",
        "weather_severity_score",
        "delay_risk_score",
    )


def score_with_destination_weather(
    shipments: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the origin-only score and one using the max of origin and destination severity."""
    severity = city_day_severity(weather)
    enriched = shipments
    for endpoint, how in zip(ROUTE_KEYS, ("inner", "left")):
        endpoint_severity = severity.toDF(
            endpoint, "event_date", f"{endpoint}_severity"
        )
        enriched = skew_join(enriched, endpoint_severity, [endpoint, "event_date"], how)
    difficulty = F.col("route_difficulty_index")
    max_severity = F.greatest("origin_severity", "destination_severity")
    return enriched.select(
        *TRIP_KEYS,
        *ROUTE_KEYS,
        "origin_severity",
        "destination_severity",
        delay_risk_score(F.col("origin_severity"), difficulty).alias("origin_score"),
        delay_risk_score(max_severity, difficulty).alias("both_ends_score"),
    )


def forecast_route_risk(routes: DataFrame, responses: DataFrame) -> DataFrame:
    """Score each catalog route for the latest run date, using its origin's latest forecast."""
    run_date = F.lit(get_latest_run_date(responses))
    forecasts = latest_readings(
        extract_weather_readings(responses).filter(F.col("weather_date") == run_date)
    )
    score = delay_risk_score(F.col("weather_severity_score"), F.col("difficulty"))
    return skew_join(
        routes, rename_to_shipment_keys(with_weather_severity(forecasts)), ["origin"]
    ).select(
        "route_id",
        *ROUTE_KEYS,
        F.col("event_date").alias("outlook_date"),
        "weather_severity_score",
        score.alias("delay_risk_score"),
        risk_bucket(score).alias("risk_bucket"),
    )
