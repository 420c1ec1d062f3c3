"""Build the scored fact table from shipments and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.scoring import (
    CURRENT_WEIGHTS,
    SEVERITY_THRESHOLDS,
    ScoreWeights,
    SeverityThreshold,
    delay_risk_score,
    is_delayed,
    risk_bucket,
    weather_severity,
)
from haulcast.operators.hot_keys import skew_join
from haulcast.schemas import (
    CITY_DAY_KEYS,
    FACT_SCHEMA,
    WEATHER_MEASURES,
    ORIGIN_DAY_KEYS,
)


def fill_missing_weather(weather: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null weather measures with ``value``. Unlike ``fillna``, this preserves NaN."""
    return weather.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name in WEATHER_MEASURES}
    )


def with_weather_severity(
    weather: DataFrame, thresholds: Sequence[SeverityThreshold] = SEVERITY_THRESHOLDS
) -> DataFrame:
    """Add ``weather_severity_score``."""
    severity = weather_severity(
        F.col("precipitation_mm"), F.col("max_wind_kmh"), thresholds
    )
    return weather.withColumn("weather_severity_score", severity)


def city_day_severity(weather: DataFrame) -> DataFrame:
    """Return one ``weather_severity_score`` per city and day, taking the max of any duplicates."""
    return (
        with_weather_severity(weather.dropna(subset=CITY_DAY_KEYS))
        .groupBy(*CITY_DAY_KEYS)
        .agg(F.max("weather_severity_score").alias("weather_severity_score"))
    )


def rename_to_shipment_keys(weather: DataFrame) -> DataFrame:
    """Rename the weather city and date columns to match the shipment join keys."""
    return weather.withColumnsRenamed(dict(zip(CITY_DAY_KEYS, ORIGIN_DAY_KEYS)))


def rename_to_weather_keys(shipments: DataFrame) -> DataFrame:
    """Rename the shipment origin and date columns to match the weather join keys."""
    return shipments.withColumnsRenamed(dict(zip(ORIGIN_DAY_KEYS, CITY_DAY_KEYS)))


def join_origin_weather(
    shipments: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each shipment to every weather row that exactly matches its origin and date."""
    return skew_join(shipments, rename_to_shipment_keys(weather), ORIGIN_DAY_KEYS, how)


def with_risk_score(
    df: DataFrame, weights: ScoreWeights = CURRENT_WEIGHTS
) -> DataFrame:
    """Add or replace ``delay_risk_score``."""
    severity = F.col("weather_severity_score")
    difficulty = F.col("route_difficulty_index")
    return df.withColumn(
        "delay_risk_score", delay_risk_score(severity, difficulty, weights)
    )


def with_risk_labels(facts: DataFrame) -> DataFrame:
    """Add the non-null ``risk_bucket`` and ``is_delayed`` columns."""
    return facts.withColumns(
        {
            "risk_bucket": risk_bucket(F.col("delay_risk_score")),
            "is_delayed": is_delayed(F.col("delay_minutes")),
        }
    )


def score_shipments(
    shipments: DataFrame,
    weather: DataFrame,
    weights: ScoreWeights = CURRENT_WEIGHTS,
    thresholds: Sequence[SeverityThreshold] = SEVERITY_THRESHOLDS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join shipments to weather and score them, keeping all columns from both sides.

    A shipment appears once per weather row matching its origin and date. Unmatched shipments are
    dropped, or kept with a null severity if ``keep_unmatched`` is set.
    """
    how = "left" if keep_unmatched else "inner"
    joined = join_origin_weather(
        shipments, with_weather_severity(weather, thresholds), how
    )
    return with_risk_score(joined, weights)


def project_fact(facts: DataFrame) -> DataFrame:
    """Select the nine published columns in schema order."""
    return facts.select(*FACT_SCHEMA.names)


def build_fact(
    shipments: DataFrame, weather: DataFrame, weights: ScoreWeights = CURRENT_WEIGHTS
) -> DataFrame:
    """Build the fact table published to the silver and gold layers."""
    return project_fact(score_shipments(shipments, weather, weights))


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct fact row in two snapshots, as ``rows_before`` and ``rows_after``."""
    tagged_before, tagged_after = (
        project_fact(facts).withColumn("is_later", F.lit(is_later))
        for facts, is_later in ((before, False), (after, True))
    )
    counts = [
        F.count_if(~F.col("is_later")).alias("rows_before"),
        F.count_if("is_later").alias("rows_after"),
    ]
    return tagged_before.union(tagged_after).groupBy(*FACT_SCHEMA.names).agg(*counts)
