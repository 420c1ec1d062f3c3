"""Business rules for weather severity, delay risk, risk buckets and delay classification."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulcast.functions.numbers import round_score


class SeverityThreshold(NamedTuple):
    """A day reaches ``level`` when either rain or wind strictly exceeds its threshold."""

    level: int
    rain_mm: float
    wind_kmh: float


class ScoreWeights(NamedTuple):
    """Weights of weather severity and route difficulty in the risk score."""

    weather: float
    route: float


MIN_SEVERITY = 1
# Rain (mm) and wind (km/h) thresholds for each severity level above the minimum.
SEVERITY_THRESHOLDS = (
    SeverityThreshold(2, 0, 15),
    SeverityThreshold(3, 5, 25),
    SeverityThreshold(4, 10, 40),
    SeverityThreshold(5, 20, 60),
)
SEVERITY_LEVELS = (1, 2, 3, 4, 5)
DIFFICULTY_GRADES = (1, 2, 3, 4, 5)

# The current weights and the legacy weights they replaced.
CURRENT_WEIGHTS = ScoreWeights(weather=0.2, route=0.8)
LEGACY_WEIGHTS = ScoreWeights(weather=0.6, route=0.4)

# Risk bucket labels, and the inclusive lower bounds of the medium and high buckets.
RISK_BUCKETS = ("1 - Low Risk", "2 - Medium Risk", "3 - High Risk")
RISK_THRESHOLDS = (2.5, 3.8)

SIGNIFICANT_DELAY_MINUTES = 15


def weather_severity(
    rain: Column,
    wind: Column,
    thresholds: Sequence[SeverityThreshold] = SEVERITY_THRESHOLDS,
) -> Column:
    """Return the highest level rain or wind reaches. Null exceeds no threshold; NaN exceeds all."""
    matched_levels = [
        F.when(
            (rain > threshold.rain_mm) | (wind > threshold.wind_kmh), threshold.level
        )
        for threshold in thresholds
    ]
    return F.greatest(F.lit(MIN_SEVERITY), *matched_levels)


def delay_risk_score(
    severity: Column, difficulty: Column, weights: ScoreWeights = CURRENT_WEIGHTS
) -> Column:
    """Compute the weighted sum of two integer grades to two decimals; null if either is null."""
    weather_pct, route_pct = (Decimal(str(weight)) * 100 for weight in weights)
    if weather_pct % 1 or route_pct % 1:
        return round_score(severity * weights.weather + difficulty * weights.route)
    # Integer percentages give at most two decimal places, which avoids per-row decimal rounding.
    return (
        severity.cast("long") * int(weather_pct)
        + difficulty.cast("long") * int(route_pct)
    ) / 100


def risk_bucket(
    score: Column, thresholds: tuple[float, float] = RISK_THRESHOLDS
) -> Column:
    """Map a score to its risk bucket label. A null score is treated as high risk."""
    cases = [
        F.when(score < threshold, label)
        for threshold, label in zip(thresholds, RISK_BUCKETS)
    ]
    return F.coalesce(*cases, F.lit(RISK_BUCKETS[-1]))


def is_delayed(delay: Column, threshold: int = SIGNIFICANT_DELAY_MINUTES) -> Column:
    """Check whether a delay strictly exceeds the threshold. Return false for null."""
    return delay.isNotNull() & (delay > threshold)
