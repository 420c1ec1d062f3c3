"""Tuning of the rain and wind severity thresholds from recorded delays.

Thresholds are integers from 0 to 100, so facts can be bucketed by how many candidate thresholds
their rain and wind exceed. Spark aggregates the facts into a grid of at most 102 by 102 cells, on
which any set of thresholds can be evaluated without another pass.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.frames import create_dataframe
from haulcast.functions.scoring import SEVERITY_THRESHOLDS
from haulcast.functions.statistics import delay_summary_aggregates
from haulcast.schemas import DOUBLE, INT, build_schema

MAX_THRESHOLD = 100
_MIN_GAIN = 1e-12
_TUNED_THRESHOLDS_SCHEMA = build_schema(
    severity_level=INT,
    rain_limit_mm=INT,
    wind_limit_kmh=INT,
    default_correlation=DOUBLE,
    tuned_correlation=DOUBLE,
)


def tune_severity_thresholds(facts: DataFrame) -> DataFrame:
    """Find thresholds whose severity-delay correlation is at least as high as the defaults'.

    Hill climbing starts from the defaults and applies the best single-threshold change until the
    correlation stops improving.
    """
    grid = _ThresholdGrid(facts)
    levels, *defaults = zip(*SEVERITY_THRESHOLDS)
    thresholds = np.array(defaults)
    default_corr = tuned_corr = grid.correlation(thresholds)
    while math.isfinite(tuned_corr):
        candidate = max(_iter_neighbor_thresholds(thresholds), key=grid.correlation)
        if grid.correlation(candidate) <= tuned_corr + _MIN_GAIN:
            break
        thresholds, tuned_corr = candidate, grid.correlation(candidate)
    correlations = (
        (default_corr, tuned_corr) if math.isfinite(default_corr) else (None, None)
    )
    rows = [
        (*threshold, *correlations) for threshold in zip(levels, *thresholds.tolist())
    ]
    return create_dataframe(facts.sparkSession, rows, _TUNED_THRESHOLDS_SCHEMA)


class _ThresholdGrid:
    """Delay statistics bucketed by how many candidate thresholds rain and wind exceed."""

    def __init__(self, facts: DataFrame) -> None:
        cells = (
            facts.dropna(subset="delay_minutes")
            .groupBy(
                _count_exceeded_thresholds(F.col("precipitation_mm")).alias("rain"),
                _count_exceeded_thresholds(F.col("max_wind_kmh")).alias("wind"),
            )
            .agg(*delay_summary_aggregates())
            .toArrow()
            .sort_by([("rain", "ascending"), ("wind", "ascending")])
            .to_pandas()
        )
        self._rain = cells.rain.to_numpy()
        self._wind = cells.wind.to_numpy()
        self._counts = cells.delay_count.to_numpy(float)
        mean = cells.delay_sum.sum() / max(self._counts.sum(), 1)
        self._surplus = cells.delay_sum.to_numpy() - self._counts * mean
        delay_varies = cells.min_delay.min() < cells.max_delay.max()
        total_sum_of_squares = cells.delay_squares.sum() - cells.delay_sum.sum() * mean
        self._delay_variation = total_sum_of_squares if delay_varies else 0.0

    def correlation(self, thresholds: np.ndarray) -> float:
        """Return Pearson's r of delay and severity under ``thresholds``, or -inf if undefined."""
        by_rain, by_wind = (
            np.searchsorted(row, np.arange(MAX_THRESHOLD + 2)) for row in thresholds
        )
        severity = np.maximum(by_rain[self._rain], by_wind[self._wind])
        if self._delay_variation <= 0 or severity.min() == severity.max():
            return -math.inf
        centred_severity = severity - severity @ self._counts / self._counts.sum()
        denominator = math.sqrt(
            centred_severity**2 @ self._counts * self._delay_variation
        )
        return float(centred_severity @ self._surplus / denominator)


def _count_exceeded_thresholds(measure: Column) -> Column:
    """Count the integers from 0 to 100 that ``measure`` exceeds: none for null, all for NaN."""
    return F.ceil(F.least(F.greatest(measure, F.lit(0)), F.lit(MAX_THRESHOLD + 1)))


def _iter_neighbor_thresholds(thresholds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every single-value change that keeps each measure's thresholds strictly increasing."""
    bounds = np.pad(
        thresholds, [(0, 0), (1, 1)], constant_values=(-1, MAX_THRESHOLD + 1)
    )
    for measure, level in np.ndindex(thresholds.shape):
        for value in range(bounds[measure, level] + 1, bounds[measure, level + 2]):
            neighbor = thresholds.copy()
            neighbor[measure, level] = value
            yield neighbor
