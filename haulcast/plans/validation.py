"""Validate the risk score against recorded delays and evaluate alternative score designs."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators import correlations, resampling, score_review, validation
from haulcast.plans.scoring import read_facts
from haulcast.sources.tables import InputTables

__all__ = [
    "bootstrap_weather_gain",
    "bucket_cut_search",
    "delay_regression_band",
    "delay_regression_line",
    "feature_correlation_matrix",
    "feature_correlations",
    "feature_rank_correlations",
    "risk_bucket_stats",
    "scatter_stratified_sample",
    "score_delay_scatter",
    "score_threshold_curve",
    "score_weight_backtest",
    "score_weight_comparison",
    "weather_lag_correlations",
    "weekly_score_drift",
]


def risk_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean delay and delay rate per bucket to check that delay rises with risk."""
    return validation.risk_bucket_stats(read_facts(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the score and its two components by their correlation with delay."""
    return validation.rank_features(
        validation.feature_correlations(read_facts(spark, data_dir))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of delay, the score, its components and raw weather measures."""
    return correlations.correlation_matrix(read_facts(spark, data_dir))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's rank correlation with delay, so breakdown outliers don't dominate."""
    return correlations.rank_correlations(read_facts(spark, data_dir))


def weather_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate shipment delay with weather lagged by up to a week."""
    tables = InputTables(spark, data_dir)
    return correlations.lag_correlations(tables.shipments, tables.weather)


def delay_regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of delay on score per origin and overall (null origin)."""
    return validation.fit_delay_regression_by(read_facts(spark, data_dir), "origin")


def delay_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regression of delay on score and its 95% confidence band at 100 points."""
    return validation.compute_confidence_band(read_facts(spark, data_dir))


def score_delay_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per (score, delay) point, giving a result small enough to plot."""
    return validation.compute_scatter_density(read_facts(spark, data_dir))


def scatter_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 1,000 facts per risk bucket for the scatter plot."""
    return resampling.stratified_sample(read_facts(spark, data_dir))


def score_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather and route difficulty weightings, in steps of 10%, by correlation with delay."""
    return score_review.compare_weights(read_facts(spark, data_dir))


def score_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: tune weights on all earlier weeks and evaluate on the next."""
    return score_review.backtest_weights(read_facts(spark, data_dir))


def bootstrap_weather_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much weather improves on route difficulty alone, with bootstrap intervals."""
    return resampling.bootstrap_weather_gain(read_facts(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the score as a significant-delay classifier: confusion counts per threshold and AUC."""
    return score_review.threshold_curve(read_facts(spark, data_dir))


def bucket_cut_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every split of the score into three buckets by explained delay variance."""
    return score_review.search_bucket_thresholds(read_facts(spark, data_dir))


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the score's distribution and in how well it tracks delay."""
    return score_review.weekly_drift(read_facts(spark, data_dir))
