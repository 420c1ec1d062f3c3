"""Validate the risk score against recorded delays using buckets, correlations and regression.

Functions accept facts from any source: freshly scored, or read from the silver or gold layer.
"""

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.numbers import round_report
from haulcast.functions.scoring import is_delayed, risk_bucket
from haulcast.functions.statistics import (
    delay_summary_aggregates,
    pearson,
    profile_correlation,
    mean_delay_from_summaries,
    has_multiple_values,
)
from haulcast.workspace import materialize

SCORE_FEATURES = (
    "delay_risk_score",
    "weather_severity_score",
    "route_difficulty_index",
)


def drop_missing_score_or_delay(facts: DataFrame) -> DataFrame:
    """Drop facts with a null risk score or a null delay."""
    return facts.filter(
        F.col("delay_risk_score").isNotNull() & F.col("delay_minutes").isNotNull()
    )


def build_score_profiles(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delay statistics by ``keys`` and ``score``. Grades 1-5 yield 21 distinct scores."""
    score = F.col("delay_risk_score").alias("score")
    return (
        drop_missing_score_or_delay(facts)
        .groupBy(*keys, score)
        .agg(*delay_summary_aggregates())
    )


def record_count(facts: DataFrame) -> DataFrame:
    """Return the fact count as a single-row DataFrame."""
    return facts.agg(F.count("*").alias("record_count"))


def risk_bucket_stats(facts: DataFrame) -> DataFrame:
    """Return the non-null shipment ID count, mean delay and delay rate per bucket, low to high."""
    return _compute_bucket_stats(_aggregate_facts(facts, "delay_risk_score")).orderBy(
        "risk_bucket"
    )


def compute_bucket_transitions(facts: DataFrame, old_score_col: str) -> DataFrame:
    """Return the fact count and mean delay for each pair of old and current risk buckets."""
    return facts.groupBy(
        risk_bucket(F.col(old_score_col)).alias("old_bucket"),
        risk_bucket(F.col("delay_risk_score")).alias("new_bucket"),
    ).agg(
        F.count("*").alias("fact_count"), F.avg("delay_minutes").alias("avg_delay_mins")
    )


def feature_correlations(
    facts: DataFrame,
    features: Sequence[str] = SCORE_FEATURES,
    target: str = "delay_minutes",
) -> DataFrame:
    """Return each feature's Pearson correlation with ``target`` (3 decimals, null if undefined)."""
    return _compute_correlations(
        facts, features, lambda feature: pearson(feature, F.col(target))
    )


def rank_features(correlations: DataFrame, tiebreak_col: str = "feature") -> DataFrame:
    """Rank and sort a small DataFrame of correlations in descending order, nulls last."""
    rank_window = Window.orderBy(F.desc_nulls_last("correlation"), tiebreak_col)
    return correlations.withColumn("rank_no", F.row_number().over(rank_window)).orderBy(
        "rank_no"
    )


def fit_delay_regression(facts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of delay on score and return it as a single row."""
    return build_score_profiles(facts).agg(*_regression_aggregates())


def fit_delay_regression_by(facts: DataFrame, key: str) -> DataFrame:
    """Fit one regression per value of ``key``, plus an overall regression with a null key.

    The ``key`` column must not contain nulls. Unlike a rollup, this returns the overall row even
    for empty input. Both aggregations share one shuffle.
    """
    profiles = build_score_profiles(facts, key)
    per_key = profiles.groupBy(key).agg(*_regression_aggregates())
    overall = profiles.agg(*_regression_aggregates())
    return per_key.unionByName(overall, allowMissingColumns=True)


def compute_confidence_band(
    facts: DataFrame, confidence: float = 0.95, num_points: int = 100
) -> DataFrame:
    """Evaluate the regression line and its confidence band at evenly spaced scores.

    Delay variance is higher on harder routes, so the band uses the heteroskedasticity-consistent
    variance (White, Econometrica 1980). A pairs bootstrap converges to the same result, but this
    needs only a single pass. Returns no rows if there are fewer than two distinct scores.
    """

    def global_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy())

    count = F.col("delay_count")
    delay_sum = F.col("delay_sum")
    n = F.col("n")
    sxx = F.col("sxx")
    slope = F.col("slope")
    centered_score = F.col("score") - F.col("mean_score")
    fitted = F.col("mean_delay") + slope * centered_score
    squared_error = (
        F.col("delay_squares") - 2 * fitted * delay_sum + count * fitted * fitted
    )
    regression = (
        build_score_profiles(facts)
        .withColumn("n", global_sum(count))
        .withColumns(
            {
                "mean_score": global_sum(count * F.col("score")) / n,
                "mean_delay": global_sum(delay_sum) / n,
            }
        )
        .withColumn("sxx", global_sum(count * centered_score * centered_score))
        .withColumn("slope", F.try_divide(global_sum(centered_score * delay_sum), sxx))
        .groupBy("n", "mean_score", "mean_delay", "sxx", "slope")
        .agg(
            F.min("score").alias("least"),
            F.max("score").alias("greatest"),
            F.sum(squared_error).alias("error"),
            F.sum(squared_error * centered_score).alias("error_by_offset"),
            F.sum(squared_error * centered_score * centered_score).alias(
                "error_by_square"
            ),
        )
        .filter(F.col("least") < F.col("greatest"))
    )

    fraction = F.col("point_no") / (num_points - 1)
    leverage = centered_score / sxx
    variance = (
        F.col("error") / n / n
        + 2 * leverage * F.col("error_by_offset") / n
        + leverage * leverage * F.col("error_by_square")
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(
        F.greatest(variance, F.lit(0.0))
    )
    return (
        regression.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .withColumn(
            "score", F.col("least") * (1 - fraction) + F.col("greatest") * fraction
        )
        .select(
            "point_no",
            "score",
            fitted.alias("fit"),
            (fitted - margin).alias("lower_bound"),
            (fitted + margin).alias("upper_bound"),
        )
    )


def compute_scatter_density(facts: DataFrame) -> DataFrame:
    """Count the facts at each (score, delay) point of the scatter plot."""
    return (
        drop_missing_score_or_delay(facts)
        .groupBy("delay_risk_score", "delay_minutes")
        .agg(F.count("*").alias("fact_count"))
    )


def build_validation_report(facts: DataFrame) -> DataFrame:
    """Report the count, regression, bucket stats and correlations, one row per item and metric.

    The facts are scanned once, since every metric derives from aggregates per (severity,
    difficulty) pair.
    """

    def unpivot_metrics(df: DataFrame, item: Column, *metric_cols: str) -> DataFrame:
        wide = df.select(
            item.alias("item"), *[F.col(name).cast("double") for name in metric_cols]
        )
        return wide.unpivot("item", list(metric_cols), "metric", "metric_value")

    aggregates = materialize(_aggregate_facts(facts, *SCORE_FEATURES))
    count = aggregates.agg(F.coalesce(F.sum("facts"), F.lit(0)).alias("record_count"))
    scored = aggregates.withColumnRenamed("delay_risk_score", "score").dropna(
        subset="score"
    )
    correlations = _compute_correlations(
        aggregates, SCORE_FEATURES, profile_correlation
    )
    buckets = _compute_bucket_stats(aggregates)
    return (
        unpivot_metrics(count, F.lit("all"), "record_count")
        .union(
            unpivot_metrics(
                scored.agg(*_regression_aggregates()),
                F.lit("all"),
                "slope",
                "intercept",
            )
        )
        .union(unpivot_metrics(buckets, F.col("risk_bucket"), *buckets.columns[1:]))
        .union(unpivot_metrics(correlations, F.col("feature"), "correlation"))
    )


def _aggregate_facts(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count("*").alias("facts"),
        F.count("shipment_id").alias("facts_with_id"),
        F.count_if(is_delayed(F.col("delay_minutes"))).alias("delayed_facts"),
        *delay_summary_aggregates(),
    )


def _compute_bucket_stats(aggregates: DataFrame) -> DataFrame:
    delay_rate = F.sum("delayed_facts") / F.sum("facts")
    return aggregates.groupBy(
        risk_bucket(F.col("delay_risk_score")).alias("risk_bucket")
    ).agg(
        F.sum("facts_with_id").alias("shipment_count"),
        round_report(mean_delay_from_summaries(), 2).alias("avg_delay_mins"),
        round_report(delay_rate * 100, 2).alias("delayed_percentage"),
    )


def _compute_correlations(
    df: DataFrame, features: Sequence[str], corr_fn: Callable[[Column], Column]
) -> DataFrame:
    correlations = [
        round_report(corr_fn(F.col(name)), 3).alias(name) for name in features
    ]
    return df.agg(*correlations).unpivot([], list(features), "feature", "correlation")


def _regression_aggregates() -> list[Column]:
    """Return aggregate expressions that fit a least-squares regression over score profiles."""
    score = F.col("score")
    count = F.col("delay_count")
    n = F.sum(count)
    sum_x = F.sum(count * score)
    sum_y = F.sum("delay_sum")
    sum_xx = F.sum(count * score * score)
    sum_xy = F.sum(score * F.col("delay_sum"))
    slope = F.when(
        has_multiple_values(score),
        F.try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x),
    )
    return [
        F.coalesce(n, F.lit(0)).alias("fact_count"),
        slope.alias("slope"),
        ((sum_y - slope * sum_x) / n).alias("intercept"),
        F.pow(profile_correlation(score), 2).alias("r_squared"),
    ]
