"""Pearson, Spearman and lagged correlations between features and delay."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.frames import create_dataframe
from haulcast.functions.numbers import finite_or_null
from haulcast.functions.statistics import (
    delay_summary_aggregates,
    pearson_from_sums,
    profile_correlation,
)
from haulcast.operators.facts import rename_to_weather_keys, with_weather_severity
from haulcast.operators.hot_keys import skew_join, with_bucketed_running_total
from haulcast.operators.validation import SCORE_FEATURES
from haulcast.schemas import CITY_DAY_KEYS, INT, WEATHER_MEASURES, STRING, build_schema
from haulcast.workspace import materialize

ALL_FEATURES = (*SCORE_FEATURES, *WEATHER_MEASURES)
_RANK_BUCKETS_PER_LOG_UNIT = 1024


def correlation_matrix(
    facts: DataFrame, columns: Sequence[str] = ("delay_minutes", *ALL_FEATURES)
) -> DataFrame:
    """Compute Pearson's r for every ordered column pair, using rows where both are finite.

    Each pair uses a different subset of rows. Pre-aggregating by null pattern, then combining the
    patterns where both columns are present, needs far fewer aggregates than summing per pair.
    """
    values = [F.col(name) for name in columns]
    indices = range(len(columns))
    index_pairs = list(combinations_with_replacement(indices, 2))
    null_pattern_stats = (
        facts.select(*[finite_or_null(F.col(name)).alias(name) for name in columns])
        .groupBy(*[value.isNull() for value in values])
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, values)).alias("sums"),
            F.array(*map(F.min, values)).alias("least"),
            F.array(*map(F.max, values)).alias("greatest"),
            F.array(*[F.sum(values[a] * values[b]) for a, b in index_pairs]).alias(
                "products"
            ),
        )
    )

    def sum_products(a: Column, b: Column) -> Column:
        low, high = F.least(a, b), F.greatest(a, b)
        row_offset = low * len(columns) - (low * (low + 1) / 2).cast("int")
        return F.sum(F.col("products")[row_offset + high])

    def has_variance(index: Column) -> Column:
        return F.min(F.col("least")[index]) < F.max(F.col("greatest")[index])

    a, b, sums = F.col("a"), F.col("b"), F.col("sums")
    correlation = pearson_from_sums(
        n=F.sum("n"),
        x=F.sum(sums[a]),
        y=F.sum(sums[b]),
        xx=sum_products(a, a),
        yy=sum_products(b, b),
        xy=sum_products(a, b),
    )
    correlations = (
        null_pattern_stats.withColumn("a", F.explode(F.lit(list(indices))))
        .withColumn("b", F.explode(F.lit(list(indices))))
        .filter(sums[a].isNotNull() & sums[b].isNotNull())
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("pair_count"),
            F.when(has_variance(a) & has_variance(b), correlation).alias("correlation"),
        )
    )
    feature_pairs = create_dataframe(
        facts.sparkSession,
        [(i, j, columns[i], columns[j]) for i, j in product(indices, repeat=2)],
        build_schema(a=INT, b=INT, feature_a=STRING, feature_b=STRING),
    )
    return _fill_missing_keys(feature_pairs, correlations).drop("a", "b")


def rank_correlations(
    facts: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Compute Spearman's correlation of each feature with delay, using average ranks for ties.

    Ranks are derived from running totals of the row counts per feature value and delay, which
    avoids sorting the fact table.
    """
    pair_counts = materialize(
        facts.select(
            F.col("delay_minutes").cast("double").alias("y"),
            *[finite_or_null(F.col(name)).alias(name) for name in features],
        )
        .unpivot("y", list(features), "feature", "x")
        .dropna()
        .groupBy("feature", "x", "y")
        .agg(F.count("*").alias("n"))
    )
    n, value = F.col("n"), F.col("value")
    value_counts = (
        pair_counts.unpivot(["feature", "n"], ["x", "y"], "axis", "value")
        .groupBy("feature", "axis", "value")
        .agg(F.sum(n).alias("n"))
    )
    bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * _RANK_BUCKETS_PER_LOG_UNIT
    )
    ranks = materialize(
        with_bucketed_running_total(
            value_counts,
            "last_rank",
            n,
            keys=["feature", "axis"],
            slices=bucket,
            order=["value"],
        )
    )
    ranked = pair_counts
    for axis in ("x", "y"):
        mean_rank = (F.col("last_rank") - (n - 1) / 2).alias(f"{axis}_rank")
        lookup = ranks.filter(F.col("axis") == axis).select(
            "feature", value.alias(axis), mean_rank
        )
        ranked = skew_join(ranked, lookup, ["feature", axis])

    x, y = F.col("x_rank"), F.col("y_rank")
    correlation = pearson_from_sums(
        *[F.sum(n * term) for term in (1, x, y, x * x, y * y, x * y)]
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlations = ranked.groupBy("feature").agg(
        F.sum(n).alias("pair_count"), F.when(both_vary, correlation).alias("spearman")
    )
    feature_names = create_dataframe(
        facts.sparkSession, [[name] for name in features], build_schema(feature=STRING)
    )
    return _fill_missing_keys(feature_names, correlations)


def lag_correlations(
    shipments: DataFrame, weather: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Compute Pearson's r between delay and origin severity at lags of 0 to ``max_lag_days``.

    Both tables are unioned and aggregated to one row per city and day. A bounded range window then
    collects the preceding days, so neither table is replicated or joined once per lag.
    """
    daily_stats = (
        rename_to_weather_keys(shipments)
        .select(*CITY_DAY_KEYS, "delay_minutes")
        .unionByName(with_weather_severity(weather), allowMissingColumns=True)
        .dropna(subset=CITY_DAY_KEYS)
        .groupBy("city", F.unix_date("weather_date").alias("day"))
        .agg(
            F.max("weather_severity_score").alias("severity"),
            *delay_summary_aggregates(),
        )
    )
    lookback_window = (
        Window.partitionBy("city").orderBy("day").rangeBetween(-max_lag_days, 0)
    )
    day_severity = F.when(F.col("severity").isNotNull(), F.struct("day", "severity"))
    correlations = (
        daily_stats.withColumn(
            "recent_days", F.collect_list(day_severity).over(lookback_window)
        )
        .filter(F.col("delay_count") > 0)
        .withColumn("earlier", F.explode("recent_days"))
        .groupBy((F.col("day") - F.col("earlier.day")).alias("lag_days"))
        .agg(
            F.sum("delay_count").alias("pair_count"),
            profile_correlation(F.col("earlier.severity")).alias("correlation"),
        )
    )
    lags = [[lag] for lag in range(max_lag_days + 1)]
    return _fill_missing_keys(
        create_dataframe(weather.sparkSession, lags, build_schema(lag_days=INT)),
        correlations,
    )


def _fill_missing_keys(expected_keys: DataFrame, correlations: DataFrame) -> DataFrame:
    """Return a row for every expected key, with ``pair_count`` 0 where no pairs were found."""
    join_keys = [name for name in expected_keys.columns if name in correlations.columns]
    return expected_keys.join(correlations, join_keys, "left").fillna(0, ["pair_count"])
