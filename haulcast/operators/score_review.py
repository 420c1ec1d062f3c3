"""Evaluate the risk score's weights, bucket thresholds, classification performance and drift.

Each function first aggregates the facts to one row per distinct score or (severity, difficulty)
pair, by week where needed. Unpartitioned windows run only over these small aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.frames import create_dataframe, aggregate_scalar
from haulcast.functions.numbers import round_report
from haulcast.functions.scoring import CURRENT_WEIGHTS, is_delayed
from haulcast.functions.statistics import delay_summary_aggregates, profile_correlation
from haulcast.functions.wall_time import week_start
from haulcast.operators.hot_keys import running_total, with_bucketed_running_total
from haulcast.operators.validation import rank_features, build_score_profiles
from haulcast.schemas import INT, build_schema
from haulcast.workspace import materialize


def compare_weights(
    facts: DataFrame, weather_percents: Sequence[int] = range(0, 101, 10)
) -> DataFrame:
    """Rank candidate weather and route difficulty weights by the score's correlation with delay."""
    percent = F.col("weather_percent")
    correlations = (
        _summarise_delays_by_grade(facts)
        .withColumn("weather_percent", F.explode(F.lit(list(weather_percents))))
        .groupBy(percent)
        .agg(
            round_report(profile_correlation(_weighted_score(percent)), 3).alias(
                "correlation"
            )
        )
    )
    candidates = create_dataframe(
        facts.sparkSession,
        [
            (weather_percent, 100 - weather_percent)
            for weather_percent in weather_percents
        ],
        build_schema(weather_percent=INT, route_percent=INT),
    )
    return rank_features(
        candidates.join(correlations, "weather_percent", "left"), "weather_percent"
    )


def backtest_weights(
    facts: DataFrame, weather_percents: Sequence[int] = range(0, 101, 5)
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each week with weights chosen on all prior weeks.

    ``default_correlation`` is the week's result for the current weights, always a candidate.
    """
    current_percent = round(CURRENT_WEIGHTS.weather * 100)
    percent = F.col("weather_percent")
    train_corr = F.col("train_correlation")
    week_window = Window.partitionBy(percent).orderBy(F.unix_date("week_start"))
    train_window = week_window.rangeBetween(Window.unboundedPreceding, -1)
    trials = (
        _summarise_delays_by_grade(
            facts, week_start(F.col("event_date")).alias("week_start")
        )
        .withColumn(
            "weather_percent",
            F.explode(F.lit(sorted({*weather_percents, current_percent}))),
        )
        .withColumn(
            "train_correlation",
            profile_correlation(_weighted_score(percent), train_window),
        )
        .groupBy(percent, "week_start", train_corr)
        .agg(profile_correlation(_weighted_score(percent)).alias("test_correlation"))
    )
    selection_key = F.when(
        train_corr.isNotNull(), F.struct(round_report(train_corr, 6), -percent)
    )
    return (
        trials.groupBy("week_start")
        .agg(
            F.max_by(
                F.struct(percent, train_corr, "test_correlation"), selection_key
            ).alias("chosen"),
            F.max(F.when(percent == current_percent, F.col("test_correlation"))).alias(
                "default_correlation"
            ),
        )
        .filter(F.col("chosen").isNotNull())
        .select("week_start", "chosen.*", "default_correlation")
    )


def threshold_curve(facts: DataFrame, score_col: str = "delay_risk_score") -> DataFrame:
    """Evaluate ``score >= t`` as a classifier of significant delays for each observed score t.

    ``auc`` is the probability that a delayed fact outscores an on-time one; ties count as half.
    """
    delayed = is_delayed(F.col("delay_minutes"))
    late, on_time = F.col("late"), F.col("on_time")
    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    threshold_desc = [F.desc("threshold")]
    total_late = _total(late)
    total_on_time = _total(on_time)
    u_statistic = _total(on_time * (true_pos - late / 2))
    return (
        facts.filter(F.col(score_col).isNotNull())
        .groupBy(F.col(score_col).alias("threshold"))
        .agg(F.count_if(delayed).alias("late"), F.count_if(~delayed).alias("on_time"))
        .withColumns(
            {
                "true_pos": running_total(late, [], threshold_desc),
                "false_pos": running_total(on_time, [], threshold_desc),
            }
        )
        .select(
            "threshold",
            true_pos,
            false_pos,
            (total_late - true_pos).alias("false_neg"),
            (total_on_time - false_pos).alias("true_neg"),
            (true_pos / (true_pos + false_pos)).alias("precision_rate"),
            F.try_divide(true_pos, total_late).alias("recall_rate"),
            F.try_divide(u_statistic, total_late.cast("double") * total_on_time).alias(
                "auc"
            ),
        )
    )


def area_under_curve(
    facts: DataFrame, score_col: str = "delay_risk_score"
) -> float | None:
    """Compute the exact ROC AUC, scaling to high-cardinality scores with one value per fact."""
    delayed = is_delayed(F.col("delay_minutes"))
    late = F.col("late")
    on_time = F.col("on_time")
    counts = (
        facts.filter(F.col(score_col).isNotNull())
        .groupBy(score_col)
        .agg(F.count_if(delayed).alias("late"), F.count_if(~delayed).alias("on_time"))
    )
    score_bin = F.floor(F.col(score_col) * 1000)
    ranked = with_bucketed_running_total(
        counts, "up_to", on_time, keys=[], slices=score_bin, order=[score_col]
    )
    u_statistic = F.sum(late * (F.col("up_to") - on_time / 2))
    return aggregate_scalar(
        ranked, F.try_divide(u_statistic, F.sum(late).cast("double") * F.sum(on_time))
    )


def search_bucket_thresholds(facts: DataFrame) -> DataFrame:
    """Rank every split of the scores into three buckets by explained delay variance.

    The number of threshold pairs is quadratic, so thresholds are indexed and their pairs are
    generated and ranked in parallel.
    """
    global_window = Window.partitionBy()
    count, n = F.col("delay_count"), F.col("n")
    mean = _total(F.col("delay_sum")) / _total(count)
    has_variance = F.min("min_delay").over(global_window) < F.max("max_delay").over(
        global_window
    )
    excess = F.col("excess")
    # For each threshold, store the count of facts below it and their total delay above the mean.
    threshold_stats = F.struct(
        "score",
        (running_total(count, [], ["score"]) - count).alias("count"),
        (running_total(excess, [], ["score"]) - excess).alias("excess"),
    )
    thresholds = materialize(
        build_score_profiles(facts)
        .withColumns(
            {
                "n": _total(count),
                "excess": F.col("delay_sum") - count * mean,
                "variation": F.when(
                    has_variance,
                    _total(F.col("delay_squares")) - _total(count) * mean * mean,
                ),
            }
        )
        .withColumn("cut", threshold_stats)
        .withColumn("cut_no", F.row_number().over(Window.orderBy("score")))
        .withColumn("last_no", F.max("cut_no").over(global_window))
        .select("n", "variation", "cut", "cut_no", "last_no")
    )
    pairs = (
        thresholds.filter(
            (F.col("cut.count") > 0) & (F.col("cut_no") < F.col("last_no"))
        )
        .repartition(facts.sparkSession.sparkContext.defaultParallelism, "cut_no")
        .withColumn("cut_no", F.explode(F.sequence(F.col("cut_no") + 1, "last_no")))
        .withColumnRenamed("cut", "low")
        .join(thresholds.select("cut_no", F.col("cut").alias("high")), "cut_no")
    )

    low, high = F.col("low"), F.col("high")
    buckets = {
        "low_count": (low["count"], low["excess"]),
        "medium_count": (high["count"] - low["count"], high["excess"] - low["excess"]),
        "high_count": (n - high["count"], -high["excess"]),
    }
    between_sum_squares = sum(
        deviation * deviation / size for size, deviation in buckets.values()
    )
    scored_pairs = pairs.select(
        low["score"].alias("low_cut"),
        high["score"].alias("high_cut"),
        *[size.alias(name) for name, (size, _) in buckets.items()],
        F.try_divide(between_sum_squares, "variation").alias("explained_share"),
    )
    # Partition by narrow bins of explained variance. Pairs tied at zero are split by low threshold.
    loss = F.col("loss")
    loss_bin = F.coalesce(F.floor(-1000 * F.log(-loss)), F.lit(2**31))
    ranked = with_bucketed_running_total(
        scored_pairs.withColumn(
            "loss", -F.zeroifnull(round_report(F.col("explained_share"), 9))
        ),
        "rank_no",
        F.lit(1),
        keys=[],
        slices=F.struct(loss_bin, F.when(loss < 0, 0.0).otherwise(F.col("low_cut"))),
        order=["loss", "low_cut", "high_cut"],
    )
    return ranked.select(*scored_pairs.columns, F.col("rank_no").cast("int"))


def weekly_drift(facts: DataFrame) -> DataFrame:
    """Compute each week's mean score, score-delay correlation and score distribution shift.

    ``score_shift`` is the total variation distance from the previous week, or null if it is empty.
    """
    score = F.col("delay_risk_score")
    count = F.col("fact_count")
    week = F.col("week_start")
    previous_week_window = Window.orderBy(F.unix_date(week)).rangeBetween(-7, -7)
    previous_share = F.sum("share").over(previous_week_window.partitionBy(score))
    # Shares sum to 1 in both weeks, so the increases sum to half the total absolute change.
    share_increase = F.greatest(
        F.col("share") - F.coalesce(previous_share, F.lit(0.0)), F.lit(0.0)
    )
    return (
        facts.filter(score.isNotNull())
        .groupBy(week_start(F.col("event_date")).alias("week_start"), score)
        .agg(F.count("*").alias("fact_count"), *delay_summary_aggregates())
        .withColumn("has_week_before", F.count("*").over(previous_week_window) > 0)
        .withColumn("share", count / F.sum(count).over(Window.partitionBy(week)))
        .withColumn("gain", F.when(F.col("has_week_before"), share_increase))
        .groupBy(week)
        .agg(
            F.sum(count).alias("fact_count"),
            (F.sum(count * score) / F.sum(count)).alias("avg_risk_score"),
            profile_correlation(score).alias("correlation"),
            F.sum("gain").alias("score_shift"),
        )
    )


def _summarise_delays_by_grade(facts: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate delays by severity and difficulty, which is enough to evaluate any weighting."""
    return (
        facts.dropna(subset=["route_difficulty_index", "delay_minutes"])
        .groupBy(*keys, "weather_severity_score", "route_difficulty_index")
        .agg(*delay_summary_aggregates())
    )


def _weighted_score(weather_percent: Column) -> Column:
    severity = F.col("weather_severity_score")
    difficulty = F.col("route_difficulty_index")
    return weather_percent * severity + (100 - weather_percent) * difficulty.cast(
        "long"
    )


def _total(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy())
