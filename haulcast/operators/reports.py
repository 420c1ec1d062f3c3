"""Delay and risk reports by route, origin, truck and time, for dispatchers and dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.scoring import SEVERITY_LEVELS, is_delayed
from haulcast.functions.statistics import (
    delay_summary_aggregates,
    mean_delay_from_summaries,
)
from haulcast.operators.facts import (
    rename_to_weather_keys,
    city_day_severity,
    with_risk_labels,
)
from haulcast.operators.hot_keys import skew_join
from haulcast.operators.percentiles import (
    delay_histogram,
    delay_percentile_cont,
    delay_percentile_disc,
    rank_histogram_groups,
)
from haulcast.operators.validation import drop_missing_score_or_delay
from haulcast.schemas import CITY_DAY_KEYS, ORIGIN_DAY_KEYS, ROUTE_KEYS
from haulcast.workspace import materialize

CUBE_CELLS_PER_TASK = 125_000


def route_scorecard(facts: DataFrame) -> DataFrame:
    """Compute each route's volume, truck count, delay statistics and mean risk score."""
    # Grouping sets aggregate by delay and by truck in one pass. The truck groups are only counted.
    delay_keys = [*ROUTE_KEYS, "delay_minutes"]
    truck_keys = [*ROUTE_KEYS, "truck_id"]
    groups = facts.groupingSets([delay_keys, truck_keys], *delay_keys, "truck_id").agg(
        (F.grouping("truck_id") == 1).alias("by_delay"), *_fact_aggregates()
    )
    totals = [
        F.sum(F.when(F.col("by_delay"), F.col(name)).otherwise(0)).alias(name)
        for name in ("fact_count", "score_count", "score_sum")
    ]
    delay = F.col("delay_minutes")
    count = F.col("fact_count")
    histogram = (
        groups.groupBy(*delay_keys)
        .agg(F.count("truck_id").alias("truck_count"), *totals)
        .withColumns(
            {
                "delay_count": F.when(delay.isNotNull(), count).otherwise(0),
                "delay_sum": delay.cast("double") * count,
            }
        )
    )
    delayed_count = F.sum(F.when(is_delayed(delay), count).otherwise(0))
    return rank_histogram_groups(histogram, ROUTE_KEYS).agg(
        F.sum(count).alias("fact_count"),
        F.sum("truck_count").alias("truck_count"),
        mean_delay_from_summaries().alias("avg_delay_mins"),
        delay_percentile_cont(0.5).alias("median_delay_mins"),
        delay_percentile_cont(0.9).alias("p90_delay_mins"),
        (100 * delayed_count / F.sum(count)).alias("delayed_percentage"),
        F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("avg_risk_score"),
    )


def rolling_origin_delay(facts: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compute delay and risk per origin over each day and the prior ``lookback_days`` calendar days."""
    window = Window.partitionBy("origin").orderBy(F.unix_date("event_date"))

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(window.rangeBetween(-lookback_days, 0))

    delayed_count = F.count_if(is_delayed(F.col("delay_minutes"))).alias(
        "delayed_count"
    )
    return (
        facts.groupBy(*ORIGIN_DAY_KEYS)
        .agg(*_fact_aggregates(), *delay_summary_aggregates(), delayed_count)
        .select(
            *ORIGIN_DAY_KEYS,
            F.col("fact_count").alias("day_facts"),
            rolling_sum("fact_count").alias("window_facts"),
            F.try_divide(rolling_sum("delay_sum"), rolling_sum("delay_count")).alias(
                "avg_delay_mins"
            ),
            F.try_divide(rolling_sum("score_sum"), rolling_sum("score_count")).alias(
                "avg_risk_score"
            ),
            (100 * rolling_sum("delayed_count") / rolling_sum("fact_count")).alias(
                "delayed_percentage"
            ),
        )
    )


def build_delay_cube(
    facts: DataFrame, cells_per_task: int = CUBE_CELLS_PER_TASK
) -> DataFrame:
    """Build a cube of totals by origin, month and risk bucket, where null marks a subtotal.

    Facts are pre-aggregated into per-truck cells and range-partitioned by origin and truck, with
    about ``cells_per_task`` cells per partition. Month and bucket subtotals are expanded after the
    shuffle. Each task can then count distinct trucks locally, and more data increases the number
    of partitions rather than their size.
    """
    dimensions = ("origin", "month_start", "risk_bucket")
    group_keys = [*dimensions, *[f"without_{name}" for name in dimensions]]
    measures = ("fact_count", "delayed_count", "delay_count", "delay_sum")

    def with_subtotal(df: DataFrame, dimension: str) -> DataFrame:
        exploded = F.posexplode(F.array(dimension, F.lit(None))).alias(
            f"without_{dimension}", dimension
        )
        return df.select(
            *[column for column in df.columns if column != dimension], exploded
        )

    cells = materialize(
        with_risk_labels(facts)
        .withColumn("month_start", F.trunc("event_date", "month"))
        .groupBy(*dimensions, "truck_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_if("is_delayed").alias("delayed_count"),
            *delay_summary_aggregates(),
        )
        .select(*dimensions, "truck_id", *measures)
    )
    num_partitions = 1 + 2 * cells.count() // cells_per_task
    partitioned = with_subtotal(cells, "origin").repartitionByRange(
        num_partitions, "origin", "truck_id"
    )
    return (
        with_subtotal(with_subtotal(partitioned, "month_start"), "risk_bucket")
        .groupBy(*group_keys, "truck_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .groupBy(*group_keys)
        .agg(
            F.sum("fact_count").alias("fact_count"),
            F.count("truck_id").alias("truck_count"),
            F.sum("delayed_count").alias("delayed_count"),
            mean_delay_from_summaries().alias("avg_delay_mins"),
        )
        .drop(*group_keys[len(dimensions) :])
    )


def severity_difficulty_grid(facts: DataFrame) -> DataFrame:
    """Pivot mean delay into one row per route difficulty and one column per weather severity."""
    severity = F.col("weather_severity_score")
    delay = F.col("delay_minutes")
    avg_delays = [
        F.avg(F.when(severity == level, delay)).alias(f"avg_delay_{level}")
        for level in SEVERITY_LEVELS
    ]
    return facts.groupBy("route_difficulty_index").agg(
        F.count("*").alias("fact_count"), *avg_delays
    )


def find_riskiest_routes(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` routes by maximum risk score, breaking ties by higher volume."""
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("max_risk_score"), F.desc("fact_count"), *ROUTE_KEYS
    )
    return (
        facts.dropna(subset=["delay_risk_score", "destination"])
        .groupBy("event_date", *ROUTE_KEYS)
        .agg(
            F.max("delay_risk_score").alias("max_risk_score"),
            F.count("*").alias("fact_count"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("event_date", "rank_no", *ROUTE_KEYS, "max_risk_score", "fact_count")
    )


def truck_excess_delay(facts: DataFrame) -> DataFrame:
    """Compare each truck's mean delay with the mean of all shipments with the same risk scores."""
    truck_score_totals = materialize(
        drop_missing_score_or_delay(facts)
        .groupBy("truck_id", "delay_risk_score")
        .agg(
            F.count("*").alias("delay_count"), F.sum("delay_minutes").alias("delay_sum")
        )
    )
    baseline = truck_score_totals.groupBy("delay_risk_score").agg(
        mean_delay_from_summaries().alias("usual_delay")
    )
    expected_delay = F.sum(F.col("delay_count") * F.col("usual_delay")) / F.sum(
        "delay_count"
    )
    return (
        skew_join(
            truck_score_totals.dropna(subset="truck_id"),
            baseline,
            ["delay_risk_score"],
            "left",
        )
        .groupBy("truck_id")
        .agg(
            F.sum("delay_count").alias("fact_count"),
            mean_delay_from_summaries().alias("avg_delay_mins"),
            expected_delay.alias("expected_delay_mins"),
            (mean_delay_from_summaries() - expected_delay).alias("excess_mins"),
        )
    )


def find_severe_weather_streaks(
    shipments: DataFrame, weather: DataFrame, min_severity: int = 4
) -> DataFrame:
    """Find each city's streaks of consecutive severe days and summarise departures during them."""
    severity = F.col("weather_severity_score")
    daily_shipments = (
        rename_to_weather_keys(shipments)
        .groupBy(*CITY_DAY_KEYS)
        .agg(F.count("*").alias("shipment_rows"), *delay_summary_aggregates())
    )
    # Gaps and islands: the date minus the row number is constant across consecutive severe days.
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("weather_date"))
    return (
        city_day_severity(weather)
        .filter(severity >= min_severity)
        .join(daily_shipments, list(CITY_DAY_KEYS), "left")
        .withColumn("spell", F.date_sub("weather_date", row_number))
        .groupBy("city", "spell")
        .agg(
            F.min("weather_date").alias("spell_start"),
            F.max("weather_date").alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
            F.max(severity).alias("peak_severity"),
            F.coalesce(F.sum("shipment_rows"), F.lit(0)).alias("shipment_rows"),
            mean_delay_from_summaries().alias("avg_delay_mins"),
        )
        .drop("spell")
    )


def delay_quantiles(facts: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 delays per risk bucket, by origin and overall (null origin)."""
    keys = ("origin", "risk_bucket")
    histogram = (
        delay_histogram(with_risk_labels(facts), keys)
        .withColumn("origin", F.explode(F.array("origin", F.lit(None))))
        .groupBy(*keys, "delay_minutes")
        .agg(F.sum("delay_count").alias("delay_count"))
    )
    return rank_histogram_groups(histogram, keys).agg(
        F.sum("delay_count").alias("fact_count"),
        *[
            delay_percentile_disc(percent / 100).alias(f"p{percent}_delay")
            for percent in (50, 90, 99)
        ],
    )


def find_heavy_hitter_origins(
    shipments: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return origins with at least ``1 / share_denominator`` of significantly delayed shipments.

    Counts are exact. Partial aggregates are as small as a sketch would be and merge in parallel,
    whereas a single sketch is merged in one task.
    """
    delayed = shipments.filter(
        F.col("origin").isNotNull() & is_delayed(F.col("delay_minutes"))
    )
    total = delayed.count()
    return (
        delayed.groupBy("origin")
        .agg(F.count("*").alias("delayed_estimate"))
        .filter(F.col("delayed_estimate") * share_denominator >= total)
        .withColumn("total_delayed", F.lit(total).cast("long"))
    )


def _fact_aggregates() -> list[Column]:
    return [
        F.count("*").alias("fact_count"),
        F.count("delay_risk_score").alias("score_count"),
        F.sum("delay_risk_score").alias("score_sum"),
    ]
