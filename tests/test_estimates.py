"""Tests comparing samples, bootstrap intervals, sketches and synthetic data to reference values."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulcast.operators import resampling, truck_sketches
from haulcast.operators.facts import build_fact, with_risk_labels
from haulcast.operators.validation import (
    compute_confidence_band,
    build_validation_report,
    drop_missing_score_or_delay,
)
from haulcast.plans.scoring import read_facts
from haulcast.schemas import FACT_SCHEMA, ROUTE_KEYS, ROUTES_SCHEMA
from haulcast.sources.dimensions import build_route_dim
from haulcast.sources.generator import generate_shipments
from haulcast.sources.tables import InputTables
from tests.building import day, table
from tests.comparing import assert_same_rows, collect_rows

AS_OF = datetime(2024, 3, 15, 9, 41, 7, 500)


def test_stratified_sample_is_unbiased_and_deterministic(spark, larger_dir):
    facts = read_facts(spark, larger_dir)
    sample = resampling.stratified_sample(facts)
    population = with_risk_labels(drop_missing_score_or_delay(facts)).select(
        *sample.columns[:-1]
    )
    assert Counter(collect_rows(sample.drop("sample_weight"))) <= Counter(
        collect_rows(population)
    )
    sample_by_bucket = sample.toPandas().groupby("risk_bucket")
    for bucket, delays in population.toPandas().groupby("risk_bucket").delay_minutes:
        stratum = sample_by_bucket.get_group(bucket)
        assert (len(stratum), stratum.sample_weight.sum()) == (
            1000,
            pytest.approx(len(delays)),
        )
        assert abs(
            stratum.delay_minutes.mean() - delays.mean()
        ) < 4 * delays.std() / math.sqrt(1000)
    assert_same_rows(resampling.stratified_sample(facts.repartition(5)), sample)


def test_samples_duplicates_independently_and_small_buckets_in_full(spark):
    duplicate_rows = [{"delay_risk_score": 1.0, "delay_minutes": 0}] * 3000
    unique_rows = [
        {"delay_risk_score": 1.0, "delay_minutes": n} for n in range(1, 7001)
    ]
    small_bucket_rows = [{"delay_risk_score": 5.0, "delay_minutes": -1}] * 4
    sample = resampling.stratified_sample(
        table(spark, FACT_SCHEMA, duplicate_rows + unique_rows + small_bucket_rows)
    )
    sample_counts = Counter(
        collect_rows(sample.select("delay_minutes", "sample_weight"))
    )
    assert 250 < sample_counts[0, 10.0] < 350
    assert sample_counts[-1, 1.0] == 4


@pytest.fixture(scope="module")
def resampled(spark, sample_dir):
    """Return the facts, their exact correlations, and statistics for 4,000 bootstrap resamples."""
    facts = drop_missing_score_or_delay(read_facts(spark, sample_dir))
    values = np.array(
        collect_rows(
            facts["delay_risk_score", "route_difficulty_index", "delay_minutes"]
        )
    )
    rng = np.random.default_rng(0)
    samples = (values[rng.integers(len(values), size=len(values))] for _ in range(4000))
    bootstrap_stats = [
        (*np.corrcoef(s.T)[2, :2], *np.polyfit(s[:, 0], s[:, 2], 1)) for s in samples
    ]
    return facts, np.corrcoef(values.T)[2, :2], np.array(bootstrap_stats)


def test_bootstrap_intervals_match_row_level_bootstrap(resampled):
    facts, exact_correlations, bootstrap_stats = resampled
    intervals = resampling.bootstrap_weather_gain(facts)
    contrasts = {"score": (1, 0), "difficulty": (0, 1), "gain": (1, -1)}
    for statistic, estimate, *bounds in collect_rows(intervals):
        lower, upper = np.quantile(
            bootstrap_stats[:, :2] @ contrasts[statistic], [0.025, 0.975]
        )
        assert estimate == pytest.approx(exact_correlations @ contrasts[statistic])
        assert bounds == pytest.approx([lower, upper], abs=0.1 * (upper - lower))
    assert collect_rows(
        resampling.bootstrap_weather_gain(facts.repartition(3))
    ) == collect_rows(intervals)


def test_confidence_band_matches_row_level_bootstrap(resampled):
    facts, _, bootstrap_stats = resampled
    for _, score, fit, lower, upper in collect_rows(compute_confidence_band(facts)):
        std_error = (bootstrap_stats[:, 2:] @ (score, 1)).std()
        assert (fit - lower, upper - fit) == pytest.approx(
            (1.96 * std_error,) * 2, rel=0.05
        )


def test_undefined_statistics_have_no_interval(spark):
    rows = [
        {"delay_risk_score": n / 5, "route_difficulty_index": 3, "delay_minutes": n}
        for n in range(30)
    ]
    assert_same_rows(
        resampling.bootstrap_weather_gain(table(spark, FACT_SCHEMA, rows)),
        [
            ("score", 1.0, 1.0, 1.0),
            ("difficulty", None, None, None),
            ("gain", None, None, None),
        ],
    )
    empty_facts = table(spark, FACT_SCHEMA, [])
    intervals = resampling.bootstrap_weather_gain(empty_facts).drop("statistic")
    assert collect_rows(intervals) == [(None, None, None)] * 3
    assert resampling.stratified_sample(empty_facts).isEmpty()


def test_truck_sketches_are_compact_and_accurate_and_ignore_duplicates(spark):
    departures = spark.range(120_000).select(
        F.lit("Alder").alias("origin"),
        F.date_add(F.lit(day(0)), (F.col("id") / 40_000).cast("int") * 16).alias(
            "event_date"
        ),
        F.format_string("TRK-%d", F.col("id") % 70_000).alias("truck_id"),
    )
    sketches = truck_sketches.build_daily_truck_sketches(departures)
    counts = (
        truck_sketches.rolling_truck_counts(sketches)
        .orderBy("event_date")
        .drop("day_rows")
    )
    estimates = np.array(collect_rows(counts["day_trucks", "window_trucks"]))
    assert estimates == pytest.approx(
        np.array([[4, 4], [4, 7], [4, 7]]) * 10_000, rel=0.05
    )
    assert all(len(row.trucks) < 70_000 for row in sketches.collect())
    range_estimate = (
        truck_sketches.estimate_distinct_trucks(sketches, day(0), day(16))
        .first()
        .truck_count
    )
    assert range_estimate == estimates[1, 1]

    sketches_from_duplicates = truck_sketches.build_daily_truck_sketches(
        departures.union(departures).repartition(5)
    )
    assert_same_rows(
        truck_sketches.rolling_truck_counts(sketches_from_duplicates).drop("day_rows"),
        counts,
    )


def test_generated_shipments_match_expected_distribution(spark):
    shipments = (
        generate_shipments(build_route_dim(spark), AS_OF, 200_000).toArrow().to_pandas()
    )
    assert (
        shipments.shipment_id.is_unique
        and shipments.shipment_id.str.fullmatch("[0-9a-f]{8}").all()
    )
    assert set(shipments.truck_id) == {f"TRK-{number}" for number in range(100, 1000)}
    assert set(shipments.delay_minutes) == {0, *range(5, 76)}
    assert (shipments.event_timestamp.dt.date == shipments.event_date).all()
    assert shipments.event_timestamp.min() == AS_OF.replace(microsecond=0) - timedelta(
        days=30
    )
    assert shipments.event_timestamp.max() == AS_OF.replace(microsecond=0) + timedelta(
        hours=23
    )
    assert list(shipments.destination.value_counts()) == pytest.approx(
        [200_000 / 7] * 7, rel=0.03
    )
    assert shipments.delay_minutes.mean() == pytest.approx(28.05, abs=0.15)
    assert (shipments.delay_minutes > 15).mean() == pytest.approx(0.7694, abs=0.004)
    assert shipments.delay_minutes.corr(
        shipments.route_difficulty_index
    ) == pytest.approx(0.5373, abs=0.008)


def test_generated_shipments_are_deterministic_per_seed(spark):
    routes = build_route_dim(spark)
    shipments = collect_rows(generate_shipments(routes, AS_OF, 50))
    assert set(shipments) < set(
        collect_rows(generate_shipments(routes.repartition(3), AS_OF, 100))
    )
    assert not set(shipments) & set(
        collect_rows(generate_shipments(routes, AS_OF, 50, seed=1))
    )
    with pytest.raises(ValueError, match="no routes"):
        generate_shipments(table(spark, ROUTES_SCHEMA, []), AS_OF)


def test_generated_shipments_cover_all_routes(spark, awkward_dir):
    routes = InputTables(spark, awkward_dir).routes
    shipments = generate_shipments(routes, AS_OF, 2_000)
    assert set(collect_rows(shipments.select(*ROUTE_KEYS))) == set(
        collect_rows(routes.select(*ROUTE_KEYS))
    )


def test_synthetic_delays_correlate_with_route_difficulty_but_not_weather(
    spark, larger_dir
):
    tables = InputTables(spark, larger_dir)
    shipments = generate_shipments(tables.routes, datetime(2024, 3, 10), 35_000)
    facts = build_fact(shipments, tables.weather)
    report = {row[:2]: row[2] for row in collect_rows(build_validation_report(facts))}
    assert report["route_difficulty_index", "correlation"] == pytest.approx(
        0.5, abs=0.06
    )
    assert report["weather_severity_score", "correlation"] == pytest.approx(0, abs=0.05)


def test_stratified_sample_expands_undersized_candidate_pool(
    spark, sample_dir, monkeypatch
):
    facts = read_facts(spark, sample_dir)
    expected = resampling.stratified_sample(facts, per_bucket=50)
    monkeypatch.setattr(resampling, "_FIRST_REACH", 0.2)
    assert expected.count() == 150
    assert_same_rows(resampling.stratified_sample(facts, per_bucket=50), expected)
