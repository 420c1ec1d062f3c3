"""Test the scoring rules and a small hand-calculated example from shipments to final reports."""

import math
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulcast.functions import scoring
from haulcast.operators import facts, score_review, validation
from haulcast.operators.correlations import correlation_matrix
from haulcast.schemas import DOUBLE, FACT_SCHEMA, INT, SHIPMENTS_SCHEMA, WEATHER_SCHEMA
from haulcast.sources.dimensions import build_route_dim
from tests.building import evaluate_column_function, shipment, table, weather
from tests.comparing import assert_same_rows, collect_rows


def test_severity_thresholds_are_exclusive(spark):
    at_threshold = [
        (0, 0),
        (5, 0),
        (10, 0),
        (20, 0),
        (0, 15),
        (0, 25),
        (0, 40),
        (0, 60),
    ]
    above_threshold = [(rain + 0.1, 0) for rain in (0, 5, 10, 20)] + [
        (0, w + 0.1) for w in (15, 25, 40, 60)
    ]
    assert (
        evaluate_column_function(spark, scoring.weather_severity, at_threshold, DOUBLE)
        == [1, 2, 3, 4] * 2
    )
    assert (
        evaluate_column_function(
            spark, scoring.weather_severity, above_threshold, DOUBLE
        )
        == [2, 3, 4, 5] * 2
    )


def test_severity_handles_null_negative_and_nan_measures(spark):
    measures = [(None, 41), (None, None), (-1, 0), (math.nan, 0)]
    assert evaluate_column_function(
        spark, scoring.weather_severity, measures, DOUBLE
    ) == [4, 1, 1, 5]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.floats(0, 80)] * 4), min_size=30))
def test_worse_weather_never_lowers_severity(spark, cases):
    def compute_severity_delta(rain, wind, rain_delta, wind_delta):
        new_severity = scoring.weather_severity(rain + rain_delta, wind + wind_delta)
        return new_severity - scoring.weather_severity(rain, wind)

    assert (
        min(evaluate_column_function(spark, compute_severity_delta, cases, DOUBLE)) >= 0
    )


@pytest.mark.parametrize(
    "weights", [(0.2, 0.8), (0.6, 0.4), (0.07, 0.93), (0.125, 0.875)]
)
def test_score_is_weighted_sum_rounded_to_two_decimals(spark, weights):
    inputs = list(product(range(1, 6), [None, -3, 0, 1, 2, 3, 4, 5, 9, 2**31 - 1]))
    score_weights = scoring.ScoreWeights(*weights)
    scores = evaluate_column_function(
        spark, lambda s, d: scoring.delay_risk_score(s, d, score_weights), inputs, INT
    )
    expected = evaluate_column_function(
        spark, lambda s, d: F.round(s * weights[0] + d * weights[1], 2), inputs, INT
    )
    assert scores == expected


def test_risk_bucket_lower_bounds_are_inclusive(spark):
    labels = evaluate_column_function(
        spark, scoring.risk_bucket, [2.49, 2.5, 3.79, 3.8, None], DOUBLE
    )
    assert [label[0] for label in labels] == ["1", "2", "2", "3", "3"]


def test_is_delayed_requires_non_null_delay_over_fifteen_minutes(spark):
    assert evaluate_column_function(spark, scoring.is_delayed, [15, 16, None], INT) == [
        False,
        True,
        False,
    ]


def test_join_drops_unmatched_shipments_and_fans_out_on_duplicate_weather_keys(spark):
    shipment_rows = [
        shipment(0),
        shipment(1),
        shipment(0, origin="alder"),
        shipment(0, event_date=None),
    ]
    weather_rows = [weather(0), weather(0, rain=30.0), weather(weather_date=None)]
    fact_df = facts.build_fact(
        table(spark, SHIPMENTS_SCHEMA, shipment_rows),
        table(spark, WEATHER_SCHEMA, weather_rows),
    )
    assert fact_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT_SCHEMA
    ]
    assert_same_rows(
        fact_df["weather_severity_score", "delay_risk_score"], [(1, 2.6), (5, 3.4)]
    )


@pytest.fixture(scope="module")
def worked_case(spark):
    routes = build_route_dim(spark).orderBy("route_id").collect()
    trips = [
        (0, 0, 0),
        (0, 3, 40),
        (0, 1, 15),
        (1, 6, 16),
        (0, 5, 45),
        (0, 4, 0),
        (0, 2, 30),
    ]
    trips += [(1, 5, 28), (1, 1, 20)]
    shipment_rows = [
        shipment(
            offset,
            origin=routes[route_index].origin,
            route_difficulty_index=routes[route_index].difficulty,
            delay_minutes=delay,
        )
        for offset, route_index, delay in trips
    ]
    weather_rows = [
        weather(0, 0.0, 15.0, city="Casablanca"),
        weather(1, 20.1, 0.0, city="Casablanca"),
        weather(0, 20.0, 60.0, city="Rabat"),
        weather(0, 10.0, 40.0, city="Agadir"),
        weather(1, 5.0, 25.0, city="Agadir"),
        weather(0, 0.1, 0.0, city="Tangier"),
        weather(0, 0.0, 60.1, city="Marrakech"),
        weather(0, 0.0, 0.0, city="Fes"),
    ]
    return facts.build_fact(
        table(spark, SHIPMENTS_SCHEMA, shipment_rows),
        table(spark, WEATHER_SCHEMA, weather_rows),
    )


def test_worked_case_bucket_stats_are_sorted(worked_case):
    assert collect_rows(validation.record_count(worked_case)) == [(8,)]
    assert collect_rows(validation.risk_bucket_stats(worked_case)) == [
        ("1 - Low Risk", 2, 7.5, 0.0),
        ("2 - Medium Risk", 4, 28.5, 100.0),
        ("3 - High Risk", 2, 22.5, 50.0),
    ]


def test_worked_case_correlations_are_ranked(worked_case):
    assert collect_rows(
        validation.rank_features(validation.feature_correlations(worked_case))
    ) == [
        ("delay_risk_score", 0.42, 1),
        ("route_difficulty_index", 0.375, 2),
        ("weather_severity_score", 0.107, 3),
    ]
    matrix = correlation_matrix(
        worked_case, ["weather_severity_score", "route_difficulty_index"]
    )
    assert sorted(round(row.correlation, 3) for row in matrix.collect()) == [
        -0.249,
        -0.249,
        1,
        1,
    ]


def test_worked_case_regression_and_weight_ranking(worked_case):
    regression = validation.fit_delay_regression(worked_case).first()
    assert (regression.slope, regression.intercept) == pytest.approx(
        (6.750484, 0.992263), abs=1e-6
    )
    ranked_df = score_review.compare_weights(worked_case, [20, 30, 60])
    assert collect_rows(ranked_df) == [
        (30, 70, 0.428, 1),
        (20, 80, 0.42, 2),
        (60, 40, 0.309, 3),
    ]


def test_constant_scores_give_null_statistics_regardless_of_partitioning(spark):
    shipments_df = table(
        spark, SHIPMENTS_SCHEMA, [shipment(delay_minutes=delay) for delay in range(101)]
    )
    constant_score_df = facts.build_fact(
        shipments_df.repartition(7), table(spark, WEATHER_SCHEMA, [weather()])
    )
    assert collect_rows(validation.fit_delay_regression(constant_score_df)) == [
        (101, None, None, None)
    ]
    for correlate in (validation.feature_correlations, score_review.compare_weights):
        assert {row.correlation for row in correlate(constant_score_df).collect()} == {
            None
        }
    assert validation.compute_confidence_band(constant_score_df).isEmpty()
