"""Test fitted models against dense solutions, optimality conditions and holdout accuracy."""

import math
import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.models import effects, lines
from haulcast.models.climate import CLIMATE_FEATURES, cluster_climate_zones
from haulcast.models.predictors import (
    DelayModel,
    Target,
    chance_errors,
    minutes_errors,
    split_by_time,
)
from haulcast.models.severity_limits import tune_severity_thresholds
from haulcast.operators.facts import score_shipments
from haulcast.plans import learning
from haulcast.plans.scoring import read_facts
from haulcast.schemas import (
    FACT_SCHEMA,
    WEATHER_MEASURES,
    ROUTE_KEYS,
    SHIPMENTS_SCHEMA,
    WEATHER_SCHEMA,
)
from haulcast.sources.tables import InputTables
from haulcast.workspace import materialize
from tests.building import shipment, table, weather
from tests.comparing import assert_same_rows, collect_rows

SCORE_AND_DELAY = ["delay_risk_score", "delay_minutes"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_facts(spark, shipments, weather_rows):
    return score_shipments(
        table(spark, SHIPMENTS_SCHEMA, shipments),
        table(spark, WEATHER_SCHEMA, weather_rows),
    )


def test_least_squares_matches_numpy(spark, data_dir):
    facts = read_facts(spark, data_dir).select(
        "route_difficulty_index", *WEATHER_MEASURES, "delay_minutes"
    )
    values = facts.toPandas().to_numpy(float)
    values = values[np.isfinite(values).all(axis=1)]
    x = np.column_stack([np.ones(len(values)), values[:, :4]])
    y = values[:, 4]
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(rss / (len(y) - 5) * np.linalg.inv(x.T @ x).diagonal())
    fit_stats = (1 - rss / len(y) / y.var(), len(y))
    terms = zip(
        ["intercept", *facts.columns[:4]], coefficients.tolist(), std_errors.tolist()
    )
    assert_same_rows(
        learning.delay_linear_model(spark, data_dir), [(*t, *fit_stats) for t in terms]
    )


@pytest.mark.parametrize(("days", "wind_power"), [(5, 2), (30, 1), (30, 0)])
def test_least_squares_returns_nulls_for_too_few_rows_or_collinear_features(
    spark, days, wind_power
):
    shipment_rows = [
        shipment(n, route_difficulty_index=n % 3, delay_minutes=n % 7)
        for n in range(days)
    ]
    weather_rows = [
        weather(n, n / 10, 0.3 * n**wind_power, max_temp_c=n % 4) for n in range(days)
    ]
    fit_df = lines.fit_least_squares(make_facts(spark, shipment_rows, weather_rows))
    assert collect_rows(fit_df.drop("term")) == [(None, None, None, days)] * 5


def assert_minimizes_huber_loss(facts):
    x, y = facts.select(*SCORE_AND_DELAY).dropna().toPandas().to_numpy(float).T
    count, slope, intercept, mean_loss = lines.fit_huber_regression(facts).first()
    residuals = y - intercept - slope * x
    clipped = residuals.clip(-15, 15)
    assert count == len(y)
    assert (clipped.mean(), (clipped * x).mean()) == pytest.approx((0, 0), abs=1e-5)
    assert mean_loss == pytest.approx((clipped * (residuals - clipped / 2)).mean())


def test_huber_regression_minimizes_loss(spark, data_dir):
    assert_minimizes_huber_loss(read_facts(spark, data_dir))


def test_huber_regression_converges_when_most_rows_are_outliers(spark):
    rng = random.Random(8)
    points = [(rng.randint(5, 25) / 5, rng.randint(5_000, 9_000)) for _ in range(41)]
    assert_minimizes_huber_loss(
        table(spark, FACT_SCHEMA, [dict(zip(SCORE_AND_DELAY, p)) for p in points])
    )


def test_huber_regression_returns_nulls_for_constant_scores(spark):
    facts = make_facts(
        spark, [shipment(delay_minutes=n) for n in range(3)], [weather()]
    )
    assert collect_rows(lines.fit_huber_regression(facts)) == [(3, None, None, None)]


def assert_ridge_solution(shipments):
    rows = collect_rows(
        shipments.select("origin", "destination", "truck_id", "delay_minutes").dropna()
    )
    terms_per_row = [
        {("route", a, b, None), ("truck", None, None, truck)} for a, b, truck, _ in rows
    ]
    terms = list(set().union(*terms_per_row))
    x = np.array(
        [[term in row_terms for term in terms] for row_terms in terms_per_row],
        dtype=float,
    )
    y = np.array([row[3] for row in rows], dtype=float)
    expected = y.mean() + np.linalg.solve(
        x.T @ x + 20 * np.eye(len(terms)), x.T @ (y - y.mean())
    )

    actual = {
        row[:4]: row[4:] for row in collect_rows(effects.route_truck_effects(shipments))
    }
    assert len(actual) == len(terms)
    assert [actual[term][0] for term in terms] == x.sum(axis=0).tolist()
    assert [actual[term][1] for term in terms] == pytest.approx(expected, rel=1e-3)


def test_route_and_truck_effects_match_dense_solution(spark, data_dir):
    assert_ridge_solution(InputTables(spark, data_dir).shipments)


def test_nearly_collinear_route_and_truck_effects_match_dense_solution(spark):
    other_rows = [
        shipment(
            destination=str(n % 5), truck_id=f"TRK-{98 + n % 3}", delay_minutes=n % 11
        )
        for n in range(2000)
    ]
    assert_ridge_solution(
        table(
            spark, SHIPMENTS_SCHEMA, [shipment(delay_minutes=90)] * 20_000 + other_rows
        )
    )


def compute_roc_auc(scores: pd.Series, is_delayed: pd.Series) -> float:
    return (scores.rank()[is_delayed].mean() - (is_delayed.sum() + 1) / 2) / (
        ~is_delayed
    ).sum()


def load_training_facts(spark, data_dir) -> tuple[pd.DataFrame, int]:
    facts = (
        read_facts(spark, data_dir).select("event_date", *SCORE_AND_DELAY).toPandas()
    )
    is_test = facts.event_date > facts.event_date.max() - pd.Timedelta(days=14)
    return facts[~is_test].dropna(), is_test.sum()


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_delay_predictor_beats_linear_baseline_on_holdout(
    spark, request, lasting_lake, tables
):
    data_dir = request.getfixturevalue(tables)
    train_pdf, test_count = load_training_facts(spark, data_dir)
    predictions_pdf = learning.delay_minutes_predictor(spark, data_dir).toPandas()
    eval_pdf = predictions_pdf.dropna(subset=SCORE_AND_DELAY)
    baseline = np.polynomial.Polynomial.fit(
        train_pdf.delay_risk_score, train_pdf.delay_minutes, 1
    )
    rmse, baseline_rmse = (
        math.sqrt(((y_pred - eval_pdf.delay_minutes) ** 2).mean())
        for y_pred in (
            eval_pdf.predicted_delay_mins,
            baseline(eval_pdf.delay_risk_score),
        )
    )
    assert len(predictions_pdf) == test_count and rmse < baseline_rmse
    metrics = lasting_lake.journal("models/predicted_delay_mins").latest()
    assert (metrics["rmse"], metrics["baseline_rmse"]) == pytest.approx(
        (rmse, baseline_rmse)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir"])
def test_delay_classifier_beats_baselines_on_holdout(
    spark, request, lasting_lake, tables
):
    data_dir = request.getfixturevalue(tables)
    train_pdf, test_count = load_training_facts(spark, data_dir)
    predictions_pdf = learning.delayed_shipment_classifier(spark, data_dir).toPandas()
    eval_pdf = predictions_pdf.dropna(subset=SCORE_AND_DELAY)
    is_delayed = eval_pdf.delay_minutes > 15
    brier = ((eval_pdf.delay_probability - is_delayed) ** 2).mean()
    auc = compute_roc_auc(eval_pdf.delay_probability, is_delayed)
    assert len(predictions_pdf) == test_count
    assert brier < (((train_pdf.delay_minutes > 15).mean() - is_delayed) ** 2).mean()
    assert auc > compute_roc_auc(eval_pdf.delay_risk_score, is_delayed)
    metrics = lasting_lake.journal("models/delay_probability").latest()
    assert (metrics["brier"], metrics["auc"]) == pytest.approx((brier, auc), abs=1e-3)


@pytest.mark.parametrize("target", Target)
def test_predictions_are_finite_and_independent_of_ids_and_test_labels(
    spark, awkward_dir, target
):
    def fit_and_predict(facts):
        train_df, test_df = split_by_time(facts, test_days=5)
        return collect_rows(
            DelayModel.fit(train_df, target).predict(test_df).select("prediction")
        )

    facts = read_facts(spark, awkward_dir)
    max_date = facts.agg(F.max("event_date")).first()[0]
    masked_delay = F.when(
        F.datediff(F.lit(max_date), "event_date") >= 5, F.col("delay_minutes")
    )
    predictions = fit_and_predict(facts)
    assert predictions and all(math.isfinite(value) for (value,) in predictions)
    masked_df = facts.withColumn("delay_minutes", masked_delay).drop(
        "shipment_id", "landed_at"
    )
    assert_same_rows(fit_and_predict(masked_df), predictions)


@pytest.mark.parametrize("training_days", [[], [0], [0, 1]])
def test_classifier_handles_empty_or_single_class_training_data(spark, training_days):
    days = [*training_days, 30]
    train_df, test_df = split_by_time(
        make_facts(spark, map(shipment, days), map(weather, days))
    )
    assert (
        0
        < DelayModel.fit(train_df, Target.CHANCE).predict(test_df).first().prediction
        < 1
    )


def test_delay_predictor_handles_out_of_range_difficulties(spark):
    rng = random.Random(5)
    difficulties = rng.choices([1, 2, 3, 4, 5, 20, 40], [20] * 5 + [1, 1], k=6_000)
    shipment_rows = [
        shipment(
            n % 40,
            route_difficulty_index=difficulty,
            delay_minutes=4 * difficulty + n % 17,
        )
        for n, difficulty in enumerate(difficulties)
    ]
    train_df, test_df = split_by_time(
        make_facts(spark, shipment_rows, map(weather, range(40)))
    )
    metrics = minutes_errors(
        train_df, DelayModel.fit(train_df, Target.MINUTES).predict(test_df)
    )
    assert metrics["rmse"] <= 1.02 * metrics["baseline_rmse"]


def test_auc_distinguishes_nearly_equal_predictions(spark):
    facts = make_facts(
        spark, [shipment(delay_minutes=delay) for delay in range(30)], [weather()]
    )
    predictions_df = facts.withColumn("prediction", 0.5 + F.col("delay_minutes") * 1e-6)
    assert chance_errors(facts, predictions_df)["auc"] == 1


def test_tuned_thresholds_are_locally_optimal(spark, data_dir):
    facts = read_facts(spark, data_dir).dropna(subset="delay_minutes")
    rows = collect_rows(
        facts.select("precipitation_mm", "max_wind_kmh", "delay_minutes")
    )
    filled_rows = [[-1 if value is None else value for value in row] for row in rows]
    values = np.nan_to_num(filled_rows, nan=1e9)

    def compute_correlation(thresholds):
        severity = (values[:, :2, None] > thresholds).sum(axis=2).max(axis=1)
        return np.corrcoef(severity, values[:, 2])[0, 1]

    levels, rain, wind, default_corr, tuned_corr = zip(
        *collect_rows(tune_severity_thresholds(facts))
    )
    thresholds = np.array([rain, wind])
    assert levels == (2, 3, 4, 5) and (np.diff(thresholds) > 0).all()
    assert default_corr[0] == pytest.approx(
        compute_correlation([[0, 5, 10, 20], [15, 25, 40, 60]])
    )
    assert (
        default_corr[0]
        <= tuned_corr[0]
        == pytest.approx(compute_correlation(thresholds))
    )
    for index, step in product(np.ndindex(thresholds.shape), (-1, 1)):
        candidate = thresholds.copy()
        candidate[index] += step
        if (np.diff(candidate) > 0).all() and 0 <= candidate[index] <= 100:
            assert compute_correlation(candidate) <= tuned_corr[0] + 1e-9


def test_tuning_keeps_default_thresholds_when_severity_is_constant(spark):
    facts = make_facts(
        spark, [shipment(delay_minutes=n) for n in range(3)], [weather()]
    )
    assert collect_rows(tune_severity_thresholds(facts))[-1] == (5, 20, 60, None, None)


def make_climate_table(spark, points):
    rows = [
        weather(0, r, w, max_temp_c=t, city=f"town {n}")
        for n, (r, w, t) in enumerate(points)
    ]
    return table(spark, WEATHER_SCHEMA, rows)


def test_clustering_recovers_known_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(9)
    cluster_sizes = {
        (0, 0, 0): 2000,
        (9, 0, 0): 500,
        (0, 9, 0): 500,
        (0, 0, 9): 60,
        (90, 90, 90): 1,
    }
    points = np.vstack(
        [
            rng.normal(centroid, 0.3, (size, 3))
            for centroid, size in cluster_sizes.items()
        ]
    )
    weather_df = make_climate_table(
        spark, [*points.tolist(), (None, 1, 1), (math.nan, 1, 1)]
    )
    zones = cluster_climate_zones(weather_df)
    assert sorted(zones.toPandas().cluster_no.value_counts()) == sorted(
        cluster_sizes.values()
    )
    assert_same_rows(cluster_climate_zones(weather_df.repartition(5)), zones)


def test_outlier_cities_form_singleton_clusters(spark):
    inliers = np.random.default_rng(2).normal(0, 1e-3, (3_000, 3))
    zones = cluster_climate_zones(
        make_climate_table(spark, np.vstack([inliers, np.eye(3), -np.ones(3)]))
    )
    assert (
        sorted(size for _, size in zones.groupBy("cluster_no").count().collect())[:4]
        == [1] * 4
    )


def test_cities_are_assigned_to_nearest_centroid(spark):
    zones = cluster_climate_zones(
        make_climate_table(spark, np.random.default_rng(1).random((5000, 3)).tolist())
    )
    zones_pdf = zones.toPandas()
    features = zones_pdf[list(CLIMATE_FEATURES)]
    standardized = (features - features.mean()) / features.std()
    centroids = standardized.groupby(zones_pdf.cluster_no).mean().to_numpy()
    nearest = (
        ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 5 and (nearest == zones_pdf.cluster_no).mean() >= 0.99


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_at_distinct_point_count(spark, distinct):
    zones = cluster_climate_zones(
        make_climate_table(spark, [(n % distinct, 0.1, 5) for n in range(9)])
    )
    assert {row.cluster_no for row in zones.collect()} == set(range(distinct))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (learning.delay_linear_model, 5),
        (learning.robust_delay_line, 1),
        (learning.severity_threshold_tuning, 4),
        (learning.route_truck_effects, 0),
        (learning.city_weather_clusters, 0),
        (learning.delay_minutes_predictor, 0),
        (learning.delayed_shipment_classifier, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


@pytest.mark.parametrize("target", Target)
def test_route_and_truck_effects_share_one_shuffle_by_route(
    spark, configure, written_plans, target
):
    destinations = ["Birch"] * 5 + ["Cedar", "", None]
    rows = [
        shipment(
            destination=destinations[n % 8],
            truck_id=("A", "B", None)[n % 3],
            delay_minutes=n % 29,
        )
        for n in range(80)
    ]
    facts = score_shipments(
        table(spark, SHIPMENTS_SCHEMA, rows), table(spark, WEATHER_SCHEMA, [weather()])
    )
    facts = materialize(facts)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    model = DelayModel.fit(facts, target)
    assert "Join" not in written_plans[-1]
    assert re.search(
        r"Exchange hashpartitioning\(origin#\d+, destination#", written_plans[-1]
    )

    sequential_model = DelayModel(target, model.intercept, model.coefficients)
    for name, keys in (("route_effect", ROUTE_KEYS), ("truck_effect", ["truck_id"])):
        effect = target.effect(F.col("margin")).alias(name)
        sequential_model.effects[name] = (
            sequential_model._margins(facts).groupBy(*keys).agg(effect)
        )
    expected = collect_rows(sequential_model.predict(facts))
    assert_same_rows(model.predict(facts), expected)
    configure({"spark.haulcast.hotGroupRows": "20"})
    assert_same_rows(DelayModel.fit(facts, target).predict(facts), expected)
