"""Models trained on recorded delays as alternatives to the heuristic scoring rules."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.models import effects, lines, predictors
from haulcast.models.climate import cluster_climate_zones
from haulcast.models.predictors import DelayModel, Target
from haulcast.models.severity_limits import tune_severity_thresholds
from haulcast.plans.scoring import read_facts
from haulcast.schemas import TRIP_KEYS
from haulcast.sources.lake import Lake
from haulcast.sources.parquet import DENSE_CODEC, write_parquet
from haulcast.sources.tables import InputTables
from haulcast.workspace import ScratchFolder

__all__ = [
    "city_weather_clusters",
    "delay_linear_model",
    "delay_minutes_predictor",
    "delayed_shipment_classifier",
    "robust_delay_line",
    "route_difficulty_regrade",
    "route_truck_effects",
    "severity_threshold_tuning",
]


def train_and_test(
    lake: Lake,
    facts: DataFrame,
    target: Target,
    name: str,
    metrics_fn: Callable[[DataFrame, DataFrame], dict],
) -> DataFrame:
    """Train, save and reload a model, then predict the last two weeks into the column ``name``.

    Logs the model path, and the model and baseline errors from ``metrics_fn``, to the
    ``models/<name>`` journal.
    """
    path = lake.path(f"models/{name}/{uuid.uuid4().hex}")
    output_cols = (*TRIP_KEYS, "origin", "delay_minutes", "delay_risk_score")
    with ScratchFolder(lake.spark, "facts") as scratch:
        facts = scratch.store(facts.drop("landed_at"), codec=DENSE_CODEC)
        train, test = predictors.split_by_time(facts)
        DelayModel.fit(train, target).save(lake.spark, path)
        predictions = (
            DelayModel.load(lake.spark, path)
            .predict(test)
            .select(*output_cols, "prediction")
        )
        saved_predictions = write_parquet(
            predictions, f"{path}/test_predictions", DENSE_CODEC
        )
        lake.journal(f"models/{name}").append(
            {"path": path} | metrics_fn(train, saved_predictions)
        )
    return saved_predictions.select(*output_cols, F.col("prediction").alias(name))


def delay_minutes_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a regressor, and predict delay minutes for the last two weeks."""
    lake = Lake.from_session(spark)
    facts = read_facts(spark, data_dir)
    return train_and_test(
        lake, facts, Target.MINUTES, "predicted_delay_mins", predictors.minutes_errors
    )


def delayed_shipment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a significant-delay classifier, and predict probabilities for the last two weeks."""
    lake = Lake.from_session(spark)
    facts = read_facts(spark, data_dir)
    return train_and_test(
        lake, facts, Target.CHANCE, "delay_probability", predictors.chance_errors
    )


def delay_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of delay minutes on difficulty, rain, wind and temperature."""
    return lines.fit_least_squares(read_facts(spark, data_dir))


def robust_delay_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of delay on score, robust to breakdowns and zero-delay trips."""
    return lines.fit_huber_regression(read_facts(spark, data_dir))


def route_truck_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate route and truck effects on delay to separate slow routes from slow trucks."""
    return effects.route_truck_effects(InputTables(spark, data_dir).shipments)


def route_difficulty_regrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate route difficulty from recorded delays, favoring the manual grade for small samples."""
    tables = InputTables(spark, data_dir)
    return effects.regrade_routes(tables.shipments, tables.routes)


def severity_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the rain and wind severity thresholds to better fit recorded delays."""
    return tune_severity_thresholds(read_facts(spark, data_dir))


def city_weather_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate zones to show where global severity thresholds fit poorly."""
    return cluster_climate_zones(InputTables(spark, data_dir).weather)
