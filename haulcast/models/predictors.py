"""Pre-departure prediction of a shipment's delay or the probability of a significant delay.

A model has two parts. A generalised linear model covers the trip conditions: road grade, hour and
weather. Route and truck effects are then fitted to its residuals and stored in tables that can grow
with the fleet. Missing values and unseen routes or trucks contribute zero.
"""

import json
import math
from dataclasses import dataclass, field
from enum import Enum

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from haulcast.frames import aggregate_scalar
from haulcast.functions.numbers import finite_or_null
from haulcast.functions.scoring import DIFFICULTY_GRADES, SEVERITY_LEVELS, is_delayed
from haulcast.functions.statistics import has_multiple_values
from haulcast.models.effects import PRIOR_ROWS
from haulcast.operators.hot_keys import HotGroups, skew_join
from haulcast.operators.score_review import area_under_curve
from haulcast.operators.validation import (
    fit_delay_regression,
    drop_missing_score_or_delay,
)
from haulcast.schemas import ROUTE_KEYS
from haulcast.sources.files import FileSystem
from haulcast.sources.parquet import scan_parquet
from haulcast.workspace import ScratchFolder, cached, materialize

_EFFECT_KEYS = {"route_effect": ROUTE_KEYS, "truck_effect": ("truck_id",)}
_MEASURE_SCALE = 1000


class Target(Enum):
    """The prediction target. Each value is the name of its GLM family."""

    MINUTES = "gaussian"
    CHANCE = "binomial"

    def label(self) -> Column:
        delay = F.col("delay_minutes")
        return (delay if self is Target.MINUTES else is_delayed(delay)).cast("double")

    def prediction(self, margin: Column) -> Column:
        return margin if self is Target.MINUTES else 1 / (1 + F.exp(-margin))

    def effect(self, margin: Column, window: WindowSpec | None = None) -> Column:
        """Build an aggregate that estimates a group's margin offset in one penalised Newton step."""
        predicted = self.prediction(margin)
        hessian = F.lit(1) if self is Target.MINUTES else predicted * (1 - predicted)
        sums = F.sum(self.label() - predicted), F.sum(hessian)
        residual_sum, hessian_sum = (
            total.over(window) if window else total for total in sums
        )
        return residual_sum / (hessian_sum + PRIOR_ROWS)


@dataclass
class DelayModel:
    """A fitted model. Its margin is the intercept plus the weighted features plus the effects."""

    target: Target
    intercept: float
    coefficients: dict[str, float]
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, training: DataFrame, target: Target) -> "DelayModel":
        """Fit a model in three passes over ``training``, which must have no null delays."""
        model = cls(target, *_fit_linear_model(training, target))
        model.effects = _fit_effects(model._margins(training), target)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        metadata = json.loads(FileSystem(spark).read_text(f"{path}/model.json"))
        effects = {
            name: scan_parquet(spark, f"{path}/{name}") for name in metadata["effects"]
        }
        return cls(
            Target[metadata["target"]],
            metadata["intercept"],
            metadata["coefficients"],
            effects,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. ``model.json`` is written last as a commit marker."""
        for name, table in self.effects.items():
            table.write.parquet(f"{path}/{name}")
        metadata = {
            "target": self.target.name,
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "effects": list(self.effects),
        }
        FileSystem(spark).create_text(
            f"{path}/model.json", json.dumps(metadata, indent=2)
        )

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add a finite ``prediction`` to every fact."""
        prediction = self.target.prediction(F.col("margin")).alias("prediction")
        return self._margins(facts).select(*facts.columns, prediction)

    def _margins(self, facts: DataFrame) -> DataFrame:
        features = _feature_columns()
        terms = [weight * features[name] for name, weight in self.coefficients.items()]
        enriched = facts.withColumns(_condition_columns())
        for name, table in self.effects.items():
            enriched = skew_join(enriched, table, _EFFECT_KEYS[name], "left")
            terms.append(F.coalesce(name, F.lit(0.0)))
        return enriched.withColumn("margin", sum(terms, F.lit(self.intercept)))


def split_by_time(facts: DataFrame, test_days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Split facts into training and test sets, holding out the last ``test_days`` days.

    Rows with a null delay are dropped from the training set only.
    """
    first_test_day = F.lit(
        aggregate_scalar(facts, F.date_sub(F.max("event_date"), test_days - 1))
    )
    is_test = F.col("event_date") >= first_test_day
    return facts.filter(~is_test & F.col("delay_minutes").isNotNull()), facts.filter(
        is_test
    )


def minutes_errors(
    training: DataFrame, predicted: DataFrame
) -> dict[str, float | None]:
    """Return the RMSE of the model and of a delay-on-score regression fitted to ``training``."""
    regression = fit_delay_regression(training).first()
    baseline = F.lit(regression.intercept) + F.lit(regression.slope) * F.col(
        "delay_risk_score"
    )
    metrics = drop_missing_score_or_delay(predicted).agg(
        F.sqrt(_mean_squared_error(F.col("prediction"), Target.MINUTES)).alias("rmse"),
        F.sqrt(_mean_squared_error(baseline, Target.MINUTES)).alias("baseline_rmse"),
    )
    return metrics.first().asDict()


def chance_errors(training: DataFrame, predicted: DataFrame) -> dict[str, float | None]:
    """Return the model's Brier score and AUC, each with a baseline.

    The baselines are the training base rate for the Brier score and the risk score for the AUC.
    """
    base_rate = F.lit(aggregate_scalar(training, F.avg(Target.CHANCE.label())))
    valid_predictions = drop_missing_score_or_delay(predicted)
    metrics = valid_predictions.agg(
        _mean_squared_error(F.col("prediction"), Target.CHANCE).alias("brier"),
        _mean_squared_error(base_rate, Target.CHANCE).alias("baseline_brier"),
    )
    return metrics.first().asDict() | {
        "auc": area_under_curve(valid_predictions, "prediction"),
        "baseline_auc": area_under_curve(valid_predictions),
    }


def _mean_squared_error(prediction: Column, target: Target) -> Column:
    return F.avg(F.pow(prediction - target.label(), 2))


def _condition_columns() -> dict[str, Column]:
    """Build the trip condition columns, imputing zero for missing or non-finite measurements."""

    def finite_or_zero(name: str) -> Column:
        return F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(0.0))

    def log_scale(name: str) -> Column:
        # Nearly linear for realistic weather, but keeps outliers from overflowing a sum of squares.
        value = finite_or_zero(name)
        return F.signum(value) * _MEASURE_SCALE * F.log1p(F.abs(value) / _MEASURE_SCALE)

    return {
        "grade": finite_or_zero("route_difficulty_index"),
        "rain": log_scale("precipitation_mm"),
        "wind": log_scale("max_wind_kmh"),
        "severity": F.col("weather_severity_score"),
        "frost": F.coalesce(F.col("max_temp_c") <= 0, F.lit(False)),
        "hour": F.coalesce(F.hour("event_timestamp"), F.lit(-1)),
    }


def _feature_columns() -> dict[str, Column]:
    """Build the linear model's features from the condition columns."""
    grade = F.col("grade")
    rain = F.col("rain")
    wind = F.col("wind")
    gale = F.greatest(wind - 30, F.lit(0))
    features = {name: F.col(name) for name in ("grade", "rain", "wind", "frost")}
    features |= {
        "gale": gale,
        "rain_by_grade": rain * grade,
        "gale_by_grade": gale * grade,
    }
    levels = {
        "grade": DIFFICULTY_GRADES,
        "severity": SEVERITY_LEVELS[1:],
        "hour": range(24),
    }
    for name, values in levels.items():
        features |= {f"{name}_{value}": F.col(name) == value for value in values}
    return {name: feature.cast("double") for name, feature in features.items()}


def _fit_linear_model(
    training: DataFrame, target: Target
) -> tuple[float, dict[str, float]]:
    """Fit the intercept and coefficients to the mean label of each combination of conditions.

    Pre-aggregating gives the same fit as the raw facts and reduces a high-volume city-day to a few
    weighted rows.
    """
    features = _feature_columns()
    grouped = (
        training.groupBy(
            *[value.alias(name) for name, value in _condition_columns().items()]
        )
        .agg(F.count("*").alias("facts"), F.avg(target.label()).alias("label"))
        .select(
            "facts", "label", *[value.alias(name) for name, value in features.items()]
        )
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    with cached(
        assembler.transform(grouped).select("facts", "label", "features")
    ) as examples:
        weight, label = F.col("facts"), F.col("label")
        count, label_sum, can_fit = examples.agg(
            F.sum(weight), F.sum(weight * label), has_multiple_values(label)
        ).first()
        if not can_fit:
            return _baseline_margin(target, count or 0, label_sum or 0.0), {}
        estimator = GeneralizedLinearRegression(
            family=target.value,
            weightCol="facts",
            regParam=PRIOR_ROWS / count,
            tol=1e-3,
        )
        model = estimator.fit(examples)
    return model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))


def _fit_effects(training: DataFrame, target: Target) -> dict[str, DataFrame]:
    """Fit route effects as offsets to ``margin``, then truck effects on the remaining residuals.

    A single shuffle by route both computes each route's effect and attaches it to the route's rows.
    Only skewed routes too large for one task are aggregated separately and joined back.
    """
    margin = F.col("margin")
    has_route = F.isnotnull("origin") & F.isnotnull("destination")
    facts = training.select(*ROUTE_KEYS, "truck_id", "delay_minutes", margin)
    with ScratchFolder(facts.sparkSession, "table") as scratch_dir:
        regular_facts, hot_facts = HotGroups(facts, ROUTE_KEYS, scratch_dir).split(
            facts
        )
        route_effect = F.when(
            has_route, target.effect(margin, Window.partitionBy(*ROUTE_KEYS))
        )
        hot_effects = hot_facts.groupBy(*ROUTE_KEYS).agg(
            target.effect(margin).alias("of_route")
        )
        effects = materialize(
            regular_facts.withColumn("of_route", route_effect)
            .unionByName(skew_join(hot_facts, hot_effects, ROUTE_KEYS, "left"))
            .groupingSets(
                [list(keys) for keys in _EFFECT_KEYS.values()], *ROUTE_KEYS, "truck_id"
            )
            .agg(
                F.max("of_route").alias("route_effect"),
                target.effect(margin + F.zeroifnull("of_route")).alias("truck_effect"),
            )
        )
    return {
        name: effects.dropna(subset=keys).select(*keys, name)
        for name, keys in _EFFECT_KEYS.items()
    }


def _baseline_margin(target: Target, count: int, label_sum: float) -> float:
    if target is Target.MINUTES:
        return label_sum / max(count, 1)
    return math.log((label_sum + 1) / (count - label_sum + 1))
