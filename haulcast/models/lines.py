"""Linear regressions of delay. Spark aggregates the facts; the driver solves a small system."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from haulcast.frames import create_dataframe
from haulcast.functions.numbers import finite_or_null
from haulcast.functions.scoring import SIGNIFICANT_DELAY_MINUTES
from haulcast.functions.statistics import has_multiple_values
from haulcast.operators.validation import compute_scatter_density
from haulcast.schemas import DOUBLE, LONG, WEATHER_MEASURES, STRING, build_schema
from haulcast.workspace import materialize

_OLS_SCHEMA = build_schema(
    term=STRING, coefficient=DOUBLE, std_error=DOUBLE, r_squared=DOUBLE, fact_count=LONG
)
_HUBER_SCHEMA = build_schema(
    fact_count=LONG, slope=DOUBLE, intercept=DOUBLE, mean_loss=DOUBLE
)
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11
_CONVERGENCE_TOLERANCE = 1e-9


def fit_least_squares(
    facts: DataFrame,
    features: Sequence[str] = ("route_difficulty_index", *WEATHER_MEASURES),
    target: str = "delay_minutes",
) -> DataFrame:
    """Fit ordinary least squares on facts whose values are all finite, returning one row per term.

    Coefficients are in the features' original units. Coefficients and standard errors are null if
    the solution isn't unique or there are no residual degrees of freedom.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(columns, 2))
    summary = (
        facts.select(*[finite_or_null(F.col(name)).alias(name) for name in columns])
        .dropna()
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*[has_multiple_values(F.col(name)) for name in columns]).alias(
                "varying"
            ),
            F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("covariances"),
        )
        .first()
    )
    terms = ["intercept", *features]
    estimates = _solve_normal_equations(summary) or [(None, None, None)] * len(terms)
    rows = [(term, *estimate, summary.n) for term, estimate in zip(terms, estimates)]
    return create_dataframe(facts.sparkSession, rows, _OLS_SCHEMA)


def _solve_normal_equations(summary: Row) -> list[tuple] | None:
    """Return (coefficient, standard error, R-squared) per term. The target is the last variable."""
    num_terms = len(summary.means)
    if summary.n <= num_terms or not all(summary.varying[:-1]):
        return None
    upper = np.zeros((num_terms, num_terms))
    upper[np.triu_indices(num_terms)] = summary.covariances
    covariance = upper + np.triu(upper, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    var_y = covariance[-1, -1]
    scales = np.sqrt(np.outer(cov_xx.diagonal(), cov_xx.diagonal()))
    if (
        not np.isfinite(covariance).all()
        or np.linalg.eigvalsh(cov_xx / scales)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None

    inverse = np.linalg.inv(cov_xx / scales) / scales
    slopes = inverse @ cov_xy
    means = np.array(summary.means[:-1])
    explained_var = slopes @ cov_xy
    error_scale = max(var_y - explained_var, 0.0) / (summary.n - num_terms)
    coefficients = [summary.means[-1] - slopes @ means, *slopes]
    std_errors = np.sqrt(
        error_scale * np.array([1 + means @ inverse @ means, *inverse.diagonal()])
    )
    r_squared = explained_var / var_y if summary.varying[-1] else None
    return [
        (coefficient, error, r_squared)
        for coefficient, error in zip(coefficients, std_errors)
    ]


def fit_huber_regression(
    facts: DataFrame, delta: float = SIGNIFICANT_DELAY_MINUTES
) -> DataFrame:
    """Regress delay on risk score with Huber loss, which is linear for residuals beyond ``delta``.

    Each iteration is one aggregation over the counts per score and delay. A damping factor
    interpolates between iteratively reweighted least squares, which never increases the loss, and
    Newton's method, which converges in a few steps.
    """
    points = materialize(compute_scatter_density(facts))
    count, can_fit = points.agg(
        F.sum("fact_count"), has_multiple_values(F.col("delay_risk_score"))
    ).first()
    if not can_fit:
        return create_dataframe(
            facts.sparkSession, [(count or 0, None, None, None)], _HUBER_SCHEMA
        )

    params, damping = np.zeros(2), 1.0
    current = _aggregate_huber_terms(points, params, delta)
    while True:
        n, x, xx = np.array(current.inside) + damping * np.array(current.outside)
        step = np.linalg.lstsq([[n, x], [x, xx]], current.pull)[0]
        if np.allclose(
            params + step,
            params,
            rtol=_CONVERGENCE_TOLERANCE,
            atol=_CONVERGENCE_TOLERANCE,
        ):
            break
        candidate = _aggregate_huber_terms(points, params + step, delta)
        if candidate.loss < current.loss:
            params = params + step
            current = candidate
            damping = damping / 30
        elif damping < 1:
            damping = min(1.0, damping * 30)
        else:
            break
    intercept, slope = params
    result = (count, slope, intercept, current.loss / count)
    return create_dataframe(facts.sparkSession, [result], _HUBER_SCHEMA)


def _aggregate_huber_terms(points: DataFrame, params: np.ndarray, delta: float) -> Row:
    """Compute the Huber loss, negative gradient, and inlier and outlier curvature at ``params``."""
    intercept, slope = params.tolist()
    score = F.col("delay_risk_score")
    count = F.col("fact_count")
    residual = F.col("delay_minutes") - intercept - slope * score
    abs_residual = F.abs(residual)
    clipped = F.least(abs_residual, F.lit(delta))
    inlier_weight = F.when(abs_residual <= delta, count).otherwise(0.0)
    outlier_weight = F.when(
        abs_residual > delta, count * delta / abs_residual
    ).otherwise(0.0)
    neg_gradient = count * F.signum(residual) * clipped
    powers = (1, score, score * score)
    return points.agg(
        F.sum(count * clipped * (abs_residual - clipped / 2)).alias("loss"),
        F.array(*[F.sum(neg_gradient * power) for power in powers[:2]]).alias("pull"),
        F.array(*[F.sum(inlier_weight * power) for power in powers]).alias("inside"),
        F.array(*[F.sum(outlier_weight * power) for power in powers]).alias("outside"),
    ).first()
