"""K-means clustering of cities into climate zones.

MLlib's k-means uses a single initialisation, sampled in a way that depends on partitioning. This
module seeds multiple k-means++ initialisations by hashing city names, so results are reproducible.
Each pass over the cities updates all runs at once, and the run with the lowest cost is selected.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulcast.frames import create_dataframe
from haulcast.functions.draws import uniform_draw
from haulcast.functions.numbers import finite_or_null
from haulcast.schemas import DOUBLE, INT, WEATHER_MEASURES, build_schema
from haulcast.workspace import materialize

CLIMATE_FEATURES = ("avg_rain_mm", "avg_wind_kmh", "avg_temp_c")

Centroids = list[list[float]]

_NUM_INITIALIZATIONS = 32
_CENTROIDS_TYPE = ArrayType(ArrayType(DOUBLE))
_INITIALIZATION_SCHEMA = build_schema(
    start=INT, centres=_CENTROIDS_TYPE, earlier=_CENTROIDS_TYPE
)
_CONVERGENCE_FRACTION = 0.005
# Relative differences between means below this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def cluster_climate_zones(
    weather: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each city's mean rain, wind and temperature, and its ``cluster_no``.

    The means are standardised for clustering, and cities missing any of them are dropped. If there
    are fewer distinct climates than ``num_clusters``, each gets its own cluster.
    """
    means = [
        F.avg(finite_or_null(F.col(measure))).alias(feature)
        for measure, feature in zip(WEATHER_MEASURES, CLIMATE_FEATURES)
    ]
    climates = materialize(weather.groupBy("city").agg(*means).dropna())
    point = F.array(*_standardise_features(climates))
    points = climates.select("city", point.alias("point"))
    inits = _init_centroids(points, num_clusters, seed)
    if not inits:
        return climates.withColumn("cluster_no", F.lit(0))
    _, _, centroids = min(_run_kmeans(points, inits))
    centroids_by_rain = F.array(*map(F.lit, sorted(centroids)))
    return climates.withColumn(
        "cluster_no", _nearest(_squared_distances(point, centroids_by_rain))
    )


def _standardise_features(climates: DataFrame) -> list[Column]:
    moments = climates.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES]
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _ROUNDING_TOLERANCE * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, moments)
    ]


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Centroids]:
    """Choose the initial centroids of each run with k-means++.

    Centroids are sampled one at a time, weighted by squared distance to the nearest existing
    centroid. Sampling takes the minimum of exponential variates that use the weights as rates.
    """
    inits: list[Centroids] = [[] for _ in range(_NUM_INITIALIZATIONS)]
    weight = F.coalesce(F.array_min("distances"), F.lit(1.0))
    for cluster in range(num_clusters):
        uniform = uniform_draw(F.struct("city", "start"), f"climate {cluster}", seed)
        sampled = (
            _with_centroid_distances(
                points, [(run_id, init, init) for run_id, init in enumerate(inits)]
            )
            .filter(weight > 0)
            .groupBy("start")
            .agg(F.min_by("point", -F.log1p(-uniform) / weight))
        )
        for run_id, centroid in sampled.collect():
            inits[run_id].append(centroid)
    return [centroids for centroids in inits if centroids]


def _run_kmeans(
    points: DataFrame, inits: list[Centroids]
) -> list[tuple[float, int, Centroids]]:
    """Run Lloyd's algorithm from each initialisation until almost no city changes cluster.

    Returns each run's cost, ID and centroids. A run also stops before a cluster would become empty.
    """
    cluster = _nearest(F.col("distances"))
    is_reassigned = cluster != _nearest(
        _squared_distances(F.col("point"), F.col("earlier"))
    )
    features = [F.col("point")[axis] for axis in range(len(CLIMATE_FEATURES))]
    active_runs = [(run_id, init, init) for run_id, init in enumerate(inits)]
    costs = {}
    results = []
    while active_runs:
        summaries = sorted(
            _with_centroid_distances(points, active_runs)
            .groupBy("start", cluster)
            .agg(
                F.count("*"),
                F.count_if(is_reassigned),
                sum(map(F.var_pop, features)),
                F.array(*map(F.avg, features)),
            )
            .collect()
        )
        evaluated_runs, active_runs = active_runs, []
        for run_id, centroids, prev_centroids in evaluated_runs:
            sizes, reassignments, variances, means = zip(
                *[row[2:] for row in summaries if row[0] == run_id]
            )
            should_stop = len(means) < len(centroids) or sum(
                reassignments
            ) <= _CONVERGENCE_FRACTION * sum(sizes)
            if run_id in costs and should_stop:
                results.append((costs[run_id], run_id, prev_centroids))
            else:
                costs[run_id] = round(float(np.average(variances, weights=sizes)), 9)
                active_runs.append((run_id, list(means), centroids))
    return results


def _with_centroid_distances(
    points: DataFrame, runs: list[tuple[int, Centroids, Centroids]]
) -> DataFrame:
    """Replicate each point for a small list of runs and add its squared centroid ``distances``."""
    replicated = points.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(_NUM_INITIALIZATIONS - 1)))
    )
    centroids = create_dataframe(points.sparkSession, runs, _INITIALIZATION_SCHEMA)
    joined = replicated.join(F.broadcast(centroids), "start")
    return joined.withColumn(
        "distances", _squared_distances(F.col("point"), F.col("centres"))
    )


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = [point[axis] - centroid[axis] for axis in range(len(CLIMATE_FEATURES))]
        return sum(diff * diff for diff in diffs)

    return F.transform(centroids, squared_distance)


def _nearest(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
