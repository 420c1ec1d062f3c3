"""Route and truck effects on delay, with shrinkage for those that have few shipments."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.frames import aggregate_scalar
from haulcast.functions.statistics import mean_delay_from_summaries
from haulcast.operators.hot_keys import skew_join
from haulcast.operators.shipment_quality import current_catalog
from haulcast.schemas import ROUTE_KEYS
from haulcast.workspace import LoopState, materialize

# Prior strength: estimates shrink towards their prior as if it were this many extra shipments.
PRIOR_ROWS = 20

_TERM_KEYS = {"route": ROUTE_KEYS, "truck": ("truck_id",)}
# An ID and a double take 16 bytes, so a broadcast table of effects stays within tens of MB.
_MAX_BROADCAST_TERMS = 1_000_000
_TOLERANCE_MINUTES = 1e-9


def route_truck_effects(
    shipments: DataFrame, penalty: float = PRIOR_ROWS, tolerance: float = 1e-3
) -> DataFrame:
    """Estimate the mean delay of each route controlling for trucks, and vice versa.

    This is ridge regression with one term per route and per truck, far too many for one machine.
    Route effects have a closed form given the truck effects, which leaves a linear system over the
    trucks. The system is diagonally dominant by at least ``penalty``, so each effect's error is
    bounded by the largest residual divided by ``penalty``. Iteration stops when that bound is
    within the relative ``tolerance`` for every adjusted delay.
    """
    design = _DesignMatrix(shipments, penalty)
    adjusted = (design.mean_delay + F.col("effect")).alias("adjusted_delay_mins")
    # Initial estimate. The exact value costs a pass, so it is only computed near convergence.
    min_adjusted = abs(design.mean_delay) / 4
    for trucks, residual in _conjugate_gradients(
        design.truck_system(), "truck", design.coupling
    ):
        error_bound = residual / penalty - _TOLERANCE_MINUTES
        if error_bound <= tolerance * min_adjusted:
            effects = materialize(design.all_effects(trucks))
            min_adjusted = aggregate_scalar(effects, F.min(F.abs(adjusted))) or 0.0
            if error_bound <= tolerance * min_adjusted:
                break
    return design.terms.join(effects, "term").select(
        "kind",
        *ROUTE_KEYS,
        "truck_id",
        F.col("delay_count").alias("shipment_rows"),
        adjusted,
    )


class _DesignMatrix:
    """Shipments aggregated by route and truck, with long surrogate keys for the repeated joins."""

    def __init__(self, shipments: DataFrame, penalty: float) -> None:
        keys = (*ROUTE_KEYS, "truck_id")
        sum_columns = ("delay_count", "delay_sum")
        pair_totals = materialize(
            shipments.dropna(subset=[*keys, "delay_minutes"])
            .groupBy(*keys)
            .agg(
                F.count("*").alias("delay_count"),
                F.sum("delay_minutes").alias("delay_sum"),
            )
        )
        # Materialize the surrogate keys before use so that a task retry cannot change them.
        self.terms = materialize(
            pair_totals.groupingSets(list(_TERM_KEYS.values()), *keys)
            .agg(*[F.sum(name).alias(name) for name in sum_columns])
            .withColumn(
                "kind", F.when(F.isnull("truck_id"), "route").otherwise("truck")
            )
            .withColumn("term", F.monotonically_increasing_id())
        )
        stats = (
            self.terms.groupBy("kind")
            .agg(F.count("*"), mean_delay_from_summaries())
            .collect()
        )
        self.mean_delay = stats[0][2] if stats else 0.0
        self._broadcast = {
            kind for kind, count, _ in stats if count <= _MAX_BROADCAST_TERMS
        }
        self._penalty = penalty

        for kind, join_keys in _TERM_KEYS.items():
            ids = self.terms.select(*join_keys, F.col("term").alias(kind))
            pair_totals = skew_join(pair_totals, ids, join_keys, "left")
        centred_sum = F.col("delay_sum") - F.col("delay_count") * self.mean_delay
        cells = pair_totals.select(
            *_TERM_KEYS, "delay_count", centred_sum.alias("surplus")
        )
        self._cells = materialize(cells)

    def truck_system(self) -> DataFrame:
        """Return the diagonal and right-hand side of the linear system for truck effects."""
        centred_sum = F.col("surplus")
        return self._fit("truck", centred_sum, self._fit("route", centred_sum)).drop(
            "effect"
        )

    def coupling(self, trucks: DataFrame) -> DataFrame:
        """Multiply ``direction`` by the matrix that couples trucks through their routes."""
        routes = self._fit(
            "route", F.lit(0), trucks.withColumn("effect", F.col("direction"))
        )
        response = self._fit("truck", F.lit(0), routes)
        return response.select("truck", (-F.col("residual")).alias("coupling"))

    def all_effects(self, trucks: DataFrame) -> DataFrame:
        """Return the ``effect`` of every ``term``, given the truck effects."""
        routes = self._fit("route", F.col("surplus"), trucks)
        return (
            routes["route", "effect"]
            .union(trucks["truck", "effect"])
            .toDF("term", "effect")
        )

    def _fit(
        self, kind: str, target: Column, other_effects: DataFrame | None = None
    ) -> DataFrame:
        """Fit the effects of one ``kind`` to ``target`` after subtracting ``other_effects``."""
        cells = self._cells
        if other_effects is not None:
            (other_kind,) = set(_TERM_KEYS) - {kind}
            lookup = other_effects.select(other_kind, "effect")
            lookup = F.broadcast(lookup) if other_kind in self._broadcast else lookup
            cells = skew_join(cells, lookup, [other_kind], "left")
            target = target - F.col("delay_count") * F.col("effect")
        residual = F.sum(target)
        diagonal = F.sum("delay_count") + self._penalty
        return cells.groupBy(kind).agg(
            residual.alias("residual"),
            diagonal.alias("diagonal"),
            (residual / diagonal).alias("effect"),
        )


def _conjugate_gradients(
    system: DataFrame, key: str, coupling: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[DataFrame, float]]:
    """Solve a positive definite system with Jacobi-preconditioned conjugate gradients.

    Yields each iterate, in the ``effect`` column, with its maximum absolute residual. ``system``
    holds the ``diagonal`` and, in ``residual``, the right-hand side. ``coupling`` multiplies a
    ``direction`` by the rest of the matrix. Unlike alternating between route and truck fits, this
    still converges quickly when one truck dominates a route.
    """
    diagonal = F.col("diagonal")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = LoopState()
    solution = materialize(
        system.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    )
    while True:
        with_matvec = solution.join(coupling(solution), key).withColumn(
            "image", diagonal * direction + F.col("coupling")
        )
        solution, metrics = state.save(
            with_matvec.drop("coupling"),
            worst=F.max(F.abs(residual)),
            curvature=F.sum(direction * matvec),
            misfit=F.sum(residual * residual / diagonal),
            overlap=F.sum(residual * matvec / diagonal),
            reach=F.sum(matvec * matvec / diagonal),
        )
        yield solution, metrics["worst"] or 0.0
        alpha = metrics["misfit"] / metrics["curvature"]
        # Derive the next squared residual norm from these sums to save a pass per iteration.
        beta = (
            1
            + alpha
            * (alpha * metrics["reach"] - 2 * metrics["overlap"])
            / metrics["misfit"]
        )
        solution = solution.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
                "direction": (residual - alpha * matvec) / diagonal + beta * direction,
            }
        )


def regrade_routes(
    shipments: DataFrame, routes: DataFrame, prior_rows: int = PRIOR_ROWS
) -> DataFrame:
    """Return each catalog route's expected delay and the grade with the closest mean delay.

    The expected delay is the route's mean shrunk towards the mean of its manually assigned grade,
    with less shrinkage as shipments accumulate. Ties prefer the assigned grade, then the lower one.
    """
    delays = shipments.groupBy(*ROUTE_KEYS).agg(
        F.count("delay_minutes").alias("delay_count"),
        F.sum("delay_minutes").alias("delay_sum"),
    )
    route_stats = materialize(
        current_catalog(routes)
        .join(delays, list(ROUTE_KEYS), "left")
        .fillna(0, ["delay_count", "delay_sum"])
    )
    grade = F.struct(
        F.col("difficulty").alias("grade"), F.col("grade_mean").alias("mean")
    )
    grade_stats = (
        route_stats.groupBy("difficulty")
        .agg(mean_delay_from_summaries().alias("grade_mean"))
        .dropna()
        .withColumn("all_grades", F.collect_list(grade).over(Window.partitionBy()))
    )
    count = F.col("delay_count")
    prior_mean = F.col("grade_mean")
    expected = prior_mean + (F.col("delay_sum") - count * prior_mean) / (
        count + prior_rows
    )
    sort_keys = F.transform(
        "all_grades",
        lambda candidate: F.struct(
            F.abs(candidate["mean"] - expected).alias("distance"),
            (candidate["grade"] != F.col("difficulty")).alias("is_change"),
            candidate["grade"].alias("grade"),
        ),
    )
    return skew_join(route_stats, grade_stats, ["difficulty"], "left").select(
        *ROUTE_KEYS,
        "difficulty",
        count,
        expected.alias("expected_delay_mins"),
        F.coalesce(F.array_min(sort_keys)["grade"], "difficulty").alias(
            "learned_difficulty"
        ),
    )
