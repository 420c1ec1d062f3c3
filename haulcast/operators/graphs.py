"""Shortest paths, connected components and PageRank as iterative joins and aggregations.

Each algorithm runs to convergence with no iteration limit. State is checkpointed to shared storage
every few iterations to truncate lineage and bound recomputation after an executor failure.
Neighbours are aggregated rather than collected, so high-degree nodes don't create oversized tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.operators.hot_keys import skew_join
from haulcast.workspace import LoopState, materialize

_PATH_CHECKPOINT_INTERVAL = 5
_RANK_CHECKPOINT_INTERVAL = 8


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the lowest-cost path from any of the ``sources`` to each reachable node.

    ``edges`` has ``node``, ``target`` and a positive integer ``cost``; ``sources`` has ``node``.
    The result has one row per ``node``, minimising ``total``, ``legs`` and ``previous`` in that
    order. Each iteration relaxes only the outgoing edges of nodes that improved in the last one.
    """
    edges_with_loops = materialize(_add_self_loops(edges, sources).fillna(0, ["cost"]))
    is_self_loop = F.col("stay")
    # The self-loop wins ties on ``improved``, so an identical path doesn't count as an improvement.
    candidate_path = F.struct(
        (F.col("total") + F.col("cost")).alias("total"),
        (F.col("legs") + (~is_self_loop).cast("int")).alias("legs"),
        F.when(is_self_loop, F.col("previous"))
        .otherwise(F.col("node"))
        .alias("previous"),
        (~is_self_loop).alias("improved"),
    )
    best_paths = sources.select(
        "node",
        F.lit(0).cast("long").alias("total"),
        F.lit(0).alias("legs"),
        F.lit(None).cast(sources.schema["node"].dataType).alias("previous"),
        F.lit(True).alias("improved"),
    )
    state = LoopState()
    while True:
        for _ in range(_PATH_CHECKPOINT_INTERVAL):
            best_paths = (
                skew_join(edges_with_loops, best_paths, ["node"])
                .filter(is_self_loop | F.col("improved"))
                .groupBy("target")
                .agg(F.min(candidate_path).alias("path"))
                .select(F.col("target").alias("node"), "path.*")
            )
        best_paths, metrics = state.save(best_paths, improved=F.count_if("improved"))
        if not metrics["improved"]:
            return best_paths.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected non-root ``node`` with the root (minimum node) of its ``component``.

    ``edges`` has ``graph``, ``node`` and ``target``; multiple graphs are processed together. Uses
    the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014), which halves long
    chains in every iteration and never exceeds the initial edge count.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def with_min_neighbour(edge_df: DataFrame, endpoint: str) -> DataFrame:
        lookup = (
            edge_df.groupBy("graph", "high")
            .agg(F.min(low))
            .toDF("graph", endpoint, "least")
        )
        return skew_join(edge_df, lookup, ["graph", endpoint], "left")

    state = LoopState()
    oriented_edges = edges.filter(F.col("node") != F.col("target")).select(
        "graph",
        F.greatest("node", "target").alias("high"),
        F.least("node", "target").alias("low"),
    )
    while True:
        large_stars = with_min_neighbour(oriented_edges, "low").select(
            "graph",
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_stars = (
            with_min_neighbour(large_stars, "high")
            .groupBy(
                "graph",
                F.when(low == min_neighbour, high).otherwise(low),
                min_neighbour,
            )
            .agg(F.bool_or(F.col("moved") | (low != min_neighbour)))
            .toDF("graph", "high", "low", "moved")
        )
        oriented_edges, metrics = state.save(small_stars, moved=F.count_if("moved"))
        if not metrics["moved"]:
            return oriented_edges.select(
                "graph", high.alias("node"), low.alias("component")
            )


def page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node`` to a relative ``tolerance``.

    ``edges`` has ``node``, ``target`` and ``weight``. Dangling nodes distribute their rank
    uniformly, so ranks are proportional to the solution of ``x = 1 + damping * incoming(x)``. Its
    iterations need no global sum and can be chained in one job. Once no value changes by more than
    e in an iteration, every value is within a relative error e of that solution.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, ["node"], "left").select(
        "node", "target", (F.col("weight") / F.col("total")).alias("share")
    )
    edges_with_loops = materialize(
        _add_self_loops(transitions, nodes).fillna(0.0, ["share"])
    )
    value = F.col("value")
    delta = F.col("value") - F.col("before")
    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("value"))
    state = LoopState()
    while True:
        for _ in range(_RANK_CHECKPOINT_INTERVAL):
            ranks = (
                skew_join(edges_with_loops, ranks, ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (1 + damping * F.sum(F.col("share") * value)).alias("value"),
                    F.max(F.when(F.col("stay"), value)).alias("before"),
                )
            )
        ranks, metrics = state.save(
            ranks, worst=F.max(F.abs(delta)), drift=F.avg(delta), total=F.sum(value)
        )
        # Split the tolerance evenly between the value and the normalising total.
        if metrics["worst"] is None or metrics["worst"] < tolerance / (2 + tolerance):
            return ranks.select("node", (value / F.lit(metrics["total"])).alias("rank"))
        # Error in the overall scale decays slowest, so rescale to speed up convergence.
        ranks = ranks.withColumn("value", 1 + (value - 1) / (1 - metrics["drift"]))


def _add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to each node, flagged by the ``stay`` column.

    Self-loops carry each node's state into the next iteration, so an iteration reads its input only
    once and the query plan grows linearly with the number of iterations.
    """
    targets = edges.select("target").union(nodes.select("node")).distinct()
    self_loops = targets.select(
        F.col("target").alias("node"), "target", F.lit(True).alias("stay")
    )
    return edges.withColumn("stay", F.lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )
