"""Graph analysis of the road network: lowest-risk paths, connected components and bottlenecks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions.scoring import MIN_SEVERITY, delay_risk_score, is_delayed
from haulcast.operators.facts import with_weather_severity
from haulcast.operators.graphs import shortest_paths, connected_components, page_rank
from haulcast.operators.hot_keys import skew_join
from haulcast.schemas import ROUTE_KEYS
from haulcast.workspace import materialize


def find_busiest_origin(shipments: DataFrame) -> DataFrame:
    """Return a single row containing the ``city`` with the most outbound shipments."""
    origin_counts = (
        shipments.dropna(subset="origin").groupBy(F.col("origin").alias("city")).count()
    )
    return origin_counts.orderBy(F.desc("count"), "city").limit(1).select("city")


def least_risk_paths(
    routes: DataFrame, weather: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find the path with the lowest total risk from the ``sources`` to each reachable city.

    Each leg is scored with its origin's latest weather, defaulting to ``MIN_SEVERITY``. Risks are
    summed as integer hundredths so that equal-risk paths tie exactly; ties go to the fewest legs.
    """
    latest_reading = F.max(F.struct("weather_date", "weather_severity_score"))
    latest_severity = (
        with_weather_severity(weather.dropna(subset="weather_date"))
        .groupBy(F.col("city").alias("origin"))
        .agg(latest_reading["weather_severity_score"].alias("severity"))
    )
    risk = delay_risk_score(
        F.coalesce("severity", F.lit(MIN_SEVERITY)), F.col("difficulty")
    )
    edges = (
        skew_join(
            routes.filter(F.col("difficulty") >= 1), latest_severity, ["origin"], "left"
        )
        .groupBy(*ROUTE_KEYS)
        .agg(F.min(F.rint(risk * 100).cast("long")))
        .toDF("node", "target", "cost")
    )
    return shortest_paths(
        edges, materialize(sources.select(F.col("city").alias("node")))
    ).select(
        F.col("node").alias("city"),
        (F.col("total") / 100).alias("total_risk"),
        "legs",
        F.col("previous").alias("previous_city"),
    )


def find_route_networks(
    routes: DataFrame, cities: DataFrame, max_easy_difficulty: int = 3
) -> DataFrame:
    """Find each city's connected component over all routes and over easy routes only.

    Easy routes have a difficulty of at most ``max_easy_difficulty``. Routes are treated as
    undirected, and each component is labelled with the city name that sorts first.
    """
    graphs = ("network", "easy_network")
    is_easy = F.col("difficulty") <= max_easy_difficulty
    route_graphs = F.when(is_easy, F.lit(list(graphs))).otherwise(
        F.lit(list(graphs[:1]))
    )
    edges = routes.select(F.explode(route_graphs), *ROUTE_KEYS).toDF(
        "graph", "node", "target"
    )
    nodes = (
        routes.select(F.explode(F.array(*ROUTE_KEYS)).alias("node"))
        .union(cities.select("city"))
        .distinct()
        .withColumn("graph", F.explode(F.lit(list(graphs))))
    )
    components = connected_components(edges)
    sizes = components.groupBy("graph", "component").agg(
        (F.count("*") + 1).alias("size")
    )
    labelled_nodes = nodes.join(components, ["graph", "node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    pivot_columns = [
        F.max(F.when(F.col("graph") == graph, value)).alias(graph + suffix)
        for graph in graphs
        for value, suffix in (
            (F.col("component"), ""),
            (F.coalesce("size", F.lit(1)), "_size"),
        )
    ]
    nodes_with_sizes = skew_join(labelled_nodes, sizes, ["graph", "component"], "left")
    return nodes_with_sizes.groupBy(F.col("node").alias("city")).agg(*pivot_columns)


def rank_cities_by_delayed_flow(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each city's delayed arrival count and PageRank in the graph of delayed shipments."""
    nodes = cities.select(F.col("city").alias("node")).distinct()
    edges = (
        shipments.filter(is_delayed(F.col("delay_minutes")))
        .filter(F.col("origin") != F.col("destination"))
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("node", "target", "weight")
    )
    for endpoint in ("node", "target"):
        edges = skew_join(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    edges = materialize(edges)
    inbound = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("inbound")
    )
    return (
        page_rank(edges, nodes)
        .join(inbound, "node", "left")
        .select(
            F.col("node").alias("city"),
            F.coalesce("inbound", F.lit(0)).alias("delayed_inbound"),
            F.col("rank").alias("flow_rank"),
        )
    )
