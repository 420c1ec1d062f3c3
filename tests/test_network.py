"""Test the graph jobs against reference algorithms on small graphs."""

import heapq
import random
from collections import Counter

import numpy as np
import pytest

from haulcast.frames import create_dataframe
from haulcast.operators import network
from haulcast.plans import reporting
from haulcast.schemas import (
    CITIES_SCHEMA,
    ROUTES_SCHEMA,
    SHIPMENTS_SCHEMA,
    WEATHER_SCHEMA,
)
from haulcast.sources.tables import InputTables
from tests.building import shipment, table, weather
from tests.comparing import assert_same_rows, collect_rows


def make_route_table(spark, edges):
    return create_dataframe(
        spark, [(route_id, *edge) for route_id, edge in enumerate(edges)], ROUTES_SCHEMA
    )


def dijkstra(edges, severities, source):
    settled, queue = {}, [(0, 0, "", source)]
    while queue:
        scaled_cost, hops, predecessor, city = heapq.heappop(queue)
        if city in settled:
            continue
        settled[city] = (city, scaled_cost / 5, hops, predecessor or None)
        for origin, destination, difficulty in edges:
            if origin == city and difficulty >= 1:
                edge_cost = severities.get(city, 1) + 4 * difficulty
                heapq.heappush(
                    queue, (scaled_cost + edge_cost, hops + 1, city, destination)
                )
    return list(settled.values())


def test_least_risk_paths_match_dijkstra_with_ties_and_long_chain(spark):
    rng = random.Random(5)
    cities = ["Alder", *[f"town {number}" for number in range(25)]]
    edges = [(*rng.choices(cities, k=2), rng.randint(0, 3)) for _ in range(90)]
    edges += [(f"stop {n}" if n else "Alder", f"stop {n + 1}", 1) for n in range(12)]
    edges += [("Alder", "stop 11", 40), ("island", "Alder", 1)]
    weather_rows = [
        weather(0, 30.0),
        weather(1, 6.0),
        weather(1),
        weather(rain=30.0, weather_date=None),
    ]
    weather_rows += [weather(rain=30.0, city=city) for city in cities[1:9]]
    shipments_df = table(
        spark,
        SHIPMENTS_SCHEMA,
        [shipment(origin=city) for city in ("b", "Alder", None, None)],
    )

    paths_df = network.least_risk_paths(
        make_route_table(spark, edges),
        table(spark, WEATHER_SCHEMA, weather_rows),
        network.find_busiest_origin(shipments_df),
    )
    assert_same_rows(
        paths_df, dijkstra(edges, {"Alder": 3} | dict.fromkeys(cities[1:9], 5), "Alder")
    )


def test_shuffled_chain_is_one_component_that_splits_at_difficult_route(spark):
    cities = [f"{number:03}" for number in range(200)]
    random.Random(2).shuffle(cities)
    edges = [(cities[n], cities[n + 1], 4 if n == 49 else 3) for n in range(199)]
    components_df = network.find_route_networks(
        make_route_table(spark, edges), table(spark, CITIES_SCHEMA, [{"city": "x"}])
    )
    expected = [
        (city, "000", 200, min(component), len(component))
        for component in (cities[:50], cities[50:])
        for city in component
    ]
    assert_same_rows(components_df, [*expected, ("x", "x", 1, "x", 1)])


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_dir"])
def test_flow_rank_approximates_exact_pagerank(spark, request, tables):
    inputs = InputTables(spark, request.getfixturevalue(tables))
    cities = [row.city for row in inputs.cities.collect()]
    flows = Counter(
        collect_rows(
            inputs.shipments.filter("delay_minutes > 15")["origin", "destination"]
        )
    )
    weights = np.array([[flows[a, b] * (a != b) for b in cities] for a in cities])
    transition_matrix = np.array(
        [row if row.any() else np.ones(len(cities)) for row in weights], dtype=float
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(cities)) - 0.85 * transition_matrix.T,
        [0.15 / len(cities)] * len(cities),
    )

    actual = {
        row.city: row
        for row in reporting.city_flow_rank(spark, inputs.folder).collect()
    }
    assert [actual[city].delayed_inbound for city in cities] == weights.sum(
        axis=0
    ).tolist()
    assert [actual[city].flow_rank for city in cities] == pytest.approx(ranks, rel=1e-3)
    assert sum(row.flow_rank for row in actual.values()) == pytest.approx(1)


def test_empty_tables_produce_no_paths_or_ranks(spark, empty_dir):
    assert reporting.least_risk_paths(spark, empty_dir).isEmpty()
    assert reporting.city_flow_rank(spark, empty_dir).isEmpty()
