"""Test the dashboard subtotals against Spark's built-in cube aggregation."""

import re

from pyspark.sql import functions as F

from haulcast.operators.facts import score_shipments, with_risk_labels
from haulcast.operators.reports import build_delay_cube
from haulcast.schemas import SHIPMENTS_SCHEMA, WEATHER_SCHEMA
from tests.building import shipment, table, weather
from tests.comparing import assert_same_rows


def test_distinct_truck_counts_are_exact_across_many_partitions(spark):
    shipment_rows = [
        shipment(
            n % 2 * 40,
            origin=("Alder", "Alder", "Yew")[n % 3],
            truck_id=("A", "B", "C", "", None)[n % 5],
            route_difficulty_index=n % 7 or None,
            delay_minutes=n % 31 or None,
        )
        for n in range(150)
    ]
    weather_rows = [
        weather(offset, city=city) for offset in (0, 40) for city in ("Alder", "Yew")
    ]
    facts = score_shipments(
        table(spark, SHIPMENTS_SCHEMA, shipment_rows),
        table(spark, WEATHER_SCHEMA, weather_rows),
    )
    expected_df = (
        with_risk_labels(facts)
        .cube("origin", F.trunc("event_date", "month"), "risk_bucket")
        .agg(
            F.count("*"),
            F.count_distinct("truck_id"),
            F.count_if("is_delayed"),
            F.avg("delay_minutes"),
        )
    )
    cube_df = build_delay_cube(facts, cells_per_task=20)
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    [num_partitions] = re.findall(r"Exchange .*truck_id.*, (\d+)\)", plan)
    assert int(num_partitions) >= 5
    assert_same_rows(cube_df, expected_df)
