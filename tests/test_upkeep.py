"""Tests for tables that persist across loads: silver table compaction and the star schema."""

from pathlib import Path

import pytest

from haulcast.cli import main
from haulcast.operators.facts import build_fact, diff_facts, score_shipments
from haulcast.schemas import (
    CITIES_SCHEMA,
    FACT_SCHEMA,
    ROUTES_SCHEMA,
    SHIPMENTS_SCHEMA,
    WEATHER_SCHEMA,
)
from haulcast.sources import daily_table
from haulcast.sources.daily_table import DatePartitionedTable
from haulcast.sources.journal import Journal
from haulcast.sources.star_schema import StarSchema
from tests.building import day, shipment, table, weather
from tests.comparing import assert_same_rows, collect_rows


def list_parquet_files(table_dir: Path, event_date: object = "*") -> set[Path]:
    return set(table_dir.glob(f"event_date={event_date}/*.parquet"))


def test_compaction_limits_files_preserves_rows_and_skips_compacted_partitions(
    spark, tmp_path
):
    shipments_table = DatePartitionedTable(
        spark, str(tmp_path), SHIPMENTS_SCHEMA, "event_date"
    )
    batch = [
        shipment(0, truck_id=None),
        shipment(0, event_date=None),
        *[shipment(1)] * 3,
    ]
    batches = [*[batch] * 7, [shipment(2)], [shipment(3)] * 11]
    for rows in batches:
        shipments_table.append(table(spark, SHIPMENTS_SCHEMA, rows).coalesce(1))
    skipped_files = list_parquet_files(tmp_path, day(2))

    assert shipments_table.compact(rows_per_file=10) == 4
    assert_same_rows(
        shipments_table.read(), table(spark, SHIPMENTS_SCHEMA, sum(batches, []))
    )
    stats_by_date = {
        row.event_date: row for row in shipments_table.files_per_day().collect()
    }
    assert (
        stats_by_date[day(0)].files == stats_by_date[None].files == 1
        and stats_by_date[day(1)].files <= 6
    )
    assert max(row.largest for row in stats_by_date.values()) <= 10
    compacted_files = list_parquet_files(tmp_path)
    assert skipped_files < compacted_files and not list(
        tmp_path.glob("_compaction/copy-*")
    )
    assert (
        shipments_table.compact(rows_per_file=10) == 0
        and list_parquet_files(tmp_path) == compacted_files
    )


@pytest.mark.parametrize("stop", [(Journal, "put", 0), (Journal, "put", 1), None])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, stopped_at, stop
):
    shipments_table = DatePartitionedTable(
        spark, str(tmp_path), SHIPMENTS_SCHEMA, "event_date"
    )
    batch_df = table(spark, SHIPMENTS_SCHEMA, [shipment(0), shipment(1)])
    shipments_table.append(batch_df)
    shipments_table.append(batch_df)
    with stopped_at(*stop or (daily_table, "replace_partitions")):
        shipments_table.compact()
    if not stop:
        # Simulate a failure partway through overwriting a partition.
        list_parquet_files(tmp_path).pop().unlink()
    shipments_table.append(batch_df)
    shipments_table.compact()
    assert_same_rows(shipments_table.read(), collect_rows(batch_df) * 3)
    assert len(list_parquet_files(tmp_path)) == 2


def test_star_schema_counts_duplicates_and_excludes_null_dimension_members(spark, lake):
    weather_df = table(spark, WEATHER_SCHEMA, [weather()])
    catalogs = table(spark, CITIES_SCHEMA, []), table(spark, ROUTES_SCHEMA, [])
    shipments = [
        shipment(),
        shipment(),
        shipment(destination=None),
        shipment(truck_id="Alder"),
    ]
    fact_df = build_fact(table(spark, SHIPMENTS_SCHEMA, shipments), weather_df).union(
        table(spark, FACT_SCHEMA, [{}])
    )
    star = StarSchema(lake)
    for batch_df in (
        fact_df.limit(0),
        fact_df.filter("truck_id = 'Alder'"),
        fact_df.limit(0),
        fact_df,
    ):
        star.publish(batch_df, *catalogs)

    assert_same_rows(star.named_fact(), fact_df)
    assert_same_rows(star.dimension("truck"), [("Alder", 1, 2), ("TRK-100", 2, 4)])
    assert_same_rows(
        star.member_usage(*catalogs).select(
            "kind", "member_name", "destination", "fact_count"
        ),
        [
            ("city", "Alder", None, 4),
            ("city", "Birch", None, 0),
            ("route", "Alder", "Birch", 3),
            ("truck", "Alder", None, 1),
            ("truck", "TRK-100", None, 3),
        ],
    )


def test_diff_facts_counts_duplicates_and_treats_nulls_as_equal(spark):
    weather_df = table(spark, WEATHER_SCHEMA, [weather()])
    null_truck_row = shipment(truck_id=None)
    before_df = build_fact(
        table(spark, SHIPMENTS_SCHEMA, [null_truck_row, shipment()]), weather_df
    )
    after_df = build_fact(
        table(spark, SHIPMENTS_SCHEMA, [null_truck_row, null_truck_row]), weather_df
    )
    diff_df = diff_facts(before_df, after_df).select(
        "truck_id", "rows_before", "rows_after"
    )
    assert_same_rows(diff_df, [(None, 1, 2), ("TRK-100", 1, 0)])
