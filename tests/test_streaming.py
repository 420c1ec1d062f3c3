"""Test that streaming jobs are idempotent on replay and publish each micro-batch incrementally."""

import pytest

from haulcast.catalog import jobs
from haulcast.schemas import RESPONSES_SCHEMA, SHIPMENTS_SCHEMA, WEATHER_SCHEMA
from haulcast.streaming.ingestion import ReportDeduplication
from haulcast.streaming.monitoring import TruckShifts
from tests.building import timestamp_at, body, day, shipment, table, weather
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("first_size", [0, 4])
def test_deduplication_handles_nulls_and_replayed_batches(spark, lake, first_size):
    reports = [
        {"landed_at": timestamp_at(0)},
        shipment(event_date=None),
        shipment(truck_id=None),
    ]
    reports += [shipment(), shipment(truck_id="")]
    job = ReportDeduplication(lake)
    for batch_id, rows in enumerate([reports[:first_size], reports]):
        for _ in range(2):
            job.write_batch(
                job.transform(table(spark, SHIPMENTS_SCHEMA, rows * 2)), batch_id
            )
        assert_same_rows(
            job.result(), job.transform(table(spark, SHIPMENTS_SCHEMA, rows))
        )


def test_late_report_rewrites_only_affected_week_and_truck_bucket(spark, lake):
    shipment_rows = [
        shipment(7 * week, truck_id=f"TRK-{n}") for week in range(5) for n in range(10)
    ]
    job = TruckShifts(lake)
    job.write_batch(table(spark, SHIPMENTS_SCHEMA, shipment_rows), 0)
    files_before = set(job.result().inputFiles())
    job.write_batch(table(spark, SHIPMENTS_SCHEMA, [shipment(truck_id="TRK-1")]), 1)
    assert (
        len(files_before) == 10
        and len(files_before - set(job.result().inputFiles())) == 1
    )
    assert_same_rows(job.result().groupBy("shipment_rows").count(), [(1, 49), (2, 1)])


def test_date_lookup_reads_only_matching_partition(spark, lake):
    job = ReportDeduplication(lake)
    for offset in range(5):
        job.write_batch(
            job.transform(table(spark, SHIPMENTS_SCHEMA, [shipment(offset)])), offset
        )
    assert len(job.reports.read([day(2)]).inputFiles()) == 1
