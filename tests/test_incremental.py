"""Tests that upserts and incremental loads are idempotent, order-independent and restartable."""

import pytest

from haulcast.operators import readings
from haulcast.operators.facts import build_fact, project_fact
from haulcast.plans import incremental
from haulcast.plans.incremental import DATED_FACT_SCHEMA, DailySilverTable
from haulcast.schemas import (
    RESPONSES_SCHEMA,
    SHIPMENTS_SCHEMA,
    WEATHER_SCHEMA,
    WEATHER_HISTORY_SCHEMA,
)
from haulcast.sources.journal import Journal
from haulcast.sources.merged_table import UpsertTable
from haulcast.sources.tables import InputTables
from haulcast.workspace import ScratchFolder
from tests.building import (
    timestamp_at,
    body,
    day,
    response,
    shipment,
    table,
    weather,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows


def test_incremental_load_appends_files_only_to_affected_partitions(spark, lake):
    shipments = table(
        spark,
        SHIPMENTS_SCHEMA,
        [shipment(0), shipment(1), shipment(0, landed_at=timestamp_at(5))],
    )
    daily_weather = table(spark, WEATHER_SCHEMA, map(weather, range(2)))
    silver = DailySilverTable(lake)
    silver.load(shipments, daily_weather, until=timestamp_at(5))
    files_before = set(silver.read().inputFiles())
    assert (silver.read().count(), silver.loaded_until()) == (2, timestamp_at(5))

    for _ in range(2):
        DailySilverTable(lake).load(shipments, daily_weather)
    files_after = set(silver.read().inputFiles())
    assert files_before < files_after and all(
        f"event_date={day(0)}" in file for file in files_after - files_before
    )
    assert_same_rows(project_fact(silver.read()), build_fact(shipments, daily_weather))


def test_load_interrupted_after_write_does_not_duplicate_rows(spark, lake, stopped_at):
    shipments = table(spark, SHIPMENTS_SCHEMA, map(shipment, range(3)))
    daily_weather = table(spark, WEATHER_SCHEMA, map(weather, range(3)))
    with stopped_at(Journal, "put", skip=1):
        DailySilverTable(lake).load(shipments, daily_weather, until=timestamp_at(2))
    DailySilverTable(lake).load(shipments, daily_weather, until=timestamp_at(1))
    DailySilverTable(lake).load(shipments, daily_weather)
    assert_same_rows(
        project_fact(DailySilverTable(lake).read()),
        build_fact(shipments, daily_weather),
    )


def test_late_arriving_rows_in_latest_batch_are_loaded_once(
    spark, tmp_path, lasting_lake
):
    shipments, daily_weather = [shipment(0), shipment(1)], [weather(0), weather(1)]

    def run_load():
        data_dir = write_tables(
            tmp_path, shipments=shipments, weather_daily=daily_weather
        )
        load_report = incremental.silver_incremental_load(
            spark, data_dir, cutoff=timestamp_at(1)
        )
        return [row[1:4] for row in sorted(collect_rows(load_report))]

    assert run_load() == [(1, 1, False), (0, 1, True)]
    shipments.append(shipment(1))
    assert run_load() == [(1, 1, False), (1, 2, True)]
    shipments += [
        shipment(0, landed_at=timestamp_at(1, 12)),
        shipment(0, landed_at=timestamp_at(2)),
    ]
    assert run_load() == [(1, 3, True), (2, 2, False)]
    assert run_load() == [(3, 3, False), (2, 2, False)]


def test_future_cutoff_does_not_skip_later_arrivals(spark, lake):
    shipments = [shipment(0), shipment(1)]
    daily_weather = table(spark, WEATHER_SCHEMA, map(weather, range(2)))
    for count in (1, 2):
        DailySilverTable(lake).load(
            table(spark, SHIPMENTS_SCHEMA, shipments[:count]),
            daily_weather,
            until=timestamp_at(50),
        )
    assert DailySilverTable(lake).read().count() == 2


def test_quarantines_shipments_with_null_id_or_timestamp(spark, tmp_path, lasting_lake):
    invalid_rows = [shipment(shipment_id=None), shipment(event_timestamp=None)]
    data_dir = write_tables(tmp_path, shipments=[shipment(), *invalid_rows])
    assert incremental.shipments_latest_upsert(spark, data_dir).count() == 1
    quarantined = spark.read.parquet(
        lasting_lake.path("quarantine/unidentified_shipments")
    )
    assert_same_rows(quarantined, table(spark, SHIPMENTS_SCHEMA, invalid_rows))


def test_merging_weather_runs_in_reverse_order_matches_full_load(
    spark, lake, awkward_dir
):
    responses = InputTables(spark, awkward_dir).responses
    history = UpsertTable(spark, lake.silver, WEATHER_HISTORY_SCHEMA, "weather_date")
    for run_date in reversed(readings.list_run_dates(responses)):
        run_readings = readings.extract_weather_readings(
            readings.filter_responses_by_run(responses, run_date)
        )
        history.merge(run_readings, readings.latest_readings)
    expected = readings.latest_readings(readings.extract_weather_readings(responses))
    assert_same_rows(history.read(), expected.select(*WEATHER_HISTORY_SCHEMA.names))


def test_rescoring_revised_weather_is_idempotent(spark, tmp_path, lasting_lake):
    shipments = [shipment(offset) for offset in (-9, 0, 1, 1, 2, 3)]
    data_dir = write_tables(
        tmp_path,
        shipments=shipments,
        weather_daily=[weather(-9), weather(0), weather(1)],
        weather_responses=[response(1, body([0, 30, 6]))],
    )
    changes = incremental.silver_rescore_revised_weather(spark, data_dir)
    assert_same_rows(
        changes.select("change_type", "old_score", "new_score"),
        [("update", 2.6, 3.4), ("update", 2.6, 3.4), ("insert", None, 3.0)],
    )
    assert (
        collect_rows(incremental.silver_rescore_revised_weather(spark, data_dir)) == []
    )
    rescored_table = UpsertTable(
        spark,
        lasting_lake.path("silver/rescored_risk"),
        DATED_FACT_SCHEMA,
        "event_date",
    )
    assert_same_rows(
        rescored_table.read().select("event_date", "weather_severity_score"),
        [(day(-9), 1), (day(0), 1), (day(1), 5), (day(1), 5), (day(2), 3)],
    )


def test_rescoring_shuffles_responses_once_before_exploding_readings(
    spark, tmp_path, monkeypatch
):
    original_apply = incremental.apply_revised_weather
    plans = []

    def capture_plan(stored, shipments, latest_weather):
        plans.append(latest_weather._jdf.queryExecution().executedPlan().toString())
        return original_apply(stored, shipments, latest_weather)

    monkeypatch.setattr(incremental, "apply_revised_weather", capture_plan)
    responses = [response(1, body([30])), response(2, body([6]), run=1)]
    data_dir = write_tables(
        tmp_path, shipments=[shipment()], weather_responses=responses
    )
    changes = incremental.silver_rescore_revised_weather(spark, data_dir)
    assert collect_rows(changes.select("new_severity")) == [(3,)]
    _, *shuffle_subplans = plans[0].split("FileScan")[0].split("Exchange")
    assert len(shuffle_subplans) == 1 and "Generate" not in shuffle_subplans[0]


@pytest.mark.parametrize("hot_rows", [4, 100])
def test_latest_rain_and_wind_handles_duplicates_ties_and_nulls(
    spark, configure, hot_rows
):
    configure({"spark.haulcast.hotGroupRows": str(hot_rows)})
    # The truncated body and duplicate IDs are deliberate, synthetic test data.
    responses = [
        *[response(1, body([30, 30, 30]))] * 2,
        response(2, body([None, 6]), run=1),
        response(2, body([1, 0], wind_speed_10m_max=[0, 70]), run=1),
        response(3, "{", run=2),
        response(4, None, run=2, status_code=None),
        response(5, body([12]), city=""),
        response(6, body([2]), city=None),
    ]
    with ScratchFolder(spark, "table") as temp_dir:
        latest_weather = incremental.get_latest_rain_and_wind(
            table(spark, RESPONSES_SCHEMA, responses), temp_dir
        )
        assert_same_rows(
            latest_weather.select(
                "city", "weather_date", "precipitation_mm", "max_wind_kmh"
            ),
            [
                ("Alder", day(0), 1.0, 0.0),
                ("Alder", day(1), 6.0, 0.0),
                ("Alder", day(2), 30.0, 0.0),
                ("", day(0), 12.0, 0.0),
                (None, day(0), 2.0, 0.0),
            ],
        )
