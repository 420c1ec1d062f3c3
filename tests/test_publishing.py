"""Test the jobs that write lake layers: side outputs, journals, retries and restarts."""

import json

import pytest
from pyspark.sql import functions as F

from haulcast import cli
from haulcast.catalog import jobs
from haulcast.operators.truck_sketches import rolling_truck_counts
from haulcast.plans import quality
from haulcast.schemas import RESPONSES_SCHEMA, SHIPMENTS_SCHEMA, WEATHER_SCHEMA
from haulcast.sources import bronze
from haulcast.sources.drop_zone import DropZone
from haulcast.sources.tables import InputTables
from tests.building import body, day, response, shipment, table, weather, write_tables
from tests.comparing import assert_same_rows, collect_rows


def make_csv_record(
    shipment_id: str, origin: str = "Alder", destination: str = "Birch"
) -> str:
    return f"{shipment_id},2024-01-01 08:00:00,2024-01-01,TRK-100,{origin},{destination},3,20"


@pytest.fixture
def two_runs(spark, lake):
    """Write three days of bronze shipments and return weather responses for a one-day and a two-day run."""
    shipments_df = table(spark, SHIPMENTS_SCHEMA, map(shipment, range(3)))
    bronze.write_shipments_csv(shipments_df, lake.bronze_shipments)
    return table(
        spark,
        RESPONSES_SCHEMA,
        [response(1, body([0])), response(2, body([30, 30]), run=1)],
    )


def test_drop_zone_reads_multiline_records_and_always_skips_first_line(spark, tmp_path):
    records = [
        make_csv_record("a", destination='"one\r\n\n""two"""'),
        '"open',
        make_csv_record("b"),
        make_csv_record('"c"'),
    ]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["SHIPMENT_ID,ANYTHING", *records]).encode()
    )
    (tmp_path / "b.csv").write_text(make_csv_record("first"))
    records_df = DropZone(str(tmp_path), bronze.SHIPMENT_LAYOUT).records(spark)
    assert [row.line_text for row in records_df.collect()] == records


@pytest.mark.parametrize(
    ("name", "folder", "from_stored"),
    [
        ("delay_summary_cube", "gold/delay_summary", lambda df: df),
        ("weather_revision_history", "silver/weather_versions", lambda df: df),
        ("approx_active_trucks", "gold/truck_sketches", rolling_truck_counts),
    ],
)
def test_job_writes_output_table_to_lake(
    spark, awkward_dir, lasting_lake, name, folder, from_stored
):
    result = collect_rows(jobs()[name](spark, awkward_dir))
    assert result
    assert_same_rows(from_stored(spark.read.parquet(lasting_lake.path(folder))), result)


def test_quality_gate_routes_each_row_to_accepted_or_quarantined(
    spark, awkward_dir, lasting_lake
):
    failure_counts = dict(
        row[:2] for row in quality.shipment_quality_gate(spark, awkward_dir).collect()
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(lasting_lake.path(f"screened/shipments/verdict={verdict}"))
        for verdict in ("accepted", "quarantined")
    )
    assert (
        quarantined_df.filter(F.col("broken_rules") != "").count()
        == failure_counts["any"]
    )
    combined_df = accepted_df.union(quarantined_df).drop("broken_rules")
    assert_same_rows(combined_df, InputTables(spark, awkward_dir).shipments)


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, lasting_lake, capsys):
    weather_response = response(1, body([7] * 32), city="Casablanca")
    data_dir = write_tables(tmp_path, weather_responses=[weather_response])
    cli.main(["generate", "--count", "70", "--as-of", "2024-01-31T00:00"])
    cli.main(["refresh", "--responses", f"{data_dir}/weather_responses.parquet"])
    counts = json.loads(capsys.readouterr().out)
    assert 0 < counts["gold_rows"] == 70 - counts["dropped_shipments"]

    cli.main(["publish"])
    with pytest.raises(Exception, match="CSV header"):
        cli.main(["publish", "--shipments", lasting_lake.bronze_weather])
    assert spark.read.parquet(lasting_lake.silver).count() == counts["gold_rows"]

    cli.main(
        ["publish-drops", lasting_lake.bronze_shipments, lasting_lake.bronze_weather]
    )
    assert lasting_lake.journal("gold").latest() == {"gold_rows": counts["gold_rows"]}

    cli.main(["reweight", "weather-only", "--weather", "1", "--route", "0"])
    assert collect_rows(
        lasting_lake.read_gold().select("delay_risk_score").distinct()
    ) == [(3.0,)]
    cli.main(["validate"])
    assert "2 - Medium Risk" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "risk_bucket_stats" in capsys.readouterr().out
    cli.main(
        ["run", "risk_bucket_stats", sample_dir, "--output", f"{tmp_path}/buckets"]
    )
    assert spark.read.parquet(f"{tmp_path}/buckets").count() == 3
