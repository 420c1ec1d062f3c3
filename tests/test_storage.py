"""Test round trips and failure handling for file, table and warehouse storage."""

import random
import subprocess
import sys
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from haulcast.schemas import BRONZE_SHIPMENTS_SCHEMA, SHIPMENTS_SCHEMA, TRIP_KEYS
from haulcast.session import build_session
from haulcast.sources import bronze
from haulcast.sources.lake import Lake, object_store_options
from haulcast.sources.parquet import scan_parquet, write_parquet, write_with_quarantine
from haulcast.workspace import ScratchFolder, materialize, get_shared_root
from tests.building import timestamp_at, day, shipment, table
from tests.comparing import assert_same_rows, collect_rows


def make_edge_case_shipments(count: int) -> list[dict]:
    rng = random.Random(3)

    def make_random_text() -> str:
        return "".join(
            rng.choices('a ,"\\\r\n\t#é\N{DELIVERY TRUCK}', k=rng.randint(1, 5))
        )

    rows = [
        shipment(n % 40, shipment_id=make_random_text(), destination=make_random_text())
        for n in range(count)
    ]
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    return [
        *rows,
        shipment(shipment_id="1234e005", destination="é," * 20_000),
        shipment(event_timestamp=dst_gap_time, event_date=dst_gap_time.date()),
        {},
    ]


def test_bronze_shipments_round_trip_and_overwrite_existing_data(spark, lake):
    shipments_df = table(spark, BRONZE_SHIPMENTS_SCHEMA, make_edge_case_shipments(2000))
    for _ in range(2):
        bronze.write_shipments_csv(shipments_df, lake.bronze_shipments)
    assert_same_rows(lake.read_bronze_shipments(), shipments_df)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_reads_single_csv_file_with_explicit_or_inferred_schema(
    spark, tmp_path, encoding
):
    csv_path = tmp_path / "shipments.csv"
    record = "1234e005,2024-01-01 08:00:00,2024-01-01,TRK-100,Alder,Birch,3,20"
    csv_path.write_bytes(
        f"{bronze.SHIPMENT_LAYOUT.header_line}\r\n{record}\r\n".encode(encoding)
    )
    explicit_schema_df = bronze.scan_shipments_csv(spark, str(csv_path))
    assert collect_rows(explicit_schema_df) == [
        ("1234e005", timestamp_at(0), day(0), "TRK-100", "Alder", "Birch", 3, 20)
    ]
    assert (
        bronze.scan_shipments_csv(spark, str(csv_path), infer=True).first().shipment_id
        == 1234e5
    )


def test_empty_parquet_write_overwrites_data_and_schema(spark, lake):
    write_parquet(spark.range(5), lake.silver)
    write_parquet(spark.range(0).withColumn("added", F.lit("x")), lake.silver)
    silver_df = scan_parquet(spark, lake.silver)
    assert (silver_df.columns, silver_df.count()) == (["id", "added"], 0)


def test_rewrite_clears_stale_quarantine_partition(spark, lake, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    first = write_with_quarantine(spark.range(5), lake.silver, F.col("id") < 2)
    assert (first.accepted.count(), first.quarantined.count()) == (3, 2)
    second = write_with_quarantine(spark.range(4), lake.silver, F.col("id") < 0)
    assert (second.accepted.count(), second.quarantined.count()) == (4, 0)


def test_warehouse_replace_preserves_values_and_overwrites_schema(spark, lake):
    shipments_df = table(
        spark,
        BRONZE_SHIPMENTS_SCHEMA,
        [*make_edge_case_shipments(200), shipment(origin="")],
    )
    lake.warehouse.replace(lake.gold_table, spark.range(3))
    assert lake.warehouse.replace(lake.gold_table, shipments_df) == shipments_df.count()
    gold_df = lake.read_gold()
    assert gold_df.dtypes == shipments_df.dtypes
    assert gold_df.rdd.getNumPartitions() == lake.warehouse.connections
    assert_same_rows(gold_df, shipments_df)
    assert gold_df.filter(F.col("origin") == "").count() == 1


def test_jvm_time_zone_does_not_shift_gold_timestamps(spark, lake, configure):
    time_zone_cls = spark._jvm.java.util.TimeZone
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Paris"))
    assert lake.warehouse and time_zone_cls.getDefault().getID() == "Europe/Paris"
    assert build_session() is spark
    dst_transition_rows = [
        shipment(event_timestamp=datetime(2024, 10, 27, hour, 30)) for hour in range(4)
    ]
    lake.warehouse.replace(
        lake.gold_table, table(spark, SHIPMENTS_SCHEMA, dst_transition_rows)
    )
    assert_same_rows(
        lake.read_gold(), table(spark, SHIPMENTS_SCHEMA, dst_transition_rows)
    )


def test_outlier_timestamp_does_not_skew_gold_read_partitions(spark, lake):
    rows = [shipment(event_timestamp=timestamp_at(n % 20, n / 40)) for n in range(800)]
    outlier = shipment(event_timestamp=datetime(1970, 1, 1))
    lake.warehouse.replace(
        lake.gold_table, table(spark, SHIPMENTS_SCHEMA, [*rows, outlier])
    )
    partition_sizes = [
        size
        for _, size in lake.read_gold()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 801 and max(partition_sizes) < 120


def test_configured_jdbc_driver_is_used_for_reads_and_transactions(
    spark, lake, configure
):
    configure(
        {"spark.haulcast.warehouse.driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    assert lake.warehouse.has_table(lake.gold_table) is False
    configure({"spark.haulcast.warehouse.driver": "made.up.Driver"})
    for operation in (lake.warehouse.has_table, lake.warehouse.read):
        with pytest.raises(Exception, match="made.up.Driver"):
            operation(lake.gold_table)


def test_failed_load_leaves_published_table_unchanged(spark, lake):
    lake.warehouse.replace(lake.gold_table, spark.range(3))
    failing_df = spark.range(100).withColumn("ratio", 1 / (F.col("id") - 99))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.warehouse.replace(lake.gold_table, failing_df)
    assert_same_rows(lake.warehouse.read(lake.gold_table), spark.range(3))


def test_duplicates_from_task_retry_are_not_published(spark, lake, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_retries = ["append"]

    def write_with_one_retry(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        if mode in pending_retries:
            original_jdbc(writer, url, name, pending_retries.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_one_retry)
    lake.warehouse.replace(lake.gold_table, spark.range(3))
    assert not pending_retries
    assert_same_rows(lake.warehouse.read(lake.gold_table), spark.range(3))


def test_upsert_replaces_only_rows_with_exact_key_match(spark, lake):
    unchanged = [
        shipment(shipment_id=shipment_id) for shipment_id in ("A", "a ", "")
    ] + [shipment(1, shipment_id="a")]
    changes = [shipment(shipment_id="a", origin=None), shipment(shipment_id="b")]
    for batch in ([*unchanged, shipment(shipment_id="a")], changes, changes, []):
        lake.warehouse.upsert(
            lake.gold_table, table(spark, SHIPMENTS_SCHEMA, batch), TRIP_KEYS
        )
    assert_same_rows(
        lake.read_gold(), table(spark, SHIPMENTS_SCHEMA, unchanged + changes)
    )


def test_journal_entry_cannot_be_overwritten(lake):
    journal = lake.journal("job [1]{a,b}*")
    assert journal.latest() is None
    journal.put("step", {"rows": 1})
    with pytest.raises(FileExistsError):
        journal.put("step", {"rows": 2})
    journal.put("earlier", {"rows": 3})
    assert journal.latest() == journal.get("step") == {"rows": 1}


def test_locations_and_credentials_are_read_from_session_config(spark, configure):
    # The endpoints and credentials are dummy test values.
    settings = {
        "lake.root": "s3a://bucket/lake",
        "lake.silver": "s3a://other/silver",
        "store.endpoint": "https://store.invalid",
        "store.secret.key": "made-up-secret",
        "warehouse.url": "jdbc:postgresql://warehouse.invalid/fleet",
        "warehouse.password": "made-up-password",
        "warehouse.table": "marts.risk",
    }
    configure({f"spark.haulcast.{name}": value for name, value in settings.items()})
    lake = Lake.from_session(spark)
    assert (lake.bronze_weather, lake.silver, lake.gold_table) == (
        "s3a://bucket/lake/bronze/weather",
        "s3a://other/silver",
        "marts.risk",
    )
    assert lake.warehouse.properties == {"password": "made-up-password"}
    assert "made-up" not in repr(lake.warehouse)
    assert spark.conf.get("fs.s3a.path.style.access") == "true"
    assert spark.conf.get("fs.s3a.secret.key") == "made-up-secret"
    assert object_store_options(None) == {}


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_deletes_only_its_own_directory(spark, lake):
    materialized_df = materialize(spark.range(3))
    with ScratchFolder(spark, "test") as scratch:
        assert scratch.store(materialized_df).count() == 3
    assert not lake.exists(scratch.path) and materialized_df.count() == 3


def test_intermediate_tables_are_deleted_on_application_exit(tmp_path):
    script = f"""
from pyspark.sql import functions as F
from haulcast.session import build_session
from haulcast.workspace import LoopState, materialize

spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
LoopState().save(materialize(spark.range(3)), rows=F.count("*"))
spark.stop()
"""
    # The JVM keeps the captured output pipes open, so this call also waits for it to exit.
    subprocess.run(
        [sys.executable, "-c", script], check=True, capture_output=True, timeout=300
    )
    assert [list(app_dir.iterdir()) for app_dir in tmp_path.glob("haulcast-*")] == [[]]


def test_cluster_requires_checkpoint_dir_and_warehouse_url():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
    with pytest.raises(RuntimeError, match="warehouse.url"):
        Lake(cluster_session, "/lake").read_gold()
