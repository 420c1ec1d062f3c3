"""Test that query plans scale on a cluster: skew handling, scan pruning and no Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.catalog import jobs
from haulcast.operators.facts import score_shipments
from haulcast.operators.hot_keys import (
    HotGroups,
    skew_join,
    running_total,
    with_bucketed_running_total,
)
from haulcast.operators.score_review import search_bucket_thresholds
from haulcast.schemas import SHIPMENTS_SCHEMA, WEATHER_SCHEMA
from haulcast.sources import daily_table
from haulcast.workspace import ScratchFolder, materialize
from tests.building import day, shipment, table, weather
from tests.comparing import assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have key 0."""
    return spark.range(30_000).withColumn(
        "key", F.col("id") * F.sign(F.col("id") % 3).cast("long")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    lookup_df = skewed.groupBy("key").count()
    total = F.sum(F.col("id") * F.col("count"))
    plain_join_df = skewed.join(lookup_df, "key").groupBy("key").agg(total)
    skew_join_df = skew_join(skewed, lookup_df, ["key"]).groupBy("key").agg(total)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_same_rows(skew_join_df, plain_join_df)


@pytest.mark.parametrize("hot_keys", [0, 1, 1_001])
def test_hot_groups_are_exactly_those_above_row_threshold(spark, configure, hot_keys):
    configure({"spark.haulcast.hotGroupRows": "2"})
    df = spark.range(2_000).union(spark.range(2_000)).union(spark.range(hot_keys))
    with ScratchFolder(spark, "table") as scratch:
        regular_df, hot_df = HotGroups(df, ["id"], scratch).split(df)
        assert_same_rows(hot_df, df.filter(F.col("id") < hot_keys))
        assert_same_rows(regular_df, df.filter(F.col("id") >= hot_keys))


def test_weather_date_filter_prunes_shipment_partitions(spark):
    with ScratchFolder(spark, "table") as scratch:
        shipments_df = scratch.store(
            table(spark, SHIPMENTS_SCHEMA, map(shipment, range(3))), "event_date"
        )
        weather_df = materialize(table(spark, WEATHER_SCHEMA, map(weather, range(3))))
        plan = get_executed_plan(
            score_shipments(
                shipments_df, weather_df.filter(F.col("weather_date") == day(1))
            )
        )
    assert re.search(rf"PartitionFilters: \[[^]]*= {day(1)}", plan)


def test_compaction_does_not_shuffle(spark, tmp_path, written_plans, monkeypatch):
    monkeypatch.setattr(daily_table, "_DAYS_PER_WRITE", 2, raising=False)
    partitioned_table = daily_table.DatePartitionedTable(
        spark, str(tmp_path), SHIPMENTS_SCHEMA, "event_date"
    )
    batch_df = table(spark, SHIPMENTS_SCHEMA, map(shipment, range(3)))
    partitioned_table.append(batch_df)
    partitioned_table.append(batch_df)
    assert partitioned_table.compact() == 3
    assert not any("Exchange" in plan for plan in written_plans)
    assert_same_rows(partitioned_table.read(), batch_df.union(batch_df))
    part_prefixes = sorted(
        file.name[:10] for file in tmp_path.glob("event_date=*/*.parquet")
    )
    assert part_prefixes == ["part-00000", "part-00000", "part-00001"]


def test_threshold_pairs_are_not_shuffled_to_single_partition(spark):
    facts = spark.range(300).select(
        (F.col("id") / 10).alias("delay_risk_score"),
        F.col("id").cast("int").alias("delay_minutes"),
    )
    ranked_df = search_bucket_thresholds(facts)
    assert sorted(row.rank_no for row in ranked_df.collect()) == list(
        range(1, 299 * 298 // 2 + 1)
    )
    exchange_children = re.findall(
        r"Exchange SinglePartition.*\n(.*)", get_executed_plan(ranked_df)
    )
    assert exchange_children and all(
        "HashAggregate(keys=[_slice" in child for child in exchange_children
    )


def test_bucketed_running_total_matches_unbucketed(skewed):
    value = F.col("id") % 7
    bucket = F.floor(F.col("id") / 1000)
    bucketed_df = with_bucketed_running_total(
        skewed, "total", value, keys=["key"], slices=bucket, order=["id"]
    )
    expected_df = skewed.withColumn("total", running_total(value, ["key"], ["id"]))
    assert_same_rows(bucketed_df.select(*expected_df.columns), expected_df)


def test_bucket_report_prunes_scans_and_uses_no_python_udfs(spark, sample_dir):
    plan = get_executed_plan(jobs()["risk_bucket_stats"](spark, sample_dir))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(event_date)]" in plan
    assert not any(word in plan for word in ("destination", "max_temp_c", "Python"))


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "10, Partial" in get_executed_plan(
        jobs()["riskiest_routes_per_day"](spark, sample_dir)
    )


def test_per_origin_and_overall_regressions_scan_inputs_once(spark, sample_dir):
    plan = get_executed_plan(jobs()["delay_regression_line"](spark, sample_dir))
    assert plan.count("FileScan") == 2


def test_weather_filters_do_not_reparse_response_json(spark, sample_dir):
    outlook_df = jobs()["route_risk_outlook"](spark, sample_dir)
    plan = outlook_df._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1
