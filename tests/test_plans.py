"""Tests for the query plan properties that the jobs rely on to scale."""

import re
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    make_input_df,
    position,
    settings,
    list_table_files,
)
from wakeline import catalog
from wakeline.functions.geo import Point, cartesian_nm
from wakeline.operators.combining import broadcast_if_small, null_safe_join
from wakeline.operators.spheres import join_within
from wakeline.plans import marts
from wakeline.plans.marts import derive_efficiency, derive_voyages
from wakeline.sources.forecasts import flatten_forecasts
from wakeline.sources.messages import parse_messages
from wakeline.sources.tables import read_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("derive", [derive_efficiency, derive_voyages])
def test_marts_avoid_broadcast_cartesian_python_udf_and_single_partition(
    spark, tiny_dir, derive
):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(derive(spark, tiny_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan)


def test_downsampling_limits_before_shuffle_and_prunes_scan(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(catalog.get_all_jobs()["signal_gaps"](spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "LessThanOrEqual(latitude,90.0)" in plan
    assert (
        "struct<seq:bigint,mmsi:string,latitude:double,longitude:double,received_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    ("table", "parse"),
    [("ais_messages", parse_messages), ("forecast_responses", flatten_forecasts)],
)
def test_json_is_parsed_once(spark, tiny_dir, table, parse):
    assert (
        get_executed_plan(parse(read_table(spark, tiny_dir, table))).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(("most_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_aggregate_is_broadcast_only_within_size_limit(spark, most_bytes, is_broadcast):
    df = spark.range(1000).withColumn("key", F.col("id") % 50)
    with settings(spark, NO_BROADCAST):
        joined_df = null_safe_join(
            df, broadcast_if_small(df.groupBy("key").count(), most_bytes), ["key"]
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 1000


@pytest.mark.parametrize("name", ["quality_report", "fleet_efficiency"])
def test_jobs_skip_unused_forecast_join_and_ranking(spark, tiny_dir, monkeypatch, name):
    for operator_name in ("NearestForecast", "with_percent_rank"):
        monkeypatch.delattr(marts, operator_name)
    assert not catalog.get_all_jobs()[name](spark, tiny_dir).isEmpty()


@pytest.mark.parametrize("name", marts.MART_LAYOUTS)
def test_large_marts_are_sorted_by_vessel_within_each_file(
    spark, tiny_dir, warehouse, name
):
    catalog.get_all_jobs()[name](spark, tiny_dir, warehouse.root)
    for file in list_table_files(warehouse, name):
        imo_numbers = (
            pq.ParquetFile(unquote(urlparse(file).path))
            .read()["imo_number"]
            .drop_null()
            .to_pylist()
        )
        assert imo_numbers == sorted(imo_numbers)


def test_distance_join_spreads_hotspot_across_partitions(spark):
    moored_df = make_input_df(
        spark,
        "raw_positions",
        [position(seq, latitude=60 + seq / 1e7) for seq in range(1500)],
    )
    left_df, right_df = (
        moored_df.select("mmsi", cartesian_nm(Point.of()).alias(side))
        for side in ("one", "other")
    )
    pairs_df = join_within(left_df, "one", right_df, "other", ["mmsi"], 0.5)
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500**2 and max(partition_sizes) <= 0.6 * 1500**2


def test_skewed_partition_is_split_when_joined_to_aggregate(spark):
    df = spark.range(300_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum("count"), F.sum("id"))
        )
