"""Tests for warehouse table consistency across interrupted writes and reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    stopped_before_note,
    list_table_files,
    collect_tuples,
)
from wakeline.sinks import warehouse as warehouse_module

HITS_SCHEMA = "day timestamp_ntz, hits bigint"
MONDAY, TUESDAY = at(days=3), at(days=4)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("hits").alias("hits"))


def merge_batch(warehouse, batch_id, rows):
    """Merge a batch's hits into the daily totals, skipping batches that were already processed."""
    table = warehouse.table("sums", "day")
    unprocessed_df = table.unseen(
        make_df(warehouse.spark, HITS_SCHEMA, rows).withColumn(
            "delivery", F.lit(batch_id)
        ),
        ["delivery"],
    )
    table.merge(
        unprocessed_df.drop("delivery"), add_up, unprocessed_df.select("delivery")
    )


def test_replace_drops_partitions_missing_from_new_data(spark, warehouse):
    table = warehouse.table("sums", "day")
    table.replace(make_df(spark, HITS_SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]))
    assert collect_tuples(
        table.replace(make_df(spark, HITS_SCHEMA, [(TUESDAY, 5)]))
    ) == [(TUESDAY, 5)]
    assert len(warehouse.superseded_folders()) == 3
    empty_df = table.replace(make_df(spark, HITS_SCHEMA, []))
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("day", "timestamp_ntz"),
        ("hits", "bigint"),
    ]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_replace_preserves_existing_rows(spark, warehouse, partition_by):
    df = make_df(spark, HITS_SCHEMA, [(MONDAY, 1)])
    warehouse.table("sums", partition_by).replace(df)
    with pytest.raises(Exception, match="broken"):
        warehouse.table("sums", partition_by).replace(
            df.repartition(2).withColumn("hits", F.raise_error("broken").cast("long"))
        )
    assert collect_tuples(warehouse.read("sums")) == [(MONDAY, 1)]


def test_merge_rewrites_only_affected_partitions(warehouse):
    def list_partition_files(day):
        return {
            file
            for file in list_table_files(warehouse, "sums")
            if f"day={day:%Y-%m-%d}" in file
        }

    merge_batch(warehouse, 1, [(MONDAY, 1), (TUESDAY, 1), (None, 1)])
    monday_files = list_partition_files(MONDAY)
    tuesday_files = list_partition_files(TUESDAY)
    merge_batch(warehouse, 2, [(TUESDAY, 1), (None, 4)])
    assert (
        monday_files
        and list_partition_files(MONDAY) == monday_files
        and list_partition_files(TUESDAY) != tuesday_files
    )
    assert_same_rows(warehouse.read("sums"), [(MONDAY, 1), (TUESDAY, 2), (None, 5)])


@pytest.mark.parametrize("notes_written", [0, 1])
def test_retry_after_interruption_merges_each_batch_exactly_once(
    warehouse, notes_written
):
    def merge_both_batches():
        merge_batch(warehouse, 1, [(MONDAY, 1)])
        merge_batch(warehouse, 2, [(MONDAY, 10), (TUESDAY, 20)])

    with stopped_before_note("sums", skip=notes_written):
        merge_both_batches()
    merge_both_batches()
    assert_same_rows(warehouse.read("sums"), [(MONDAY, 11), (TUESDAY, 20)])


def test_readers_see_a_consistent_snapshot(spark, warehouse):
    old_rows = [(MONDAY, 1), (None, 2)]
    new_rows = [(MONDAY, 10), (TUESDAY, 20)]
    old_snapshot_df = warehouse.table("sums", "day").replace(
        make_df(spark, HITS_SCHEMA, old_rows)
    )
    with stopped_before_note("sums"):
        warehouse.table("sums", "day").replace(
            make_df(spark, HITS_SCHEMA, [(at(days=9), 0), *new_rows])
        )
    assert_same_rows(warehouse.read("sums"), old_rows)
    assert warehouse.superseded_folders() == []

    warehouse.table("sums", "day").replace(make_df(spark, HITS_SCHEMA, new_rows))
    assert_same_rows(warehouse.read("sums"), new_rows)
    assert_same_rows(old_snapshot_df, old_rows)
    assert spark.read.parquet(warehouse.path("sums")).count() == len(
        old_rows + new_rows
    )


def test_long_running_writer_cleans_up_only_its_own_superseded_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "GRACE_SECONDS", 0)
    warehouse.table("sums").replace(make_df(spark, HITS_SCHEMA, [(MONDAY, 0)]))
    table = warehouse.table("sums")
    for hits in range(1, 6):
        table.replace(make_df(spark, HITS_SCHEMA, [(MONDAY, hits)]))
        assert warehouse.table("sums").writes == hits + 1
    assert sorted(collect_tuples(spark.read.parquet(table.path), "hits")) == [
        (0,),
        (4,),
        (5,),
    ]


def test_receipts_are_compacted_and_pruned_by_hour(spark, warehouse):
    table = warehouse.append_table("log")
    for row in [(MONDAY, 1), (MONDAY, 2), (at(days=3, hours=5), 3), (TUESDAY, 4)]:
        table.append(
            make_df(spark, HITS_SCHEMA, [row]), make_df(spark, HITS_SCHEMA, [row])
        )
    receipts_df = table.receipts(
        make_df(spark, HITS_SCHEMA, [(MONDAY, 9), (TUESDAY, 9)])
    )
    assert sorted(collect_tuples(receipts_df, "hits")) == [(1,), (2,), (4,)]
    assert len(receipts_df.inputFiles()) == 2


def test_committed_append_is_visible_even_if_unpublished(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse_module.AppendTable, "_publish", lambda table: None)
        warehouse.append_table("log").append(make_df(spark, HITS_SCHEMA, [(MONDAY, 1)]))
    assert collect_tuples(warehouse.read("log")) == [(MONDAY, 1)]
    assert collect_tuples(warehouse.append_table("log").read()) == [(MONDAY, 1)]
    assert spark.read.parquet(warehouse.path("log")).count() == 1


def test_uncommitted_append_is_invisible_and_overwritten(spark, warehouse):
    warehouse.append_table("log").append(make_df(spark, HITS_SCHEMA, [(MONDAY, 1)]))
    with stopped_before_note("log"):
        warehouse.append_table("log").append(make_df(spark, HITS_SCHEMA, [(MONDAY, 2)]))
    stream_visible_df = spark.read.option("recursiveFileLookup", True).parquet(
        warehouse.path("log")
    )
    assert (
        collect_tuples(warehouse.read("log"))
        == collect_tuples(stream_visible_df)
        == [(MONDAY, 1)]
    )
    warehouse.append_table("log").append(make_df(spark, HITS_SCHEMA, [(MONDAY, 3)]))
    assert_same_rows(warehouse.read("log"), [(MONDAY, 1), (MONDAY, 3)])


def test_unmanaged_directory_is_never_overwritten(spark, warehouse):
    unmanaged_file = Path(warehouse.path("sums", "notes.txt"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept by someone else")
    for _ in range(2):
        with pytest.raises(FileExistsError):
            warehouse.table("sums").replace(make_df(spark, HITS_SCHEMA, []))
    assert unmanaged_file.exists()


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.has("sums")
    with pytest.raises(FileNotFoundError):
        warehouse.read("sums")
