"""Tests that streaming jobs match the batch results regardless of arrival order or restarts."""

import random

import pytest

from tests.support import (
    assert_matches_reference_sql,
    at,
    write_dataset,
    append_input_file,
    make_ais_message,
    position,
    make_forecast_response,
    sample,
    stopped_before_note,
    list_table_files,
    collect_tuples,
)
from wakeline import catalog
from wakeline.streaming import feed, positions, windows
from wakeline.streaming.runner import Pace
from wakeline.streaming.watermarked import downsample_with_watermark

# Maps each streaming job to its source table and the target table whose write is interrupted.
STREAMS = {
    "stream_last_per_second": ("ais_messages", "positions_by_second"),
    "stream_latest_per_minute": ("raw_positions", "positions_by_minute"),
    "stream_vessel_state": ("raw_positions", "vessel_states"),
    "stream_weather_alerts": ("raw_positions", "weather_alerts"),
    "stream_region_traffic": ("raw_positions", "region_traffic"),
    "stream_reception_sessions": ("raw_positions", "reception_sessions"),
    "stream_weather_conditions": ("forecast_responses", "daily_conditions"),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_overlapping_files(table):
    """Randomize the row order and split the table into three chunks, each overlapping the next."""
    indices = random.Random(11).sample(range(len(table)), len(table))
    stride = len(indices) // 3
    return [
        table.take(indices[start : start + stride + stride // 2])
        for start in (0, stride, 2 * stride)
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_and_duplicate_input_across_restart(
    spark, small_dir, warehouse, tmp_path, name
):
    job, (source_table, target_table) = catalog.get_all_jobs()[name], STREAMS[name]
    *initial_chunks, late_chunk = split_into_overlapping_files(
        sample(small_dir, source_table)
    )
    data_dir = append_input_file(
        tmp_path / "data", "raw_weather", sample(small_dir, "raw_weather")
    )
    for chunk in initial_chunks:
        append_input_file(data_dir, source_table, chunk)
    with stopped_before_note(target_table, skip=1):
        job(spark, data_dir, warehouse.root, pace=ONE_FILE_PER_BATCH)
    append_input_file(data_dir, source_table, late_chunk)
    assert_matches_reference_sql(
        job(spark, data_dir, warehouse.root, pace=ONE_FILE_PER_BATCH), small_dir, name
    )


def test_captures_resume_and_split_by_capture_duration(spark, warehouse, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        ais_messages=[
            make_ais_message(1, "2025-10-24 00:10:00"),
            make_ais_message(2) | {"payload": "{"},
        ],
    )
    assert collect_tuples(feed.stream_capture(spark, data_dir, warehouse.root)) == [
        (at(minutes=10), 1, 1, 1)
    ]

    append_input_file(
        data_dir,
        "ais_messages",
        [make_ais_message(seq, "2025-10-24 00:09:59", vessel={}) for seq in (3, 4)],
    )
    captures_df = feed.stream_capture(
        spark, data_dir, warehouse.root, capture_seconds=0
    )
    assert sorted(collect_tuples(captures_df)) == [
        (at(), 2, 1, 0),
        (at(minutes=10), 1, 1, 1),
    ]
    assert collect_tuples(
        feed.stream_capture(spark, data_dir, warehouse.root, capture_seconds=3600)
    ) == [(at(), 3, 2, 1)]
    assert spark.read.parquet(warehouse.path("captured_positions")).count() == 3


def test_daily_partitioning_matches_reference_and_rejects_hourly_writes(
    spark, tiny_dir, warehouse
):
    daily_df = positions.stream_latest_per_minute(
        spark, tiny_dir, warehouse.root, partition_unit="day"
    )
    assert_matches_reference_sql(daily_df, tiny_dir, "stream_latest_per_minute")
    with pytest.raises(ValueError, match="partitioned by day_start"):
        positions.stream_latest_per_minute(spark, tiny_dir, warehouse.root)


@pytest.mark.parametrize(
    ("name", "most_partitions"),
    [
        ("stream_last_per_second", {"positions_by_second": 1}),
        ("stream_latest_per_minute", {"positions_by_minute": 1}),
        ("stream_vessel_state", {"vessel_states": 1}),
        ("stream_region_traffic", {"region_presence": 1, "region_traffic": 2}),
        ("stream_reception_sessions", {"reception_sessions": 1}),
        ("stream_weather_conditions", {"newest_forecasts": 1, "daily_conditions": 1}),
    ],
)
def test_late_row_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path, name, most_partitions
):
    source_table = STREAMS[name][0]

    def make_row(seq, mmsi, event_time):
        return {
            "ais_messages": make_ais_message(
                seq, str(event_time), vessel={"MMSI": mmsi}
            ),
            "raw_positions": position(seq, mmsi, received_at=event_time),
            "forecast_responses": make_forecast_response(
                seq, {f"{event_time.isoformat()}Z": 1.0}
            ),
        }[source_table]

    def ingest_and_list_files(rows):
        catalog.get_all_jobs()[name](
            spark, append_input_file(tmp_path, source_table, rows), warehouse.root
        )
        return {table: list_table_files(warehouse, table) for table in most_partitions}

    files_before = ingest_and_list_files(
        [make_row(hour, str(hour % 7), at(hours=hour)) for hour in range(20, 30)]
    )
    files_after = ingest_and_list_files([make_row(99, "1", at(hours=22, minutes=10))])
    for table, max_rewritten in most_partitions.items():
        assert (
            0
            < len(
                {
                    file.split("/")[-2]
                    for file in files_before[table] ^ files_after[table]
                }
            )
            <= max_rewritten
        )


@pytest.mark.parametrize(
    ("window", "winners"), [("1 minute", [3]), ("1 second", [3, 4])]
)
def test_watermark_emits_each_closed_window_once(
    spark, warehouse, tmp_path, window, winners
):
    append_input_file(
        tmp_path,
        "raw_positions",
        [
            position(3, received_at=at(seconds=50)),
            position(4, received_at=at(seconds=5)),
        ],
    )
    append_input_file(
        tmp_path,
        "raw_positions",
        [position(2, received_at=at(seconds=50)), position(5, received_at=at(hours=3))],
    )
    downsampled_df = downsample_with_watermark(
        ONE_FILE_PER_BATCH.read(spark, str(tmp_path), "raw_positions"), window
    )
    ONE_FILE_PER_BATCH.run(
        downsampled_df.writeStream.option("path", warehouse.path("thinned")),
        warehouse,
        "thinned",
    )
    assert (
        sorted(
            row.seq for row in spark.read.parquet(warehouse.path("thinned")).collect()
        )
        == winners
    )


def test_late_report_merges_two_sessions_across_midnight(spark, warehouse, tmp_path):
    def ingest_and_get_sessions(*minutes):
        append_input_file(
            tmp_path,
            "raw_positions",
            [position(minute, received_at=at(minutes=minute)) for minute in minutes],
        )
        return sorted(
            collect_tuples(
                windows.stream_reception_sessions(
                    spark, str(tmp_path), warehouse.root
                ).drop("mmsi")
            )
        )

    assert ingest_and_get_sessions(-40, -10, 50) == [
        (at(minutes=-40), at(minutes=-10), 2),
        (at(minutes=50), at(minutes=50), 1),
    ]
    assert ingest_and_get_sessions(20, 50) == [(at(minutes=-40), at(minutes=50), 4)]
    assert ingest_and_get_sessions(20) == [(at(minutes=-40), at(minutes=50), 4)]


@pytest.mark.parametrize("name", ["stream_capture", *STREAMS])
def test_stream_starts_with_empty_source_directories(spark, tmp_path, name):
    for source_table in (
        "ais_messages",
        "raw_positions",
        "forecast_responses",
        "raw_weather",
    ):
        (tmp_path / f"{source_table}.parquet").mkdir()
    assert catalog.get_all_jobs()[name](spark, str(tmp_path)).isEmpty()
