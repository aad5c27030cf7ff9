"""Tests for change detection between mart editions and read consistency after an interrupted publish."""

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    write_dataset,
    make_file_record,
    get_executed_plan,
    make_df,
    make_ais_message,
    position,
    report,
    make_forecast_response,
    settings,
    stopped_before_note,
    collect_tuples,
)
from wakeline.plans.editions import count_changes, publish_mart_edition, store_snapshot
from wakeline.sinks.warehouse import Table
from wakeline.sources.tables import read_raw_tables

STORED_ROWS = {
    "raw_emissions": [report()],
    "raw_positions": [position(1, speed_knots=3.0)],
    "raw_weather": [
        {
            "latitude": 0.0,
            "longitude": 0.0,
            "forecast_time": at(hours=1),
            "wave_height_m": 1.0,
        }
    ],
}


def test_key_is_unchanged_only_when_rows_and_duplicate_counts_match(spark):
    schema = "year int, name string, note string"
    common_rows = [
        (None, None, None),
        (1, "same", "x"),
        (1, "same", None),
        (1, "repeated", "x"),
    ]
    old_df = make_df(
        spark, schema, [*common_rows, (1, "gone", "x"), (1, "respelled", "x")]
    )
    new_df = make_df(
        spark,
        schema,
        [*common_rows, (1, "repeated", "x"), (1, "respelled", "X"), (2, "fresh", "x")],
    )
    expected = [
        (None, 1, 1, 0, 0, 0, 1),
        ("1", 5, 5, 0, 1, 2, 1),
        ("2", 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        count_changes(old_df, new_df, ["name", "year"], F.col("year")), expected
    )


def test_change_detection_does_not_shuffle_value_columns(spark):
    schema = "id int, remark string, other string, depth double"
    common_rows = [(5, "x", None, float("nan"))]
    old_rows = [
        (1, "x", None, 1.0),
        (2, "ab", "c", 1.0),
        (3, "", "", 0.0),
        (4, "a", "", 1.0),
        (4, "a", "", 1.0),
    ]
    new_rows = [
        (1, None, "x", 1.0),
        (2, "a", "bc", 1.0),
        (3, "", "", -0.0),
        (4, "b", "", 1.0),
        (4, "b", "", 1.0),
    ]
    changes_df = count_changes(
        make_df(spark, schema, old_rows + common_rows),
        make_df(spark, schema, new_rows + common_rows),
        ["id"],
        F.col("id"),
    )
    assert dict(collect_tuples(changes_df, "period", "keys_changed")) == {
        "1": 1,
        "2": 1,
        "3": 0,
        "4": 1,
        "5": 0,
    }
    assert not [
        line
        for line in get_executed_plan(changes_df).splitlines()
        if "Exchange" in line and "remark" in line
    ]


def test_voyage_mart_write_shuffles_positions_once(
    spark, tmp_path, warehouse, monkeypatch
):
    plans, original_write = {}, Table._write_folders

    def capture_plan_and_write(table, base, df, *args):
        plans[table.name] = get_executed_plan(df)
        return original_write(table, base, df, *args)

    monkeypatch.setattr(Table, "_write_folders", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edition = store_snapshot(
            read_raw_tables(spark, write_dataset(tmp_path / "data", **STORED_ROWS)),
            warehouse,
        )
    assert collect_tuples(edition["vessel_voyages"], "speed_knots") == [(3.0,)]
    assert plans["vessel_voyages"].partition("FileScan")[0].count("Exchange") == 1


def test_empty_deliveries_leave_marts_unchanged(spark, tmp_path):
    changes_df = publish_mart_edition(spark, write_dataset(tmp_path, **STORED_ROWS))
    assert collect_tuples(changes_df.drop("mart", "period")) == [(1, 1, 0, 0, 0, 1)] * 4


def test_interrupted_publish_keeps_previous_edition_and_retry_is_idempotent(
    spark, tmp_path, warehouse
):
    # Synthetic deliveries; the first message has the same timestamp and sequence number as the stored position.
    data_dir = write_dataset(
        tmp_path / "data",
        **STORED_ROWS,
        ais_messages=[
            make_ais_message(1, Sog=7.0),
            make_ais_message(2, "2025-10-25 00:00:00", Sog=8.0),
        ],
        emission_files=[
            make_file_record(
                1,
                "IMO Number,Reporting Period,TOTAL_CO2_EMISSIONS_MT\n7654321,2024,5\n",
            )
        ],
        forecast_responses=[make_forecast_response(1, {"2025-10-26T00:00:00Z": 2.0})],
    )
    with stopped_before_note("vessel_voyages", skip=1):
        publish_mart_edition(spark, data_dir, warehouse.root)
    assert collect_tuples(warehouse.read("vessel_voyages"), "speed_knots") == [(3.0,)]

    expected = [
        ("vessel_efficiency", "2023", 1, 1, 0, 0, 0, 1),
        ("vessel_efficiency", "2024", 0, 1, 1, 0, 0, 0),
        ("fleet_overview", "2023", 1, 1, 0, 0, 0, 1),
        ("vessel_voyages", "2025-10-24", 1, 1, 0, 0, 1, 0),
        ("vessel_voyages", "2025-10-25", 0, 1, 1, 0, 0, 0),
        ("weather_conditions", "2025-10-24", 1, 0, 0, 1, 0, 0),
        ("weather_conditions", "2025-10-26", 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(publish_mart_edition(spark, data_dir, warehouse.root), expected)
    assert sorted(collect_tuples(warehouse.read("vessel_voyages"), "speed_knots")) == [
        (7.0,),
        (8.0,),
    ]
    assert [
        warehouse.read(name).count() for name in ("raw_emissions", "raw_positions")
    ] == [2, 3]
