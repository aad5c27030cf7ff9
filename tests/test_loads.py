"""Tests for loads and merges with reruns, interruptions and empty inputs. All input data is synthetic."""

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    write_dataset,
    make_file_record,
    make_input_df,
    append_input_file,
    make_ais_message,
    position,
    report,
    make_forecast_response,
    run_reference_sql,
    stopped_before_note,
    collect_tuples,
)
from wakeline.plans import loads, merges
from wakeline.schemas import RAW_TABLES
from wakeline.steps.loading import append_table

HEADER = "IMO Number,Reporting Period,Total CO₂ emissions [m tonnes]\n"
MIDNIGHT = "2025-10-24T00:00:00Z"

VALID_INPUTS = {
    "raw_emissions": [make_file_record(1, HEADER + "1234567,2023,5\n" * 2)],
    "raw_positions": [make_ais_message(1), make_ais_message(2, "2025-10-24 00:00:01")],
    "raw_weather": [
        make_forecast_response(1, {MIDNIGHT: 1.0}),
        make_forecast_response(2, {MIDNIGHT: 2.0}),
    ],
    "raw_registry": [make_file_record(1, "imo_number\n1\n2\n")],
}
INVALID_INPUTS = {
    "raw_emissions": [make_file_record(9, b"\xff", "eu_mrv_2024.csv")],
    "raw_positions": [make_ais_message(9, "never")],
    "raw_weather": [make_forecast_response(9, {"never": 1.0})],
    "raw_registry": [make_file_record(9, b"")],
}


@pytest.mark.parametrize("table", loads.LOADS)
def test_load_is_resumable_idempotent_and_skips_invalid_input(spark, warehouse, table):
    source_table, load = loads.LOADS[table]
    invalid_df = make_input_df(spark, source_table, INVALID_INPUTS[table])
    mixed_df = make_input_df(
        spark, source_table, VALID_INPUTS[table] + INVALID_INPUTS[table]
    )

    assert load(invalid_df, warehouse).row_count == 0
    assert not warehouse.has(table)
    with stopped_before_note(table):
        load(mixed_df, warehouse)
    assert [
        load(df, warehouse).row_count for df in (mixed_df, mixed_df, invalid_df)
    ] == [2, 2, 0]
    assert load(mixed_df, warehouse).rows.count() == 2

    stored_df = warehouse.read(table)
    assert stored_df.schema == RAW_TABLES[table]
    assert stored_df.count() == 2
    assert table == "raw_registry" or stored_df.filter("loaded_at IS NULL").isEmpty()


def test_only_new_and_corrected_files_are_appended(spark, warehouse):
    original = make_file_record(1, HEADER + "1,2023,5")
    corrected = make_file_record(1, HEADER + "1,2023,6")
    new_file = make_file_record(2, HEADER + "2,2022,7", "eu_mrv_2022.csv")

    def load(*files):
        result = loads.load_emissions(
            make_input_df(spark, "emission_files", files),
            warehouse,
            years=(2022, 2023, 2024),
        )
        return result.written, result.already_stored, result.failed_inputs

    assert load(original, *INVALID_INPUTS["raw_emissions"]) == (1, 0, 1)
    ((file_id, reason),) = collect_tuples(warehouse.read("raw_emissions_failures"))
    assert file_id == 9 and reason.startswith("UnicodeDecodeError in eu_mrv_2024.csv")
    assert load(original, new_file) == (1, 1, 0)
    assert load(corrected, new_file) == (1, 1, 0)
    assert sorted(
        collect_tuples(warehouse.read("raw_emissions"), "total_co2_emissions_mt")
    ) == [(5,), (6,), (7,)]


def test_each_failed_input_is_recorded_once(spark, warehouse):
    responses_df = make_input_df(
        spark,
        "forecast_responses",
        [make_forecast_response(i, {"never": 1.0}) for i in range(25)],
    )
    assert [
        loads.load_weather(responses_df, warehouse).failed_inputs for _ in range(2)
    ] == [25, 25]
    assert sorted(collect_tuples(warehouse.read("raw_weather_failures"))) == [
        (i, "bad_time") for i in range(25)
    ]


def test_append_table_adds_new_batches_and_skips_empty_batches(
    spark, warehouse, tmp_path
):
    data_dir = write_dataset(tmp_path / "data")
    assert append_table(
        spark, data_dir, warehouse.root
    ).isEmpty() and not warehouse.has("raw_emissions")
    for batch, expected in (
        ([report("1")] * 2, "11"),
        ([report("2")], "112"),
        ([], "112"),
    ):
        append_input_file(data_dir, "raw_emissions", batch)
        assert sorted(
            collect_tuples(append_table(spark, data_dir, warehouse.root), "imo_number")
        ) == list(zip(expected))
    assert warehouse.append_table("raw_emissions").writes == 2
    assert START not in {
        loaded_at
        for (loaded_at,) in collect_tuples(warehouse.read("raw_emissions"), "loaded_at")
    }


def test_reload_drops_rows_from_omitted_files(spark, warehouse, tmp_path):
    file_a = make_file_record(1, HEADER + "1,2023,10")
    file_b = make_file_record(2, HEADER + "2,2023,20", folder="autumn")
    for i, (files, expected) in enumerate(
        [([file_a, file_b], (2, 30)), ([file_a], (1, 10)), ([file_a, file_b], (2, 30))]
    ):
        data_dir = write_dataset(tmp_path / str(i), emission_files=files)
        yearly_df = merges.reload_emission_years(spark, data_dir, warehouse.root)
        assert collect_tuples(yearly_df, "row_count", "total_co2_mt") == [expected]


def test_upsert_prefers_highest_file_id_and_reports_latest_batch_actions(
    spark, warehouse, tmp_path
):
    def upsert_files(*files):
        data_dir = write_dataset(
            tmp_path / "-".join(str(file["file_id"]) for file in files),
            emission_files=files,
        )
        merged_df = merges.upsert_emissions(spark, data_dir, warehouse.root)
        return sorted(
            collect_tuples(merged_df, "total_co2_emissions_mt", "merge_action")
        )

    low_id_file = make_file_record(2, HEADER + "1,2023,2", folder="autumn")
    high_id_file = make_file_record(5, HEADER + "1,2023,5")
    assert upsert_files(high_id_file) == [(5, "inserted")]
    assert upsert_files(low_id_file, high_id_file) == [(5, "updated")]
    assert upsert_files(make_file_record(7, HEADER + "1,2024,7")) == [
        (5, "kept"),
        (7, "inserted"),
    ]


@pytest.fixture
def data_dir(tmp_path):
    forecast = {
        "latitude": 60.5,
        "longitude": 5.0,
        "forecast_time": START,
        "wave_height_m": 9.0,
    }
    return write_dataset(
        tmp_path / "data",
        raw_emissions=[
            report("1", 2022, 1.0),
            report("1", 2023, 2.0),
            report("1", 2023, 3.0),
            report("2", 2023, 4.0),
            report("3", None),
        ],
        emission_files=[
            make_file_record(1, HEADER + "1,2023,10\n1,2023,20\n4,2024,30\n5,,40\n")
        ],
        raw_positions=[
            position(1, received_at=at(seconds=30)),
            position(2, received_at=at(minutes=1, seconds=30)),
        ],
        ais_messages=[
            make_ais_message(seq, f"2025-10-24 00:{time}")
            for seq, time in enumerate(["00:29", "01:30", "02:00", "02:05"])
        ],
        raw_weather=[forecast, forecast, forecast | {"forecast_time": at(days=-1)}],
        forecast_responses=[
            make_forecast_response(1, {MIDNIGHT: 1.0}, at(hours=2)),
            make_forecast_response(2, {MIDNIGHT: 2.0}, at(hours=1)),
        ],
    )


MERGES = {
    "emissions_by_year": (
        merges.reload_emission_years,
        ["reporting_period", "replaced", "total_co2_mt"],
        [
            (None, False, 100.0),
            (2022, False, 1.0),
            (2023, True, 30.0),
            (2024, True, 30.0),
        ],
    ),
    "current_emissions": (
        merges.upsert_emissions,
        ["imo_number", "total_co2_emissions_mt", "merge_action"],
        [
            ("1", 1.0, "kept"),
            ("1", 20.0, "updated"),
            ("2", 4.0, "kept"),
            ("4", 30.0, "inserted"),
        ],
    ),
    "minute_positions": (
        merges.merge_new_positions,
        ["received_at", "merge_action"],
        [
            (at(seconds=30), "kept"),
            (at(seconds=90), "updated"),
            (at(seconds=125), "inserted"),
        ],
    ),
    "forecast_history": (
        merges.upsert_forecast_history,
        ["forecast_time", "wave_height_m", "fetched_at", "version_count"],
        [(START, 1.0, at(hours=2), 4), (at(days=-1), 9.0, None, 1)],
    ),
}


@pytest.mark.parametrize("table", MERGES)
def test_merge_is_resumable_and_idempotent(spark, data_dir, warehouse, table):
    job, columns, expected = MERGES[table]
    for completed_commits in (0, 1):
        with stopped_before_note(table, skip=completed_commits):
            job(spark, data_dir, warehouse.root)
    assert_same_rows(job(spark, data_dir, warehouse.root).select(*columns), expected)
    stored_rows = collect_tuples(warehouse.read(table))
    assert_same_rows(job(spark, data_dir, warehouse.root).select(*columns), expected)
    assert_same_rows(warehouse.read(table), stored_rows)

    quarantine_tables = {
        "emissions_by_year": "reports_without_year",
        "current_emissions": "delivered_reports_without_key",
    }
    if table in quarantine_tables:
        assert collect_tuples(
            warehouse.read(quarantine_tables[table]), "imo_number"
        ) == [("5",)]


def test_incremental_voyages_handles_late_rows_and_resumes(spark, warehouse, tmp_path):
    forecasts = [
        {
            "latitude": latitude,
            "longitude": 5.0,
            "forecast_time": START,
            "wave_height_m": latitude / 10,
        }
        for latitude in (50.0, 60.0)
    ]
    rows = [
        position(5, received_at=at(seconds=10)),
        position(6, received_at=at(minutes=1, seconds=10)),
        position(7, received_at=None),
        position(1, latitude=50.0, received_at=at(seconds=11), loaded_at=at(days=1)),
        position(
            2,
            latitude=50.0,
            received_at=at(minutes=1, seconds=10),
            loaded_at=at(days=1),
        ),
    ]
    data_dir = write_dataset(
        tmp_path / "data", raw_positions=rows, raw_weather=forecasts
    )
    with stopped_before_note("running_voyages", skip=1):
        merges.incremental_voyages(spark, data_dir, warehouse.root)
    assert sorted(collect_tuples(warehouse.read("running_voyages"), "seq")) == [
        (5,),
        (6,),
        (7,),
    ]

    append_input_file(
        data_dir, "raw_positions", [position(8, latitude=1.0, received_at=None)]
    )
    assert_same_rows(
        merges.incremental_voyages(spark, data_dir, warehouse.root),
        run_reference_sql(data_dir, "incremental_voyages"),
    )
    assert sorted(
        collect_tuples(warehouse.read("running_voyages"), "seq", "wave_height_m")
    ) == [(1, 5.0), (6, 6.0), (8, None)]


def test_late_position_is_ranked_only_against_stored_row_for_same_minute(
    spark, tmp_path, monkeypatch
):
    ranked_seqs = []
    latest_per_minute = merges.latest_per_minute

    def spy_latest_per_minute(df, **kwargs):
        ranked_seqs.append(sorted(seq for (seq,) in collect_tuples(df, "seq")))
        return latest_per_minute(df, **kwargs)

    monkeypatch.setattr(merges, "latest_per_minute", spy_latest_per_minute)
    first_batch = {**{seq: at(minutes=seq, seconds=30) for seq in range(20)}, 20: None}
    second_batch = {
        21: at(minutes=3, seconds=40),
        22: at(minutes=4),
        23: None,
        24: at(days=1),
        25: at(hours=5),
    }
    rows = [
        position(seq, received_at=received_at, loaded_at=at(days=day, hours=12))
        for day, batch in enumerate([first_batch, second_batch])
        for seq, received_at in batch.items()
    ]
    data_dir = write_dataset(tmp_path, raw_positions=rows)
    assert_same_rows(
        merges.incremental_voyages(spark, data_dir),
        run_reference_sql(data_dir, "incremental_voyages"),
    )
    assert ranked_seqs[-1] == [3, 4, 20, 21, 22, 23, 25]
