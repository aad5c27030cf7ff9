"""Test the CLI and the builds it runs, checking published tables and exit codes."""

from pathlib import Path

import pytest

from tests.support import (
    START,
    write_dataset,
    make_file_record,
    append_input_file,
    make_ais_message,
    position,
    report,
    collect_tuples,
)
from wakeline import catalog
from wakeline.cli import FAILURE, SUCCESS, build_parser, main

REGISTRATION = {"imo_number": "1234567", "hull_type": "Inverted bow", "has_x_bow": True}


@pytest.fixture
def data_dir(spark, tmp_path):
    """Create a dataset with raw tables that pass every quality check and empty landing tables."""
    return write_dataset(
        tmp_path / "data",
        raw_emissions=[report(), report("7654321", ship_type="Ferry")],
        raw_positions=[position(1, imo_number="1234567")],
        raw_weather=[{"latitude": 60.0, "longitude": 5.0, "forecast_time": START}],
        raw_registry=[REGISTRATION],
    )


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Provide a function that runs a command on the warehouse and returns its exit code and output DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        return main(
            [*args, "--warehouse", warehouse.root, "--output", output_path]
        ), spark.read.parquet(output_path)

    return run_command


def test_every_job_and_step_has_a_subcommand():
    parser = build_parser()
    assert "hull_comparison" in parser.format_help()
    for args in [
        *([name] for name in catalog.get_all_jobs()),
        *(["step", name] for name in catalog.steps()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])


def test_failed_check_skips_only_downstream_tables(run, data_dir, warehouse):
    assert run("checked_build", "--data", data_dir)[0] == SUCCESS
    assert run("quality_report", "--data", data_dir)[0] == SUCCESS

    append_input_file(data_dir, "raw_registry", [REGISTRATION])
    append_input_file(data_dir, "raw_positions", [position(2, "257000002")])
    exit_code, outcomes_df = run("checked_build", "--data", data_dir)
    assert exit_code == FAILURE
    assert sorted(collect_tuples(outcomes_df.filter("status != 'passed'"))) == [
        ("fleet_overview", "skipped", None, None),
        ("stg_registry", "failed", 2, 1),
        ("vessel_efficiency", "skipped", None, None),
    ]
    assert [
        warehouse.read(name).count() for name in ("vessel_efficiency", "vessel_voyages")
    ] == [2, 2]

    exit_code, checks_df = run("quality_report", "--data", data_dir)
    assert (
        exit_code,
        checks_df.count(),
        collect_tuples(checks_df.filter("NOT passed"), "check_name"),
    ) == (FAILURE, 18, [("unique",)])


def test_built_marts_are_queryable_by_sql_and_reports(spark, run, data_dir):
    first_run, second_run = (
        sorted(collect_tuples(run("build_marts", "--data", data_dir)[1]))
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 8
    assert (
        spark.sql(
            "SELECT * FROM stg_emissions WHERE ship_type = :kind", {"kind": "Ferry"}
        ).count()
        == 1
    )

    spark.catalog.dropTempView("vessel_efficiency")
    _, result_df = run(
        "sql",
        "SELECT imo_number FROM vessel_efficiency WHERE ship_type = :kind",
        "--bind",
        "kind=Ferry",
    )
    assert collect_tuples(result_df) == [("7654321",)]
    assert collect_tuples(
        run("report", "search_vessels", "--no-has-x-bow")[1], "imo_number"
    ) == [("7654321",)]
    assert collect_tuples(
        run("report", "hull_comparison", "--ship-type", "Tanker")[1], "hull_type"
    ) == [("Inverted bow",)]
    assert collect_tuples(
        run("report", "vessel_positions", "--imo-number", "1234567")[1], "received_at"
    ) == [(str(START),)]


def test_refresh_without_landing_data_fails_and_builds_nothing(
    run, data_dir, warehouse
):
    exit_code, summary_df = run("full_refresh", "--data", data_dir)
    assert (exit_code, collect_tuples(summary_df, "rows_loaded")) == (
        FAILURE,
        [(0,)] * 4,
    )
    assert not warehouse.has("vessel_efficiency")


def test_refresh_tolerates_corrupt_source_and_is_idempotent(run, data_dir):
    append_input_file(
        data_dir, "ais_messages", [make_ais_message(1, "2025-10-24 03:00:00")]
    )
    append_input_file(
        data_dir, "emission_files", [make_file_record(1, "IMO_NUMBER\n1111111")]
    )
    # Simulate a corrupt source with a landing file that is not valid Parquet.
    Path(data_dir, "forecast_responses.parquet", "broken.parquet").write_text(
        "not parquet"
    )
    (exit_code, first_df), (_, second_df) = (
        run("full_refresh", "--data", data_dir) for _ in range(2)
    )
    assert exit_code == SUCCESS
    assert sorted(collect_tuples(first_df)) == sorted(collect_tuples(second_df))
    assert sorted(
        collect_tuples(
            first_df.filter("rows_loaded IS NOT NULL"),
            "relation",
            "rows_loaded",
            "row_count",
        )
    ) == [
        ("raw_emissions", 1, 3),
        ("raw_positions", 1, 2),
        ("raw_registry", 0, 1),
        ("raw_weather", 0, 1),
    ]


def test_warehouse_bootstraps_from_landing_data_and_feeds_downstream_jobs(
    run, warehouse, tmp_path
):
    landing_dir = append_input_file(
        tmp_path / "landing",
        "ais_messages",
        [make_ais_message(1), make_ais_message(2, "2025-10-24 03:00:00")],
    )
    assert run("full_refresh", "--data", landing_dir)[0] == SUCCESS
    assert collect_tuples(
        run("vessel_identity_history", "--data", warehouse.root)[1], "report_count"
    ) == [(2,)]
    assert run("stream_reception_sessions", "--data", warehouse.root)[1].count() == 2


def test_ingest_reports_row_count_and_fails_on_zero_rows(data_dir, warehouse, capsys):
    append_input_file(
        data_dir,
        "ais_messages",
        [
            make_ais_message(1, Latitude=10),
            make_ais_message(2, Latitude=10, vessel={"MMSI": 2}),
        ],
    )
    command = ["ingest_positions", "--data", data_dir, "--warehouse", warehouse.root]
    assert main(command) == FAILURE
    assert main([*command, "--box", "0", "20", "0", "20"]) == SUCCESS
    assert "Loaded 2 rows of 2 vessels" in capsys.readouterr().out


def test_ingests_report_files_directly_from_directory(warehouse, tmp_path):
    reports_dir = tmp_path / "landing" / "spring"
    reports_dir.mkdir(parents=True)
    (reports_dir / "2019 final report.csv").write_text("IMO Number\n1\n2\n")
    (reports_dir / "eu_mrv_2023.csv").write_text("IMO Number\n3\n")
    assert (
        main(
            [
                "ingest_emissions",
                "--files",
                str(reports_dir.parent),
                "--years",
                "2019",
                "--warehouse",
                warehouse.root,
            ]
        )
        == SUCCESS
    )
    assert sorted(collect_tuples(warehouse.read("raw_emissions"), "imo_number")) == [
        ("1",),
        ("2",),
    ]
