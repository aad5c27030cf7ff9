"""Tests for source parsing. All files and payloads, including the corrupt ones, are synthetic."""

import json
import random
from contextlib import suppress

from pyspark.sql import functions as F

from tests.support import (
    START,
    at,
    make_file_record,
    make_input_df,
    make_ais_message,
    make_forecast_response,
    sample,
    collect_tuples,
    workbook,
)
from wakeline.functions.geo import GLOBE
from wakeline.quality.deliveries import (
    audit_headers,
    audit_report_files,
    audit_responses,
    find_unparsed_numbers,
)
from wakeline.sources import decoding, sheets
from wakeline.sources.emission_files import select_files, parse_emission_files
from wakeline.sources.forecasts import flatten_forecasts
from wakeline.sources.messages import (
    Subscription,
    classify_messages,
    deduplicate_per_second,
    parse_messages,
)
from wakeline.sources.registry_files import parse_registry_files

CO2 = "Total CO₂ emissions [m tonnes]"


def make_emission_files_df(spark, *contents, file_name="eu_mrv_2023.csv"):
    files = [
        make_file_record(file_id, content, file_name, f"folder {file_id}")
        for file_id, content in enumerate(contents)
    ]
    return make_input_df(spark, "emission_files", files)


def parse_to_tuples(files_df, *columns):
    return collect_tuples(
        parse_emission_files(files_df).orderBy("file_id", "row_no"), *columns
    )


def test_renames_headers_and_casts_values(spark):
    files_df = make_emission_files_df(
        spark,
        f"IMO Number,Name,{CO2},Reporting Period,A,B\n1234567,Ship A,200.5,2023.0,Yes,No\n",
    )
    columns = "imo_number", "vessel_name", "total_co2_emissions_mt", "reporting_period"
    flag_columns = [f"monitoring_method_{method}" for method in "abc"]
    assert parse_to_tuples(files_df, *columns, *flag_columns) == [
        ("1234567", "Ship A", 200.5, 2023, True, False, None)
    ]


def test_parses_each_file_with_its_own_header(spark):
    files_df = make_emission_files_df(
        spark,
        "\N{ZERO WIDTH NO-BREAK SPACE} Name ,VESSEL_NAME,IMO Number,name\n,shadowed,1,unknown\n",
        "IMO Number,Name\n2,N/A\n3, padded \n",
        "IMO Number,Name\n",
    )
    assert parse_to_tuples(files_df, "imo_number", "vessel_name") == [
        ("1", None),
        ("2", None),
        ("3", " padded "),
    ]


def test_csv_quoting_blank_lines_and_short_rows(spark):
    files_df = make_emission_files_df(
        spark, 'Name,Home Port,D\r\n"a, ""b""\nc",d\\,x,extra\r\n\r\nshort\r\n,,\r\n'
    )
    assert parse_to_tuples(
        files_df, "row_no", "vessel_name", "home_port", "monitoring_method_d"
    ) == [
        (1, 'a, "b"\nc', "d\\", True),
        (2, "short", None, False),
        (3, None, None, False),
    ]


def test_workbooks_with_and_without_title_rows(spark):
    header = ["IMO Number", "Name", *[None] * 25, CO2]
    without_title = workbook(
        {1: header, 2: [1234567, "A & B", *[None] * 25, 1.5e3], 3: [], 5: [None, "gap"]}
    )
    with_title = workbook({1: ["Ship"], 3: header, 4: ["7654321"]})
    files_df = make_emission_files_df(
        spark, without_title, with_title, file_name="2024 report.xlsx"
    )
    assert parse_to_tuples(
        files_df, "row_no", "imo_number", "vessel_name", "total_co2_emissions_mt"
    ) == [
        (1, "1234567", "A & B", 1500.0),
        (2, None, "gap", None),
        (1, "7654321", None, None),
    ]
    assert sorted(
        collect_tuples(audit_report_files(files_df), "header_row", "row_count")
    ) == [(1, 2), (3, 1)]


def test_large_file_is_fully_parsed_or_rejected_on_trailing_invalid_byte(spark):
    row_count = sheets.MAX_BUFFERED_ROWS + 1500
    content = "\n".join(["IMO Number", *map(str, range(1, row_count + 1))]).encode()
    rows = parse_to_tuples(
        make_emission_files_df(spark, content, content + b"\xff"),
        "file_id",
        "row_no",
        "imo_number",
    )
    assert rows == [(0, row_no, str(row_no)) for row_no in range(1, row_count + 1)]


def test_large_file_is_split_across_partitions(spark, many_tasks):
    parsed_df = parse_emission_files(
        make_emission_files_df(spark, "IMO Number\n" + "1\n" * 30_000)
    )
    assert (
        max(
            count
            for _, count in collect_tuples(
                parsed_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 10_000
    )


def test_corrupt_workbooks_raise_only_known_decode_errors(small_dir):
    rng = random.Random(14)
    files = sample(small_dir, "emission_files").to_pylist()
    originals = [
        workbook({1: ["IMO Number"], 2: [1]}),
        *(f["content"] for f in files if ".xlsx" in f["file_name"]),
    ]
    for content in (bytearray(rng.choice(originals)) for _ in range(2000)):
        for _ in range(3):
            content[rng.randrange(-500, 200)] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
        with suppress(*decoding.DECODE_ERRORS):
            next(decoding.decode("xlsx", bytes(content)).rows, None)


def test_selects_files_by_format_and_name_precedence(spark):
    folders = {
        "format first": (
            ["z 2023.csv"],
            ["eu_mrv_2023.xlsx", "EU_MRV_2023.CSV", "eu_mrv_2022.csv"],
        ),
        "standard name": (
            ["eu_mrv_2023.csv", "B 2024.xls"],
            ["a 2023.csv", "a 2024.xls", "2024.txt"],
        ),
        "both years": (["2023-2024.csv"], ["eu_mrv_2024.csv.bak"]),
    }
    candidates = [
        (folder, name)
        for folder, (selected, skipped) in folders.items()
        for name in skipped + selected
    ]
    files = [
        make_file_record(file_id, "", name, folder)
        for file_id, (folder, name) in enumerate(candidates)
    ]
    selected_df = select_files(make_input_df(spark, "emission_files", files))
    expected = [
        (folder, name) for folder, (names, _) in folders.items() for name in names
    ]
    assert sorted(collect_tuples(selected_df, "folder", "file_name")) == sorted(
        expected
    )


def test_no_fallback_when_selected_file_is_unreadable(spark):
    valid_xlsx = workbook({1: ["IMO Number"], 2: [1]})
    contents = {
        "a 2023.csv": b"",
        "b 2023.xlsx": valid_xlsx,
        "c 2024.xlsx": valid_xlsx[:-40],
        "d 2024.xls": valid_xlsx,
    }
    files_df = make_input_df(
        spark,
        "emission_files",
        [make_file_record(i, contents[name], name) for i, name in enumerate(contents)],
    )
    assert parse_emission_files(files_df).isEmpty()
    assert collect_tuples(
        audit_report_files(files_df).orderBy("file_id"),
        "chosen",
        "readable",
        "row_count",
    ) == [
        (True, False, None),
        (False, True, 1),
        (True, False, None),
        (False, False, None),
    ]


def test_header_audit(spark):
    files_df = make_emission_files_df(
        spark,
        "D, D ,Monitoring Method(s) - D,Odd,Odd,\n",
        "Monitoring Method(s) - D\n",
        b"\xff",
    )
    assert sorted(collect_tuples(audit_headers(files_df))) == [
        ("D", "monitoring_method_d", 1, 1, 1),
        ("Monitoring Method(s) - D", "monitoring_method_d", 2, 1, 1),
        ("Odd", None, 1, 0, 0),
    ]


def test_finds_unparsed_numbers(spark):
    files_df = make_emission_files_df(
        spark,
        'Reporting Period,Gross tonnage,Gross tonnage\n2023.5,"1,234",x\n2023.0, 12.5 \nN/A, \n',
    )
    assert sorted(collect_tuples(find_unparsed_numbers(files_df))) == [
        (0, 1, "gross_tonnage", "1,234"),
        (0, 1, "reporting_period", "2023.5"),
    ]


def test_registry_parsing_ignores_column_case_and_order(spark):
    content = "OWNER,Has_X_Bow,imo_number,build_year,owner\n Line ,TRUE,1,2010,other\n,yes,,about 2010\n"
    registry_df = parse_registry_files(
        make_input_df(
            spark,
            "registry_files",
            [make_file_record(1, content), make_file_record(2, b"\xff")],
        )
    )
    assert collect_tuples(
        registry_df,
        "row_no",
        "imo_number",
        "owner",
        "has_x_bow",
        "build_year",
        "hull_type",
    ) == [
        (1, "1", " Line ", True, 2010, None),
        (2, None, None, None, None, None),
    ]


def test_assigns_rejection_reason_to_invalid_messages(spark):
    valid_json = make_ais_message(0)["payload"]

    def make_payload(report):
        return json.dumps(
            {"MessageType": "PositionReport", "Message": {"PositionReport": report}}
        )

    payloads_by_reason = {
        "malformed": [
            None,
            "",
            "null",
            "5",
            f"[{valid_json}]",
            valid_json + " x",
            valid_json + valid_json,
            valid_json + "}",
            valid_json + ',"x":1',
            valid_json + ',"closed":true} trailing junk',
            valid_json + '},"members":{"x":' + valid_json,
            valid_json.replace('"', "'"),
        ],
        "other_type": ["{}", make_ais_message(0, kind="positionreport")["payload"]],
        "no_report": [
            make_payload({}),
            make_payload(None),
            make_payload([1]),
            make_payload('{"Latitude": 60}'),
        ],
        "outside_box": [
            make_payload({"Other": 1}),
            *(
                make_ais_message(0, Latitude=value)["payload"]
                for value in (None, "60", 65.01)
            ),
        ],
        None: [
            valid_json,
            f" {valid_json}\n",
            make_ais_message(0, Latitude=58, Longitude=10, vessel=[1])["payload"],
        ],
    }
    payloads_by_reason["malformed"] += [
        valid_json[:length] for length in range(1, len(valid_json))
    ] + [valid_json.replace("5.0}", "5.0,}")]
    cases = [
        (reason, payload)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    rows = [
        make_ais_message(seq) | {"payload": payload}
        for seq, (_, payload) in enumerate(cases)
    ]
    classified_df = classify_messages(
        make_input_df(
            spark, "ais_messages", [*rows, make_ais_message(len(rows), "yesterday")]
        )
    )
    assert collect_tuples(classified_df.orderBy("seq"), "rejection", "payload") == [
        *cases,
        ("bad_time", valid_json),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    vessel = {
        "ShipType": "cargo",
        "MMSI": "00257",
        "IMO": 1234567,
        "ShipName": "\tSEA\N{NO-BREAK SPACE}",
        "Destination": None,
    }
    fields = {
        "Sog": "12.5",
        "Cog": {"degrees": [1]},
        "TrueHeading": 90,
        "NavigationalStatus": 5,
    }
    messages_df = make_input_df(
        spark,
        "ais_messages",
        [make_ais_message(7, "2025-10-24T01:00:00.900+01:00", vessel=vessel, **fields)],
    )
    assert collect_tuples(parse_messages(messages_df)) == [
        (
            7,
            "00257",
            "1234567",
            "SEA",
            None,
            60.0,
            5.0,
            None,
            None,
            90.0,
            "",
            5,
            "PositionReport",
            START,
        )
    ]


def test_filters_by_subscription_and_deduplicates_by_latest_arrival(spark):
    rows = [
        make_ais_message(1),
        make_ais_message(2),
        make_ais_message(2),
        make_ais_message(3, vessel={}),
        make_ais_message(4, vessel={}),
        make_ais_message(5, kind="Other", Latitude=0),
    ]
    messages_df = make_input_df(spark, "ais_messages", rows)

    def get_deduplicated_seqs(subscription):
        return sorted(
            seq
            for (seq,) in collect_tuples(
                deduplicate_per_second(parse_messages(messages_df, subscription)), "seq"
            )
        )

    assert get_deduplicated_seqs(Subscription()) == [2, 4]
    assert get_deduplicated_seqs(Subscription(mmsis=("257000001",))) == [2]
    assert get_deduplicated_seqs(Subscription(GLOBE, message_types=())) == [4, 5]


def test_invalid_timestamp_rejects_only_its_own_response(spark):
    valid_response = make_forecast_response(
        0, {"2025-10-24T03:00:00+02:00": 1.5, "2025-10-24T00:00:00Z": "high"}
    )
    timeseries_cases = [
        [{"time": "2025-10-24T00:00:00Z"}, {}],
        [{"time": "2025-10-24T00:00:00Z"}, 5],
        [],
        {},
        None,
    ]
    timeseries_cases.append([{"data": 5, "time": "2025-10-24T00:00:00Z"}])
    payloads = [
        json.dumps({"properties": {"timeseries": entries}})
        for entries in timeseries_cases
    ] + [valid_response["payload"][:-1], "<html>"]
    payloads += [
        valid_response["payload"] + suffix
        for suffix in (',"x":1', ',"closed":true} trailing junk')
    ]
    rows = [
        valid_response,
        *(
            valid_response | {"response_id": i, "payload": payload}
            for i, payload in enumerate(payloads, 1)
        ),
    ]
    responses_df = make_input_df(spark, "forecast_responses", rows)
    forecasts_df = flatten_forecasts(responses_df)
    assert sorted(
        collect_tuples(
            forecasts_df, "response_id", "entry_no", "forecast_time", "wave_height_m"
        )
    ) == [
        (0, 1, at(hours=1), 1.5),
        (0, 2, START, None),
        (6, 1, START, None),
    ]
    assert collect_tuples(
        audit_responses(responses_df).orderBy("response_id"), "outcome", "entry_count"
    ) == [
        ("loaded", 2),
        *[("bad_time", 2)] * 2,
        *[("empty", 0)] * 3,
        ("loaded", 1),
        *[("malformed", 0)] * 4,
    ]


def test_parses_iso_timestamps_without_seconds(spark):
    responses = [
        make_forecast_response(
            1, {"2025-10-24T00:00Z": 1.0, "2025-10-24T03:30+02:00": 2.0}
        )
    ]
    forecasts_df = flatten_forecasts(
        make_input_df(spark, "forecast_responses", responses)
    )
    assert collect_tuples(forecasts_df, "forecast_time") == [
        (START,),
        (at(minutes=90),),
    ]
    messages_df = make_input_df(
        spark,
        "ais_messages",
        [
            make_ais_message(1, "2025-10-24T00:01Z"),
            make_ais_message(2, "2025-10-24 00:01"),
        ],
    )
    assert collect_tuples(parse_messages(messages_df), "seq", "received_at") == [
        (1, at(minutes=1))
    ]
