"""Tests for report parameters and the business rules of the underlying marts."""

import pytest

from tests.support import at, make_df, make_input_df, position, report, collect_tuples
from wakeline.plans import marts, staging
from wakeline.quality import checks
from wakeline.reports import fleet, vessels, weather
from wakeline.session import materialize
from wakeline.steps import rows as steps


@pytest.fixture(scope="module")
def efficiency(spark):
    reports = [
        report("1000001", 2023, 100.0, vessel_name=" Anna "),
        report("1000001", 2024, 100.0, ship_type="Bulker", vessel_name="Anna"),
        report("1000002", 2023, 300.0, vessel_name="Berit"),
        report("1000003", 2023, 200.0, distance=None),
        report("1000004", 2023, 0.0),
        report(None),
    ]
    registry = [
        {"imo_number": "1000002", "hull_type": "Inverted bow ", "has_x_bow": True},
        {"imo_number": "1000003"},
        {},
    ]
    emissions_df = staging.stage_emissions(
        make_input_df(spark, "raw_emissions", reports)
    )
    return materialize(
        marts.build_vessel_efficiency(
            emissions_df,
            staging.stage_registry(make_input_df(spark, "raw_registry", registry)),
        )
    )


def test_vessel_efficiency_fills_defaults_and_computes_ranks(efficiency):
    tankers_df = efficiency.filter("ship_type = 'Tanker'").orderBy("imo_number")
    assert collect_tuples(
        tankers_df,
        "is_registry_design",
        "design_type",
        "hull_type",
        "has_x_bow",
        "efficiency_rank_pct",
    ) == [
        (False, "Unknown", "Conventional", False, 0.0),
        (True, "Unknown", "Inverted bow", True, 0.5),
        (True, "Unknown", "Conventional", False, 1.0),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"ship_type": ""},
            [(1, "Anna", "Bulker"), (2, "Berit", "Tanker"), (3, None, "Tanker")],
        ),
        (
            {"ship_type": "Tanker", "has_x_bow": False},
            [(1, "Anna", "Tanker"), (2, None, "Tanker")],
        ),
        ({"registry_only": True, "limit": 1, "offset": 1}, [(2, None, "Tanker")]),
    ],
)
def test_vessel_page_filters_before_selecting_latest_year(
    efficiency, options, expected
):
    assert (
        collect_tuples(
            vessels.vessel_page(efficiency, **options),
            "list_no",
            "vessel_name",
            "ship_type",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "options"),
    [
        (vessels.vessel_page, {"limit": 0}),
        (vessels.vessel_page, {"limit": 501}),
        (vessels.vessel_page, {"offset": -1}),
        (vessels.newest_positions, {"limit": 1001}),
        (weather.regional_outlook, {"limit": 501}),
    ],
)
def test_rejects_out_of_range_limit_or_offset(efficiency, function, options):
    with pytest.raises(ValueError):
        function(efficiency, **options)


def test_single_vessel_details_and_emission_series(efficiency):
    assert collect_tuples(
        vessels.vessel_particulars(efficiency, "1000001"), "ship_type"
    ) == [("Bulker",)]
    assert vessels.vessel_particulars(efficiency, "9999999").isEmpty()
    assert collect_tuples(
        vessels.emission_series(efficiency, "1000001", 0, 0),
        "reporting_period",
        "year_no",
    ) == [
        (2023, 1),
        (2024, 2),
    ]
    assert collect_tuples(
        vessels.emission_series(efficiency, "1000001", 2024, 2024),
        "reporting_period",
        "year_no",
    ) == [(2024, 1)]


def test_fleet_filters_preserve_ranks(efficiency):
    hulls_df = fleet.compare_hulls(efficiency, "Tanker", 0)
    assert collect_tuples(hulls_df) == [
        (1, "Conventional", 1, 100.0, None, 0.0),
        (2, "Inverted bow", 1, 300.0, None, 0.5),
    ]
    fleet_df = fleet.fleet_table(marts.build_fleet_overview(efficiency), "", 2024)
    assert collect_tuples(fleet_df, "list_no", "ship_type", "median_co2_kg_per_nm") == [
        (1, "Bulker", 100.0)
    ]


def test_invalid_positions_are_filtered_before_deduplication(spark):
    rows = [
        position(1, received_at=at(seconds=5)),
        position(2, latitude=91.0, received_at=at(seconds=55)),
    ]
    staged_df = staging.stage_positions(
        make_input_df(
            spark, "raw_positions", [*rows, position(3, received_at=at(seconds=60))]
        )
    )
    assert sorted(collect_tuples(staged_df, "received_at")) == [
        (at(seconds=5),),
        (at(seconds=60),),
    ]


def test_quality_checks_detect_invalid_values(spark, tiny_dir):
    imo_numbers = ["1234567", "-123456", "123456", "12345AB", "1234567\n", None]
    reports_df = make_input_df(
        spark,
        "raw_emissions",
        [
            report(imo_number, co2=index - 1.0)
            for index, imo_number in enumerate(imo_numbers)
        ],
    )
    failures = collect_tuples(
        checks.check_relation("stg_emissions", reports_df).filter("NOT passed"),
        "check_name",
        "failures",
    )
    assert sorted(failures) == [("not_null", 1), ("positive_co2", 2), ("valid_imo", 3)]

    states_df = make_df(
        spark,
        "forecast_time timestamp_ntz, sea_state string",
        [(at(), sea_state) for sea_state in ("Wild", "Wild", "Rough", None)],
    )
    assert collect_tuples(
        checks.check_relation("stg_weather", states_df).filter("NOT passed"),
        "check_name",
        "failures",
    ) == [("accepted_values", 1)]
    assert steps.check_accepted_values(spark, tiny_dir).isEmpty()
    assert not steps.check_accepted_values(spark, tiny_dir, ["Rough"]).isEmpty()
