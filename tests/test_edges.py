"""Boundary tests for each job, using synthetic rows and hand-calculated expected results."""

import math
from datetime import date

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    write_dataset,
    position,
    report,
    make_forecast_response,
)
from wakeline import catalog

NM_PER_DEGREE = 3440.065 * math.pi / 180
EVE, DAY = date(2025, 10, 23), date(2025, 10, 24)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and return the named columns of its result."""

    def run_job(name, columns, **tables):
        return catalog.get_all_jobs()[name](
            spark, write_dataset(tmp_path_factory.mktemp(name), **tables)
        ).select(*columns.split())

    return run_job


def fixes(*rows):
    """Build position records from (mmsi, minutes since midnight, latitude, longitude, optional extra columns)."""
    return [
        position(
            seq,
            mmsi,
            float(latitude),
            float(longitude),
            at(seconds=round(60 * minutes)),
            **dict(*extra_fields),
        )
        for seq, (mmsi, minutes, latitude, longitude, *extra_fields) in enumerate(rows)
    ]


def knots(speed, **extra_fields):
    return {"speed_knots": speed, **extra_fields}


def forecast(hours, wave_height, latitude=0.0, longitude=0.0, **extra_fields):
    location = {"latitude": latitude, "longitude": longitude}
    return {
        **location,
        "forecast_time": at(hours=hours),
        "wave_height_m": wave_height,
        **extra_fields,
    }


def test_legs_allow_up_to_30_minutes_and_60_knots_across_midnight_and_antimeridian(run):
    rows = fixes(
        ("a", -10, 0, 179.75, knots(5.0)),
        ("a", 20, 0, -179.751, knots(0.5, imo_number="1")),
        ("a", 50, 0, -179.251, knots(102.3)),
        ("a", 80 + 1 / 60, 0, -179.25, knots(9.0)),
    )
    distance_nm = 0.499 * NM_PER_DEGREE
    columns = "activity_date fix_count distance_nm moving_seconds max_speed_knots"
    activity_df = run("vessel_daily_activity", columns, raw_positions=rows)
    assert_same_rows(
        activity_df, [(EVE, 1, 0.0, 0, 5.0), (DAY, 3, distance_nm, 1800, 9.0)]
    )

    gaps_df = run(
        "signal_gaps", "silent_from gap_seconds distance_nm", raw_positions=rows
    )
    assert_same_rows(gaps_df, [(at(minutes=50), 1801, 0.001 * NM_PER_DEGREE)])

    reports = [
        report("1", 2021, 900.0),
        report("1", 2022, 100.0),
        report("1", 2022, 300.0),
        report("1", 2023, 0.0),
    ]
    co2_df = run(
        "track_co2_estimate",
        "traffic_date cell_lon co2_kg",
        raw_positions=rows,
        raw_emissions=reports,
    )
    assert_same_rows(co2_df, [(DAY, -180, 200 * distance_nm)])


def test_voyage_spans_midnight_and_unknown_speeds_but_ends_at_slow_fix(run):
    speeds = {-20: 0.5, -5: 102.3, 10: 1.5, 20: 0.4, 30: 7.0, 61: 7.0}
    rows = fixes(
        *(("a", minutes, 0, 0, knots(speed)) for minutes, speed in speeds.items())
    )
    voyages_df = run(
        "voyage_segments",
        "started_at ended_at fix_count avg_speed_knots",
        raw_positions=rows,
    )
    assert_same_rows(voyages_df, [(at(minutes=-20), at(minutes=10), 2, 1.0)])


def test_stop_requires_20_minutes_and_anchor_flag_requires_majority(run):
    anchored = knots(0.4, navigation_status=1)
    moored = knots(0.0)
    rows = fixes(
        *(
            ("half", minutes, 0, 0, state)
            for minutes, state in ((-10, anchored), (10, moored))
        ),
        *(
            ("most", minutes, 0, 0, state)
            for minutes, state in ((0, anchored), (30, anchored), (60, moored))
        ),
        *(("brief", minutes, 0, 0, moored) for minutes in (0, 20 - 1 / 60, 50)),
    )
    stops_df = run("port_stops", "mmsi fix_count at_anchor", raw_positions=rows)
    assert_same_rows(stops_df, [("half", 2, False), ("most", 3, True)])


def test_port_flows_exclude_passages_faster_than_60_knots(run):
    def make_port_calls(mmsi, longitude):
        return (
            (mmsi, minutes, 0, longitude * (minutes > 20), knots(0.0))
            for minutes in (0, 20, 80, 100)
        )

    rows = fixes(*make_port_calls("possible", 0.99), *make_port_calls("too fast", 1.0))
    assert_same_rows(
        run("port_to_port_flows", "passage_count avg_hours", raw_positions=rows),
        [(1, 1.0)],
    )


def test_region_bounding_boxes_are_inclusive(run):
    rows = fixes(
        ("a", 0, 62, 4),
        ("a", 900, 63, 6),
        ("a", 901, 63.01, 5),
        ("a", 902, 63.01, 4.99),
    )
    assert_same_rows(
        run("region_visits", "previous_region region fix_count", raw_positions=rows),
        [
            (None, "Sunnmore", 2),
            ("Sunnmore", "Other Norwegian Coast", 1),
            ("Other Norwegian Coast", "Offshore Norwegian Sea", 1),
        ],
    )


def test_resampling_wraps_antimeridian_and_interpolates_gaps_up_to_30_minutes(run):
    rows = fixes(("a", 0, 0, 179.5), ("a", 30, 3, -177.5), ("a", 61, 9, 0))
    assert_same_rows(
        run("resample_tracks", "latitude longitude interpolated", raw_positions=rows),
        [
            (0.0, 179.5, False),
            (1.0, -179.5, True),
            (2.0, -178.5, True),
            (3.0, -177.5, False),
        ],
    )


def test_encounters_require_moving_vessels_within_half_nm_in_same_minute(run):
    moving = knots(0.5)
    half_nm_degrees = 0.5 / NM_PER_DEGREE
    rows = fixes(
        ("a", 0, 0, 180, moving),
        ("b", 59 / 60, 0, -180 + 0.9999 * half_nm_degrees, moving),
        ("too far", 0, 0, 180 - 1.0001 * half_nm_degrees, moving),
        ("too late", 1, 0, 180, moving),
        ("still", 0, 0, 180, knots(0.4)),
    )
    encounters_df = run(
        "close_encounters", "mmsi_a mmsi_b min_distance_nm", raw_positions=rows
    )
    assert_same_rows(encounters_df, [("a", "b", 0.49995)])


def test_position_jumps_must_exceed_one_nm_and_60_knots(run):
    degrees_per_nm = 1 / NM_PER_DEGREE
    steps = [(0, 0), (0, 0.99), (0, 2.0), (10, 11.99), (20, 22.0)]
    rows = fixes(
        *(
            ("a", minutes, nm * degrees_per_nm, 180 * (-1) ** n)
            for n, (minutes, nm) in enumerate(steps)
        )
    )
    assert_same_rows(
        run("position_jumps", "seq distance_nm", raw_positions=rows),
        [(2, 1.01), (4, 10.01)],
    )


def test_grid_cells_floor_coordinates_and_cluster_diagonally(run):
    sites = {
        "a": (-0.001, -0.001, 5),
        "b": (0, 0, 5),
        "too few": (1 / 64, 1 / 64, 4),
        "c": (2 / 64, 2 / 64, 5),
    }
    rows = fixes(
        *(
            (mmsi, n, *coords, knots(0.0))
            for mmsi, (*coords, count) in sites.items()
            for n in range(count)
        )
    )
    density_df = run(
        "traffic_density", "cell_lat fix_count vessel_count", raw_positions=rows
    )
    assert_same_rows(density_df, [(-1, 5, 1), (0, 14, 3)])
    clusters_df = run(
        "anchorage_clusters", "cell_lat cluster_lat cluster_vessels", raw_positions=rows
    )
    assert_same_rows(clusters_df, [(-1, -1, 2), (0, -1, 2), (2, 2, 1)])


def test_destination_ranking_breaks_ties_by_name_and_uppercases_only_ascii(run):
    names = [" oslo", "OSLO ", "ålesund", "ÅLESUND", "  ", None]
    rows = fixes(
        *((str(n), 0, 0, 0, {"destination": name}) for n, name in enumerate(names))
    )
    ranking_df = run(
        "destination_ranking", "place destination vessel_count", raw_positions=rows
    )
    assert_same_rows(ranking_df, [(1, "OSLO", 2), (2, "ÅLESUND", 1), (3, "åLESUND", 1)])


def test_weather_conditions_round_half_up_and_break_ties_by_label(run):
    weather = [forecast(0, 1.24), forecast(23.99, 1.25), forecast(24, None)]
    columns = "forecast_date avg_wave_height_m dominant_sea_state observation_count"
    conditions_df = run("weather_conditions", columns, raw_weather=weather)
    assert_same_rows(
        conditions_df, [(START, 1.25, "Slight", 2), (at(days=1), None, "Unknown", 1)]
    )
    tables = {"raw_weather": weather[:2], "raw_positions": fixes(("a", -1, 0, 0))}
    joined_df = run(
        "regional_traffic_and_weather",
        "traffic_date fix_count max_wave_height_m",
        **tables,
    )
    assert_same_rows(joined_df, [(EVE, 1, None), (DAY, 0, 1.25)])


def test_weather_window_requires_six_hours_and_ends_at_null_wave_height(run):
    heights = [
        (0, 2.49),
        (6, 1.0),
        (7, 1.0),
        (7, 2.5),
        (8, 1.0),
        (9, None),
        (14, 1.0),
        (20.5, 1.0),
        (26, 1.0),
    ]
    windows_df = run(
        "weather_windows",
        "window_end step_count",
        raw_weather=[forecast(*step) for step in heights],
    )
    assert_same_rows(windows_df, [(at(hours=6), 2)])


def test_storm_cells_connect_diagonally_but_not_across_antimeridian(run):
    weather = [
        forecast(0.9, 4.0, -0.1, 177.0),
        forecast(1, 6.0, 0.0, 179.0),
        forecast(2, 3.99, 0.0, 179.0),
    ]
    weather += [forecast(3, 5.0, 0.0, 179.0), forecast(1, 7.0, 0.0, -179.0)]
    storms_df = run(
        "storm_systems",
        "cell_lat cell_lon block_count max_wave_height_m",
        raw_weather=weather,
    )
    assert_same_rows(storms_df, [(-1, 88, 2, 6.0), (0, 89, 1, 5.0), (0, -90, 1, 7.0)])


def test_revisions_compare_only_strictly_earlier_fetches(run):
    fetches = [(1, 1.0, -0.1), (2, 9.0, 3), (3, 1.5, 3), (4, 2.5, 2.9)]
    responses = [
        make_forecast_response(n, {"2025-10-24T01:00:00Z": height}, at(hours=hours))
        for n, height, hours in fetches
    ]
    revisions_df = run(
        "forecast_revisions", "lead_hours max_revision_m", forecast_responses=responses
    )
    assert_same_rows(revisions_df, [(2, 0.5), (-1, 1.0)])


def test_peer_matching_breaks_ties_by_lowest_imo_number(run):
    vessels = [
        ("bow", 2023, 10.0, 50.0),
        ("8", 2023, 9.0, 1.0),
        ("7", 2023, 11.0, 200.0),
        ("bow", 2022, 10.0, 1.0),
    ]
    tables = {
        "raw_emissions": [
            report(imo, year, co2, deadweight_tonnes=tonnes)
            for imo, year, tonnes, co2 in vessels
        ],
        "raw_registry": [
            {"imo_number": "bow", "has_x_bow": flag, "owner": "Line"}
            for flag in (True, False)
        ],
    }
    pairs_df = run(
        "matched_hull_pairs",
        "reporting_period peer_imo_number intensity_ratio",
        **tables,
    )
    assert_same_rows(pairs_df, [(2023, "7", 0.25), (2022, None, None)])
    owners_df = run(
        "owner_scorecard",
        "reporting_period vessel_count total_co2_mt avg_efficiency_rank",
        **tables,
    )
    assert_same_rows(owners_df, [(2023, 1, 100.0, 1 / 3), (2022, 1, 2.0, 0.0)])
    assert_same_rows(
        run("duplicate_registry_imos", "distinct_rows extra_mart_rows", **tables),
        [(2, 2)],
    )


def test_year_over_year_ratios_aggregate_duplicates_and_skip_missing_years(run):
    reports = [
        report("1", year, co2)
        for year, co2 in [(2018, 100.0), (2021, 100.0), (2021, 300.0), (2022, 50.0)]
    ]
    ratios_df = run(
        "efficiency_year_over_year",
        "previous_period ratio_to_previous ratio_to_first",
        raw_emissions=reports,
    )
    assert_same_rows(
        ratios_df, [(None, None, 1.0), (2018, 2.0, 2.0), (2021, 0.25, 0.5)]
    )


def test_null_ship_type_forms_a_group_and_ties_break_by_lowest_imo_number(run):
    emissions = [("2", 1.0), ("1", 1.0), ("1", 9.0), ("3", 5.0)]
    reports = [
        report(imo, 2023, co2, ship_type=None, deadweight_tonnes=1.0)
        for imo, co2 in emissions
    ]
    leaders_df = run(
        "efficiency_leaders", "side place imo_number", raw_emissions=reports
    )
    rankings = {"best": "123", "worst": "312"}
    assert_same_rows(
        leaders_df,
        [
            (side, *entry)
            for side, order in rankings.items()
            for entry in enumerate(order, 1)
        ],
    )
    rollup_df = run(
        "emissions_rollup",
        "depth ship_type vessel_count total_co2_mt total_fuel_mt",
        raw_emissions=reports,
    )
    assert_same_rows(rollup_df, [(depth, None, 3, 16.0, None) for depth in range(4)])


def test_reports_exactly_at_iqr_fence_or_five_percent_tolerance_are_not_flagged(run):
    co2_by_year = {
        2022: [10.0, 11.0, 12.0, 13.0, 19.0],
        2023: [4.5, 11.0, 12.0, 13.0, 19.5],
    }
    reports = [
        report("1", year, co2)
        for year, amounts in co2_by_year.items()
        for co2 in amounts
    ]
    outliers_df = run(
        "intensity_outliers", "co2_kg_per_nm q1 q3 side", raw_emissions=reports
    )
    assert_same_rows(
        outliers_df, [(4.5, 11.0, 13.0, "low"), (19.5, 11.0, 13.0, "high")]
    )

    declared = [105.0, 105.5, 31.0, None]
    reports = [
        report(annual_average_co2_kg_per_nm=value, a_total_fuel_consumption_mt=30.0)
        for value in declared
    ]
    mismatches_df = run(
        "declared_intensity_mismatches",
        "declared_kg_per_nm looks_like_fuel",
        raw_emissions=reports,
    )
    assert_same_rows(mismatches_df, [(105.5, False), (31.0, True)])


def test_audits_distinguish_null_from_empty_and_count_every_row(run):
    tables = {
        "raw_emissions": [
            report(None, co2=None),
            report("", co2=0.0),
            report(),
            report(),
        ],
        "raw_positions": [
            *(
                position(seq, "", received_at=None, imo_number="1234567")
                for seq in (1, 2)
            ),
            position(3, None, imo_number=" 1234567"),
            position(4, latitude=90.01),
        ],
    }
    outcomes = [
        "no_imo",
        "co2_not_positive",
        "kept",
        "thinned",
        "no_mmsi",
        "out_of_range",
    ]
    rejects_df = run("staging_rejects", "outcome row_count", **tables)
    assert_same_rows(rejects_df, [("kept", 2), *((outcome, 1) for outcome in outcomes)])
    failed_checks = [
        "imo_missing",
        "co2_missing",
        "co2_not_positive",
        "repeated_vessel_year",
        "repeated_vessel_year",
    ]
    assert_same_rows(
        run("emission_check_failures", "check_name", **tables), zip(failed_checks)
    )
    coverage_df = run(
        "source_coverage",
        "report_rows position_rows mmsi_count last_received_at",
        **tables,
    )
    assert_same_rows(coverage_df, [(2, 2, 1, None)])
    summary_df = run(
        "load_summary", "scope row_count subject_count success", **tables
    ).filter("scope != 'load'")
    assert_same_rows(
        summary_df,
        [
            *[("source", 4, 2, True), ("source", 0, 0, False)] * 2,
            ("total", 8, None, True),
        ],
    )


def test_calm_weather_speed_is_anomalous_in_a_storm(run):
    profiles = {f"calm {n}": (0, 14.0) for n in range(15)} | {
        f"storm {n}": (1440, 6.0) for n in range(15)
    }
    profiles["reckless"] = (1440, 14.0)
    rows = fixes(
        *(
            (mmsi, start + n, 0, 0, knots(speed))
            for mmsi, (start, speed) in profiles.items()
            for n in range(30)
        )
    )
    weather = [forecast(0, 0.3), forecast(24, 7.0)]
    scores_df = run(
        "unusual_track_scores", "*", raw_positions=rows, raw_weather=weather
    )
    assert_same_rows(
        scores_df.filter("unusual_score > 2").select("mmsi", "main_reason"),
        [("reckless", "speed")],
    )
