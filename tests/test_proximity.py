"""Tests checking the weather joins against a brute-force comparison of all position and forecast pairs."""

import random

import pytest

from tests.support import START, assert_same_rows, at, make_df, collect_tuples
from wakeline.operators import proximity
from wakeline.operators.lanes import Lanes
from wakeline.operators.proximity import (
    NearestForecast,
    JoinTolerance,
    band_join,
    band_maxima,
)

POSITION_SCHEMA = "id int, latitude double, longitude double, received_at timestamp_ntz"
FORECAST_SCHEMA = (
    "latitude double, longitude double, forecast_time timestamp_ntz, waves double"
)


def hour(timestamp):
    return (timestamp - START).total_seconds() // 3600


def find_candidate_forecasts(position, forecasts, tolerance):
    """Return (forecast_time, waves) for each forecast within tolerance of a position, nearest first."""
    _, latitude, longitude, received_at = position
    candidates = [
        (
            abs(latitude - forecast_lat) + abs(longitude - forecast_lon),
            abs(hour(received_at) - hour(forecast_time)),
            forecast_time,
            forecast_lat,
            forecast_lon,
            waves is None,
            waves,
        )
        for forecast_lat, forecast_lon, forecast_time, waves in forecasts
        if None not in (received_at, forecast_lat, forecast_lon, forecast_time)
        and max(abs(latitude - forecast_lat), abs(longitude - forecast_lon))
        < tolerance.degrees
        and abs(hour(received_at) - hour(forecast_time)) < tolerance.hours
    ]
    return [(candidate[2], candidate[-1]) for candidate in sorted(candidates)]


@pytest.fixture(
    scope="module",
    params=[(JoinTolerance(), 0), (JoinTolerance(), 300), (JoinTolerance(0.7, 2), 300)],
    ids=["sparse", "dense", "short"],
)
def scene(request):
    """Build data on a 0.1-degree grid so ties and boundary cases are common, plus a much finer harbour grid."""
    tolerance, num_harbour_points = request.param
    rng = random.Random(10)

    def sample_coarse_point():
        return rng.randint(-40, 40) / 10, rng.randint(-40, 40) / 10

    def sample_fine_point():
        return 1 + rng.randint(0, 80) / 1000, rng.randint(-40, 40) / 1000

    def sample_timestamp():
        return at(minutes=30 * rng.randint(0, 60))

    points = [sample_coarse_point() for _ in range(25)] + [
        sample_fine_point() for _ in range(num_harbour_points)
    ]
    forecasts = [
        (*point, sample_timestamp(), rng.choice([None, -1.0, 2.0, rng.random()]))
        for point in points
        for _ in range(4)
    ]
    forecasts += forecasts[:20] + [(*row[:3], 0.5) for row in forecasts[20:40]]
    forecasts += [
        (None, 0.0, START, 9.0),
        (0.0, 0.0, None, 9.0),
        (1e300, 0.0, START, 9.0),
        (91.0, 181.0, START, 9.0),
    ]
    positions = [
        (
            *rng.choice(
                [sample_coarse_point, sample_coarse_point, sample_fine_point]
            )(),
            sample_timestamp(),
        )
        for _ in range(900)
    ]
    positions += [(0.0, 0.0, None), (90.0, 180.0, START), (90.0, -180.0, START)]
    positions = [
        (position_id, *position) for position_id, position in enumerate(positions)
    ]
    return (
        tolerance,
        positions,
        forecasts,
        {
            position[0]: find_candidate_forecasts(position, forecasts, tolerance)
            for position in positions
        },
    )


@pytest.fixture
def split_footprints(monkeypatch):
    """Lower the cell-splitting thresholds for small test datasets and capture the footprints of split cells."""
    monkeypatch.setattr(proximity, "LONGEST_SHORTLIST", 6)
    monkeypatch.setattr(proximity, "FEW_PLACES", 2)
    captured_dfs = []
    build_footprints = proximity._footprints

    def spy_footprints(positions_df, tolerance, splits):
        captured_dfs.extend(
            [build_footprints(positions_df, tolerance, splits)] if splits else []
        )
        return build_footprints(positions_df, tolerance, splits)

    monkeypatch.setattr(proximity, "_footprints", spy_footprints)
    return captured_dfs


def test_nearest_forecast_matches_brute_force(spark, scene, split_footprints):
    tolerance, positions, forecasts, expected = scene
    matcher = NearestForecast(
        make_df(spark, FORECAST_SCHEMA, forecasts), ["waves"], tolerance
    )
    matched_df = matcher.join(make_df(spark, POSITION_SCHEMA, positions)).select(
        "id", "forecast.*"
    )
    assert_same_rows(
        matched_df,
        [
            (position_id, *(matches or [(None, None)])[0])
            for position_id, matches in expected.items()
        ],
    )
    assert bool(split_footprints) == (len(forecasts) > 500)
    assert all(
        level_df.filter("abs(_south - 1) + abs(_west) > 0.5").isEmpty()
        for level_df in split_footprints
    )


def test_nearest_forecast_with_prepartitioned_positions(spark, scene):
    tolerance, positions, forecasts, expected = scene
    positions_df = make_df(spark, POSITION_SCHEMA, positions).selectExpr(
        "*", "string(id % 11) AS mmsi"
    )
    partitioner = Lanes(5, 3)
    matcher = NearestForecast(
        make_df(spark, FORECAST_SCHEMA, forecasts), ["waves"], tolerance
    )
    matched_df = matcher.join(
        partitioner.deal(positions_df), positions_df, partitioner
    ).select("id", "forecast.*")
    assert_same_rows(
        matched_df,
        [
            (position_id, *(matches or [(None, None)])[0])
            for position_id, matches in expected.items()
        ],
    )


def test_dense_forecasts_far_from_positions_do_not_split_cells(spark, split_footprints):
    forecasts = [
        (60.1, 5.0, START, 1.0),
        *((-70 + i / 1e9, 0.0, START, 2.0) for i in range(50)),
    ]
    positions = [(i, 60 + i / 1e4, 5.0, START) for i in range(50)]
    matched_df = NearestForecast(make_df(spark, FORECAST_SCHEMA, forecasts)).join(
        make_df(spark, POSITION_SCHEMA, positions)
    )
    assert collect_tuples(matched_df, "forecast.waves") == [(1.0,)] * 50
    assert not split_footprints


def test_band_maxima_matches_brute_force(spark, scene, split_footprints):
    tolerance, positions, forecasts, expected = scene
    maxima_df = band_maxima(
        make_df(spark, POSITION_SCHEMA, positions),
        ["id"],
        make_df(spark, FORECAST_SCHEMA, forecasts),
        ["waves"],
        tolerance,
    )
    wave_heights = {
        position_id: [waves for _, waves in matches if waves is not None]
        for position_id, matches in expected.items()
    }
    assert_same_rows(
        maxima_df,
        [
            (position_id, len(matches), max(wave_heights[position_id], default=None))
            for position_id, matches in expected.items()
        ],
    )


def test_band_join_returns_all_pairs_within_tolerance(spark, scene):
    tolerance, positions, forecasts, expected = scene
    pairs_df = band_join(
        make_df(spark, POSITION_SCHEMA, positions),
        make_df(spark, FORECAST_SCHEMA, forecasts),
        tolerance,
    )
    assert_same_rows(
        pairs_df.select("id", "forecast.forecast_time", "forecast.waves"),
        [
            (position_id, *forecast)
            for position_id, matches in expected.items()
            for forecast in matches or [(None, None)]
        ],
    )


def test_nearest_forecast_ranks_distance_before_time_with_exclusive_bounds(spark):
    forecasts = [
        (60.1, 5.0, at(hours=15), 1.0),
        (60.2, 5.0, at(hours=10), 2.0),
        (60.0, 5.0, at(hours=16), 3.0),
    ]
    positions = [(1, 60.0, 5.0, at(hours=10, minutes=59)), (2, 60.0, 7.0, at(hours=10))]
    matched_df = NearestForecast(make_df(spark, FORECAST_SCHEMA, forecasts)).join(
        make_df(spark, POSITION_SCHEMA, positions)
    )
    assert sorted(collect_tuples(matched_df, "id", "forecast.waves")) == [
        (1, 1.0),
        (2, None),
    ]
