"""Tests for track simplification (against recursive Douglas-Peucker) and for splitting shared MMSIs into tracks."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    position,
    run_reference_sql,
    collect_tuples,
)
from wakeline.analytics import shared_ids, simplification
from wakeline.sources.tables import read_table


def douglas_peucker(track):
    """Recursively simplify a track of (time, latitude, longitude) points and return the retained set."""
    (_, y0, x0), (_, y1, x1) = track[0], track[-1]

    def distance_to_segment(point):
        _, y, x = point
        length_sq = (x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0)
        fraction = (
            min(1, max(0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq))
            if length_sq
            else 0
        )
        return math.hypot(
            x - (x0 + fraction * (x1 - x0)), y - (y0 + fraction * (y1 - y0))
        )

    farthest_point = max(track[1:-1], key=distance_to_segment, default=None)
    if farthest_point is None or distance_to_segment(farthest_point) <= 0.002:
        return {track[0], track[-1]}
    split_index = track.index(farthest_point)
    return douglas_peucker(track[: split_index + 1]) | douglas_peucker(
        track[split_index:]
    )


def test_simplified_sample_tracks_match_douglas_peucker(spark, medium_dir):
    tracks = defaultdict(list)
    for mmsi, *point in run_reference_sql(
        medium_dir,
        "fixes",
        "SELECT mmsi, received_at, latitude, longitude FROM stated ORDER BY 2",
    ):
        tracks[mmsi, point[0].date()].append(tuple(point))
    expected = [
        (mmsi, *point, len(track))
        for (mmsi, _), track in tracks.items()
        for point in douglas_peucker(track)
    ]
    assert_same_rows(simplification.simplify_tracks(spark, medium_dir), expected)


def test_simplification_edge_cases(spark):
    cases = {
        "single": ([(0, 0)], [0]),
        "loop": ([(0, 0), (0, 0.5), (0, 1), (0, 0)], [0, 2, 3]),
        "overshoot": ([(0, 0), (0, 3), (0, 1)], [0, 1, 2]),
        "tie": ([(0, 0), (1, 1), (1, 1), (0, 2)], [0, 1, 3]),
        "at the limit": ([(0, 0), (0.002, 0.5), (0, 1)], [0, 2]),
    }
    rows = [
        position(0, name, *point, at(minutes=i))
        for name, (points, _) in cases.items()
        for i, point in enumerate(points)
    ]
    simplified_df = simplification.simplify(
        make_input_df(spark, "raw_positions", rows)
    ).select("mmsi", "received_at")
    assert_same_rows(
        simplified_df,
        [
            (name, at(minutes=i))
            for name, (_, indexes) in cases.items()
            for i in indexes
        ],
    )


def make_straight_track(vessel_id, mmsi, latitude, longitude, course, knots, name_fn):
    """Yield two hours of reports on a straight course near the equator; `seq // 1000` equals `vessel_id`."""
    rng = random.Random(vessel_id)
    for index in range(40):
        seconds = index * 180 + rng.randrange(60)
        distance_deg = knots * seconds / 3600 / 60
        delta_lat = distance_deg * math.cos(math.radians(course))
        delta_lon = distance_deg * math.sin(math.radians(course))
        coordinates = latitude + delta_lat, (longitude + delta_lon + 180) % 360 - 180
        fields = {
            "speed_knots": knots,
            "course": (course + rng.uniform(-3, 3)) % 360,
            "vessel_name": name_fn(index),
        }
        yield position(
            vessel_id * 1000 + index, mmsi, *coordinates, at(seconds=seconds), **fields
        )


def test_distinguishes_vessels_by_name_or_motion(spark):
    rows = [
        *make_straight_track(1, "shared", 0.0, 0.0, 90, 12.0, lambda i: None),
        *make_straight_track(2, "shared", -0.1, 0.3, 0, 10.0, lambda i: ""),
        *make_straight_track(3, "shared", 1.0, 179.8, 90, 15.0, lambda i: "TEST"),
        *make_straight_track(4, "shared", 2.0, 50.0, 0, 0.0, lambda i: "TEST"),
        *make_straight_track(
            5,
            "shared",
            3.0,
            9.0,
            45,
            9.0,
            lambda i: None if i % 9 == 4 else " Anna" if i % 2 else "ANNA",
        ),
        *make_straight_track(6, "shared", 3.0, 9.015, 45, 9.0, lambda i: "BERIT"),
        *make_straight_track(
            7, "own", 0.0, 0.0, 90, 12.0, lambda i: f"renamed {i // 20}"
        ),
        position(7999, "own", 40.0, 40.0, at(hours=1)),
    ]
    assignments = collect_tuples(
        shared_ids.assign_tracks(
            make_input_df(spark, "raw_positions", rows + rows[:50])
        ),
        "seq",
        "track_id",
    )
    assert sorted(assignments) == sorted(
        (row["seq"], row["seq"] // 1000 * 1000) for row in rows
    )


@pytest.mark.parametrize("names", [("ANNA", "BERIT"), (None, None)])
def test_infrequent_vessel_reports_are_not_treated_as_outliers(spark, names):
    frequent_rows = [
        position(n, received_at=at(seconds=10 * n), vessel_name=names[0])
        for n in range(8640)
    ]
    infrequent_rows = [
        position(
            9000 + n,
            latitude=10.0,
            longitude=100.0,
            received_at=at(seconds=900 * n + 5),
            vessel_name=names[1],
        )
        for n in range(96)
    ]
    track_counts_df = (
        shared_ids.assign_tracks(
            make_input_df(spark, "raw_positions", frequent_rows + infrequent_rows)
        )
        .groupBy("track_id")
        .count()
    )
    assert sorted(collect_tuples(track_counts_df)) == [(0, 8640), (9000, 96)]


def test_expanding_search_recovers_dense_tracks_with_few_candidate_pairs(
    spark, monkeypatch
):
    rows = [
        position(
            100 * vessel_id + step,
            "shared",
            vessel_id // 12 / 400,
            vessel_id % 12 / 400,
            at(seconds=300 * step + vessel_id + 1),
        )
        for vessel_id in range(144)
        for step in range(12)
    ]
    pair_counts = []
    original_continuations = shared_ids._continuations

    def continuations_spy(*args):
        pairs_df = original_continuations(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(shared_ids, "_continuations", continuations_spy)
    assignments = collect_tuples(
        shared_ids.assign_tracks(make_input_df(spark, "raw_positions", rows)),
        "seq",
        "track_id",
    )
    assert sorted(assignments) == [
        (row["seq"], row["seq"] // 100 * 100) for row in rows
    ]
    # At the maximum search radius, each observation would pair with about 500 earlier ones.
    assert sum(pair_counts) < 25 * len(rows)


def test_recovers_real_vessel_tracks_from_shared_mmsi_without_names(spark, small_dir):
    original_df = read_table(spark, small_dir, "raw_positions").filter(
        "mmsi LIKE '19%'"
    )
    shared_mmsi_df = original_df.withColumns(
        {"mmsi": F.lit("shared"), "vessel_name": F.lit("")}
    )
    assignments_df = (
        shared_ids.assign_tracks(shared_mmsi_df)
        .drop("mmsi")
        .join(original_df.select("seq", "mmsi").distinct(), "seq")
    )
    mmsi_counts_by_track = defaultdict(Counter)
    for track_id, mmsi in collect_tuples(assignments_df, "track_id", "mmsi"):
        mmsi_counts_by_track[track_id][mmsi] += 1
    report_count = sum(counts.total() for counts in mmsi_counts_by_track.values())
    assert (
        sum(max(counts.values()) for counts in mmsi_counts_by_track.values())
        >= 0.95 * report_count
    )
    assert (
        sum(
            counts.total()
            for counts in mmsi_counts_by_track.values()
            if counts.total() >= 10
        )
        >= 0.9 * report_count
    )


def test_splits_only_the_shared_mmsi_in_sample_data(spark, small_dir):
    assignments = collect_tuples(
        shared_ids.split_shared_mmsi(spark, small_dir), "seq", "mmsi", "track_id"
    )
    assert sorted(row[:1] for row in assignments) == run_reference_sql(
        small_dir, "timed_reports", "SELECT seq FROM stated ORDER BY 1"
    )
    track_counts = Counter(mmsi for mmsi, _ in {row[1:] for row in assignments})
    assert [
        mmsi for mmsi, count in track_counts.items() if count > 1 and len(mmsi) == 9
    ] == ["188888888"]
