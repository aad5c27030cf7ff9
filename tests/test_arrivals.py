"""Test port congestion against hand-computed values, and arrival time accuracy on held-out data."""

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    write_dataset,
    make_df,
    position,
    run_reference_sql,
    collect_tuples,
)
from wakeline.analytics.ports import compute_daily_congestion
from wakeline.models.arrivals import ArrivalModel, arrival_examples, arrival_time_model
from wakeline.models.training import is_held_out
from wakeline.plans.staging import read_fixes

PORT_CALL_SCHEMA = "mmsi string, arrived_at timestamp_ntz, departed_at timestamp_ntz, at_anchor boolean"


def test_port_occupancy_excludes_departure_time(spark):
    call_hours = [
        ("a", 1, 2, True),
        ("b", 2, 3, False),
        ("a", 22, 48, False),
        ("b", 23, 25, True),
        ("c", 30, 31, True),
    ]
    calls_df = make_df(
        spark,
        PORT_CALL_SCHEMA,
        [
            (mmsi, at(hours=start), at(hours=end), at_anchor)
            for mmsi, start, end, at_anchor in call_hours
        ],
    )
    expected = [
        (7, 8, date(2025, 10, 24), 4, 2, 2 * 3600, 3 * 3600, 2, at(hours=23)),
        (7, 8, date(2025, 10, 25), 1, 3, 2 * 3600, 24 * 3600, 2, at(hours=24)),
    ]
    assert_same_rows(
        compute_daily_congestion(
            calls_df.withColumns({"port_lat": F.lit(7), "port_lon": F.lit(8)})
        ),
        expected,
    )


def make_voyage(mmsi, stop_minute, latitude=60.0):
    """Build positions without course or destination: under way at minutes 0 and 10, then stopped for 20 minutes."""
    track = [
        (0, 5.0, 9.0),
        (10, 5.05, 9.0),
        (stop_minute, 5.1, 0.0),
        (stop_minute + 20, 5.1, 0.0),
    ]
    return [
        position(
            int(mmsi) * 100 + minute,
            mmsi,
            latitude,
            longitude,
            at(minutes=minute),
            speed_knots=knots,
        )
        for minute, longitude, knots in track
    ]


def test_horizon_is_30_minutes_and_unseen_locations_fall_back_to_median(
    spark, tmp_path
):
    held_out_rows = make_voyage("10", 40, latitude=-30.0) + make_voyage("11", 41)
    for name, train_rows, expected_minutes in (
        ("trained", make_voyage("12", 20), 15.0),
        ("untrained", [], None),
    ):
        result_df = arrival_time_model(
            spark,
            write_dataset(tmp_path / name, raw_positions=held_out_rows + train_rows),
        )
        assert_same_rows(
            result_df,
            [
                ("10", at(minutes=minute), at(minutes=40), expected_minutes)
                for minute in (0, 10)
            ],
        )


def test_model_halves_median_baseline_error_without_target_leakage(
    spark, medium_dir, warehouse
):
    examples = run_reference_sql(medium_dir, "arrival_examples")
    median = np.median(
        [
            (arrived_at - received_at).total_seconds() / 60
            for mmsi, received_at, arrived_at in examples
            if mmsi[-1:] not in ("0", "1")
        ]
    )
    rows = collect_tuples(arrival_time_model(spark, medium_dir, warehouse.root))
    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in examples if row[0].endswith(("0", "1"))],
    )

    actual, predicted = np.array(
        [
            ((arrived_at - received_at).total_seconds() / 60, minutes)
            for _, received_at, arrived_at, minutes in rows
        ]
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(median - actual).mean()

    held_out_df = (
        arrival_examples(read_fixes(spark, medium_dir))
        .filter(is_held_out())
        .drop("stop")
    )
    rescored_df = (
        ArrivalModel.load(warehouse)
        .transform(held_out_df)
        .select("mmsi", "received_at", "prediction")
    )
    assert_same_rows(
        rescored_df,
        [(mmsi, received_at, minutes) for mmsi, received_at, _, minutes in rows],
    )
