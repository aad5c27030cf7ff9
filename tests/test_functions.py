"""Edge-case tests for column expressions."""

import math
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, reference_distance_nm, collect_tuples
from wakeline.functions import geo, marine, numbers, text, times
from wakeline.functions.geo import Point


def assert_cases(spark, column_fn, input_types, cases):
    """Check `column_fn` against `cases`, which maps an input or tuple of inputs to the expected result."""
    inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
    df = make_df(
        spark,
        ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        ),
        inputs,
    )
    results = [
        result for (result,) in collect_tuples(df, column_fn(*map(F.col, df.columns)))
    ]
    assert dict(zip(cases, results)) == cases


def printed(number):
    return Fraction(repr(number))


def round_half_away_from_zero(value, scale):
    return (
        math.copysign(math.floor(abs(value) * 10**scale + Fraction(1, 2)), value)
        / 10**scale
    )


def test_flag_and_boolean_parsing(spark):
    cases = {
        " yes ": True,
        "x": True,
        "1": True,
        "\tTrue": True,
        "1.0": False,
        "No": False,
        "": False,
        None: False,
    }
    assert_cases(spark, text.parse_flag, "string", cases)
    assert_cases(
        spark,
        text.parse_boolean,
        "string",
        {"TRUE": True, "false": False, "yes": None, " true": None, None: None},
    )


def test_numeric_parsing(spark):
    valid_cases = {"200.5": 200.5, " -1.2e+03 ": -1200.0, ".5": 0.5, "+7.": 7.0}
    invalid_cases = dict.fromkeys(
        ["N/A", "1,234", "NaN", "Infinity", "1d", "0x10", "1 2", "", ".", "1e", None]
    )
    assert_cases(spark, text.parse_number, "string", valid_cases | invalid_cases)
    assert_cases(
        spark,
        text.parse_digits,
        "string",
        {"2010": 2010, "2010.0": None, "2010\n": None, "9" * 12: None},
    )
    assert_cases(
        spark,
        numbers.whole_number,
        "double",
        {2023.0: 2023, 2023.5: None, 1e12: None, None: None},
    )


def test_whitespace_and_case_normalization(spark):
    assert_cases(
        spark,
        text.clean_text,
        "string",
        {"\t A B\N{NO-BREAK SPACE}\n": "A B", " ": "", None: None},
    )
    assert_cases(spark, text.none_if_blank, "string", {" a\t ": "a\t", "  ": None})
    assert_cases(spark, text.upper_ascii, "string", {"Ålesund ø": "ÅLESUND ø"})


def test_timestamp_parsing(spark):
    noon = datetime(2025, 10, 28, 12)
    valid_cases = dict.fromkeys(
        [
            "2025-10-28 12:00:00",
            "2025-10-28T12:00:00.000Z",
            "2025-10-28T14:00:00+02:00",
        ],
        noon,
    )
    invalid_inputs = [
        "0000-00-00 00:00:00",
        "2025-02-30 00:00:00",
        "2025-10-28",
        "2025-10-28T12:00:00",
        "now",
        None,
    ]
    assert_cases(
        spark, times.parse_utc, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_hour_gap_counts_boundaries(spark):
    post_epoch = datetime(2025, 1, 1, 10, 59)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    cases = {
        (post_epoch, datetime(2025, 1, 1, 16)): 6,
        (post_epoch, datetime(2025, 1, 1, 5)): 5,
        (pre_epoch, datetime(1970, 1, 1)): 1,
    }
    assert_cases(spark, times.hour_gap, "timestamp_ntz timestamp_ntz", cases)


def test_co2_and_fuel_intensities(spark):
    invalid_cases = {
        (1.0, 0.0): None,
        (1.0, -1.0): None,
        (1.0, None): None,
        (None, 1.0): None,
    }
    assert_cases(
        spark,
        marine.co2_per_nm,
        "double double",
        {(15000.5, 50000.0): 300.01, **invalid_cases},
    )
    assert_cases(
        spark,
        marine.fuel_per_nm,
        "double double",
        {(5000.0, 50000.0): 100.0, (-1.005, 1000.0): -1.01},
    )
    cases = {
        (15000.5, 50000.0, 4000.0): 75.0025,
        (1.0, 1.0, 0.0): None,
        (1.0, -1.0, -1.0): None,
    }
    assert_cases(spark, marine.co2_per_dwt_nm, "double double double", cases)


def test_ratios_use_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    per_nm_cases, per_dwt_nm_cases = {}, {}
    for _ in range(2000):
        distance_nm = Fraction(rng.randrange(1, 10**6), 10)
        dwt = Fraction(rng.randrange(1, 10**5), 10)
        midpoint = Fraction(2 * rng.randrange(10**5) + 1, 2)
        co2 = float(midpoint * distance_nm / 10**5)
        for amount in (co2, round(co2, 2), round(co2 - 1e-7, 7)):
            per_nm_cases[amount, float(distance_nm)] = round_half_away_from_zero(
                printed(amount) * 1000 / distance_nm, 2
            )
        co2 = float(midpoint * distance_nm * dwt / 10**10)
        per_dwt_nm_cases[co2, float(distance_nm), float(dwt)] = (
            round_half_away_from_zero(printed(co2) * 10**6 / distance_nm / dwt, 4)
        )
    assert_cases(spark, marine.co2_per_nm, "double double", per_nm_cases)
    assert_cases(spark, marine.co2_per_dwt_nm, "double double double", per_dwt_nm_cases)


def test_sums_and_means_use_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    groups = [
        [rng.randrange(-999, 9999) / 100 for _ in range(rng.choice((2, 4)))]
        for _ in range(500)
    ]
    groups += [[1 / 3, 2 / 3, 0.0, 0.02], [0.1 + 0.2, 0.01], [1234567890.25, 0.25]]
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in (*values, None)],
    )
    result_df = df.groupBy("key").agg(
        numbers.rounded_sum(F.col("x"), 0), numbers.rounded_mean(F.col("x"), 2)
    )
    sums = [sum(map(printed, values)) for values in groups]
    expected = [
        (
            key,
            round_half_away_from_zero(total, 0),
            round_half_away_from_zero(total / len(groups[key]), 2),
        )
        for key, total in enumerate(sums)
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_values_that_overflow_decimal_are_not_dropped(spark):
    df = make_df(
        spark, "key int, x double", [(1, 4e30), (1, 2.0), (2, None), (3, math.inf)]
    )
    assert sorted(
        collect_tuples(df.groupBy("key").agg(numbers.rounded_mean(F.col("x"), 1)))
    ) == [
        (1, 2e30),
        (2, None),
        (3, math.inf),
    ]
    assert_cases(
        spark, marine.co2_per_nm, "double double", {(1e30, 1000.0): pytest.approx(1e30)}
    )


def test_wind_speed_conversion_and_sea_state_classification(spark):
    assert_cases(
        spark, marine.to_knots, "double", {10.0: 19.4, 312.5: 607.5, None: None}
    )
    sea_state_cases = {
        None: "Unknown",
        -1.0: "Calm (glassy)",
        0.1: "Calm (rippled)",
        2.5: "Moderate",
        4.0: "Rough",
        14.0: "Very high",
    }
    assert_cases(spark, marine.sea_state, "double", sea_state_cases)


def test_coastal_region_classification(spark):
    cases = {
        (62.0, 4.0): "Sunnmore",
        (61.0, 6.0): "Bergen / Hordaland",
        (60.5, 4.4): "Offshore Norwegian Sea",
        (61.5, 5.0): "Other Norwegian Coast",
    }
    assert_cases(
        spark,
        lambda *coords: geo.coastal_region(Point(*coords)),
        "double double",
        cases,
    )


def test_great_circle_distance_across_antimeridian_and_poles(spark):
    pairs = [
        (0.0, 179.9, 0.0, -179.9),
        (90.0, 0.0, 90.0, 120.0),
        (12.3, 45.6, -12.3, -134.4),
        (60.0, 5.0, 61.0, 5.0),
    ]
    cases = {
        pair: pytest.approx(reference_distance_nm(pair[:2], pair[2:]), abs=1e-3)
        for pair in pairs
    }
    assert_cases(
        spark,
        lambda *coords: geo.great_circle_nm(Point(*coords[:2]), Point(*coords[2:])),
        "double " * 4,
        cases,
    )


def test_travel_round_trips_distance_and_bearing(spark):
    def round_trip(latitude, longitude, bearing):
        start = Point(latitude, longitude)
        end = geo.travel(start, bearing, F.lit(30.0))
        return F.array(geo.great_circle_nm(start, end), geo.bearing_degrees(start, end))

    starts = [(60.0, 5.0, 45.0), (-38.0, 179.9, 90.0), (89.9, 10.0, -20.0)]
    assert_cases(
        spark,
        round_trip,
        "double double double",
        {start: pytest.approx([30.0, start[2]]) for start in starts},
    )
