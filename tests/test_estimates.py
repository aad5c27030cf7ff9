"""Tests that sketches and statistical estimates match exact results within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_input_df,
    position,
    report,
    sample,
    connect_duckdb,
    run_reference_sql,
    collect_tuples,
)
from wakeline.analytics import hulls, sketches
from wakeline.plans.staging import stage_emissions
from wakeline.statements import get_expression, build_statement


def test_distinct_vessel_estimates_are_within_tolerance(spark, medium_dir):
    exact_counts = connect_duckdb(medium_dir).sql(f"""
        WITH placed AS (
            SELECT mmsi, received_at::DATE AS traffic_date, {get_expression("regions")} AS region
            FROM ({build_statement("timed_reports")})
        )
        SELECT region, traffic_date, count(DISTINCT mmsi) FROM placed GROUP BY CUBE (region, traffic_date)
    """)
    estimates = {
        (region, day): count
        for region, day, count in collect_tuples(
            sketches.approx_distinct_vessels(spark, medium_dir)
        )
    }
    assert estimates == {
        (region, day): pytest.approx(count, rel=0.05, abs=2)
        for region, day, count in exact_counts.fetchall()
    }


def test_distinct_vessel_estimates_at_high_cardinality(spark):
    positions_df = make_input_df(
        spark, "raw_positions", [position(seq, str(seq // 2)) for seq in range(200_000)]
    )
    assert (
        collect_tuples(
            sketches.estimate_distinct_vessels(positions_df), "vessel_estimate"
        )
        == [(pytest.approx(100_000, rel=0.05),)] * 4
    )


def test_speed_quantiles_are_within_rank_error_bounds(spark, medium_dir):
    moving_pdf = (
        sample(medium_dir, "raw_positions")
        .to_pandas()
        .query("0.5 <= speed_knots < 102.3")
        .fillna({"ship_type": -1})
    )
    profiles = collect_tuples(
        sketches.approx_speed_quantiles(spark, medium_dir).fillna(
            {"ship_type_code": -1}
        )
    )
    assert {code: count for code, count, *_ in profiles} == moving_pdf[
        "ship_type"
    ].value_counts().to_dict()
    for code, count, *estimates in profiles:
        speeds = moving_pdf.loc[moving_pdf["ship_type"] == code, "speed_knots"]
        for quantile, estimate in zip(
            sketches.SPEED_QUANTILES.values(), estimates, strict=True
        ):
            assert (speeds < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (speeds <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_rank_estimates_are_accurate_and_monotonic_across_group_sizes(spark):
    rng = np.random.default_rng(12)
    reports = [
        report(
            ship_type=str(size),
            co2=50.0 if draw < 0.3 else float(rng.lognormal(4, 1)),
            distance=None if draw > 0.9 else 1.0,
        )
        for size in (*range(1, 12), 101, 102, 200, 254, 255, 256, 300, 511, 30_000)
        for draw in rng.random(size)
    ]
    ranks_pdf = sketches.estimate_ranks(
        stage_emissions(make_input_df(spark, "raw_emissions", reports))
    ).toPandas()
    peer_groups = ranks_pdf.groupby("ship_type")["co2_kg_per_nm"]
    exact_ranks = (peer_groups.rank(method="min", na_option="bottom") - 1) / (
        peer_groups.transform("size") - 1
    ).clip(lower=1)
    assert len(ranks_pdf) == len(reports)
    assert (ranks_pdf["rank_estimate"] - exact_ranks).abs().max() <= 0.01
    assert (
        ranks_pdf.sort_values("co2_kg_per_nm")
        .groupby("ship_type")["rank_estimate"]
        .is_monotonic_increasing.all()
    )


def test_heavy_transmitters_are_detected_within_error_bounds(spark, medium_dir):
    rows = [
        row
        for row in sample(medium_dir, "raw_positions")
        .select(["received_at", "mmsi", "imo_number"])
        .to_pylist()
        if row["received_at"]
    ]
    daily_counts = Counter(row["received_at"].date() for row in rows)
    exact_counts = Counter(
        (row["received_at"].date(), id_col, row[id_col])
        for row in rows
        for id_col in ("mmsi", "imo_number")
    )
    actual = collect_tuples(sketches.approx_heavy_transmitters(spark, medium_dir))
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if key[2] is not None and count >= 0.01 * daily_counts[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:3] for row in actual}
    for day, id_col, value, total, estimate in actual:
        assert total == daily_counts[day] and value is not None
        assert (
            exact_counts[day, id_col, value]
            >= 0.005 * total
            >= abs(estimate - exact_counts[day, id_col, value])
        )


def fleet(spark, vessels):
    """Build staged emissions and registry DataFrames from (has_x_bow, report fields) pairs."""
    reports = [report(str(imo), **fields) for imo, (_, fields) in enumerate(vessels)]
    registry = [
        {"imo_number": str(imo), "has_x_bow": flag}
        for imo, (has_x_bow, _) in enumerate(vessels)
        for flag in (has_x_bow, False)
    ]
    return stage_emissions(
        make_input_df(spark, "raw_emissions", reports)
    ), make_input_df(spark, "raw_registry", registry)


def test_bootstrap_interval_for_small_skewed_and_large_samples(spark):
    rng = np.random.default_rng(13)
    samples_by_type = {
        "small": (rng.normal(0, 0.5, 5), rng.normal(0, 0.5, 6)),
        "one outlier": (np.array([0, 0, 0.01, 0, 7]), rng.normal(0, 0.05, 400)),
        "large": (rng.normal(-0.1, 0.4, 2500), np.append(rng.normal(0, 0.4, 6000), 60)),
        "too small": (rng.normal(0, 1, 4), rng.normal(0, 1, 50)),
    }
    vessels = [
        (has_x_bow, {"ship_type": ship_type, "co2": float(np.exp(value))})
        for ship_type, samples in samples_by_type.items()
        for has_x_bow, values in zip((True, False), samples)
        for value in values
    ]
    emissions_df, registry_df = fleet(spark, vessels)
    intervals = sorted(
        collect_tuples(hulls.bootstrap_hull_gap(emissions_df, registry_df))
    )
    assert intervals == sorted(
        collect_tuples(
            hulls.bootstrap_hull_gap(emissions_df.repartition(5), registry_df)
        )
    )
    assert [row[0] for row in intervals] == ["large", "one outlier", "small"]
    for ship_type, x_bow_count, control_count, ratio, low, high in intervals:
        x_bow, control = samples_by_type[ship_type]
        mean_diffs = [
            rng.choice(x_bow, len(x_bow)).mean()
            - rng.choice(control, len(control)).mean()
            for _ in range(10_000)
        ]
        bounds = np.exp(np.percentile(mean_diffs, [0.5, 5, 95, 99.5]))
        assert (x_bow_count, control_count, ratio) == (
            len(x_bow),
            len(control),
            pytest.approx(np.exp(x_bow.mean() - control.mean())),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_regression_matches_numpy_least_squares(spark, medium_dir):
    groups = defaultdict(list)
    query = """
        SELECT ship_type, 1, ln(deadweight_tonnes), ln(average_speed_knots),
               EXISTS (FROM raw_registry r WHERE r.imo_number = stated.imo_number AND has_x_bow),
               ln(total_co2_emissions_mt * 1000 / distance_travelled_nm)
        FROM stated
        WHERE ship_type IS NOT NULL AND distance_travelled_nm > 0 AND deadweight_tonnes > 0 AND average_speed_knots > 0
    """
    for ship_type, *values in run_reference_sql(medium_dir, "stg_emissions", query):
        groups[ship_type].append(values)

    def fit_ols(rows):
        predictors = np.array(rows)[:, :4]
        target = np.array(rows)[:, 4]
        coefficients, residual, rank, _ = np.linalg.lstsq(predictors, target)
        return (
            [
                *coefficients.tolist(),
                float(1 - residual[0] / (len(rows) * target.var())),
            ]
            if rank == 4
            else [None] * 5
        )

    expected = [
        (ship_type, len(rows), *fit_ols(rows))
        for ship_type, rows in groups.items()
        if len(rows) >= 30
    ]
    assert_same_rows(hulls.hull_effect_regression(spark, medium_dir), expected)


def test_regression_handles_collinear_predictors_and_constant_target(spark):
    def make_vessels(ship_type, speed_fn, x_bow_fn):
        return [
            (
                x_bow_fn(i),
                {
                    "ship_type": ship_type,
                    "deadweight_tonnes": 100.0 * i,
                    "average_speed_knots": speed_fn(i),
                },
            )
            for i in range(1, 41)
        ]

    vessels = make_vessels("all bows", lambda i: 5.0 + i % 7, lambda i: True)
    vessels += make_vessels(
        "speed follows size", lambda i: i**0.5, lambda i: i % 2 == 0
    )
    vessels += make_vessels("one speed", lambda i: 12.3, lambda i: i % 2 == 0)
    vessels += make_vessels(
        "one intensity", lambda i: 5.0 + i % 7, lambda i: i % 2 == 0
    )
    collinear_rows = [
        (ship_type, 40, *[None] * 5)
        for ship_type in ("all bows", "speed follows size", "one speed")
    ]
    constant_target_row = ("one intensity", 40, float(np.log(100)), 0.0, 0.0, 0.0, None)
    assert_same_rows(
        hulls.regress_hull_effect(*fleet(spark, vessels)),
        [*collinear_rows, constant_target_row],
    )
