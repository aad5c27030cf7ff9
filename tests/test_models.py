"""Tests for model accuracy on held-out data and behaviour with little or no training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    write_dataset,
    make_input_df,
    reference_distance_nm,
    position,
    report,
    sample,
    run_reference_sql,
    collect_tuples,
)
from wakeline.models import (
    fuel,
    peer_groups,
    positions,
    ship_class,
    speed,
    unusual_tracks,
)
from wakeline.models.categories import CategoryRegression
from wakeline.plans.staging import read_fixes, stg_registry
from wakeline.sources.tables import read_table


def test_fuel_model_halves_baseline_error_without_target_leakage(
    spark, small_dir, warehouse
):
    reports_pdf = (
        sample(small_dir, "raw_emissions")
        .to_pandas()
        .dropna(subset=["imo_number", "reporting_period"])
    )
    reports_pdf = reports_pdf.query(
        "a_total_fuel_consumption_mt > 0 and distance_travelled_nm > 0 and deadweight_tonnes > 0"
    )
    baseline_rate = (
        reports_pdf.query("reporting_period < 2023")
        .eval("a_total_fuel_consumption_mt / distance_travelled_nm")
        .median()
    )
    scored_pdf = fuel.fuel_consumption_model(
        spark, small_dir, warehouse.root
    ).toPandas()

    def median_relative_error(predicted):
        return (predicted / scored_pdf["actual_fuel_mt"] - 1).abs().median()

    assert len(scored_pdf) == (reports_pdf["reporting_period"] >= 2023).sum()
    assert scored_pdf["predicted_fuel_mt"].between(0, np.inf, inclusive="neither").all()
    assert median_relative_error(
        scored_pdf["predicted_fuel_mt"]
    ) <= 0.5 * median_relative_error(
        baseline_rate * scored_pdf["distance_travelled_nm"]
    )

    masked_df = read_table(spark, small_dir, "raw_emissions").where(
        "reporting_period >= 2023 AND a_total_fuel_consumption_mt > 0"
    )
    masked_df = masked_df.withColumns(
        {
            "a_total_fuel_consumption_mt": F.lit(1.0),
            "total_co2_emissions_mt": F.lit(1.0),
        }
    )
    saved_model = CategoryRegression.load(warehouse, "fuel")
    rescored_df = fuel.score_fuel(
        saved_model, fuel.build_fuel_examples(masked_df, stg_registry(spark, small_dir))
    )
    assert_same_rows(
        rescored_df.select("predicted_fuel_mt"), zip(scored_pdf["predicted_fuel_mt"])
    )


def test_fuel_model_handles_unseen_types_with_one_or_no_training_rows(spark, tmp_path):
    reports = [
        report(reporting_period=2020),
        report(ship_type=None),
        report(ship_type="Airship", gross_tonnage=0.0),
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_emissions=[
            row | {"a_total_fuel_consumption_mt": 30.0, "deadweight_tonnes": 9.0}
            for row in reports
        ],
    )
    assert_same_rows(
        fuel.fuel_consumption_model(spark, data_dir).select("predicted_fuel_mt"),
        [(30.0,)] * 2,
    )
    assert (
        collect_tuples(
            fuel.fuel_consumption_model(spark, data_dir, first_scored_year=2020),
            "predicted_fuel_mt",
        )
        == [(None,)] * 3
    )


def test_fuel_model_fits_rate_per_ship_type_at_high_cardinality(spark, tmp_path):
    rng = np.random.default_rng(3)
    reports = [
        report(
            str(type_id),
            year,
            ship_type=f"type {type_id}",
            deadweight_tonnes=deadweight,
            a_total_fuel_consumption_mt=fuel_mt,
        )
        for type_id, rate in enumerate(rng.lognormal(0, 1, 1000))
        for year, deadweight in enumerate(rng.lognormal(9 + np.log(rate), 0.3, 4), 2020)
        for fuel_mt in [rate * deadweight**0.6]
    ]
    scored_pdf = fuel.fuel_consumption_model(
        spark, write_dataset(tmp_path, raw_emissions=reports)
    ).toPandas()
    assert (
        scored_pdf["predicted_fuel_mt"] / scored_pdf["actual_fuel_mt"] - 1
    ).abs().max() < 0.02


def test_speed_model_outperforms_constant_baseline(spark, medium_dir):
    scored_pdf = speed.speed_in_weather_model(spark, medium_dir).toPandas()
    assert (
        scored_pdf["mmsi"].str[-1].isin(["0", "1"]).all()
        and scored_pdf["mmsi"].nunique() >= 100
    )
    assert (scored_pdf["predicted_speed_knots"] >= 0).all()
    # The held-out median has the lowest MAE of any constant, so beating it also beats the training mean.
    baseline_mae = (
        (scored_pdf["speed_knots"] - scored_pdf["speed_knots"].median()).abs().mean()
    )
    assert (
        scored_pdf["speed_knots"] - scored_pdf["predicted_speed_knots"]
    ).abs().mean() <= 0.75 * baseline_mae


def test_ship_class_model_meets_macro_recall_threshold(spark, medium_dir):
    scored_pdf = ship_class.ship_class_model(spark, medium_dir).toPandas()
    labelled_pdf = scored_pdf.dropna(subset=["reported_class"])
    assert (
        len(scored_pdf) > len(labelled_pdf) >= 100
        and labelled_pdf["mmsi"].str[-1].isin(["0", "1"]).all()
    )
    assert scored_pdf["predicted_class"].isin(labelled_pdf["reported_class"]).all()
    assert (labelled_pdf["predicted_class"] == labelled_pdf["reported_class"]).groupby(
        labelled_pdf["reported_class"]
    ).mean().mean() >= 0.35


def test_class_and_position_models_fit_single_training_vessel(spark, tmp_path):
    constant_motion = {"speed_knots": 6.0, "course": 0.0}
    rows = [
        position(
            0,
            mmsi,
            60 + minute / 600,
            5.0,
            at(minutes=minute),
            ship_type=type_code,
            **constant_motion,
        )
        for mmsi, type_code in (
            ("257000002", 71),
            ("257000010", 80),
            ("257000003", None),
        )
        for minute in range(21)
    ]
    data_dir = write_dataset(tmp_path, raw_positions=rows)
    assert sorted(collect_tuples(ship_class.ship_class_model(spark, data_dir))) == [
        ("257000003", None, 7),
        ("257000010", 8, 7),
    ]
    expected = (
        "257000010",
        at(),
        at(minutes=20),
        pytest.approx(60 + 20 / 600, abs=1e-4),
        pytest.approx(5.0, abs=1e-4),
    )
    assert collect_tuples(positions.position_forecast_model(spark, data_dir)) == [
        expected
    ]


def test_position_model_outperforms_last_position_baseline(spark, small_dir):
    query = """
        SELECT now.mmsi, now.received_at, later.received_at,
               [now.latitude, now.longitude], [later.latitude, later.longitude]
        FROM stated now ASOF JOIN stated later
          ON now.mmsi = later.mmsi AND later.received_at >= now.received_at + INTERVAL 20 MINUTE
        WHERE now.speed_knots >= 0.5 AND now.speed_knots < 102.3 AND now.course >= 0 AND now.course < 360
          AND later.received_at <= now.received_at + INTERVAL 40 MINUTE AND right(now.mmsi, 1) IN ('0', '1')
    """
    examples = {
        row[:3]: row[3:] for row in run_reference_sql(small_dir, "fixes", query)
    }
    predicted = {
        row[:3]: row[3:]
        for row in collect_tuples(positions.position_forecast_model(spark, small_dir))
    }
    assert predicted.keys() == examples.keys() and len(examples) >= 500
    assert all(
        abs(latitude) <= 90 and abs(longitude) <= 180
        for latitude, longitude in predicted.values()
    )
    median_error_nm = np.median(
        [
            reference_distance_nm(predicted[key], target)
            for key, (_, target) in examples.items()
        ]
    )
    assert median_error_nm <= 0.25 * np.median(
        [reference_distance_nm(start, target) for start, target in examples.values()]
    )


def test_position_features_do_not_leak_future_fixes(spark, tiny_dir):
    fixes_df, is_before_noon = (
        read_fixes(spark, tiny_dir),
        F.minute("received_at") + 60 * F.hour("received_at") < 720,
    )
    fixes_df = fixes_df.where(F.dayofmonth("received_at") == 26)
    altered_df = fixes_df.withColumns(
        {
            name: F.when(is_before_noon, F.col(name)).otherwise(1.0)
            for name in ("latitude", "speed_knots", "course")
        }
    )
    original_features, altered_features = (
        collect_tuples(
            positions.build_forecast_examples(df).where(is_before_noon),
            *positions.NUMERIC_FEATURES,
        )
        for df in (fixes_df, altered_df)
    )
    assert original_features
    assert_same_rows(altered_features, original_features)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def converged_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 8:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(150):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.fixture
def tight_classes_dir(tmp_path):
    """Write a dataset of three vessel size classes with about 0.01% variation within each class."""
    feature_names = ("deadweight_tonnes", "gross_tonnage", "average_speed_knots")
    class_means = np.repeat([[1e3, 8e2, 9], [3e4, 2e4, 14], [2e5, 1e5, 12]], 50, axis=0)
    features = class_means * np.random.default_rng(4).normal(1, 1e-4, class_means.shape)
    return write_dataset(
        tmp_path,
        raw_emissions=[
            report(str(i), **dict(zip(feature_names, values)))
            for i, values in enumerate(features)
        ],
    )


@pytest.mark.parametrize("fleet", ["medium_dir", "tight_classes_dir"])
def test_peer_group_cost_is_close_to_reference_kmeans(spark, request, fleet):
    vessels_pdf = peer_groups.vessel_peer_clusters(
        spark, request.getfixturevalue(fleet)
    ).toPandas()
    points = np.column_stack(
        [
            np.log(vessels_pdf[["deadweight_tonnes", "gross_tonnage"]]),
            vessels_pdf["average_speed_knots"],
        ]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), vessels_pdf[
        "peer_group"
    ].to_numpy()
    distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(8)])
    )
    assert vessels_pdf["imo_number"].is_unique and set(labels) == set(range(8))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    best_cost = min(
        converged_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert distances[np.arange(len(points)), labels].sum() <= 1.3 * best_cost


def test_identical_vessels_share_peer_group(spark):
    profiles = [
        {"deadweight_tonnes": tonnes, "gross_tonnage": 0.7, "average_speed_knots": 12.1}
        for tonnes in (1.0, 1.0, 9.0)
    ]
    reports_df = make_input_df(
        spark,
        "raw_emissions",
        [report(str(i), **profile) for i, profile in enumerate(profiles)],
    )
    first_group, second_group, third_group = collect_tuples(
        peer_groups.cluster_vessels(
            peer_groups.build_vessel_profiles(reports_df)
        ).orderBy("imo_number"),
        "peer_group",
    )
    assert first_group == second_group != third_group


def test_route_and_speed_outliers_have_highest_anomaly_scores(spark, tmp_path):
    track_profiles = {f"usual {i}": (5.1, 10.0 + i % 3) for i in range(30)} | {
        "strayer": (8.0, 11.0),
        "racer": (5.1, 25.0),
    }
    rows = [
        position(
            0,
            mmsi,
            60 + step / 50,
            longitude,
            at(minutes=5 * step),
            speed_knots=knots,
            course=0.0,
            ship_type=70,
        )
        for mmsi, (longitude, knots) in track_profiles.items()
        for step in range(30)
    ]
    scores_df = unusual_tracks.unusual_track_scores(
        spark, write_dataset(tmp_path, raw_positions=rows)
    )
    assert scores_df.count() == len(track_profiles)
    assert sorted(
        collect_tuples(scores_df.where("unusual_score > 2"), "mmsi", "main_reason")
    ) == [
        ("racer", "speed"),
        ("strayer", "route"),
    ]
