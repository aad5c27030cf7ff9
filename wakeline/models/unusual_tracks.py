"""Daily anomaly scores for each vessel, relative to other vessels of its class.

Two baselines are fitted. Both count distinct vessels rather than reports, so a high-volume transmitter
cannot bias them towards its own behaviour:

- routes: the combinations of grid cell and course sector that the vessels of a class use;
- speeds: the speeds at which the vessels of a class travel in each sea state.

A fix's surprisal is the negative logarithm of the fraction of *other* vessels with the same behaviour. The
daily score sums the mean route and speed surprisal, each in standard deviations above the class's daily mean.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, grid_cell
from wakeline.functions.marine import (
    UNKNOWN_SEA_STATE,
    is_known_course,
    is_under_way,
    ship_class,
)
from wakeline.operators.aggregates import most_frequent
from wakeline.operators.combining import null_safe_join
from wakeline.operators.selection import all_present
from wakeline.plans.marts import derive_voyages
from wakeline.session import materialize, run_concurrently
from wakeline.sinks.warehouse import Warehouse

LANE_CELLS_PER_DEGREE = 4
SECTOR_DEGREES = 45
SPEED_BAND_KNOTS = 1.0

UNKNOWN_CLASS = 0
NO_SECTOR = -1
# Additive smoothing for the count of other vessels, so unique behaviour has high but finite surprisal.
PRIOR_VESSELS = 0.5
# A day with this many fixes gets half weight, so a single outlier fix cannot dominate the ranking.
HALF_WEIGHT_FIXES = 5


class Baseline(NamedTuple):
    """Grouping columns for a baseline, which counts vessels per `behaviour` within each `setting`."""

    setting: Sequence[str]
    behaviour: Sequence[str]


BASELINES = {
    "route": Baseline(["ship_class"], ["cell_lat", "cell_lon", "sector"]),
    "speed": Baseline(["ship_class", "sea_state"], ["speed_band"]),
}


def build_observations(voyages: DataFrame) -> DataFrame:
    """Derive the baselines' setting and behaviour features for each timestamped position."""
    speed = F.col("speed_knots")
    course = F.col("course")
    sector = F.when(
        is_under_way(speed) & is_known_course(course), F.floor(course / SECTOR_DEGREES)
    )
    return voyages.filter(all_present("received_at")).select(
        "mmsi",
        F.to_date("received_at").alias("activity_date"),
        F.coalesce(ship_class(F.col("ship_type_code")), F.lit(UNKNOWN_CLASS)).alias(
            "ship_class"
        ),
        F.coalesce("sea_state", F.lit(UNKNOWN_SEA_STATE)).alias("sea_state"),
        *grid_cell(Point.of(), LANE_CELLS_PER_DEGREE),
        F.coalesce(sector, F.lit(NO_SECTOR)).alias("sector"),
        F.when(is_under_way(speed), F.floor(speed / SPEED_BAND_KNOTS)).alias(
            "speed_band"
        ),
    )


def fit_baseline(observations: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute `surprise`, the leave-one-vessel-out surprisal, for each setting and behaviour."""
    valid_df = observations.filter(all_present(*baseline.behaviour))
    counts = valid_df.groupBy(*baseline.setting, *baseline.behaviour).agg(
        F.count_distinct("mmsi").alias("vessels")
    )
    totals = valid_df.groupBy(*baseline.setting).agg(
        F.count_distinct("mmsi").alias("vessels_in_setting")
    )
    probability = (F.col("vessels") - 1 + PRIOR_VESSELS) / (
        F.col("vessels_in_setting") - 1 + PRIOR_VESSELS
    )
    return null_safe_join(counts, totals, baseline.setting).withColumn(
        "surprise", F.abs(F.log(probability))
    )


def score_days(
    observations: DataFrame, baselines: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per vessel and day with its mean surprisals, `unusual_score` and `main_reason`.

    A day without movement has no speed surprisal and is scored by its route alone.
    """
    for name, baseline in BASELINES.items():
        keys = [*baseline.setting, *baseline.behaviour]
        observations = observations.join(
            baselines[name].select(*keys, F.col("surprise").alias(name)), keys, "left"
        )
    vessel_days = materialize(
        observations.groupBy("mmsi", "activity_date").agg(
            most_frequent(F.col("ship_class"), range(10)).alias("ship_class"),
            F.count("*").alias("fix_count"),
            *(F.avg(name).alias(f"{name}_surprise") for name in BASELINES),
        )
    )
    class_stats = vessel_days.groupBy("ship_class").agg(
        *(F.avg(f"{name}_surprise").alias(f"{name}_mean") for name in BASELINES),
        *(
            F.stddev_pop(f"{name}_surprise").alias(f"{name}_spread")
            for name in BASELINES
        ),
    )
    route_z, speed_z = (
        F.greatest(
            F.try_divide(
                F.col(f"{name}_surprise") - F.col(f"{name}_mean"), f"{name}_spread"
            ),
            F.lit(0.0),
        )
        for name in BASELINES
    )
    return null_safe_join(vessel_days, class_stats, ["ship_class"]).select(
        *vessel_days.columns,
        (
            (route_z + speed_z)
            * F.col("fix_count")
            / (F.col("fix_count") + HALF_WEIGHT_FIXES)
        ).alias("unusual_score"),
        F.when(speed_z > route_z, "speed")
        .when(route_z > 0, "route")
        .alias("main_reason"),
    )


def unusual_track_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and save the route and speed baselines, then score each vessel-day against them."""
    warehouse = Warehouse(spark, warehouse_dir)
    observations = materialize(build_observations(derive_voyages(spark, data_dir)))

    def fit_and_save(name: str) -> DataFrame:
        return warehouse.table(f"{name}_norms").replace(
            fit_baseline(observations, BASELINES[name])
        )

    return score_days(
        observations,
        dict(zip(BASELINES, run_concurrently(spark, fit_and_save, BASELINES))),
    )
