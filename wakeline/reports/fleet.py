"""Fleet reports, including the main hull type comparison."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.numbers import rounded_mean
from wakeline.operators.aggregates import count_distinct_vessels
from wakeline.operators.selection import ascending, descending, filter_optional
from wakeline.operators.sequences import number_rows
from wakeline.plans.marts import (
    FLEET_GROUP,
    FLEET_MEDIAN,
    build_fleet_overview,
    derive_designs,
    derive_efficiency,
    filter_positive_distance,
    with_intensities,
)
from wakeline.session import materialize

MAIN_METRICS = [
    "vessel_count",
    "avg_co2_kg_per_nm",
    FLEET_MEDIAN,
    "total_co2_mt",
    "avg_speed_knots",
    "avg_eeoi",
]


def fleet_table(
    overview: DataFrame,
    ship_type: str | None = None,
    reporting_period: int | None = None,
) -> DataFrame:
    """Return the main metrics of the fleet mart, latest year first."""
    filtered_df = filter_optional(
        overview, ship_type=ship_type, reporting_period=reporting_period
    )
    metrics_df = filtered_df.select(*FLEET_GROUP, *MAIN_METRICS)
    return number_rows(
        metrics_df,
        descending("reporting_period") + ascending("ship_type", "hull_type"),
        "list_no",
    )


def compare_hulls(
    efficiency: DataFrame,
    ship_type: str | None = None,
    reporting_period: int | None = None,
) -> DataFrame:
    """Compute mean intensities and peer rank per hull type, lowest CO2 intensity first.

    Means are taken over reports, and vessels missing from the registry count as conventional. Vessel
    size varies by hull type; see `analytics.hulls` for comparisons that control for it.
    """
    reports = filter_optional(
        filter_positive_distance(efficiency),
        ship_type=ship_type,
        reporting_period=reporting_period,
    )
    hull_stats = reports.groupBy("hull_type").agg(
        count_distinct_vessels().alias("vessel_count"),
        rounded_mean(F.col("co2_kg_per_nm"), 2).alias("avg_co2_kg_per_nm"),
        rounded_mean(F.col("fuel_kg_per_nm"), 2).alias("avg_fuel_kg_per_nm"),
        rounded_mean(F.col("efficiency_rank_pct"), 3).alias("avg_efficiency_rank"),
    )
    # The registry has only a few hull types, so an unpartitioned window is safe.
    intensity_window = Window.orderBy(*ascending("avg_co2_kg_per_nm", "hull_type"))
    return hull_stats.select(
        F.row_number().over(intensity_window).alias("list_no"), "*"
    )


def fleet_efficiency(
    spark: SparkSession,
    data_dir: str,
    ship_type: str | None = None,
    reporting_period: int | None = None,
) -> DataFrame:
    """Report fleet efficiency by ship type, hull type and year."""
    designs = filter_optional(
        derive_designs(spark, data_dir),
        ship_type=ship_type,
        reporting_period=reporting_period,
    )
    metric_cols = (
        "total_co2_emissions_mt",
        "distance_travelled_nm",
        "co2_kg_per_nm",
        "average_speed_knots",
        "eeoi",
    )
    reports = materialize(
        with_intensities(filter_positive_distance(designs)).select(
            *FLEET_GROUP, "imo_number", *metric_cols
        )
    )
    return fleet_table(build_fleet_overview(reports, only=MAIN_METRICS))


def hull_comparison(
    spark: SparkSession,
    data_dir: str,
    ship_type: str | None = None,
    reporting_period: int | None = None,
) -> DataFrame:
    """Compare carbon and fuel efficiency across hull types."""
    return compare_hulls(
        derive_efficiency(spark, data_dir), ship_type, reporting_period
    )
