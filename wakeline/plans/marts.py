"""Build the four data marts that serve the reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, coastal_region
from wakeline.functions.marine import (
    SEA_STATES,
    co2_per_dwt_nm,
    co2_per_nm,
    fuel_per_nm,
)
from wakeline.functions.numbers import round_to, rounded_mean, rounded_sum
from wakeline.functions.times import time_bucket
from wakeline.operators.aggregates import (
    count_distinct_vessels,
    group_median,
    most_frequent,
)
from wakeline.operators.combining import null_safe_join
from wakeline.operators.lanes import SALT_COLUMN, Lanes
from wakeline.operators.proximity import NearestForecast, JoinTolerance
from wakeline.operators.ranking import with_percent_rank
from wakeline.plans.staging import (
    filter_valid_positions,
    stage_positions,
    stg_emissions,
    stg_registry,
    stg_weather,
    filter_timestamped_positions,
)
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.forecasts import FORECAST_KEY
from wakeline.sources.tables import read_table

# Defaults for vessels with missing registry data.
UNKNOWN_DESIGN = "Unknown"
CONVENTIONAL_HULL = "Conventional"

PEER_GROUP = ["ship_type", "reporting_period"]
FLEET_GROUP = ["ship_type", "hull_type", "reporting_period"]

VOYAGE_WEATHER = [
    "wave_height_m",
    "wind_speed_ms",
    "wind_speed_knots",
    "sea_state",
    "water_temperature_c",
]
# Tie-breakers for conflicting forecasts at the same point and time; the lowest values take precedence.
FORECAST_TIE_BREAK = ["wave_height_m", "wind_speed_ms", "water_temperature_c"]

# The large marts are partitioned by time and sorted by vessel to match the report filters.
MART_LAYOUTS = {
    "vessel_efficiency": {
        "partition_by": "reporting_period",
        "sort_by": ["imo_number"],
    },
    "vessel_voyages": {"partition_by": "voyage_date", "sort_by": ["imo_number"]},
}
FLEET_MEDIAN = "median_co2_kg_per_nm"


def enrich_with_registry(emissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join vessel design onto staged reports by IMO number, repeating a report for each registry match.

    The registry grows with the fleet, so there is no broadcast hint; Spark auto-broadcasts it while it is small.
    """
    designs = registry.select(
        "imo_number",
        F.lit(True).alias("is_registry_design"),
        "design_type",
        "hull_type",
        "has_x_bow",
        "ship_category",
    )
    defaults = {
        "is_registry_design": False,
        "design_type": UNKNOWN_DESIGN,
        "hull_type": CONVENTIONAL_HULL,
        "has_x_bow": False,
    }
    return (
        emissions.join(designs, "imo_number", "left")
        .fillna(defaults)
        .select(
            "imo_number",
            "vessel_name",
            *PEER_GROUP,
            *defaults,
            "ship_category",
            "total_co2_emissions_mt",
            "total_fuel_consumption_mt",
            "distance_travelled_nm",
            "time_at_sea_hours",
            "average_speed_knots",
            "deadweight_tonnes",
            "gross_tonnage",
            "eeoi",
        )
    )


def with_design(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `hull_type`, `has_x_bow` and `ship_category` by `imo_number` without join fan-out.

    Conflicting registry rows resolve to the minimum string value; `has_x_bow` is true if any row has it set.
    """
    designs = (
        registry.filter(F.col("imo_number").isNotNull())
        .groupBy("imo_number")
        .agg(
            F.min("hull_type").alias("hull_type"),
            F.max("has_x_bow").alias("has_x_bow"),
            F.min("ship_category").alias("ship_category"),
        )
    )
    return null_safe_join(rows, designs, ["imo_number"], "left").fillna(
        {"hull_type": CONVENTIONAL_HULL, "has_x_bow": False}
    )


def with_intensities(reports: DataFrame) -> DataFrame:
    """Add CO2 per mile, CO2 per tonne-mile and fuel per mile."""
    co2 = F.col("total_co2_emissions_mt")
    distance = F.col("distance_travelled_nm")
    return reports.withColumns(
        {
            "co2_kg_per_nm": co2_per_nm(co2, distance),
            "co2_g_per_dwt_nm": co2_per_dwt_nm(
                co2, distance, F.col("deadweight_tonnes")
            ),
            "fuel_kg_per_nm": fuel_per_nm(F.col("total_fuel_consumption_mt"), distance),
        }
    )


def with_efficiency_rank(reports: DataFrame) -> DataFrame:
    """Add the percent rank of unrounded CO2 per mile within ship type and year.

    0 is the most efficient; reports without a positive distance rank last.
    """
    distance = F.col("distance_travelled_nm")
    intensity = F.when(distance > 0, F.col("total_co2_emissions_mt") / distance)
    return with_percent_rank(reports, PEER_GROUP, intensity, "efficiency_rank_pct")


def build_vessel_efficiency(emissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich staged reports with vessel design, intensities and peer group rank."""
    return with_efficiency_rank(
        with_intensities(enrich_with_registry(emissions, registry))
    )


def filter_positive_distance(efficiency: DataFrame) -> DataFrame:
    """Keep reports with a positive distance, since only those have intensities."""
    return efficiency.filter(F.col("distance_travelled_nm") > 0)


def build_fleet_overview(
    efficiency: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Aggregate vessel counts, totals and unweighted mean intensities by ship type, hull type and year.

    `only` selects a subset of the measures; it must include `vessel_count` and `avg_co2_kg_per_nm`.
    """
    reports = filter_positive_distance(efficiency)
    co2 = F.col("total_co2_emissions_mt")
    # Spark expands each row once per distinct count, so these are aggregated separately from the other measures.
    distinct_counts = {
        "vessel_count": count_distinct_vessels(),
        "registry_vessel_count": count_distinct_vessels(where="is_registry_design"),
        "x_bow_vessel_count": count_distinct_vessels(where="has_x_bow"),
    }
    summary_stats = {
        "total_co2_mt": rounded_sum(co2, 0),
        "avg_co2_per_vessel_mt": rounded_mean(co2, 1),
        "avg_co2_kg_per_nm": rounded_mean(F.col("co2_kg_per_nm"), 2),
        "total_fuel_mt": rounded_sum(F.col("total_fuel_consumption_mt"), 0),
        "avg_fuel_kg_per_nm": rounded_mean(F.col("fuel_kg_per_nm"), 2),
        "total_distance_nm": rounded_sum(F.col("distance_travelled_nm"), 0),
        "avg_speed_knots": rounded_mean(F.col("average_speed_knots"), 1),
        "total_time_at_sea_hours": rounded_sum(F.col("time_at_sea_hours"), 0),
        "avg_eeoi": rounded_mean(F.col("eeoi"), 6),
        "avg_efficiency_rank": rounded_mean(F.col("efficiency_rank_pct"), 3),
    }

    def aggregate_measures(measures: dict) -> DataFrame:
        agg_exprs = (
            measure.alias(name)
            for name, measure in measures.items()
            if only is None or name in only
        )
        return reports.groupBy(*FLEET_GROUP).agg(*agg_exprs)

    overview = null_safe_join(
        aggregate_measures(distinct_counts),
        aggregate_measures(summary_stats),
        FLEET_GROUP,
    )
    columns = overview.columns
    columns.insert(columns.index("avg_co2_kg_per_nm") + 1, FLEET_MEDIAN)
    medians = group_median(reports, FLEET_GROUP, "co2_kg_per_nm", 2, FLEET_MEDIAN)
    return null_safe_join(overview, medians, FLEET_GROUP, "left").select(*columns)


def prepare_voyage_forecasts(
    weather: DataFrame, tolerance: JoinTolerance = JoinTolerance()
) -> NearestForecast:
    """Prepare staged weather for the nearest-forecast join with positions."""
    return NearestForecast(
        weather.select(*FORECAST_KEY, *VOYAGE_WEATHER), FORECAST_TIE_BREAK, tolerance
    )


def with_weather(
    positions: DataFrame,
    forecasts: NearestForecast,
    traffic: DataFrame | None = None,
    partitioner: Lanes | None = None,
) -> DataFrame:
    """Add `voyage_date` and the nearest forecast's weather columns, which are null if none is within tolerance."""
    return forecasts.join(positions, traffic, partitioner).select(
        *positions.drop(SALT_COLUMN).columns,
        time_bucket(F.col("received_at"), "day").alias("voyage_date"),
        *(f"forecast.{name}" for name in VOYAGE_WEATHER),
    )


def build_vessel_voyages(
    positions: DataFrame, weather: DataFrame, raw_positions: DataFrame | None = None
) -> DataFrame:
    """Join each staged position to the nearest forecast, by distance and then by time.

    If `raw_positions` is given, the join gets the traffic distribution from a column-pruned scan of it,
    so the positions are downsampled only once.
    """
    traffic = (
        None if raw_positions is None else filter_timestamped_positions(raw_positions)
    )
    return with_weather(
        positions.drop("loaded_at"), prepare_voyage_forecasts(weather), traffic
    )


def build_voyages_by_day(
    positions: DataFrame, weather: DataFrame, raw_positions: DataFrame
) -> DataFrame:
    """Return the same rows as `build_vessel_voyages`, pre-partitioned for writing by day.

    The raw positions are shuffled once, then staged and joined to forecasts within their salted partitions.
    """
    valid_positions = filter_valid_positions(raw_positions)
    partitioner = Lanes.fitting(valid_positions)
    staged_positions = stage_positions(
        partitioner.deal(valid_positions), within=[SALT_COLUMN]
    ).select(*positions.columns, SALT_COLUMN)
    return with_weather(
        staged_positions.drop("loaded_at"),
        prepare_voyage_forecasts(weather),
        filter_timestamped_positions(raw_positions),
        partitioner,
    )


def build_weather_conditions(weather: DataFrame) -> DataFrame:
    """Aggregate daily sea conditions per coastal region."""
    wave_height = F.col("wave_height_m")
    wind_speed = F.col("wind_speed_ms")
    return weather.groupBy(
        coastal_region(Point.of()).alias("region"), "forecast_date"
    ).agg(
        rounded_mean(wave_height, 2).alias("avg_wave_height_m"),
        round_to(F.max(wave_height), 2).alias("max_wave_height_m"),
        round_to(F.min(wave_height), 2).alias("min_wave_height_m"),
        rounded_mean(wind_speed, 2).alias("avg_wind_speed_ms"),
        rounded_mean(F.col("wind_speed_knots"), 1).alias("avg_wind_speed_knots"),
        round_to(F.max(wind_speed), 2).alias("max_wind_speed_ms"),
        rounded_mean(F.col("water_temperature_c"), 1).alias("avg_water_temp_c"),
        rounded_mean(F.col("current_speed_ms"), 3).alias("avg_current_speed_ms"),
        most_frequent(F.col("sea_state"), SEA_STATES).alias("dominant_sea_state"),
        F.count("*").alias("observation_count"),
    )


def store_mart(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a mart table and return the stored data. Voyage rows must come from `build_voyages_by_day`."""
    return warehouse.table(name, **MART_LAYOUTS.get(name, {})).replace(
        rows, arranged=name == "vessel_voyages"
    )


def derive_designs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the efficiency mart from the raw tables, without intensities or rank."""
    return enrich_with_registry(
        stg_emissions(spark, data_dir), stg_registry(spark, data_dir)
    )


def derive_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the efficiency mart from the raw tables."""
    return build_vessel_efficiency(
        stg_emissions(spark, data_dir), stg_registry(spark, data_dir)
    )


def derive_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voyage mart from the raw tables."""
    raw_positions = read_table(spark, data_dir, "raw_positions")
    return build_vessel_voyages(
        stage_positions(raw_positions), stg_weather(spark, data_dir), raw_positions
    )


def derive_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather mart from the raw table."""
    return build_weather_conditions(stg_weather(spark, data_dir))


def derive_fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet mart from the raw tables."""
    unused_cols = (
        "vessel_name",
        "design_type",
        "ship_category",
        "deadweight_tonnes",
        "gross_tonnage",
        "co2_g_per_dwt_nm",
    )
    return build_fleet_overview(
        materialize(
            filter_positive_distance(derive_efficiency(spark, data_dir)).drop(
                *unused_cols
            )
        )
    )


def vessel_efficiency(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the efficiency mart: every yearly report with design, intensities and peer rank."""
    return store_mart(
        Warehouse(spark, warehouse_dir),
        "vessel_efficiency",
        derive_efficiency(spark, data_dir),
    )


def fleet_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fleet mart: counts, totals and intensities per ship type, hull type and year."""
    return store_mart(
        Warehouse(spark, warehouse_dir),
        "fleet_overview",
        derive_fleet_overview(spark, data_dir),
    )


def vessel_voyages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the voyage mart: every cleaned position with its nearest weather forecast."""
    raw_positions = read_table(spark, data_dir, "raw_positions")
    voyages = build_voyages_by_day(
        stage_positions(raw_positions), stg_weather(spark, data_dir), raw_positions
    )
    return store_mart(Warehouse(spark, warehouse_dir), "vessel_voyages", voyages)


def weather_conditions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the weather mart: daily sea conditions per coastal region."""
    return store_mart(
        Warehouse(spark, warehouse_dir),
        "weather_conditions",
        derive_conditions(spark, data_dir),
    )
