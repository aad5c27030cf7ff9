"""Aggregate traffic analytics: density, close encounters, destinations, port flows and emissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.emissions import pooled_intensity
from wakeline.analytics.tracks import find_stops, is_valid_leg, with_steps
from wakeline.functions.geo import (
    Point,
    cartesian_nm,
    coastal_region,
    great_circle_nm,
    grid_cell,
)
from wakeline.functions.marine import (
    MAX_PLAUSIBLE_KNOTS,
    is_known_speed,
    is_stationary,
    is_under_way,
)
from wakeline.functions.text import none_if_blank, upper_ascii
from wakeline.functions.times import HOUR, seconds_between, time_bucket
from wakeline.operators.combining import null_safe_join
from wakeline.operators.components import with_grid_component
from wakeline.operators.runs import with_previous
from wakeline.operators.selection import all_present, top_per_key
from wakeline.operators.spheres import join_within
from wakeline.plans.marts import derive_conditions, filter_positive_distance
from wakeline.plans.staging import read_fixes, stg_emissions
from wakeline.session import materialize

DENSITY_CELLS_PER_DEGREE = 8
ANCHORAGE_CELLS_PER_DEGREE = 64
ENCOUNTER_NM = 0.5


def _traffic_date() -> Column:
    return F.to_date("received_at").alias("traffic_date")


def _traffic_counts() -> list[Column]:
    return [
        F.count("*").alias("fix_count"),
        F.count_distinct("mmsi").alias("vessel_count"),
    ]


def build_density_grid(
    fixes: DataFrame, cells_per_degree: int = DENSITY_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate fix count, vessel count and average speed per day and grid cell."""
    speed = F.col("speed_knots")
    return fixes.groupBy(_traffic_date(), *grid_cell(Point.of(), cells_per_degree)).agg(
        *_traffic_counts(),
        F.avg(F.when(is_known_speed(speed), speed)).alias("avg_speed_knots"),
    )


def find_encounters(fixes: DataFrame, within_nm: float = ENCOUNTER_NM) -> DataFrame:
    """Count the minutes per day in which each pair of moving vessels was at most `within_nm` apart.

    The spatial join only compares fixes in the same minute and within a few search radii, so the cost
    scales with the number of encounters rather than quadratically with traffic volume.
    """
    minute = time_bucket(F.col("received_at"), "minute").alias("minute")
    moving = fixes.filter(is_under_way(F.col("speed_knots")))
    moving = materialize(
        moving.select(
            minute, "mmsi", *Point._fields, cartesian_nm(Point.of()).alias("place")
        )
    )

    def with_prefix(prefix: str) -> DataFrame:
        return moving.withColumnsRenamed(
            {name: f"{prefix}{name}" for name in ("mmsi", *Point._fields, "place")}
        )

    encounters = (
        join_within(
            with_prefix("a_"),
            "a_place",
            with_prefix("b_"),
            "b_place",
            ["minute"],
            within_nm,
        )
        .withColumn("distance_nm", great_circle_nm(Point.of("a_"), Point.of("b_")))
        .filter(
            (F.col("a_mmsi") < F.col("b_mmsi")) & (F.col("distance_nm") <= within_nm)
        )
    )
    pair_keys = [F.col("a_mmsi").alias("mmsi_a"), F.col("b_mmsi").alias("mmsi_b")]
    return encounters.groupBy(
        *pair_keys, F.to_date("minute").alias("encounter_date")
    ).agg(
        F.count("*").alias("minute_count"),
        F.min("minute").alias("first_minute"),
        F.min("distance_nm").alias("min_distance_nm"),
    )


def rank_destinations(fixes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top destinations by vessel count, after normalising case and trimming whitespace."""
    normalised = fixes.withColumn(
        "destination", upper_ascii(none_if_blank(F.col("destination")))
    )
    counts = (
        normalised.filter(all_present("destination"))
        .groupBy(_traffic_date(), "destination")
        .agg(*_traffic_counts())
    )
    ranked = top_per_key(
        counts,
        ["traffic_date"],
        [F.desc("vessel_count"), "destination"],
        top_n,
        "place",
    )
    return ranked.select(
        "traffic_date", "place", "destination", "vessel_count", "fix_count"
    )


def map_track_co2(fixes: DataFrame, emissions: DataFrame) -> DataFrame:
    """Aggregate distance and estimated CO2 per day and one-degree cell, using each vessel's latest intensity."""
    annual_intensity = (
        filter_positive_distance(emissions)
        .filter(all_present("reporting_period"))
        .groupBy("imo_number", "reporting_period")
        .agg(pooled_intensity().alias("intensity"))
    )
    latest_intensity = annual_intensity.groupBy("imo_number").agg(
        F.max_by("intensity", "reporting_period").alias("intensity")
    )
    # Pre-aggregate legs by IMO number and cell to keep the join small, even for placeholder IMO numbers.
    legs = with_steps(fixes).filter(is_valid_leg())
    distance_by_imo = legs.groupBy(
        _traffic_date(), *grid_cell(Point.of(), 1), "imo_number"
    ).agg(F.sum("step_nm").alias("miles"))
    distance_nm = F.col("miles")
    intensity = F.col("intensity")
    return (
        null_safe_join(distance_by_imo, latest_intensity, ["imo_number"], "left")
        .groupBy("traffic_date", "cell_lat", "cell_lon")
        .agg(
            F.sum(distance_nm).alias("distance_nm"),
            F.sum(F.when(intensity.isNotNull(), distance_nm).otherwise(0.0)).alias(
                "rated_distance_nm"
            ),
            F.sum(F.coalesce(distance_nm * intensity, F.lit(0.0))).alias("co2_kg"),
        )
    )


def join_traffic_with_weather(fixes: DataFrame, conditions: DataFrame) -> DataFrame:
    """Combine daily traffic and sea conditions with a full outer join on region and date."""
    speed = F.col("speed_knots")
    traffic = fixes.groupBy(
        coastal_region(Point.of()).alias("region"), _traffic_date()
    ).agg(
        *_traffic_counts(),
        F.avg(F.when(is_under_way(speed), speed)).alias("avg_moving_speed_knots"),
    )
    weather = conditions.select(
        "region",
        F.to_date("forecast_date").alias("traffic_date"),
        "max_wave_height_m",
        "max_wind_speed_ms",
        "dominant_sea_state",
    )
    return traffic.join(weather, ["region", "traffic_date"], "full").fillna(
        0, ["fix_count", "vessel_count"]
    )


def find_anchorages(
    fixes: DataFrame,
    cells_per_degree: int = ANCHORAGE_CELLS_PER_DEGREE,
    min_fixes: int = 5,
) -> DataFrame:
    """Return grid cells with at least `min_fixes` stationary fixes, each labelled with its cluster of adjacent cells."""
    cell_keys = ["cell_lat", "cell_lon"]
    stationary = fixes.filter(is_stationary(F.col("speed_knots")))
    visits = materialize(
        stationary.groupBy(*grid_cell(Point.of(), cells_per_degree), "mmsi").count()
    )
    dense_cells = (
        visits.groupBy(*cell_keys)
        .agg(F.sum("count").alias("fix_count"))
        .filter(F.col("fix_count") >= min_fixes)
    )
    cells = materialize(
        with_grid_component(
            dense_cells, cell_keys, largest_index=180 * cells_per_degree
        )
    )

    is_min_cell = F.col("cell_id") == F.col("component")
    clusters = cells.groupBy("component").agg(
        F.max(F.when(is_min_cell, F.col("cell_lat"))).alias("cluster_lat"),
        F.max(F.when(is_min_cell, F.col("cell_lon"))).alias("cluster_lon"),
        F.count("*").alias("cluster_cells"),
    )
    vessel_counts = (
        visits.join(cells, cell_keys)
        .groupBy("component")
        .agg(F.count_distinct("mmsi").alias("cluster_vessels"))
    )
    return null_safe_join(
        cells, clusters.join(vessel_counts, "component"), ["component"]
    ).drop("component", "cell_id")


def count_passages(
    stops: DataFrame, cells_per_degree: int = DENSITY_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate passage count, vessel count and average duration per origin and destination port.

    A port is a connected component of grid cells containing stops, identified by its minimum cell.
    A passage links a vessel's consecutive stops in different ports. Passages that imply an implausible
    speed are dropped; these occur when several vessels share an MMSI.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    port_calls = stops.select("mmsi", "arrived_at", "departed_at", *Point._fields)
    gridded_calls = materialize(
        port_calls.select("*", *grid_cell(Point.of(), cells_per_degree))
    )
    cells = with_grid_component(
        gridded_calls.select(*cell_keys).distinct(),
        cell_keys,
        largest_index=180 * cells_per_degree,
    )
    port_ids = cells.filter(F.col("cell_id") == F.col("component")).select(
        "component", F.struct(*cell_keys).alias("port")
    )
    port_calls = gridded_calls.join(cells.join(port_ids, "component"), cell_keys)
    hours = seconds_between(F.col("previous.departed_at"), F.col("arrived_at")) / HOUR
    return (
        with_previous(
            port_calls, ["mmsi"], "arrived_at", "departed_at", "port", *Point._fields
        )
        .filter(F.col("port") != F.col("previous.port"))
        .filter(
            great_circle_nm(Point.of("previous."), Point.of())
            <= MAX_PLAUSIBLE_KNOTS * hours
        )
        .groupBy(
            *(
                F.col(f"previous.port.{name}").alias(f"from_{name}")
                for name in cell_keys
            ),
            *(F.col(f"port.{name}").alias(f"to_{name}") for name in cell_keys),
        )
        .agg(
            F.count("*").alias("passage_count"),
            F.count_distinct("mmsi").alias("vessel_count"),
            F.avg(hours).alias("avg_hours"),
        )
    )


def port_to_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume and average transit time between detected ports."""
    return count_passages(find_stops(read_fixes(spark, data_dir)))


def traffic_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic density on a 1/8-degree grid."""
    return build_density_grid(read_fixes(spark, data_dir))


def close_encounters(
    spark: SparkSession, data_dir: str, within_nm: float = ENCOUNTER_NM
) -> DataFrame:
    """Find pairs of moving vessels that came within a given distance (half a nautical mile by default)."""
    return find_encounters(read_fixes(spark, data_dir), within_nm)


def destination_ranking(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's top reported destinations by vessel count."""
    return rank_destinations(read_fixes(spark, data_dir), places)


def track_co2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily CO2 per grid cell from each vessel's reported intensity and track distance."""
    return map_track_co2(read_fixes(spark, data_dir), stg_emissions(spark, data_dir))


def regional_traffic_and_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily traffic with daily sea conditions for each coastal region."""
    return join_traffic_with_weather(
        read_fixes(spark, data_dir), derive_conditions(spark, data_dir)
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ports and anchorages by clustering adjacent grid cells with stationary vessels."""
    return find_anchorages(read_fixes(spark, data_dir))
