"""Staging: cleaning steps shared by all consumers of the raw tables. Nothing here is persisted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import GLOBE, Point
from wakeline.functions.marine import sea_state, to_knots
from wakeline.functions.times import MINUTE, time_bucket_index, time_bucket
from wakeline.operators.selection import all_present, latest_per_key
from wakeline.sources.tables import read_table

Requirements = dict[str, Column]


def emission_requirements() -> Requirements:
    """Return the validation rules for emission reports, keyed by rejection reason."""
    return {
        "no_imo": all_present("imo_number"),
        "no_co2": all_present("total_co2_emissions_mt"),
        "co2_not_positive": F.col("total_co2_emissions_mt") > 0,
    }


def position_requirements() -> Requirements:
    """Return the validation rules for positions, keyed by rejection reason."""
    return {
        "no_mmsi": all_present("mmsi"),
        "no_coordinates": all_present("latitude", "longitude"),
        "out_of_range": GLOBE.contains(Point.of()),
    }


def forecast_requirements() -> Requirements:
    """Return the validation rules for forecasts, keyed by rejection reason."""
    return {
        "no_time": all_present("forecast_time"),
        "no_coordinates": all_present("latitude", "longitude"),
    }


def _filter_by_requirements(df: DataFrame, requirements: Requirements) -> DataFrame:
    for requirement in requirements.values():
        df = df.filter(requirement)
    return df


def filter_valid_emissions(raw_emissions: DataFrame) -> DataFrame:
    """Keep reports with an IMO number and positive CO2 emissions."""
    return _filter_by_requirements(raw_emissions, emission_requirements())


def filter_valid_positions(raw_positions: DataFrame) -> DataFrame:
    """Keep positions with an MMSI and valid coordinates."""
    return _filter_by_requirements(raw_positions, position_requirements())


def filter_complete_forecasts(raw_weather: DataFrame) -> DataFrame:
    """Keep forecasts with a forecast time and coordinates."""
    return _filter_by_requirements(raw_weather, forecast_requirements())


def filter_timestamped_positions(raw_positions: DataFrame) -> DataFrame:
    """Keep valid positions that have a timestamp, without deduplicating."""
    return filter_valid_positions(raw_positions).filter(all_present("received_at"))


def latest_per_minute(
    positions: DataFrame, *tie_breaks: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest position per MMSI and calendar minute, breaking ties by the highest `seq`.

    Remaining ties go to the highest `tie_breaks`. Null timestamps form a minute bucket of their own.
    The columns in `within` extend the deduplication key.
    """
    by_minute = positions.withColumn(
        "_minute", time_bucket_index(F.col("received_at"), MINUTE)
    )
    # Put the minute first in the key so that the sorts mostly compare numbers that are already nearly sorted.
    return latest_per_key(
        by_minute, ["_minute", "mmsi", *within], ["received_at", "seq", *tie_breaks]
    ).drop("_minute")


def build_track_fixes(raw_positions: DataFrame) -> DataFrame:
    """Return the *fixes* used to build tracks: valid, timestamped positions, one per MMSI and minute.

    Each MMSI has at most 1,440 fixes a day, however many messages it sends. This bounds data skew, so
    windows over fixes can safely be partitioned by MMSI alone.
    """
    return latest_per_minute(filter_timestamped_positions(raw_positions))


def _trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.trim(name) for name in columns})


def stage_emissions(raw_emissions: DataFrame) -> DataFrame:
    """Keep valid reports, trim text columns and shorten measure names. Duplicates are retained."""
    reports = filter_valid_emissions(raw_emissions)
    return _trim_columns(
        reports, "vessel_name", "ship_type", "technical_efficiency", "port_of_registry"
    ).selectExpr(
        "imo_number",
        "vessel_name",
        "ship_type",
        "reporting_period",
        "technical_efficiency",
        "port_of_registry",
        "total_co2_emissions_mt",
        "co2_emissions_on_laden_voyages_mt AS co2_emissions_laden_mt",
        "co2_emissions_between_ms_ports_mt AS co2_between_eu_ports_mt",
        "co2_emissions_at_berth_mt AS co2_at_berth_mt",
        "a_total_fuel_consumption_mt AS total_fuel_consumption_mt",
        "fuel_consumption_at_berth_mt AS fuel_at_berth_mt",
        "distance_travelled_nm",
        "time_at_sea_hours",
        "average_speed_knots",
        "deadweight_tonnes",
        "gross_tonnage",
        "annual_average_eeoi AS eeoi",
        "annual_average_co2_kg_per_nm AS co2_per_nm_kg",
        *(f"monitoring_method_{method}" for method in "abcd"),
        "loaded_at",
    )


def standardise_positions(positions: DataFrame) -> DataFrame:
    """Trim text columns and apply the staging column names, retaining `seq`."""
    renamed = positions.withColumnRenamed("ship_type", "ship_type_code").drop(
        "message_type"
    )
    return _trim_columns(renamed, "vessel_name", "destination")


def stage_positions(raw_positions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate positions per MMSI and minute, validating first so an invalid row cannot displace a valid one.

    `seq` restarts with each delivery, so ties on timestamp and `seq` go to the later load.
    """
    deduplicated = latest_per_minute(
        filter_valid_positions(raw_positions), "loaded_at", within=within
    )
    return standardise_positions(deduplicated).drop("seq")


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Keep complete forecasts and add the date, wind speed in knots and sea state. Duplicates are retained."""
    return filter_complete_forecasts(raw_weather).select(
        "latitude",
        "longitude",
        "forecast_time",
        time_bucket(F.col("forecast_time"), "day").alias("forecast_date"),
        "wave_height_m",
        "wave_direction_deg",
        "wave_period_s",
        "wind_speed_ms",
        to_knots(F.col("wind_speed_ms")).alias("wind_speed_knots"),
        "wind_direction_deg",
        "water_temperature_c",
        "current_speed_ms",
        "current_direction_deg",
        sea_state(F.col("wave_height_m")).alias("sea_state"),
        "loaded_at",
    )


def stage_registry(raw_registry: DataFrame) -> DataFrame:
    """Trim the registry's descriptive columns. The IMO number is left unchanged, and no rows are dropped."""
    return _trim_columns(
        raw_registry,
        "vessel_name",
        "design_type",
        "hull_type",
        "owner",
        "ship_category",
    )


def stg_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the emission reports."""
    return stage_emissions(read_table(spark, data_dir, "raw_emissions"))


def stg_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positions and keep the latest valid one per vessel and minute."""
    return stage_positions(read_table(spark, data_dir, "raw_positions"))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the forecasts, adding the date, wind speed in knots and sea state."""
    return stage_weather(read_table(spark, data_dir, "raw_weather"))


def stg_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the design registry."""
    return stage_registry(read_table(spark, data_dir, "raw_registry"))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored positions and apply `build_track_fixes`."""
    return build_track_fixes(read_table(spark, data_dir, "raw_positions"))
