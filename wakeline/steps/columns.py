"""Steps that return each derived column alongside its input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import geo, marine, numbers, text, times
from wakeline.plans.staging import stg_emissions, stg_weather
from wakeline.sources.tables import read_table
from wakeline.steps.rows import nearest_join

_CO2 = "total_co2_emissions_mt"
_FUEL = "total_fuel_consumption_mt"
_DISTANCE = "distance_travelled_nm"


def _select_with_derived_column(
    df: DataFrame,
    output_col: str,
    column_fn: Callable[..., Column],
    *input_cols: str,
    **kwargs: object
) -> DataFrame:
    return df.select(
        *input_cols, column_fn(*map(F.col, input_cols), **kwargs).alias(output_col)
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from AIS destinations."""
    return _select_with_derived_column(
        read_table(spark, data_dir, "raw_positions"),
        "cleaned",
        text.clean_text,
        "destination",
    )


def co2_per_nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilograms of CO2 per nautical mile for each report."""
    return _select_with_derived_column(
        stg_emissions(spark, data_dir),
        "co2_kg_per_nm",
        marine.co2_per_nm,
        _CO2,
        _DISTANCE,
    )


def co2_per_dwt_nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grams of CO2 per deadweight tonne per nautical mile for each report."""
    reports_df = stg_emissions(spark, data_dir)
    return _select_with_derived_column(
        reports_df,
        "co2_g_per_dwt_nm",
        marine.co2_per_dwt_nm,
        _CO2,
        _DISTANCE,
        "deadweight_tonnes",
    )


def fuel_per_nm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilograms of fuel per nautical mile for each report."""
    return _select_with_derived_column(
        stg_emissions(spark, data_dir),
        "fuel_kg_per_nm",
        marine.fuel_per_nm,
        _FUEL,
        _DISTANCE,
    )


def round_to(spark: SparkSession, data_dir: str, places: int = 1) -> DataFrame:
    """Round each report's total CO2, with ties rounded away from zero."""
    return _select_with_derived_column(
        stg_emissions(spark, data_dir),
        "rounded_mt",
        numbers.round_to,
        _CO2,
        places=places,
    )


def to_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forecast's wind speed to knots."""
    return _select_with_derived_column(
        stg_weather(spark, data_dir),
        "wind_speed_knots",
        marine.to_knots,
        "wind_speed_ms",
    )


def sea_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forecast's sea state by wave height."""
    return _select_with_derived_column(
        stg_weather(spark, data_dir), "sea_state", marine.sea_state, "wave_height_m"
    )


def coastal_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a coastal region to each distinct forecast point."""
    points_df = stg_weather(spark, data_dir).select(*geo.Point._fields).distinct()
    return points_df.withColumn("region", geo.coastal_region(geo.Point.of()))


def manhattan_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Manhattan distance in degrees between each position fix and its matched forecast."""
    distance = geo.manhattan_degrees(geo.Point.of(), geo.Point.of("forecast_"))
    return nearest_join(spark, data_dir).select(
        "mmsi", "received_at", distance.alias("degrees")
    )


def hour_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hour boundaries between each position's reception and load timestamps."""
    positions_df = read_table(spark, data_dir, "raw_positions")
    return _select_with_derived_column(
        positions_df, "hours", times.hour_gap, "received_at", "loaded_at"
    )


def time_bucket(spark: SparkSession, data_dir: str, unit: str = "minute") -> DataFrame:
    """Truncate each position's reception timestamp to the given unit."""
    positions_df = read_table(spark, data_dir, "raw_positions")
    return _select_with_derived_column(
        positions_df, "bucket_start", times.time_bucket, "received_at", unit=unit
    )


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's reception time into a UTC timestamp, or null if it is invalid."""
    return _select_with_derived_column(
        read_table(spark, data_dir, "ais_messages"),
        "utc",
        times.parse_utc,
        "received_at",
    )


def format_time(spark: SparkSession, data_dir: str, grain: str = "second") -> DataFrame:
    """Format each forecast timestamp as it appears in reports."""
    return _select_with_derived_column(
        stg_weather(spark, data_dir),
        "printed",
        times.format_time,
        "forecast_time",
        grain=grain,
    )
