"""Regional weather reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import format_time
from wakeline.operators.selection import (
    ascending,
    descending,
    filter_contains,
    require_between,
    top_k,
)
from wakeline.plans.marts import derive_conditions

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def regional_outlook(
    conditions: DataFrame, region: str | None = None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return daily conditions for regions whose name contains `region`, latest date first."""
    require_between("limit", limit, 1, MAX_LIMIT)
    filtered_df = filter_contains(conditions, "region", region)
    return top_k(
        filtered_df, descending("forecast_date") + ascending("region"), limit, "list_no"
    ).select(
        "list_no",
        "region",
        format_time(F.col("forecast_date"), "day").alias("forecast_date"),
        "avg_wave_height_m",
        "max_wave_height_m",
        "avg_wind_speed_knots",
        "avg_water_temp_c",
        "dominant_sea_state",
    )


def weather_forecast(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return daily sea conditions for regions matching a search string."""
    return regional_outlook(derive_conditions(spark, data_dir), region, limit)


def norwegian_waters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved search for daily sea conditions in regions with "Norwegian" in their name."""
    return weather_forecast(spark, data_dir, region="NORWEGIAN")
