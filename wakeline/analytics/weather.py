"""Weather forecast analytics: calm windows, storms and forecast revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import GLOBE, Point, grid_cell
from wakeline.functions.marine import MODERATE_SEA_THRESHOLD_M, ROUGH_SEA_THRESHOLD_M
from wakeline.functions.times import (
    HOUR,
    from_epoch_seconds,
    hours_between,
    time_bucket_index,
)
from wakeline.operators.combining import null_safe_join
from wakeline.operators.components import with_grid_component
from wakeline.operators.runs import with_previous, with_run_id
from wakeline.operators.selection import all_present, latest_per_key
from wakeline.plans.staging import stg_weather
from wakeline.session import materialize
from wakeline.sources.forecasts import FORECAST_KEY, FORECAST_VERSION, flatten_forecasts
from wakeline.sources.tables import read_delivery

STORM_CELL_DEGREES = 2


def find_calm_windows(
    weather: DataFrame,
    calm_threshold_m: float = MODERATE_SEA_THRESHOLD_M,
    min_hours: int = 6,
    max_step_hours: int = 6,
) -> DataFrame:
    """Return runs of calm forecast steps lasting at least `min_hours` at each point.

    Forecasts are first aggregated to the maximum wave height per point and time, which limits each point
    to one row per forecast step. A step with a null wave height ends the window.
    """
    point_keys = list(Point._fields)
    time = F.col("forecast_time")
    steps = weather.groupBy(*FORECAST_KEY).agg(F.max("wave_height_m").alias("height"))
    steps = with_previous(
        steps.withColumn("calm", F.col("height") < calm_threshold_m),
        point_keys,
        "forecast_time",
        "calm",
    )
    is_contiguous = time <= F.col("previous.forecast_time") + F.make_dt_interval(
        hours=F.lit(max_step_hours)
    )
    return (
        with_run_id(
            steps, point_keys, "forecast_time", F.col("previous.calm") & is_contiguous
        )
        .filter(F.col("calm"))
        .groupBy(*point_keys, "run")
        .agg(
            F.min(time).alias("window_start"),
            F.max(time).alias("window_end"),
            F.count("*").alias("step_count"),
            F.max("height").alias("max_wave_height_m"),
        )
        .filter(
            F.col("window_end")
            >= F.col("window_start") + F.make_dt_interval(hours=F.lit(min_hours))
        )
        .drop("run")
    )


def find_storms(
    weather: DataFrame, rough_threshold_m: float = ROUGH_SEA_THRESHOLD_M
) -> DataFrame:
    """Detect storms as connected components of (hour, grid cell) blocks with rough seas."""
    axes = ["hour", "cell_lat", "cell_lon"]
    rough_seas = weather.filter(
        GLOBE.contains(Point.of()) & (F.col("wave_height_m") >= rough_threshold_m)
    )
    blocks = rough_seas.groupBy(
        time_bucket_index(F.col("forecast_time"), HOUR).alias("hour"),
        *grid_cell(Point.of(), 1 / STORM_CELL_DEGREES),
    ).agg(F.max("wave_height_m").alias("height"))
    return (
        with_grid_component(blocks, axes, largest_index=180 // STORM_CELL_DEGREES)
        .groupBy("component")
        .agg(
            from_epoch_seconds(F.min("hour") * HOUR).alias("first_hour"),
            *(F.min_by(name, "cell_id").alias(name) for name in axes[1:]),
            from_epoch_seconds(F.max("hour") * HOUR).alias("last_hour"),
            F.count("*").alias("block_count"),
            F.max("height").alias("max_wave_height_m"),
        )
        .drop("component")
    )


def measure_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Aggregate absolute wave height revisions by lead time, against the latest forecast per point and time."""
    waves = materialize(
        forecasts.filter(all_present("wave_height_m")).select(
            *FORECAST_KEY, *FORECAST_VERSION, "wave_height_m"
        )
    )
    latest_forecasts = latest_per_key(waves, FORECAST_KEY, FORECAST_VERSION).selectExpr(
        *FORECAST_KEY, "fetched_at AS final_at", "wave_height_m AS final_height_m"
    )
    revision = F.abs(F.col("wave_height_m") - F.col("final_height_m"))
    return (
        null_safe_join(waves, latest_forecasts, FORECAST_KEY)
        .filter(F.col("fetched_at") < F.col("final_at"))
        .groupBy(
            hours_between(F.col("fetched_at"), F.col("forecast_time"))
            .cast("int")
            .alias("lead_hours")
        )
        .agg(
            F.count("*").alias("comparison_count"),
            F.avg(revision).alias("avg_revision_m"),
            F.max(revision).alias("max_revision_m"),
        )
    )


def weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calm weather windows long enough for offshore work at each forecast point."""
    return find_calm_windows(stg_weather(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas of rough sea across space and time into storm systems."""
    return find_storms(stg_weather(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure wave forecast revisions by lead time."""
    return measure_forecast_revisions(
        flatten_forecasts(read_delivery(spark, data_dir, "forecast_responses"))
    )
