"""Streaming aggregation of forecast responses, where a later fetch supersedes an earlier one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, coastal_region
from wakeline.functions.times import shift_hours, time_bucket
from wakeline.operators.selection import latest_per_key
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.forecasts import FORECAST_KEY, FORECAST_VERSION, flatten_forecasts
from wakeline.streaming.runner import Pace, maintain_table


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    return latest_per_key(forecasts, FORECAST_KEY, FORECAST_VERSION)


def _aggregate_daily_conditions(forecasts: DataFrame) -> DataFrame:
    forecast_date = time_bucket(F.col("hour"), "day").alias("forecast_date")
    return forecasts.groupBy(
        coastal_region(Point.of()).alias("region"), forecast_date
    ).agg(
        F.count("*").alias("observation_count"),
        F.avg("wave_height_m").alias("avg_wave_height_m"),
        F.max("wave_height_m").alias("max_wave_height_m"),
        F.max("wind_speed_ms").alias("max_wind_speed_ms"),
    )


def maintain_daily_conditions(
    responses: DataFrame, warehouse: Warehouse, trigger: Pace = Pace()
) -> DataFrame:
    """Update `daily_conditions` with regional means and maxima of the latest forecasts.

    A superseded value cannot be retracted from a maximum, so `newest_forecasts` stores the latest version
    per point and time, and the days affected by each batch are recomputed from that table.
    """
    forecasts_table = warehouse.table("newest_forecasts", "hour")
    conditions_table = warehouse.table("daily_conditions", "forecast_date")
    hour = time_bucket(F.col("forecast_time"), "hour").alias("hour")
    forecasts = flatten_forecasts(responses).select(
        *FORECAST_KEY, *FORECAST_VERSION, "wave_height_m", "wind_speed_ms", hour
    )

    def apply_batch(batch: DataFrame) -> None:
        affected_days = sorted(
            {
                f"{partition.split()[0]} 00:00:00"
                for partition in forecasts_table.merge(
                    materialize(batch), _get_latest_forecasts
                )
            }
        )
        conditions_table.replace_partitions(
            affected_days,
            _aggregate_daily_conditions(
                forecasts_table.read_partitions(shift_hours(affected_days, range(24)))
            ),
        )

    return maintain_table(conditions_table, forecasts, apply_batch, warehouse, trigger)


def stream_weather_conditions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Update daily regional sea conditions as forecast responses arrive."""
    responses = trigger.read(spark, data_dir, "forecast_responses")
    return maintain_daily_conditions(
        responses, Warehouse(spark, warehouse_dir), trigger
    )
