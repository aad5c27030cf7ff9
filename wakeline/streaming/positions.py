"""Per-vessel streaming jobs over position reports: downsampling, current state and weather alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.marine import ROUGH_SEA_THRESHOLD_M
from wakeline.functions.text import none_if_blank
from wakeline.functions.times import time_bucket
from wakeline.operators.selection import latest_per_key
from wakeline.plans.loads import MESSAGE_KEY
from wakeline.plans.marts import prepare_voyage_forecasts
from wakeline.plans.staging import stg_weather, filter_timestamped_positions
from wakeline.session import cached, materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.streaming.runner import Pace, maintain_latest_per_key, maintain_table


def maintain_latest_per_minute(
    positions: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = Pace(),
    partition_unit: str = "hour",
) -> DataFrame:
    """Upsert the latest valid report per vessel and minute into `positions_by_minute`."""
    reports = filter_timestamped_positions(positions).select(
        "mmsi",
        time_bucket(F.col("received_at"), "minute").alias("minute_start"),
        "received_at",
        "seq",
        "imo_number",
        "latitude",
        "longitude",
        "speed_knots",
        "course",
        "heading",
    )
    return maintain_latest_per_key(
        "positions_by_minute",
        reports,
        ["minute_start", "mmsi"],
        warehouse,
        trigger,
        partition_unit,
    )


def vessel_states(positions: DataFrame) -> DataFrame:
    """Return each vessel's first-seen time, latest report and last non-blank destination from a batch or stream.

    Only min and max aggregates are used, so duplicates and late rows need no special handling.
    """
    order = F.struct("received_at", "seq")
    destination = none_if_blank(F.col("destination"))
    report_struct = F.struct(
        "imo_number", "latitude", "longitude", "speed_knots", "navigation_status"
    )
    states = (
        filter_timestamped_positions(positions)
        .groupBy("mmsi")
        .agg(
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
            F.max_by(report_struct, order).alias("newest"),
            F.max_by(destination, F.when(destination.isNotNull(), order)).alias(
                "destination"
            ),
        )
    )
    return states.select(
        "mmsi", "first_seen_at", "last_seen_at", "newest.*", "destination"
    )


def maintain_vessel_states(
    positions: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = Pace(),
    num_buckets: int = 64,
) -> DataFrame:
    """Upsert into `vessel_states`. Spark keeps one state row per vessel and emits those updated by each batch.

    The table is hash-partitioned into `num_buckets` buckets, and a batch rewrites only those with updated vessels.
    """
    table = warehouse.table("vessel_states", f"bucket_of_{num_buckets}")
    bucket = F.pmod(F.xxhash64("mmsi"), F.lit(num_buckets))

    def keep_latest_state(versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, ["mmsi"], ["is_new"]).drop("is_new")

    def apply_batch(updated_states: DataFrame) -> None:
        table.merge(
            updated_states.withColumns(
                {table.partition_by: bucket, "is_new": F.lit(True)}
            ),
            keep_latest_state,
        )

    return maintain_table(
        table, vessel_states(positions), apply_batch, warehouse, trigger
    ).drop(table.partition_by)


def raise_weather_alerts(
    positions: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = Pace(),
    rough_sea_threshold_m: float = ROUGH_SEA_THRESHOLD_M,
) -> DataFrame:
    """Append each report whose nearest staged forecast shows rough seas to `weather_alerts` exactly once.

    Forecasts are fixed at the start of the run; restart the stream to pick up newer ones.
    """
    table = warehouse.append_table("weather_alerts")
    forecasts = prepare_voyage_forecasts(weather)
    reports = filter_timestamped_positions(positions).select(
        "seq", "mmsi", "received_at", "latitude", "longitude"
    )

    def apply_batch(batch: DataFrame) -> None:
        with cached(batch):
            matched = forecasts.join(batch).select(
                *batch.columns,
                "forecast.forecast_time",
                "forecast.wave_height_m",
                "forecast.sea_state",
            )
            alerts = materialize(
                matched.filter(
                    F.col("wave_height_m") >= rough_sea_threshold_m
                ).distinct()
            )
        alerts = table.unseen(alerts, MESSAGE_KEY)
        table.append(alerts, alerts.select(*MESSAGE_KEY))

    return maintain_table(table, reports, apply_batch, warehouse, trigger)


def stream_latest_per_minute(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
    partition_unit: str = "hour",
) -> DataFrame:
    """Downsample the position stream to the latest valid report per vessel and minute."""
    positions = trigger.read(spark, data_dir, "raw_positions")
    return maintain_latest_per_minute(
        positions, Warehouse(spark, warehouse_dir), trigger, partition_unit
    )


def stream_vessel_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Track each vessel's latest position and last reported destination."""
    return maintain_vessel_states(
        trigger.read(spark, data_dir, "raw_positions"),
        Warehouse(spark, warehouse_dir),
        trigger,
    )


def stream_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Emit an alert for every incoming position whose nearest forecast shows rough seas."""
    positions = trigger.read(spark, data_dir, "raw_positions")
    return raise_weather_alerts(
        positions,
        stg_weather(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        trigger,
    )
