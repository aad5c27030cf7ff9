"""Streaming jobs over the raw AIS message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import time_bucket_start
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.messages import Subscription, parse_messages
from wakeline.streaming.runner import Pace, maintain_latest_per_key

CAPTURE_SECONDS = 600


def capture_positions(
    messages: DataFrame,
    warehouse: Warehouse,
    subscription: Subscription = Subscription(),
    trigger: Pace = Pace(),
) -> DataFrame:
    """Append every accepted message in the stream to `captured_positions` and return that table.

    Spark's file sink commits each micro-batch exactly once, so a restart does not create duplicates.
    """
    table_name = "captured_positions"
    positions = parse_messages(messages, subscription).withColumn(
        "loaded_at", F.localtimestamp()
    )
    trigger.run(
        positions.writeStream.format("parquet").option(
            "path", warehouse.path(table_name)
        ),
        warehouse,
        table_name,
    )
    return warehouse.spark.read.schema(positions.schema).parquet(
        warehouse.path(table_name)
    )


def summarise_captures(
    positions: DataFrame, capture_seconds: int = CAPTURE_SECONDS
) -> DataFrame:
    """Count distinct messages, positions and vessels per tumbling capture window on `received_at`."""
    capture_start = time_bucket_start(
        F.col("received_at"), capture_seconds or CAPTURE_SECONDS
    ).alias("capture_start")
    return positions.groupBy(capture_start).agg(
        F.count_distinct("seq").alias("message_count"),
        F.count_distinct(F.struct("mmsi", "received_at")).alias("position_count"),
        F.count_distinct("mmsi").alias("vessel_count"),
    )


def maintain_last_per_second(
    positions: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = Pace(),
    partition_unit: str = "hour",
) -> DataFrame:
    """Upsert the parsed message with the highest `seq` per vessel and second into `positions_by_second`."""
    return maintain_latest_per_key(
        "positions_by_second",
        positions,
        ["received_at", "mmsi"],
        warehouse,
        trigger,
        partition_unit,
    )


def stream_capture(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    subscription: Subscription = Subscription(),
    capture_seconds: int = CAPTURE_SECONDS,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Ingest the position feed and summarise each capture window. `capture_seconds=0` uses the ten-minute default."""
    if capture_seconds < 0:
        raise ValueError(f"capture_seconds must not be negative, not {capture_seconds}")
    messages = trigger.read(spark, data_dir, "ais_messages")
    captured_positions = capture_positions(
        messages, Warehouse(spark, warehouse_dir), subscription, trigger
    )
    return summarise_captures(captured_positions, capture_seconds)


def stream_last_per_second(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    subscription: Subscription = Subscription(),
    trigger: Pace = Pace(),
    partition_unit: str = "hour",
) -> DataFrame:
    """Deduplicate the feed, keeping the last message per vessel and second."""
    positions = parse_messages(
        trigger.read(spark, data_dir, "ais_messages"), subscription
    )
    return maintain_last_per_second(
        positions, Warehouse(spark, warehouse_dir), trigger, partition_unit
    ).select(
        "mmsi",
        "received_at",
        "seq",
        "imo_number",
        "latitude",
        "longitude",
        "speed_knots",
        "course",
    )
