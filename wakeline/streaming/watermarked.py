"""Downsampling in Spark's state store, for consumers that need an append-only stream rather than a table.

Each window is emitted once, after the watermark passes it, so output is never rewritten and the state
stays small. The trade-off is that reports arriving behind the watermark are dropped. Use the
`maintain_*` jobs when every report must be processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def downsample_with_watermark(
    positions: DataFrame,
    window_duration: str = "1 minute",
    watermark_delay: str = "2 hours",
) -> DataFrame:
    """Return a stream of the latest report per vessel and window, breaking ties by highest `seq`."""
    # Watermarks need a timezone-aware timestamp; `dropDuplicatesWithinWatermark` would keep the first report.
    watermarked = positions.withColumn(
        "event_time", F.col("received_at").cast("timestamp")
    ).withWatermark("event_time", watermark_delay)
    latest_report = F.max_by(
        F.struct(*positions.columns), F.struct("received_at", "seq")
    )
    return (
        watermarked.groupBy(F.window("event_time", window_duration), "mmsi")
        .agg(latest_report.alias("newest"))
        .select("newest.*")
    )
