"""Sliding and session windows over position reports, with support for arbitrarily late data.

Both count reports, so each report must be processed exactly once: every micro-batch is deduplicated
against the message keys that the table has already recorded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import MAX_GAP_SECONDS
from wakeline.functions.geo import Point, coastal_region
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    shift_hours,
    time_bucket_index,
    time_bucket_start,
    time_bucket,
)
from wakeline.plans.loads import MESSAGE_KEY
from wakeline.plans.staging import filter_timestamped_positions
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.streaming.runner import Pace, maintain_table

WINDOW_SECONDS = HOUR
SLIDE_SECONDS = 15 * MINUTE


def _aggregate_presence(presence: DataFrame) -> DataFrame:
    return presence.groupBy("region", "slide_start", "mmsi", "hour").agg(
        F.sum("reports").alias("reports")
    )


def _count_by_sliding_window(presence: DataFrame) -> DataFrame:
    window = F.window(
        "slide_start", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    counts = presence.groupBy("region", window).agg(
        F.sum("reports").alias("report_count"),
        F.count_distinct("mmsi").alias("vessel_count"),
    )
    start = F.col("window.start")
    return counts.select(
        "region",
        start.alias("window_start"),
        "report_count",
        "vessel_count",
        time_bucket(start, "hour").alias("hour"),
    )


def maintain_region_traffic(
    positions: DataFrame, warehouse: Warehouse, trigger: Pace = Pace()
) -> DataFrame:
    """Update `region_traffic` with exact report and vessel counts per region and one-hour sliding window.

    Distinct counts are not additive, so `region_presence` stores each vessel's report count per 15-minute
    bucket, and the windows overlapping the hours affected by a batch are recomputed from that table.
    """
    presence_table = warehouse.table("region_presence", "hour")
    traffic_table = warehouse.table("region_traffic", "hour")
    region = coastal_region(Point.of()).alias("region")
    hour = time_bucket(F.col("received_at"), "hour").alias("hour")
    reports = filter_timestamped_positions(positions).select(
        *MESSAGE_KEY, "mmsi", region, hour
    )

    def apply_batch(batch: DataFrame) -> None:
        deduplicated_batch = materialize(batch.distinct())
        new_reports = presence_table.unseen(deduplicated_batch, MESSAGE_KEY)
        slide_start = time_bucket_start(F.col("received_at"), SLIDE_SECONDS).alias(
            "slide_start"
        )
        new_presence = new_reports.select(
            "region", slide_start, "mmsi", "hour", F.lit(1).alias("reports")
        )
        presence_table.merge(
            new_presence, _aggregate_presence, new_reports.select(*MESSAGE_KEY)
        )

        # Derive the hours from the whole batch, since a previous attempt may have failed after the merge.
        # A window can start in the hour before a report and end in the hour after its own start.
        affected_hours = shift_hours(
            presence_table.partitions_of(deduplicated_batch), (-1, 0)
        )
        window_counts = _count_by_sliding_window(
            presence_table.read_partitions(shift_hours(affected_hours, (0, 1)))
        )
        traffic_table.replace_partitions(
            affected_hours,
            window_counts.filter(F.col("hour").cast("string").isin(affected_hours)),
        )

    return maintain_table(traffic_table, reports, apply_batch, warehouse, trigger).drop(
        "hour"
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each vessel's reception spans that overlap or are at most `gap_seconds` apart.

    Each vessel has at most one stored session and one new span per gap length, which bounds the window partition size.
    """
    order = ["started_at", "ended_at"]
    preceding_window = (
        Window.partitionBy("mmsi")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = spans.withColumn(
        "heard_until", F.max("ended_at").over(preceding_window)
    )
    is_session_start = ~(
        seconds_between(F.col("heard_until"), F.col("started_at")) <= gap_seconds
    ).eqNullSafe(True)
    # Identical spans are peers in this range frame, so they share a session regardless of which one starts it.
    session_start = F.max(F.when(is_session_start, F.col("started_at"))).over(
        Window.partitionBy("mmsi").orderBy(*order)
    )
    sessions = with_previous_end.withColumn("started_at", session_start).groupBy(
        "mmsi", "started_at"
    )
    return sessions.agg(
        F.max("ended_at").alias("ended_at"), F.sum("report_count").alias("report_count")
    )


def maintain_reception_sessions(
    positions: DataFrame,
    warehouse: Warehouse,
    trigger: Pace = Pace(),
    gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Update `reception_sessions` with each vessel's sessions, split at gaps longer than `gap_seconds`.

    The table is partitioned by session end hour. Each batch looks up its vessels' sessions that overlap
    its time range, and rewrites only the partitions where a session is added or removed.
    """
    table = warehouse.table("reception_sessions", "end_hour")
    received_at = F.col("received_at")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))

    def build_sessions(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, gap_seconds).withColumn(
            "end_hour", time_bucket(F.col("ended_at"), "hour")
        )

    def apply_batch(batch: DataFrame) -> None:
        new_reports = table.unseen(materialize(batch.distinct()), MESSAGE_KEY)
        # Reports in the same `gap_seconds` time bucket always share a session, so each bucket becomes one span.
        spans = new_reports.groupBy(
            "mmsi", time_bucket_index(received_at, gap_seconds).alias("slot")
        ).agg(
            F.min(received_at).alias("started_at"),
            F.max(received_at).alias("ended_at"),
            F.count("*").alias("report_count"),
        )
        spans = spans.drop("slot")
        processed_keys = new_reports.select(*MESSAGE_KEY)
        if not table.exists():
            table.replace_partitions([], build_sessions(spans), processed_keys)
            return
        time_bounds = (
            time_bucket(F.min(received_at) - gap, "hour"),
            F.max(received_at) + gap,
        )
        min_end_hour, max_started_at = new_reports.agg(
            *(bound.cast("string") for bound in time_bounds)
        ).first()
        if min_end_hour is None:
            return

        stored_sessions = table.read_partitions(
            hour for hour in table.partitions() if hour >= min_end_hour
        )
        candidate_sessions = stored_sessions.filter(
            F.col("started_at") <= F.lit(max_started_at).cast("timestamp_ntz")
        ).join(spans, "mmsi", "semi")
        merged_sessions = build_sessions(
            spans.unionByName(candidate_sessions.drop("end_hour"))
        )
        signed_sessions = merged_sessions.withColumn("sign", F.lit(1)).unionByName(
            candidate_sessions.withColumn("sign", F.lit(-1))
        )
        changes = materialize(
            signed_sessions.groupBy(*stored_sessions.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        affected_hours = table.partitions_of(changes)
        unchanged_sessions = table.read_partitions(affected_hours).join(
            changes, ["mmsi", "started_at"], "anti"
        )
        table.replace_partitions(
            affected_hours,
            unchanged_sessions.unionByName(changes.filter("sign > 0").drop("sign")),
            processed_keys,
        )

    reports = filter_timestamped_positions(positions).select(*MESSAGE_KEY, "mmsi")
    return maintain_table(table, reports, apply_batch, warehouse, trigger).drop(
        "end_hour"
    )


def stream_region_traffic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Count reports and distinct vessels per coastal region over a one-hour sliding window."""
    return maintain_region_traffic(
        trigger.read(spark, data_dir, "raw_positions"),
        Warehouse(spark, warehouse_dir),
        trigger,
    )


def stream_reception_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Group each vessel's incoming reports into sessions of continuous reception."""
    return maintain_reception_sessions(
        trigger.read(spark, data_dir, "raw_positions"),
        Warehouse(spark, warehouse_dir),
        trigger,
    )
