"""Vessel track analytics: daily activity, voyages, stops, reporting gaps and region visits.

The input comes from `staging.build_track_fixes`, which keeps at most one position fix per vessel and
minute. High-frequency transmitters are therefore downsampled before they can skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, coastal_region, great_circle_nm, wrap_degrees
from wakeline.functions.marine import (
    MAX_PLAUSIBLE_KNOTS,
    STATUS_AT_ANCHOR,
    is_known_speed,
    is_under_way,
)
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from wakeline.operators.runs import with_previous, with_run_id
from wakeline.plans.staging import read_fixes

# The track between two fixes is treated as unknown if the time gap exceeds this threshold.
MAX_GAP_SECONDS = 30 * MINUTE
MIN_STOP_SECONDS = 20 * MINUTE
RESAMPLE_INTERVAL_SECONDS = 10 * MINUTE


def with_steps(fixes: DataFrame, *lag_columns: str) -> DataFrame:
    """Add the vessel's `previous` fix, plus the elapsed time (`step_seconds`) and distance (`step_nm`) since it."""
    return with_previous(
        fixes, ["mmsi"], "received_at", *Point._fields, *lag_columns
    ).withColumns(
        {
            "step_seconds": seconds_between(
                F.col("previous.received_at"), F.col("received_at")
            ),
            "step_nm": great_circle_nm(Point.of("previous."), Point.of()),
        }
    )


def is_valid_leg() -> Column:
    """Check that a step from `with_steps` has no reporting gap and implies a plausible speed."""
    seconds = F.col("step_seconds")
    return (seconds <= MAX_GAP_SECONDS) & (
        F.col("step_nm") <= MAX_PLAUSIBLE_KNOTS * seconds / HOUR
    )


def summarise_days(fixes: DataFrame) -> DataFrame:
    """Aggregate fix count, distance, time under way and maximum speed per vessel and day.

    Each leg is attributed to the day on which it ends.
    """
    speed = F.col("speed_knots")
    return (
        with_steps(fixes)
        .groupBy("mmsi", F.to_date("received_at").alias("activity_date"))
        .agg(
            F.count("*").alias("fix_count"),
            F.sum(F.when(is_valid_leg(), F.col("step_nm")).otherwise(0.0)).alias(
                "distance_nm"
            ),
            F.sum(
                F.when(
                    is_valid_leg() & is_under_way(speed), F.col("step_seconds")
                ).otherwise(0)
            ).alias("moving_seconds"),
            F.max(F.when(is_known_speed(speed), speed)).alias("max_speed_knots"),
        )
    )


def sessionize_by_motion(fixes: DataFrame) -> DataFrame:
    """Sessionize fixes with a known speed, starting a new run when `moving` changes or after a reporting gap."""
    speed = F.col("speed_knots")
    steps = with_steps(
        fixes.filter(is_known_speed(speed)).withColumn("moving", is_under_way(speed)),
        "moving",
    )
    is_same_run = (F.col("moving") == F.col("previous.moving")) & (
        F.col("step_seconds") <= MAX_GAP_SECONDS
    )
    return with_run_id(
        steps.withColumn("continues", is_same_run),
        ["mmsi"],
        "received_at",
        F.col("continues"),
    )


def find_voyages(fixes: DataFrame) -> DataFrame:
    """Return runs of at least two moving fixes, with their endpoints, distance and average speed."""
    return (
        sessionize_by_motion(fixes)
        .filter(F.col("moving"))
        .groupBy("mmsi", "run")
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            *(
                F.min_by(name, "received_at").alias(f"start_{name}")
                for name in Point._fields
            ),
            *(
                F.max_by(name, "received_at").alias(f"end_{name}")
                for name in Point._fields
            ),
            F.count("*").alias("fix_count"),
            F.sum(F.when(F.col("continues"), F.col("step_nm"))).alias("distance_nm"),
            F.avg("speed_knots").alias("avg_speed_knots"),
        )
        .filter(F.col("fix_count") > 1)
        .drop("run")
    )


def find_stops(
    fixes: DataFrame, min_duration_seconds: int = MIN_STOP_SECONDS
) -> DataFrame:
    """Return stationary runs lasting at least `min_duration_seconds`, each located at its first fix."""
    return (
        sessionize_by_motion(fixes)
        .filter(~F.col("moving"))
        .groupBy("mmsi", "run")
        .agg(
            F.min("received_at").alias("arrived_at"),
            F.max("received_at").alias("departed_at"),
            *(F.min_by(name, "received_at").alias(name) for name in Point._fields),
            F.count("*").alias("fix_count"),
            (
                2 * F.count_if(F.col("navigation_status") == STATUS_AT_ANCHOR)
                > F.count("*")
            ).alias("at_anchor"),
        )
        .filter(
            seconds_between(F.col("arrived_at"), F.col("departed_at"))
            >= min_duration_seconds
        )
        .drop("run")
    )


def find_reporting_gaps(
    fixes: DataFrame, threshold_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return gaps longer than `threshold_seconds` between a vessel's fixes, with the distance across each."""
    return (
        with_steps(fixes)
        .filter(F.col("step_seconds") > threshold_seconds)
        .selectExpr(
            "mmsi",
            "previous.received_at AS silent_from",
            "received_at AS silent_to",
            "step_seconds AS gap_seconds",
            "previous.latitude AS last_latitude",
            "previous.longitude AS last_longitude",
            "step_nm AS distance_nm",
        )
    )


def find_region_visits(fixes: DataFrame) -> DataFrame:
    """Group consecutive fixes in one region into visits, ignoring reporting gaps, and add the previous region."""
    with_region = with_previous(
        fixes.withColumn("region", coastal_region(Point.of())),
        ["mmsi"],
        "received_at",
        "region",
    )
    is_same_region = F.col("region") == F.col("previous.region")
    visits = with_run_id(
        with_region, ["mmsi"], "received_at", is_same_region
    ).withColumn("came_from", F.when(~is_same_region, F.col("previous.region")))
    return (
        visits.groupBy("mmsi", "run")
        .agg(
            F.min("received_at").alias("entered_at"),
            F.max("received_at").alias("last_seen_at"),
            F.max("region").alias("region"),
            F.max("came_from").alias("previous_region"),
            F.count("*").alias("fix_count"),
        )
        .drop("run")
    )


def resample(
    fixes: DataFrame, interval_seconds: int = RESAMPLE_INTERVAL_SECONDS
) -> DataFrame:
    """Resample positions to a fixed interval using linear interpolation.

    Each fix emits the samples after the previous fix, up to and including its own timestamp.
    Reporting gaps are not filled.
    """
    epoch_fixes = fixes.select(
        "mmsi", *Point._fields, epoch_seconds(F.col("received_at")).alias("second")
    )
    fix_ts = F.col("second")
    prev_ts = F.col("previous.second")
    sample_ts = F.col("tick") * interval_seconds
    lower_bound = F.when(fix_ts - prev_ts <= MAX_GAP_SECONDS, prev_ts).otherwise(
        fix_ts - 1
    )
    first_tick = F.floor(lower_bound / interval_seconds) + 1
    last_tick = F.floor(fix_ts / interval_seconds)
    samples = with_previous(epoch_fixes, ["mmsi"], "second", *Point._fields).withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )

    start = Point.of("previous.")
    end = Point.of()
    fraction = (sample_ts - prev_ts) / (fix_ts - prev_ts)
    interpolated = Point(
        start.latitude + (end.latitude - start.latitude) * fraction,
        wrap_degrees(
            start.longitude + wrap_degrees(end.longitude - start.longitude) * fraction
        ),
    )
    return samples.select(
        "mmsi",
        from_epoch_seconds(sample_ts).alias("mark_time"),
        *(
            F.when(sample_ts == fix_ts, observed).otherwise(estimated).alias(name)
            for name, observed, estimated in zip(Point._fields, end, interpolated)
        ),
        (sample_ts != fix_ts).alias("interpolated"),
    )


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, time under way and maximum speed for each vessel."""
    return summarise_days(read_fixes(spark, data_dir))


def voyage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vessel's track into voyages."""
    return find_voyages(read_fixes(spark, data_dir))


def port_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vessels were stationary, at berth or at anchor."""
    return find_stops(read_fixes(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each vessel's position reports."""
    return find_reporting_gaps(read_fixes(spark, data_dir))


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vessel's visits to the coastal regions."""
    return find_region_visits(read_fixes(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track to ten-minute intervals, interpolating between fixes."""
    return resample(read_fixes(spark, data_dir))
