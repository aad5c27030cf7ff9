"""Port congestion metrics.

A *port* is a cluster from `traffic.find_anchorages`, identified by its lowest cell, and a *call* is a stop
that began in it. Calls are aggregated per second before sorting, so the window partition for even the
busiest port and day has at most 86,400 rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import find_stops
from wakeline.analytics.traffic import ANCHORAGE_CELLS_PER_DEGREE, find_anchorages
from wakeline.functions.geo import Point, grid_cell
from wakeline.functions.times import seconds_between
from wakeline.operators.combining import null_safe_join
from wakeline.plans.staging import read_fixes
from wakeline.session import materialize

PORT_DAY_KEYS = ["port_lat", "port_lon", "port_date"]


def find_port_calls(
    fixes: DataFrame, cells_per_degree: int = ANCHORAGE_CELLS_PER_DEGREE
) -> DataFrame:
    """Return the stops that began in a port, with their `port_lat` and `port_lon`."""
    cell_keys = ["cell_lat", "cell_lon"]
    anchorages = find_anchorages(fixes, cells_per_degree)
    ports = anchorages.selectExpr(
        *cell_keys, "cluster_lat AS port_lat", "cluster_lon AS port_lon"
    )
    stops = find_stops(fixes).select("*", *grid_cell(Point.of(), cells_per_degree))
    return null_safe_join(stops, ports, cell_keys).drop(*cell_keys)


def _split_calls_by_day(calls: DataFrame) -> DataFrame:
    """Split each call at midnight into daily stays covering the half-open interval [`since`, `until`)."""
    day = F.col("port_date")
    daily_calls = calls.withColumn(
        "port_date",
        F.explode(F.sequence(F.to_date("arrived_at"), F.to_date("departed_at"))),
    )
    bounds = {
        "since": F.greatest("arrived_at", day.cast("timestamp_ntz")),
        "until": F.least("departed_at", F.date_add(day, 1).cast("timestamp_ntz")),
    }
    return daily_calls.withColumns(bounds).filter(F.col("since") < F.col("until"))


def _compute_peak_occupancy(stays: DataFrame) -> DataFrame:
    """Return the peak number of concurrent vessels per port and day, and when it was first reached."""
    events = stays.selectExpr(
        *PORT_DAY_KEYS, "stack(2, since, 1, until, -1) AS (instant, change)"
    )
    deltas = events.groupBy(*PORT_DAY_KEYS, "instant").agg(
        F.sum("change").alias("change")
    )
    occupancy = deltas.withColumn(
        "present",
        F.sum("change").over(Window.partitionBy(*PORT_DAY_KEYS).orderBy("instant")),
    )
    return occupancy.groupBy(*PORT_DAY_KEYS).agg(
        F.max("present").alias("peak_vessels"),
        F.min_by("instant", F.struct(-F.col("present"), "instant")).alias("peak_at"),
    )


def compute_daily_congestion(calls: DataFrame) -> DataFrame:
    """Aggregate arrivals, vessels, seconds at anchor and at berth, and peak occupancy per occupied port and day.

    A call counts towards every day it overlaps. A departure and an arrival at the same instant do not overlap.
    """
    stays = _split_calls_by_day(calls)
    seconds = seconds_between(F.col("since"), F.col("until"))
    totals = stays.groupBy(*PORT_DAY_KEYS).agg(
        F.count_if(F.col("since") == F.col("arrived_at")).alias("arrival_count"),
        F.count_distinct("mmsi").alias("vessel_count"),
        F.sum(F.when(F.col("at_anchor"), seconds).otherwise(0)).alias("anchor_seconds"),
        F.sum(F.when(F.col("at_anchor"), 0).otherwise(seconds)).alias("berth_seconds"),
    )
    return totals.join(_compute_peak_occupancy(stays), PORT_DAY_KEYS)


def port_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily congestion per port: arrivals, time at anchor and at berth, and peak occupancy."""
    return compute_daily_congestion(
        materialize(find_port_calls(read_fixes(spark, data_dir)))
    )
