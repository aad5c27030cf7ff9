"""Predict the time until a vessel under way reaches its next berth or anchorage.

Each fix yields lookup keys: its reported destination, and its grid cell and course sector at several
resolutions. The model is a lookup table from each key (`clue`) to its most frequent destination (`goal_*`)
in the training voyages. Scoring picks a destination by confidence and alignment with the course, then divides
distance by speed and multiplies by the median detour factor. Fixes with no usable key fall back to the median
remaining time. The table is aggregated and joined in Spark, so it scales to any number of ports and lanes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import (
    MAX_GAP_SECONDS,
    MIN_STOP_SECONDS,
    sessionize_by_motion,
)
from wakeline.functions.geo import Point, bearing_degrees, great_circle_nm, grid_cell
from wakeline.functions.marine import is_known_course
from wakeline.functions.text import none_if_blank, upper_ascii
from wakeline.functions.times import HOUR, MINUTE, epoch_seconds, seconds_between
from wakeline.models.training import apply_model, is_held_out
from wakeline.operators.combining import null_safe_join
from wakeline.operators.ranking import group_quantiles
from wakeline.operators.selection import first_per_key
from wakeline.plans.staging import read_fixes
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse

# Grid resolutions for the lane keys: (cells per degree, course sector width in degrees).
LANE_GRIDS = ((16, 30), (4, 45), (1, 90))
DESTINATION_CELLS_PER_DEGREE = 4
# Smoothing pseudocounts added to each key's voyage total. A reported destination needs less evidence than a lane.
DESTINATION_DOUBT, LANE_DOUBT = 0.1, 1.0
# Ignore a key if its estimate exceeds its longest remaining time in training by more than this margin.
REACH_MARGIN_MINUTES = 120
LOOKBACK_SECONDS = 30 * MINUTE
# Lower bound on speed as a fraction of the route's mean. Slower vessels are manoeuvring and will speed up.
MIN_SPEED_RATIO = 0.6
MINUTES_PER_HOUR = HOUR / MINUTE


def arrival_examples(fixes: DataFrame) -> DataFrame:
    """Return all fixes of voyages followed by a stop within 30 minutes. Only the `stop` column uses future data."""
    timestamp = F.col("received_at")
    run_window = Window.partitionBy("mmsi", "run")
    lookback = run_window.orderBy(epoch_seconds(timestamp)).rangeBetween(
        -LOOKBACK_SECONDS, 0
    )
    runs = sessionize_by_motion(fixes).withColumns(
        {
            "began": F.min(timestamp).over(run_window),
            "ended": F.max(timestamp).over(run_window),
            "knots": F.avg("speed_knots").over(lookback),
        }
    )
    run_start = F.col("began")
    run_end = F.col("ended")
    is_arrival = (
        ~F.col("moving")
        & (timestamp == run_start)
        & (seconds_between(run_start, run_end) >= MIN_STOP_SECONDS)
    )
    stop = F.when(is_arrival, F.struct(timestamp.alias("arrived_at"), *Point._fields))
    lookahead = (
        Window.partitionBy("mmsi")
        .orderBy(timestamp.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_in_stop = seconds_between(run_end, F.col("stop.arrived_at")) <= MAX_GAP_SECONDS
    return (
        runs.withColumn("stop", F.last(stop, ignorenulls=True).over(lookahead))
        .filter(F.col("moving") & (run_start < run_end) & ends_in_stop)
        .select(
            "mmsi",
            "received_at",
            *Point._fields,
            "course",
            "knots",
            "destination",
            "stop",
        )
    )


def _with_lookup_keys(examples: DataFrame) -> DataFrame:
    """Explode examples by lookup key (`clue`) with its pseudocount (`doubt`). Unknown courses get their own sector."""

    def build_key(text: Column, pseudocount: float) -> Column:
        return F.when(
            text.isNotNull(),
            F.struct(F.xxhash64(text).alias("clue"), F.lit(pseudocount).alias("doubt")),
        )

    def encode_lane(cells_per_degree: int, sector_degrees: int) -> Column:
        sector = F.when(
            is_known_course(F.col("course")), F.floor(F.col("course") / sector_degrees)
        )
        return F.concat_ws(
            " ",
            F.lit(f"lane {cells_per_degree}"),
            *grid_cell(Point.of(), cells_per_degree),
            sector,
        )

    destination_key = build_key(
        upper_ascii(none_if_blank(F.col("destination"))), DESTINATION_DOUBT
    )
    lookup_keys = F.array(
        destination_key,
        *(build_key(encode_lane(*grid), LANE_DOUBT) for grid in LANE_GRIDS),
    )
    return examples.select("*", F.inline(F.array_compact(lookup_keys)))


def _learn_destinations(examples: DataFrame) -> DataFrame:
    """Return each key's most frequent destination with its smoothed `share`, mean speed and maximum remaining time."""
    cell_cols = ["cell_lat", "cell_lon"]
    keyed_df = _with_lookup_keys(examples).select(
        "*", *grid_cell(Point.of("stop."), DESTINATION_CELLS_PER_DEGREE)
    )
    voyages = keyed_df.groupBy("clue", "doubt", *cell_cols, "mmsi", "stop").agg(
        F.max("minutes").alias("minutes"), F.avg("knots").alias("knots")
    )
    destination_stats = voyages.groupBy("clue", "doubt", *cell_cols).agg(
        F.count("*").alias("votes"),
        *(F.avg(f"stop.{name}").alias(f"goal_{name}") for name in Point._fields),
        F.max("minutes").alias("longest_minutes"),
        F.avg("knots").alias("usual_knots"),
    )
    # Window partitions are bounded: each key has at most one row per grid cell, regardless of vessel count.
    share = F.col("votes") / (
        F.sum("votes").over(Window.partitionBy("clue")) + F.col("doubt")
    )
    destinations = first_per_key(
        destination_stats.withColumn("share", share),
        ["clue"],
        [F.desc("votes"), *cell_cols],
    )
    return destinations.drop("doubt", "votes", *cell_cols)


class ArrivalModel(NamedTuple):
    """A destination lookup table, and a two-row table of the median remaining `minutes` and `detour` factor."""

    goals: DataFrame
    medians: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "ArrivalModel":
        """Fit the model on the output of `arrival_examples`, which must be non-empty."""
        minutes = (
            seconds_between(F.col("received_at"), F.col("stop.arrived_at")) / MINUTE
        )
        distance_nm = great_circle_nm(Point.of(), Point.of("stop."))
        detour = F.try_divide(minutes / MINUTES_PER_HOUR * F.col("knots"), distance_nm)
        examples = examples.withColumns({"minutes": minutes, "detour": detour})
        metrics = examples.unpivot([], ["minutes", "detour"], "figure", "value")
        return cls(
            _learn_destinations(examples),
            group_quantiles(metrics, ["figure"], "value", {"median": 0.5}),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "ArrivalModel":
        """Load the most recently saved model."""
        return cls(*(warehouse.read(f"arrival_model_{field}") for field in cls._fields))

    def save(self, warehouse: Warehouse) -> "ArrivalModel":
        """Save the model and return the saved copy."""
        for field, df in self._asdict().items():
            warehouse.table(f"arrival_model_{field}").replace(df)
        return self.load(warehouse)

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a `prediction` column with the minutes to arrival. The `stop` column is not required."""
        medians = dict(self.medians.collect())
        destination = Point.of("goal_")
        course = F.col("course")
        distance_nm = great_circle_nm(Point.of(), destination)
        alignment = (
            1 + F.cos(F.radians(bearing_degrees(Point.of(), destination) - course))
        ) / 2
        knots = F.greatest("knots", MIN_SPEED_RATIO * F.col("usual_knots"))
        estimated_minutes = (
            medians.get("detour", 1.0) * MINUTES_PER_HOUR * distance_nm / knots
        )
        in_range = estimated_minutes <= F.col("longest_minutes") + REACH_MARGIN_MINUTES
        candidates = null_safe_join(
            _with_lookup_keys(examples), self.goals, ["clue"], "left"
        ).select(
            *examples.columns,
            F.when(
                in_range,
                F.col("share")
                * F.when(is_known_course(course), alignment).otherwise(1.0),
            ).alias("trust"),
            F.when(in_range, estimated_minutes)
            .otherwise(medians["minutes"])
            .alias("prediction"),
        )
        return first_per_key(
            candidates,
            ["mmsi", "received_at"],
            [F.desc_nulls_last("trust"), "prediction"],
        ).drop("trust")


def arrival_time_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the arrival model, then predict the minutes to arrival for held-out vessels."""
    examples = materialize(arrival_examples(read_fixes(spark, data_dir)))
    train_df = examples.filter(~is_held_out())
    model = (
        None
        if train_df.isEmpty()
        else ArrivalModel.fit(train_df).save(Warehouse(spark, warehouse_dir))
    )
    predictions = apply_model(model, examples.filter(is_held_out()))
    return predictions.select(
        "mmsi",
        "received_at",
        "stop.arrived_at",
        F.col("prediction").alias("predicted_minutes"),
    )
