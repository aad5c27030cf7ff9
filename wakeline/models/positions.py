"""Forecast a moving vessel's position 20 to 40 minutes ahead.

Dead reckoning propagates all the noise in a single reported speed and course. The model learns how to
weight that report against the vessel's recent average, and predicts the mean velocity up to the target
time as along-track (`ahead`) and cross-track (`aside`, positive to starboard) components.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, bearing_degrees, great_circle_nm, travel
from wakeline.functions.marine import is_known_course, is_under_way
from wakeline.functions.times import HOUR, MINUTE, epoch_seconds
from wakeline.models.training import apply_model, is_held_out, least_squares, save_model
from wakeline.plans.staging import read_fixes
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse

HORIZON_SECONDS = (20 * MINUTE, 40 * MINUTE)
LOOKBACK_SECONDS = 15 * MINUTE
# Ignore the recent mean velocity if it is off the current one by more than this fraction: it predates a manoeuvre.
STEADY_TOLERANCE = 0.2
# Examples that deviate from dead reckoning by this fraction of their speed (due to a turn, a stop or a bad fix)
# get half weight, and much larger outliers get almost none.
DRIFT_THRESHOLD = 0.1

NUMERIC_FEATURES = ["speed_knots", "recent_ahead", "recent_aside"]
VELOCITY_COMPONENTS = ["ahead", "aside"]


def _project_onto_course(north: Column, east: Column) -> tuple[Column, Column]:
    """Decompose a velocity into components along and to starboard of the reported course."""
    course = F.radians("course")
    return north * F.cos(course) + east * F.sin(course), east * F.cos(
        course
    ) - north * F.sin(course)


def build_forecast_examples(fixes: DataFrame) -> DataFrame:
    """Build one example per fix under way with a known course and a later fix within the horizon.

    Features use no future data.
    """
    speed = F.col("speed_knots")
    course = F.radians("course")
    has_velocity = is_under_way(speed) & is_known_course(F.col("course"))
    track_window = Window.partitionBy("mmsi").orderBy("second")
    lookback = track_window.rangeBetween(-LOOKBACK_SECONDS, 0)
    horizon = track_window.rangeBetween(*HORIZON_SECONDS)
    windowed_df = fixes.withColumn(
        "second", epoch_seconds(F.col("received_at"))
    ).withColumns(
        {
            "target": F.first(F.struct("received_at", "second", *Point._fields)).over(
                horizon
            ),
            "recent_north": F.avg(F.when(has_velocity, speed * F.cos(course))).over(
                lookback
            ),
            "recent_east": F.avg(F.when(has_velocity, speed * F.sin(course))).over(
                lookback
            ),
        }
    )

    recent_along_track, recent_cross_track = _project_onto_course(
        F.col("recent_north"), F.col("recent_east")
    )
    is_steady = (
        F.hypot(recent_along_track - speed, recent_cross_track)
        <= STEADY_TOLERANCE * speed
    )
    hours = (F.col("target.second") - F.col("second")) / HOUR
    speed_made_good = great_circle_nm(Point.of(), Point.of("target.")) / hours
    relative_bearing = (
        F.radians(bearing_degrees(Point.of(), Point.of("target."))) - course
    )
    return windowed_df.filter(has_velocity & F.col("target").isNotNull()).select(
        "mmsi",
        "received_at",
        F.col("target.received_at").alias("target_time"),
        *Point._fields,
        "speed_knots",
        "course",
        hours.alias("hours"),
        F.when(is_steady, recent_along_track).otherwise(speed).alias("recent_ahead"),
        F.when(is_steady, recent_cross_track).otherwise(0.0).alias("recent_aside"),
        (speed_made_good * F.cos(relative_bearing)).alias("true_ahead"),
        (speed_made_good * F.sin(relative_bearing)).alias("true_aside"),
    )


def train_position_model(examples: DataFrame) -> PipelineModel | None:
    """Fit one regression per velocity component, or return None if there are no examples."""
    if examples.isEmpty():
        return None
    drift = F.hypot(F.col("true_ahead") - F.col("speed_knots"), "true_aside") / (
        DRIFT_THRESHOLD * F.col("speed_knots")
    )
    regressors = [
        least_squares(labelCol=f"true_{axis}", predictionCol=axis, weightCol="weight")
        for axis in VELOCITY_COMPONENTS
    ]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features"),
            *regressors,
        ]
    )
    return pipeline.fit(examples.withColumn("weight", 1 / (1 + F.pow(drift, 4))))


def score_positions(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Extrapolate each example's position to its target time using the predicted velocity."""
    bearing = F.col("course") + F.degrees(F.atan2("aside", "ahead"))
    position = travel(Point.of(), bearing, F.hypot("ahead", "aside") * F.col("hours"))
    return apply_model(model, examples, VELOCITY_COMPONENTS).select(
        "mmsi",
        "received_at",
        "target_time",
        position.latitude.alias("predicted_latitude"),
        position.longitude.alias("predicted_longitude"),
    )


def position_forecast_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the short-term motion model, then predict positions for held-out vessels."""
    examples = materialize(build_forecast_examples(read_fixes(spark, data_dir)))
    trained_model = train_position_model(examples.filter(~is_held_out()))
    model = save_model(trained_model, Warehouse(spark, warehouse_dir), "position")
    return score_positions(model, examples.filter(is_held_out()))
