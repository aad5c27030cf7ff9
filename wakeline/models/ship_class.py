"""Infer ship class from motion features for vessels that do not broadcast one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.tracks import is_valid_leg, with_steps
from wakeline.functions.geo import wrap_degrees
from wakeline.functions.marine import (
    STATUS_AT_ANCHOR,
    STATUS_MOORED,
    is_known_course,
    is_stationary,
    is_under_way,
    ship_class,
)
from wakeline.models.training import apply_model, is_held_out, save_model
from wakeline.operators.aggregates import most_frequent
from wakeline.plans.staging import read_fixes
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse

MIN_FIXES = 20
SHIP_CLASSES = range(1, 10)
# Sentinel for missing features; decision trees can split it off from all valid values.
MISSING_FEATURE_VALUE = -1.0


def _motion_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that compute motion-only features from a vessel's steps."""
    speed = F.col("speed_knots")
    status = F.col("navigation_status")
    cruising_speed = F.when(is_under_way(speed), speed)
    is_usable_leg = (
        is_valid_leg()
        & is_under_way(speed)
        & is_known_course(F.col("course"))
        & is_known_course(F.col("previous.course"))
    )
    return {
        "mean_knots": F.avg(cruising_speed),
        "knots_spread": F.stddev_pop(cruising_speed),
        "top_knots": F.max(cruising_speed),
        "still_share": F.avg(is_stationary(speed).cast("int")),
        "anchored_share": F.avg((status == STATUS_AT_ANCHOR).cast("int")),
        "moored_share": F.avg((status == STATUS_MOORED).cast("int")),
        "mean_turn": F.avg(
            F.when(
                is_usable_leg,
                F.abs(wrap_degrees(F.col("course") - F.col("previous.course"))),
            )
        ),
        "mean_leg_nm": F.avg(F.when(is_usable_leg, F.col("step_nm"))),
    }


def build_motion_features(fixes: DataFrame) -> DataFrame:
    """Return the motion features and most frequently reported class, if any, for each vessel with enough fixes."""
    features = (
        F.coalesce(expr, F.lit(MISSING_FEATURE_VALUE)).alias(name)
        for name, expr in _motion_aggregates().items()
    )
    return (
        with_steps(
            fixes.withColumn("ship_class", ship_class(F.col("ship_type"))), "course"
        )
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("fixes"),
            most_frequent(F.col("ship_class"), SHIP_CLASSES).alias("reported_class"),
            *features,
        )
        .filter(F.col("fixes") >= MIN_FIXES)
    )


def train_class_model(vessels: DataFrame) -> PipelineModel | None:
    """Fit a random forest with balanced class weights so that cargo ships do not dominate."""
    class_counts = dict(vessels.groupBy("reported_class").count().collect())
    if not class_counts:
        return None
    mean_count = sum(class_counts.values()) / len(class_counts)
    weights = (
        F.when(F.col("reported_class") == label, mean_count / count)
        for label, count in class_counts.items()
    )
    classifier = RandomForestClassifier(
        labelCol="reported_class",
        weightCol="weight",
        numTrees=40,
        maxDepth=5,
        minInstancesPerNode=5,
        seed=1,
    )
    assembler = VectorAssembler(
        inputCols=list(_motion_aggregates()), outputCol="features"
    )
    return Pipeline(stages=[assembler, classifier]).fit(
        vessels.withColumn("weight", F.coalesce(*weights))
    )


def score_class(model: PipelineModel | None, vessels: DataFrame) -> DataFrame:
    """Return the reported and predicted class for each vessel."""
    predicted_class = F.col("prediction").cast("int").alias("predicted_class")
    return apply_model(model, vessels).select("mmsi", "reported_class", predicted_class)


def ship_class_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the classifier on labelled vessels, then score the unlabelled and held-out ones."""
    vessels = materialize(build_motion_features(read_fixes(spark, data_dir)))
    is_train = F.col("reported_class").isNotNull() & ~is_held_out()
    model = save_model(
        train_class_model(vessels.filter(is_train)),
        Warehouse(spark, warehouse_dir),
        "ship_class",
    )
    return score_class(model, vessels.filter(~is_train))
