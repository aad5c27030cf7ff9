"""Predict speed from vessel type, wave height and wind speed.

Weather reduces a vessel's calm-water speed proportionally, so the model is fitted on log speed.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.marine import (
    MAX_PLAUSIBLE_KNOTS,
    MIN_UNDER_WAY_KNOTS,
    is_under_way,
    ship_class,
)
from wakeline.models.categories import CategoryRegression, categories
from wakeline.models.training import apply_model, clamp, is_held_out
from wakeline.plans.marts import derive_voyages, with_design
from wakeline.plans.staging import stg_registry
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse

# Cap the weather features: larger values are likely forecast errors, and the fitted curve is unreliable there.
MAX_WAVE_HEIGHT_M = 15.0
MAX_WIND_SPEED_MS = 50.0

NUMERIC_FEATURES = ["waves", "waves_squared", "waves_on_bow", "wind", "wind_known"]


def build_speed_examples(voyages: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the features and label for each position under way with a known wave height."""
    type_code = F.col("ship_type_code")
    wind_speed = F.col("wind_speed_ms")
    wave_height = F.least("wave_height_m", F.lit(MAX_WAVE_HEIGHT_M))
    under_way_df = voyages.filter(
        is_under_way(F.col("speed_knots")) & (F.col("wave_height_m") >= 0)
    )
    return with_design(under_way_df, registry).select(
        "mmsi",
        "received_at",
        "wave_height_m",
        "speed_knots",
        categories(
            code=type_code,
            kind=F.coalesce(
                ship_class(type_code).cast("string"), F.col("ship_category")
            ),
            hull=F.col("hull_type"),
        ),
        wave_height.alias("waves"),
        (wave_height * wave_height).alias("waves_squared"),
        F.when(F.col("has_x_bow"), wave_height).otherwise(0.0).alias("waves_on_bow"),
        F.coalesce(clamp(wind_speed, 0.0, MAX_WIND_SPEED_MS), F.lit(0.0)).alias("wind"),
        wind_speed.isNotNull().cast("double").alias("wind_known"),
        F.log("speed_knots").alias("label"),
    )


def train_speed_model(examples: DataFrame) -> CategoryRegression | None:
    """Fit the speed model, or return None if there are no examples."""
    return (
        None
        if examples.isEmpty()
        else CategoryRegression.fit(examples, NUMERIC_FEATURES)
    )


def score_speed(model: CategoryRegression | None, examples: DataFrame) -> DataFrame:
    """Return the actual and predicted speed for each position."""
    knots = F.exp(
        clamp(
            F.col("prediction"),
            math.log(MIN_UNDER_WAY_KNOTS),
            math.log(MAX_PLAUSIBLE_KNOTS),
        )
    )
    return apply_model(model, examples).select(
        "mmsi",
        "received_at",
        "wave_height_m",
        "speed_knots",
        knots.alias("predicted_speed_knots"),
    )


def speed_in_weather_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the speed-in-weather model, then predict speeds for held-out vessels."""
    examples = materialize(
        build_speed_examples(
            derive_voyages(spark, data_dir), stg_registry(spark, data_dir)
        )
    )
    model = train_speed_model(examples.filter(~is_held_out()))
    return score_speed(
        model and model.save(Warehouse(spark, warehouse_dir), "speed"),
        examples.filter(is_held_out()),
    )
