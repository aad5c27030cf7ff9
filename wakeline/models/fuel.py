"""Predict annual fuel consumption from a vessel's size, type, hull and activity.

Fuel per mile follows power laws in size and speed, so it is fitted with a log-log regression.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.models.categories import CategoryRegression, categories
from wakeline.models.training import apply_model, clamp
from wakeline.operators.selection import all_positive, all_present
from wakeline.plans.marts import with_design
from wakeline.plans.staging import stg_registry
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.tables import read_table

FIRST_SCORED_YEAR = 2023

# An annual mean speed outside this range is a reporting error. The default is imputed if no speed is plausible.
PLAUSIBLE_KNOTS = (2, 45)
DEFAULT_SPEED_KNOTS = 12.0
# Reports whose first-pass residual exceeds this, in log units, are heavily downweighted in the second pass.
RESIDUAL_THRESHOLD = 0.3
MAX_LOG_RATE = 30

NUMERIC_FEATURES = [
    "log_deadweight",
    "log_volume_ratio",
    "log_speed",
    "speed_known",
    "year",
]


def build_fuel_examples(raw_emissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the features and label for each valid report. To avoid target leakage, no feature uses fuel or CO2."""
    fuel = F.col("a_total_fuel_consumption_mt")
    distance = F.col("distance_travelled_nm")
    is_valid = all_present("imo_number", "reporting_period") & all_positive(
        "a_total_fuel_consumption_mt", "distance_travelled_nm", "deadweight_tonnes"
    )
    speed_candidates = F.col("average_speed_knots"), F.try_divide(
        distance, F.col("time_at_sea_hours")
    )
    speed = F.coalesce(
        *(F.when(knots.between(*PLAUSIBLE_KNOTS), knots) for knots in speed_candidates)
    )
    log_volume_ratio = F.log(F.col("gross_tonnage") / F.col("deadweight_tonnes"))
    return with_design(raw_emissions.filter(is_valid), registry).select(
        "imo_number",
        "reporting_period",
        distance,
        fuel.alias("actual_fuel_mt"),
        categories(type=F.col("ship_type"), hull=F.col("hull_type")),
        F.log("deadweight_tonnes").alias("log_deadweight"),
        F.coalesce(clamp(log_volume_ratio, -3.0, 3.0), F.lit(0.0)).alias(
            "log_volume_ratio"
        ),
        F.log(F.coalesce(speed, F.lit(DEFAULT_SPEED_KNOTS))).alias("log_speed"),
        speed.isNotNull().cast("double").alias("speed_known"),
        F.col("reporting_period").cast("double").alias("year"),
        (F.log(fuel) - F.log(distance)).alias("label"),
    )


def train_fuel_model(examples: DataFrame) -> CategoryRegression | None:
    """Fit in two passes, downweighting unit errors and other outliers in the second."""
    if examples.isEmpty():
        return None
    first_pass_df = materialize(
        CategoryRegression.fit(examples, NUMERIC_FEATURES).transform(examples)
    )
    residual = (F.col("label") - F.col("prediction")) / RESIDUAL_THRESHOLD
    return CategoryRegression.fit(
        first_pass_df, NUMERIC_FEATURES, weight=1 / (1 + residual * residual)
    )


def score_fuel(model: CategoryRegression | None, examples: DataFrame) -> DataFrame:
    """Return each report's actual and predicted fuel consumption for the distance travelled."""
    fuel_per_nm = F.exp(clamp(F.col("prediction"), -MAX_LOG_RATE, MAX_LOG_RATE))
    return apply_model(model, examples).select(
        "imo_number",
        "reporting_period",
        "distance_travelled_nm",
        "actual_fuel_mt",
        (fuel_per_nm * F.col("distance_travelled_nm")).alias("predicted_fuel_mt"),
    )


def fuel_consumption_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_scored_year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Train and save the fuel model on reports before `first_scored_year`, then score the remaining reports."""
    examples = materialize(
        build_fuel_examples(
            read_table(spark, data_dir, "raw_emissions"), stg_registry(spark, data_dir)
        )
    )
    is_scored = F.col("reporting_period") >= first_scored_year
    model = train_fuel_model(examples.filter(~is_scored))
    return score_fuel(
        model and model.save(Warehouse(spark, warehouse_dir), "fuel"),
        examples.filter(is_scored),
    )
