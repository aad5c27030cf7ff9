"""Shared model utilities: the holdout split, linear regression, and model persistence."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.sinks.warehouse import Warehouse

# A small L2 penalty prevents rare or collinear features from making the normal equations singular.
RIDGE_PENALTY = 1e-4


class Model(Protocol):
    """Interface for a fitted model."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add the model's output columns."""


def is_held_out() -> Column:
    """Return whether a vessel is in the holdout set. Splitting by vessel prevents track leakage between sets."""
    return F.substring("mmsi", -1, 1).isin("0", "1")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def least_squares(**column_params: str) -> LinearRegression:
    """Create a linear regression that uses the single-pass normal equation solver."""
    return LinearRegression(solver="normal", regParam=RIDGE_PENALTY, **column_params)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(warehouse.path("_models", name))


def save_model(
    model: PipelineModel | None, warehouse: Warehouse, name: str
) -> PipelineModel | None:
    """Save a model and return the reloaded copy, so current and future scoring use the same artifact."""
    if model is None:
        return None
    model.write().overwrite().save(warehouse.path("_models", name))
    return load_model(warehouse, name)


def apply_model(
    model: Model | None, df: DataFrame, output_cols: Sequence[str] = ("prediction",)
) -> DataFrame:
    """Add the model's output columns, or null columns if there was no data to train a model on."""
    if model is None:
        return df.withColumns(
            {name: F.lit(None).cast("double") for name in output_cols}
        )
    return model.transform(df)
