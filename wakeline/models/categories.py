"""Linear regression on numeric features and target-encoded categorical features of any cardinality.

Instead of fitting a coefficient per category value, a lookup table stores how far the value's group means
of the label and numeric features deviate from the global means. Including these deviations as regressors
separates between-group from within-group effects (Mundlak 1978). The table is computed and joined
in Spark, so no category value is dropped and the regression itself stays small.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.text import clean_text
from wakeline.models.training import least_squares, load_model, save_model
from wakeline.operators.combining import broadcast_if_small
from wakeline.sinks.warehouse import Warehouse

# Pseudocount added to each category value, which shrinks rare values towards the global means.
SMOOTHING_ROWS = 0.25


def categories(**columns: Column) -> Column:
    """Build the `categories` struct with one trimmed, lowercased `name=value` token per argument."""
    tokens = (
        F.concat_ws("=", F.lit(name), F.lower(clean_text(column.cast("string")))).alias(
            name
        )
        for name, column in columns.items()
    )
    return F.struct(*tokens).alias("categories")


def _with_target_encodings(examples: DataFrame, deviations: DataFrame) -> DataFrame:
    """Add a `<category>_<measure>` column for each category and measure. Unseen values are encoded as 0."""
    for name in examples.schema["categories"].dataType.names:
        token_col, *encoding_cols = (
            f"{name}_{column}" for column in deviations.columns
        )
        examples = examples.join(
            deviations.toDF(token_col, *encoding_cols),
            F.col(f"categories.{name}") == F.col(token_col),
            "left",
        )
        examples = examples.drop(token_col).fillna(0.0, encoding_cols)
    return examples


class CategoryRegression(NamedTuple):
    """A target encoding table and the linear model fitted on the encoded features."""

    deviations: DataFrame
    linear: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        numeric_cols: Sequence[str],
        weight: Column | None = None,
    ) -> "CategoryRegression":
        """Regress `label` on `categories` and the numeric columns. `examples` must be non-empty."""
        measures, weight = ["label", *numeric_cols], (
            F.lit(1.0) if weight is None else weight
        )
        examples, weight = examples.select(
            "categories", *measures, weight.alias("weight")
        ), F.col("weight")
        global_means = examples.agg(
            *(F.sum(weight * F.col(name)) / F.sum(weight) for name in measures)
        ).first()
        smoothed_deviations = (
            (
                F.sum(weight * (F.col(name) - mean)) / (F.sum(weight) + SMOOTHING_ROWS)
            ).alias(name)
            for name, mean in zip(measures, global_means)
        )
        tokens = examples.withColumn("token", F.explode(F.array("categories.*")))
        deviations = broadcast_if_small(
            tokens.groupBy("token").agg(*smoothed_deviations)
        )

        encoded_df = _with_target_encodings(examples, deviations)
        feature_cols = [
            name
            for name in encoded_df.columns
            if name not in ("categories", "label", "weight")
        ]
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            least_squares(weightCol="weight"),
        ]
        return cls(deviations, Pipeline(stages=stages).fit(encoded_df))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "CategoryRegression":
        """Load the model most recently saved under `name`."""
        return cls(
            warehouse.read(f"{name}_model_categories"), load_model(warehouse, name)
        )

    def save(self, warehouse: Warehouse, name: str) -> "CategoryRegression":
        """Save the model and return the saved copy."""
        deviations = warehouse.table(f"{name}_model_categories").replace(
            self.deviations
        )
        return CategoryRegression(deviations, save_model(self.linear, warehouse, name))

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        predictions = self.linear.transform(
            _with_target_encodings(examples, self.deviations)
        )
        return predictions.select(*examples.columns, "prediction")
