"""Aggregates shared by the marts and reports. All use partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.numbers import rounded_midpoint
from wakeline.operators.ranking import quantile_brackets
from wakeline.operators.selection import all_present, first_per_key


def count_distinct_vessels(
    where: str | None = None, vessel_col: str = "imo_number"
) -> Column:
    """Build an aggregate for the exact distinct vessel count, optionally filtered by the boolean column `where`."""
    return F.count_distinct(
        F.when(F.col(where), F.col(vessel_col)) if where else F.col(vessel_col)
    )


def most_frequent(value: Column, candidates: Iterable[str | int]) -> Column:
    """Build an aggregate for the mode among a few `candidates`: the lowest on a tie, or null if none occurs.

    Using one counter per candidate keeps the aggregation in whole-stage codegen, which `mode` does not support.
    """
    counts = (
        F.struct(
            F.count_if(value == candidate).alias("rows"),
            F.lit(-index).alias("place"),
            F.lit(candidate).alias("value"),
        )
        for index, candidate in enumerate(sorted(candidates))
    )
    top_candidate = F.array_max(F.array(*counts))
    return F.when(top_candidate["rows"] > 0, top_candidate["value"])


def group_mode(
    df: DataFrame, group_cols: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Return the mode of any column per group: the lowest value on a tie, or null if all values are null."""
    counts = df.groupBy(*group_cols, F.col(value_col).alias(alias)).agg(
        F.count("*").alias("_rows")
    )
    return first_per_key(
        counts, group_cols, [all_present(alias).desc(), F.desc("_rows"), alias]
    ).drop("_rows")


def group_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, scale: int, alias: str
) -> DataFrame:
    """Return the exact, rounded median per group with non-null values. Even counts average the middle two."""
    bounds = quantile_brackets(df, group_cols, value_col, {alias: 0.5})
    return bounds.withColumn(
        alias, rounded_midpoint(F.col(alias)["low"], F.col(alias)["high"], scale)
    )
