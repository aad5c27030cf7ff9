"""Helpers for unions by column name and for joining rows to their group aggregates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(
    summary: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a summary and add a broadcast hint if its measured size is at most `max_bytes`.

    Spark overestimates the size of a large table's aggregate, and has already shuffled the other side of
    the join by the time runtime statistics are available. Larger summaries use a regular shuffle join.
    """
    materialized = materialize(summary)
    (size_bytes,) = materialized.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return F.broadcast(materialized) if (size_bytes or 0) <= max_bytes else materialized


def null_safe_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant inner or left join that treats null keys as equal, as `groupBy` does.

    A plain join to an aggregate on its grouping keys reuses the aggregate's shuffle, and adaptive query
    execution (AQE) cannot split a skewed partition in such a plan. Null-safe keys give each side its own
    shuffle, so AQE can measure both and either broadcast the summary or split the skewed partition.
    """
    renamed = summary.withColumnsRenamed({key: f"_summary_{key}" for key in keys})
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_summary_{key}")) for key in keys]
    return df.join(renamed, join_conditions, how).drop(
        *(f"_summary_{key}" for key in keys)
    )
