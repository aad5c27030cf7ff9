"""Lag and run detection (gaps and islands) for time series whose length is bounded by their date range.

These use plain windows partitioned by key, which suits series already downsampled to one row per minute
or hour, where key skew is limited. For data that has not been downsampled, use `operators.sequences`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, *columns: str
) -> DataFrame:
    """Add the struct `previous` with `time_col` and `columns` from the key's preceding row, or null if none."""
    return df.withColumn(
        "previous",
        F.lag(F.struct(time_col, *columns)).over(
            Window.partitionBy(*keys).orderBy(time_col)
        ),
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], time_col: str, continues_run: Column
) -> DataFrame:
    """Add `run`, a per-key id that increments at each row where `continues_run` is false or null."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(
        "run", F.count_if(~continues_run.eqNullSafe(True)).over(window)
    )
