"""Exact ranks and quantiles within groups of any size.

`percent_rank` and `median` sort or hold a whole group in one task. Here equal values are counted
ahead of the shuffle, the distinct values are cut into narrow bands by magnitude, and each band is
sorted on its own. Only the bands' totals meet, and their number is fixed by the range of a double.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.combining import null_safe_join

BANDS_PER_DOUBLING = 512
# The binary logarithm of every positive double lies above this.
LOWEST_EXPONENT = -1100


def _band(value: Column) -> Column:
    """A band number that never falls as the value rises; null and NaN are in the top band."""
    number = F.coalesce(F.nanvl(value, F.lit(math.inf)), F.lit(math.inf))
    magnitude = F.coalesce(F.log2(F.abs(number)) - LOWEST_EXPONENT, F.lit(0.0))
    return F.floor(F.signum(number) * magnitude * BANDS_PER_DOUBLING)


def with_running_totals(
    counts: DataFrame, group: Sequence[str], value: str, amounts: Sequence[str]
) -> DataFrame:
    """Add for each amount `<amount>_below`, its sum over the group's lower values, and `<amount>_total`.

    `counts` has one row per group and value. Null is a group value, and as a value it sorts last.
    """
    # A struct key compares null fields as equal and, unlike `<=>`, lets the join reuse the window's shuffle.
    banded = counts.select(
        F.struct(*group).alias("_group"),
        _band(F.col(value)).alias("_band"),
        value,
        *amounts,
    )

    def before(window: WindowSpec, suffix: str) -> list[Column]:
        return [
            (F.sum(name).over(window) - F.col(name)).alias(f"{name}_{suffix}")
            for name in amounts
        ]

    whole_group = Window.partitionBy("_group")
    totals = [f"{name}_total" for name in amounts]
    bands = banded.groupBy("_group", "_band").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    bands = bands.select(
        "_group",
        "_band",
        *before(whole_group.orderBy("_band"), "in_lower_bands"),
        *(
            F.sum(name).over(whole_group).alias(total)
            for name, total in zip(amounts, totals)
        ),
    )

    up_to_value = Window.partitionBy("_group", "_band").orderBy(F.asc_nulls_last(value))
    within = banded.select("*", *before(up_to_value, "in_band"))
    below = (
        (F.col(f"{name}_in_lower_bands") + F.col(f"{name}_in_band")).alias(
            f"{name}_below"
        )
        for name in amounts
    )
    return within.join(bands, ["_group", "_band"]).select(
        "_group.*", value, *below, *amounts, *totals
    )


def rank_distinct_values(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """One row per group and distinct value, with the value's place in the sorted group.

    `below` counts the rows with a lower value, `ties` those with this value and `group_size` all.
    Null is a group value, and as a value it sorts last.
    """
    ladder = with_running_totals(
        rows.groupBy(*group, value).agg(F.count("*").alias("ties")),
        group,
        value,
        ["ties"],
    )
    return ladder.withColumnsRenamed(
        {"ties_below": "below", "ties_total": "group_size"}
    )


def percent_rank(below: Column, group_size: Column) -> Column:
    """A rank in [0, 1]: the share of the other rows that are lower. A lone row has 0."""
    return below / F.greatest(group_size - 1, F.lit(1))


def with_percent_rank(
    rows: DataFrame, group: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each row's percent rank by `value` within its group. Null values tie last and count."""
    valued = rows.withColumn("_value", value)
    ranks = rank_distinct_values(valued, group, "_value").select(
        *group, "_value", percent_rank(F.col("below"), F.col("group_size")).alias(name)
    )
    return null_safe_join(valued, ranks, [*group, "_value"], "left").drop("_value")


def quantile_brackets(
    rows: DataFrame, group: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """One row per group, with a struct `(low, high, fraction)` for each named share.

    Among the n sorted non-null values, the quantile at index `share * (n - 1)` lies `fraction` of
    the way from `low` to `high`.
    """
    ladder = rank_distinct_values(rows.filter(F.col(value).isNotNull()), group, value)

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.col("below") <= index) & (index < F.col("below") + F.col("ties")),
                F.col(value),
            )
        )

    def bracket(share: float) -> Column:
        index = (F.col("group_size") - 1) * share
        return F.struct(
            value_at(F.floor(index)).alias("low"),
            value_at(F.ceil(index)).alias("high"),
            F.max(index % 1).alias("fraction"),
        )

    return ladder.groupBy(*group).agg(
        *(bracket(share).alias(name) for name, share in shares.items())
    )


def group_quantiles(
    rows: DataFrame, group: Sequence[str], value: str, shares: Mapping[str, float]
) -> DataFrame:
    """One row per group with its exact, linearly interpolated quantiles under the given names."""

    def interpolated(bracket: Column) -> Column:
        between = (
            bracket["low"] + (bracket["high"] - bracket["low"]) * bracket["fraction"]
        )
        return F.when(bracket["low"] == bracket["high"], bracket["low"]).otherwise(
            between
        )

    brackets = quantile_brackets(rows, group, value, shares)
    return brackets.select(
        *group, *(interpolated(F.col(name)).alias(name) for name in shares)
    )
