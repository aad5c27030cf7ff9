"""Row selection helpers: optional filters, top-N per key, sort orders and top-K for pagination."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark applies the window group limit before the shuffle only for limits up to this threshold.
MAX_ROWS_PER_KEY = 1000


def require_between(name: str, value: int, min_value: int, max_value: int) -> None:
    """Raise ValueError if a parameter is outside its inclusive range."""
    if not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must be between {min_value} and {max_value}, not {value}"
        )


def _is_supplied(value: object) -> bool:
    return isinstance(value, bool) or bool(value)


def filter_optional(rows: DataFrame, **conditions: object) -> DataFrame:
    """Filter each named column by equality or by an inclusive `(low, high)` range.

    None, '' and 0 are ignored, including as range bounds; False is a valid filter value. Values are
    bound as literals and never interpolated into SQL.
    """
    for name, condition in conditions.items():
        comparisons = (
            zip((operator.ge, operator.le), condition)
            if isinstance(condition, tuple)
            else [(operator.eq, condition)]
        )
        for compare, value in comparisons:
            if _is_supplied(value):
                rows = rows.filter(compare(F.col(name), F.lit(value)))
    return rows


def filter_contains(rows: DataFrame, column: str, text: str | None) -> DataFrame:
    """Filter by a case-insensitive substring match on `column`; `%` and `_` are wildcards."""
    if not text:
        return rows
    return rows.filter(F.col(column).ilike("%" + text.replace("\\", "\\\\") + "%"))


def all_present(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the file scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def all_positive(*columns: str) -> Column:
    """Return a predicate that all columns are greater than zero."""
    return reduce(operator.and_, (F.col(name) > 0 for name in columns))


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle: each input task emits at most
    `limit` rows per key, so hot keys are pruned before they are shuffled.
    """
    require_between("limit", limit, 1, MAX_ROWS_PER_KEY)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value."""
    return top_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str | Column], versions: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by the `versions` columns descending with nulls last."""
    return first_per_key(rows, keys, [F.desc_nulls_last(name) for name in versions])


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys for reports, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort keys for reports, with nulls first."""
    return [F.desc_nulls_first(name) for name in columns]


def top_k(
    rows: DataFrame, order_by: Sequence[Column], limit: int, row_number_col: str
) -> DataFrame:
    """Return the first `limit` rows, numbered from 1 in a leading column. Each task keeps only its local top K."""
    top_df = rows.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col), "*"
    )
