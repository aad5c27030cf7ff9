"""Row numbering, pagination and window operations for sequences too large for one task.

A window partitioned by key sorts all rows of that key in one task. This module range-partitions the rows
into blocks of bounded size, so a hot key spans many blocks. Windows run within each block, and per-block
summary rows carry values across block boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.selection import top_k
from wakeline.session import MAX_PARTITIONS, materialize

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 250_000

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1

# Pages that end within this many rows use top-K instead of a full sort.
SHALLOW_PAGE_ROWS = 100_000


def number_rows(
    rows: DataFrame, order_by: Sequence[Column], row_number_col: str
) -> DataFrame:
    """Sort the rows and number them from 1, without gaps, in a leading column.

    `order_by` must have no ties. The sorted partitions are materialized because their range boundaries
    are sampled and could change on recomputation. One count per partition is collected to the driver.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    indexed_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {BLOCK_COLUMN: F.spark_partition_id(), "_row": row_index}
        )
    )
    block_sizes = dict(indexed_df.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (
            block_sizes.get(block_id, 0)
            for block_id in range(max(block_sizes, default=0))
        ),
        initial=1,
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return indexed_df.select(
        (F.get(offset_array, F.col(BLOCK_COLUMN)) + F.col("_row")).alias(
            row_number_col
        ),
        *rows.columns,
    )


def paginate(
    rows: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    offset: int,
    row_number_col: str,
) -> DataFrame:
    """Return one page of the sorted rows with their global row numbers."""
    if offset < 0:
        raise ValueError(f"offset must not be negative, not {offset}")
    end = offset + limit
    numbered_df = (
        top_k(rows, order_by, end, row_number_col)
        if end <= SHALLOW_PAGE_ROWS
        else number_rows(rows, order_by, row_number_col)
    )
    return numbered_df.withColumn(
        row_number_col, F.col(row_number_col).cast("bigint")
    ).filter(F.col(row_number_col).between(offset + 1, end))


def split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Assign each row a block ID for `with_window_values`, materialized so that it is stable across retries.

    The block count grows with the input to keep block size bounded. Duplicate rows land in the same block,
    where `distinct` removes them.
    """
    num_blocks = min(math.ceil(rows.count() / ROWS_PER_BLOCK), MAX_PARTITIONS)
    if num_blocks > 1:
        partitioned_df = rows.repartitionByRange(
            max(num_blocks, rows.sparkSession.sparkContext.defaultParallelism),
            *keys,
            *order_by,
        )
    else:
        partitioned_df = rows.repartitionByRange(*keys, *order_by)
    return materialize(
        (partitioned_df.distinct() if distinct else partitioned_df).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def with_window_values(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add previous and next non-null values, a row number and a row count within each key.

    `blocks_df` is the result of `split_into_blocks`, or any subset of its rows. Keys must not be null and
    `order_by` must be unique within a key. Each column named in `before` gets the last non-null value of
    its expression among the preceding rows; each in `after` gets the first among the following rows.
    `position` is the 1-based row number within the key and `sequence_length` is the key's row count.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    sort_key = F.struct(*order_by)

    def preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], direction
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_aggs = [F.count("*").alias("_rows")]
    carry_cols = [
        F.coalesce(
            F.sum("_rows").over(preceding_window(keys, [BLOCK_COLUMN], F.asc)), F.lit(0)
        ).alias("_carried_position"),
        F.sum("_rows")
        .over(Window.partitionBy(*keys))
        .alias("_carried_sequence_length"),
    ]
    output_cols = {
        "position": F.col("_carried_position")
        + F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order_by)),
        "sequence_length": F.col("_carried_sequence_length"),
    }
    for expressions, direction, boundary_agg in (
        (before, F.asc, F.max_by),
        (after, F.desc, F.min_by),
    ):
        for name, value in (expressions or {}).items():
            carry_name = f"_carried_{name}"
            block_aggs.append(
                boundary_agg(value, F.when(value.isNotNull(), sort_key)).alias(
                    carry_name
                )
            )
            carry_cols.append(
                F.last(carry_name, ignorenulls=True)
                .over(preceding_window(keys, [BLOCK_COLUMN], direction))
                .alias(carry_name)
            )
            in_block_value = F.last(value, ignorenulls=True).over(
                preceding_window(block_keys, order_by, direction)
            )
            output_cols[name] = F.coalesce(in_block_value, F.col(carry_name))

    carry_df = (
        blocks_df.groupBy(*block_keys).agg(*block_aggs).select(*block_keys, *carry_cols)
    )
    # Set the partition count explicitly: sorted rows compress well, so Spark would coalesce many blocks into one task.
    num_partitions = max(blocks_df.rdd.getNumPartitions(), 1)
    joined_df = blocks_df.repartition(num_partitions, *block_keys).join(
        carry_df.repartition(num_partitions, *block_keys), block_keys, "left"
    )
    return joined_df.withColumns(output_cols).drop(
        *(f"_carried_{name}" for name in output_cols)
    )
