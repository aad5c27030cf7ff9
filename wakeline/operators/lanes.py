"""Salted partitioning of positions, shared by downsampling, the weather join and date-partitioned writes.

Each salt value maps to one partition, which holds complete transmitter-hours from only a few days.
Operations keyed on `SALT_COLUMN` need no further shuffle, and writes produce few files per day.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import HOUR, time_bucket_index
from wakeline.session import MAX_PARTITIONS

SALT_COLUMN = "_lane"
ROWS_PER_SALT = 500_000


def _day_index() -> Column:
    return F.coalesce(time_bucket_index(F.col("received_at"), 24 * HOUR), F.lit(0))


@dataclass(frozen=True)
class Lanes:
    """A salting scheme with `count` partitions, where each day is spread over `per_day` of them."""

    count: int
    per_day: int

    @classmethod
    def fitting(cls, positions: DataFrame) -> "Lanes":
        """Size the partitioning from the total and peak daily row counts."""
        total_rows, peak_rows = (
            positions.groupBy(_day_index())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        parallelism = positions.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(math.ceil((total_rows or 0) / ROWS_PER_SALT), parallelism),
            MAX_PARTITIONS,
        )
        return cls(
            num_partitions,
            math.ceil(num_partitions * peak_rows / total_rows) if total_rows else 1,
        )

    def assign(self, positions: DataFrame) -> DataFrame:
        """Add `SALT_COLUMN` to each position. The salt varies by hour to spread out high-volume transmitters."""
        key_hash = F.xxhash64("mmsi", time_bucket_index(F.col("received_at"), HOUR))
        salt = F.pmod(
            _day_index() * self.per_day + F.pmod(key_hash, F.lit(self.per_day)),
            F.lit(self.count),
        )
        return positions.withColumn(SALT_COLUMN, salt.cast("int"))

    def move(self, df: DataFrame) -> DataFrame:
        """Repartition a salted DataFrame, using `SALT_COLUMN` as the partition id."""
        return df.repartitionById(self.count, F.col(SALT_COLUMN))

    def deal(self, positions: DataFrame) -> DataFrame:
        """Salt and repartition positions, sorting by track first to improve shuffle compression."""
        return self.move(
            self.assign(positions).sortWithinPartitions(
                F.xxhash64("mmsi"), "received_at"
            )
        )
