"""Trigger configuration, checkpointing and execution of streaming queries.

Position reports can arrive hours or days late and must still be processed, so these jobs use no
watermark. Without one, Spark's state store never evicts keys, which is fine for one row per vessel
but not for one per minute or message. Jobs at those grains keep their state in the output table,
partitioned by hour, and each micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.times import time_bucket
from wakeline.operators.selection import latest_per_key
from wakeline.session import create_empty_df
from wakeline.sinks.warehouse import BaseTable, Warehouse
from wakeline.sources.tables import read_stream


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, a query processes all available data and then stops.

    With an `interval` such as "10 minutes" it runs until it is stopped. `files_per_batch` limits the
    size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream, applying the `files_per_batch` limit."""
        return read_stream(spark, data_dir, table_name, self.files_per_batch)

    def run(
        self, writer: DataStreamWriter, warehouse: Warehouse, checkpoint_name: str
    ) -> None:
        """Run a streaming query until it terminates, resuming from its checkpoint in the warehouse."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option(
                "checkpointLocation", warehouse.path("_checkpoints", checkpoint_name)
            )
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def maintain_table(
    table: BaseTable,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], object],
    warehouse: Warehouse,
    trigger: Pace,
) -> DataFrame:
    """Run `apply_batch` on each micro-batch of a stream and return the target table.

    Spark replays interrupted micro-batches, so `apply_batch` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: apply_batch(batch)
    )
    trigger.run(writer, warehouse, table.name)
    if not table.exists():
        # No data has arrived yet; apply an empty batch so readers get a table with the correct schema.
        apply_batch(create_empty_df(warehouse.spark, stream.schema))
    return table.read()


def maintain_latest_per_key(
    table_name: str,
    reports: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    trigger: Pace,
    partition_unit: str,
) -> DataFrame:
    """Upsert the latest report per key into a table, regardless of arrival order.

    A micro-batch rewrites every affected `day` or `hour` partition, so daily partitions suit only low-volume
    feeds or infrequent batches. `partition_unit` must not change after the table is created.
    """
    if partition_unit not in ("day", "hour"):
        raise ValueError(f"partition_unit must be day or hour, not {partition_unit}")
    table = warehouse.table(table_name, f"{partition_unit}_start")
    reports_with_partition = reports.withColumn(
        table.partition_by, time_bucket(F.col("received_at"), partition_unit)
    )
    keep_latest = partial(latest_per_key, keys=keys, versions=["received_at", "seq"])
    return maintain_table(
        table,
        reports_with_partition,
        partial(table.merge, resolve=keep_latest),
        warehouse,
        trigger,
    ).drop(table.partition_by)
