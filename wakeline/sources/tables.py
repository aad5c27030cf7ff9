"""Batch and streaming readers for the input tables.

Each table is stored in the data directory as `<name>.parquet`, either a single Parquet file or a directory
of them. A warehouse populated by the load jobs can also be used as the data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.folders import Folder
from wakeline.schemas import INPUT_TABLES, RAW_TABLES
from wakeline.sinks.warehouse import Warehouse


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in the data directory."""
    return Warehouse(spark, data_dir).has(name) or Folder(spark, data_dir).has(
        f"{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(name):
        return warehouse.read(name)
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def read_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a delivery table, repartitioning it if it has fewer partitions than the default parallelism.

    Documents compress well and are expensive to parse, so even a small file can be CPU-intensive. Input
    that already has enough partitions to use all cores is not shuffled.
    """
    delivery_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        delivery_df.repartition(parallelism)
        if delivery_df.rdd.getNumPartitions() < parallelism
        else delivery_df
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Warehouse(spark, data_dir).has(name):
        return reader.parquet(f"{data_dir}/{name}")
    # The file stream source requires a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
