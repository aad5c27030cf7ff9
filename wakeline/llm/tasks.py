"""Helpers for transferring text, samples and models between Spark and Python."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.llm.arrays import slice_by_size
from wakeline.session import configure_session

# Text is processed in batches of this size to keep a task's arrays small and in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20
# Spark's default Arrow batch is tens of megabytes of text, held once off-heap in the JVM and twice in Python.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _configure_text_batches(spark: SparkSession) -> None:
    if not configure_session(spark).conf.get(BATCH_BYTES_SETTING, None):
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, the full sanitized `text` and `extra_columns`, to avoid column name collisions."""
    _configure_text_batches(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename every column except `text` by position, since `mapInArrow` fails on names that need quoting."""
    return df.toDF(
        *(
            name if name == "text" else f"column_{index}"
            for index, name in enumerate(df.columns)
        )
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    max_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the columns in `added_schema`, computed by `func` for each batch."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])],
                schema.names,
            )

    _configure_text_batches(df.sparkSession)
    return with_positional_names(df).mapInArrow(process_partition, schema)


def sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the `max_rows` rows with the lowest hashes. Rows are counted first so tasks can prefilter by hash."""
    row_hash = F.xxhash64(*df.columns)
    sample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, content: object):
        self.content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.content),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker deserializes it once and caches it across tasks."""
    _configure_text_batches(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))
