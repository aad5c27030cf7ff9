"""Read and write a tokenized corpus as ORC files.

A store is a directory with two tables. `tokens` has one row per document, sorted by ascending `doc_id`
within and across files. Token ids are run-length encoded integers. Each stripe can be read by a separate
task, and a filter on `doc_id` skips stripes and row groups using min/max statistics and Bloom filters.
`shards` holds each file's start offset in the global token stream, which saves the writer a counting pass.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from wakeline.llm.tasks import select_id_and_text, share, split_batches
from wakeline.operators.combining import broadcast_if_small
from wakeline.session import configure_session

ROWS_PER_INDEX_ENTRY = 1000
ORC_OPTIONS = {
    # ORC format 0.12 uses integer run-length encoding v2 (RLEv2).
    "orc.write.format": "0.12",
    "compression": "zstd",
    "orc.compression.zstd.level": 1,
    "orc.create.index": True,
    "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
    "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
TOKENS_SCHEMA = "doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_store(
    documents: DataFrame, path: str, encoder: Encoder, stripe_bytes: int = 16 << 20
) -> None:
    """Tokenize the full `text` of every row and write a new store. Fails if the store already exists.

    A null or empty text yields only the end token, and there is no length limit. Rows with a duplicate
    `doc_id` are all stored, ordered by a hash of their text; null ids sort first. Empty input produces an
    empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    broadcast_encoder = share(spark, encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            metadata = {
                "doc_id": batch["doc_id"],
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {**metadata, "ids": pa.ListArray.from_arrays(offsets, ids)}
            )
            tokens_written += len(ids)

    # Sort before tokenizing: text is smaller than token ids, and range partitioning reads its input twice.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokens = sorted_documents.mapInArrow(encode_shard, TOKENS_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    tokens.write.options(**ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        f"{path}/tokens"
    )

    shard_sizes = (
        _read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{TOKENS_SCHEMA}, shard int").orc(f"{path}/tokens")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (offset in the global token stream), `n_tokens` and `ids`."""
    shards = broadcast_if_small(
        configure_session(spark).read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    )
    start = F.col("shard_start") + F.col("start_in_shard")
    return (
        _read_tokens(spark, path)
        .join(shards, "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def ids_checksum(ids: Column) -> Column:
    """Return the unsigned CRC-32 of a non-null array of token ids, encoded as little-endian uint32 values."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")(ids)
