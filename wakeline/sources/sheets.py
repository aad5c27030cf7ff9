"""Read tabular source files, resolving columns against each file's own header.

Spark's CSV reader applies one header to all files, and Spark has no workbook reader. Python tasks therefore
only split files into string cells, in parallel across files; header matching and type conversion use column
expressions. Each chunk of rows includes its file's header to avoid a join.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.functions.documents import prevent_pushdown
from wakeline.functions.text import WHITE_SPACE, clean_text
from wakeline.session import configure_session
from wakeline.sources.decoding import DECODE_ERRORS, decode

ROWS_PER_CHUNK = 1000
# Files that exceed this limit are decoded twice instead of being buffered in memory.
MAX_BUFFERED_ROWS = 20_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "problem": pa.string(),
        "header_row": pa.int32(),
        "header": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "rows_before": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's files into a delivery table with file_id, folder, file_name and content."""
    files_df = (
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "content",
    )


def _iter_chunks(file: dict, with_rows: bool) -> Iterator[dict]:
    """Yield a file's chunks. No rows are emitted until the entire file has decoded successfully."""
    try:
        sheet = decode(file["file_format"], file["content"])
        buffered_rows = list(islice(sheet.rows, MAX_BUFFERED_ROWS))
        row_count = len(buffered_rows) + sum(1 for _ in sheet.rows)
    except DECODE_ERRORS as error:
        error_message = f"{type(error).__name__} in {file['file_name']}: {error}"
        yield {
            "file_id": file["file_id"],
            "problem": error_message,
            "rows_before": 0,
            "rows": [],
        }
        return
    metadata = {
        "file_id": file["file_id"],
        "header_row": sheet.header_row,
        "header": sheet.header,
        "row_count": row_count,
    }
    if not (with_rows and row_count):
        yield metadata | {"rows_before": 0, "rows": []}
        return
    rows = (
        iter(buffered_rows)
        if row_count <= MAX_BUFFERED_ROWS
        else decode(file["file_format"], file["content"]).rows
    )
    for offset in range(0, row_count, ROWS_PER_CHUNK):
        yield metadata | {
            "rows_before": offset,
            "rows": list(islice(rows, ROWS_PER_CHUNK)),
        }


def decode_files(
    files_df: DataFrame, file_format: Column, with_rows: bool = True
) -> DataFrame:
    """Decode files into `CHUNK_SCHEMA` chunks of string rows. Every file has a first chunk with `rows_before` = 0.

    An unreadable file produces only that chunk, with the error message in `problem`.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for chunk in _iter_chunks(file, with_rows):
                buffer.append(chunk)
                row_count += 1 + len(chunk["rows"])
                if row_count >= ROWS_PER_CHUNK:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, row_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)

    configure_session(files_df.sparkSession)
    contents_df = files_df.select(
        "file_id", "file_name", file_format.alias("file_format"), "content"
    )
    chunks_df = contents_df.mapInArrow(
        decode_partition, from_arrow_schema(CHUNK_SCHEMA)
    )
    # Type conversion costs more than decoding, so repartition first to spread large files across tasks.
    return chunks_df.repartition("file_id", "rows_before") if with_rows else chunks_df


def summarise_files(chunks_df: DataFrame) -> DataFrame:
    """Return one row per decoded file with file_id, problem, header_row, header and row_count."""
    return chunks_df.where(F.col("rows_before") == 0).drop("rows_before", "rows")


def clean_header(header: Column) -> Column:
    """Trim leading and trailing whitespace and byte order marks from a header."""
    return clean_text(header, WHITE_SPACE + BYTE_ORDER_MARK)


def map_header_to_column(
    header: Column, aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Map a cleaned header to its target column name, or null. `aliases` lists each column's accepted headers."""
    pairs = "\n".join(
        f"{alias}\t{name}"
        for name, column_aliases in aliases.items()
        for alias in column_aliases
    )
    return F.try_element_at(
        F.str_to_map(F.lit(pairs), F.lit("\n"), F.lit("\t")), header
    )


def conform_headers(
    chunks_df: DataFrame, aliases: Mapping[str, Sequence[str]], any_case: bool = False
) -> DataFrame:
    """Explode chunks into data rows with file_id, row_no and one string column for each key of `aliases`.

    Each target column uses the leftmost matching header; duplicate and unmapped headers are dropped. Columns
    missing from a file are null, while cells missing from a row are empty strings. Aliases must be lower case
    when `any_case` is set.
    """

    def resolve_column(header: Column) -> Column:
        return map_header_to_column(
            F.lower(clean_header(header)) if any_case else clean_header(header), aliases
        )

    def get_cell(position: Column) -> Column:
        return F.when(
            position > 0,
            F.coalesce(F.get("cells", position.cast("int") - 1), F.lit("")),
        )

    columns = F.split(F.lit(",".join(aliases)), ",")
    mapped_df = chunks_df.withColumn(
        "targets", prevent_pushdown(F.transform("header", resolve_column))
    )
    indexed_df = mapped_df.withColumn(
        "places", F.transform(columns, lambda name: F.array_position("targets", name))
    )
    exploded_df = indexed_df.select(
        "file_id", "rows_before", "places", F.posexplode("rows").alias("index", "cells")
    )
    projected_df = exploded_df.select(
        "file_id",
        (F.col("rows_before") + F.col("index") + 1).alias("row_no"),
        prevent_pushdown(F.transform("places", get_cell)).alias("picked"),
    )
    return projected_df.selectExpr(
        "file_id",
        "row_no",
        *(f"picked[{index}] AS {name}" for index, name in enumerate(aliases)),
    )
