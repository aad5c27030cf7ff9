"""A warehouse of Parquet tables with atomic, retryable writes. Tables stay readable during a write.

Spark's writer alone cannot tell whether an interrupted job committed, and it deletes old rows before writing
new ones. So each write goes to its own directory, `<root>/<table>/write_no=<n>`, and is committed once its
manifest `<root>/_log/<table>/<n>.json` exists. The manifest lists the directories holding the table's current
data and its *receipts*: the keys of the files, messages or documents already ingested.

Each table supports only one writer at a time.
"""

import time
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from wakeline.folders import Folder
from wakeline.functions.times import HOUR, time_bucket_index
from wakeline.session import (
    cached,
    make_scratch_path,
    create_empty_df,
    configure_session,
)

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMMIT_VERSION = "write_no"
CLAIM = "claim"
COMPRESSION = "zstd"
# Writes to at most this many partitions produce few enough files to skip the rebalance shuffle.
SMALL_PARTITION_COUNT = 4
# Receipts are bucketed on their first column: by hour if it is a timestamp, otherwise by hash.
SHELF, HASHED_SHELVES = "shelf", 8
# How long a running job retains its own superseded data for in-flight readers.
GRACE_SECONDS = 6 * HOUR

PartitionValue = str | None


def _parse_partition_value(folder: str) -> PartitionValue:
    value = unquote(folder.rpartition("=")[2])
    return None if value == NULL_PARTITION else value


def _filter_partition_dirs(
    folders: Iterable[str], values: Iterable[PartitionValue]
) -> list[str]:
    target_values = set(values)
    return [
        folder for folder in folders if _parse_partition_value(folder) in target_values
    ]


def _collect_partition_values(
    rows: DataFrame, partition_expr: Column
) -> list[PartitionValue]:
    return [
        value
        for (value,) in rows.select(partition_expr.alias("value"))
        .distinct()
        .selectExpr("string(value)")
        .collect()
    ]


def _receipt_bucket(receipts: DataFrame) -> Column:
    first_field = receipts.schema[0]
    if first_field.dataType == TimestampNTZType():
        return time_bucket_index(F.col(first_field.name), HOUR)
    return F.pmod(F.xxhash64(first_field.name), F.lit(HASHED_SHELVES))


class BaseTable:
    """Base class that manages a table's commit manifests and ingestion receipts."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}"
        self._rows = Folder(spark, self.path)
        self._log = Folder(spark, f"{root}/_log/{name}")
        self.writes = self._count_notes()
        self._note = (
            self._log.read_json(f"{self.writes - 1}.json") if self.writes else {}
        )
        self._own_folders: dict[tuple[Folder, str], float] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.writes > 0

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, with the column order and types recorded in its manifest."""
        if not self.exists():
            raise FileNotFoundError(f"the table {self.path} has not been written yet")
        if "folders" in self._note:
            return self._read(self._rows, self._note["folders"])
        published_df = self._read(self._rows, [""])
        staging_dir = self._incoming(self.writes - 1)
        if self._log.has(staging_dir):
            return published_df.union(
                self._read(Folder(self.spark, f"{self._log.path}/{staging_dir}"), [""])
            )
        return published_df

    def receipts(self, keys_df: DataFrame) -> DataFrame | None:
        """Read the receipt buckets that `keys_df` maps to, or return None if the table has no receipts."""
        if "receipts" not in self._note:
            return None
        folders = _filter_partition_dirs(
            self._note["receipts"],
            _collect_partition_values(keys_df, _receipt_bucket(keys_df)),
        )
        return self._read(self._log, folders, "receipt_schema")

    def unseen(self, input_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the input rows that have no ingestion receipt. Keys must not be null."""
        receipts = self.receipts(input_df.select(*key_cols))
        return (
            input_df
            if receipts is None
            else input_df.join(receipts, list(key_cols), "anti").select(
                *input_df.columns
            )
        )

    def _count_notes(self) -> int:
        """Count manifests by exponential search. Versions are contiguous, so the log never needs listing."""

        def is_missing(version: int) -> bool:
            return not self._log.has(f"{version}.json")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def _incoming(self, version: int) -> str:
        return f"incoming-{version}"

    def _read(
        self, base_dir: Folder, folders: Sequence[str], schema_key: str = "schema"
    ) -> DataFrame:
        schema = StructType.fromJson(self._note[schema_key])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_dir.path)
        return reader.parquet(
            *(f"{base_dir.path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _claim(self) -> None:
        """Mark the table directory as warehouse-managed, to avoid overwriting unrelated files."""
        if self.exists() or self._log.has(CLAIM):
            return
        if self._rows.count("*"):
            raise FileExistsError(
                f"{self.path} holds files that this warehouse did not write"
            )
        self._rows.create()
        self._log.create_json(CLAIM, {"table": self.name})

    def _write_folders(
        self,
        base_dir: Folder,
        rows: DataFrame,
        partition_by: str | None,
        retained_dirs: Sequence[str],
    ) -> list[str]:
        """Write rows, overwriting any failed attempt. Return the new directories and retained ones not superseded."""
        version_dir = f"{COMMIT_VERSION}={self.writes}"
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(
            f"{base_dir.path}/{version_dir}",
            partitionBy=partition_by,
            compression=COMPRESSION,
        )
        written_dirs = (
            [
                f"{version_dir}/{partition}"
                for partition in base_dir.names(f"{version_dir}/{partition_by}=*")
            ]
            if partition_by
            else [version_dir]
        )
        self._own_folders.update(
            {(base_dir, folder): time.monotonic() for folder in written_dirs}
        )
        return sorted(
            {*retained_dirs, *written_dirs}
            - set(
                _filter_partition_dirs(
                    retained_dirs, map(_parse_partition_value, written_dirs)
                )
            )
        )

    def _finish(
        self, schema: StructType, receipts: DataFrame | None, **metadata: object
    ) -> None:
        """Add the receipts to their buckets, then commit by writing the manifest."""
        manifest = {**self._note, "schema": schema.jsonValue(), **metadata}
        if receipts is not None:
            existing_df = self.receipts(receipts)
            bucketed_df = (
                receipts if existing_df is None else receipts.union(existing_df)
            ).withColumn(SHELF, _receipt_bucket(receipts))
            bucketed_df = bucketed_df.hint("rebalance", F.col(SHELF))
            manifest["receipts"] = self._write_folders(
                self._log, bucketed_df, SHELF, manifest.get("receipts", [])
            )
            manifest["receipt_schema"] = receipts.schema.jsonValue()
        self._log.create_json(f"{self.writes}.json", manifest)
        self._remove_own_leftovers(self._note, manifest)
        self.writes, self._note = self.writes + 1, manifest

    def _remove_own_leftovers(self, *manifests: dict) -> None:
        """Delete directories written by this instance that have been unreferenced beyond the grace period."""
        now = time.monotonic()
        locations = ((self._rows, "folders"), (self._log, "receipts"))
        referenced_dirs = {
            (base_dir, folder)
            for manifest in manifests
            for base_dir, key in locations
            for folder in manifest.get(key, [])
        }
        for (base_dir, folder), last_used in list(self._own_folders.items()):
            if (base_dir, folder) in referenced_dirs:
                self._own_folders[base_dir, folder] = now
            elif now - last_used > GRACE_SECONDS:
                base_dir.remove(folder)
                del self._own_folders[base_dir, folder]

    def superseded_folders(self) -> list[str]:
        """List committed directories that the table no longer references, for the caller to delete."""
        locations = (self._rows, "folders", self._note.get("partition_by")), (
            self._log,
            "receipts",
            SHELF,
        )
        superseded_paths = []
        for base_dir, key, partition_by in (
            location for location in locations if location[1] in self._note
        ):
            folders = set(base_dir.names(f"{COMMIT_VERSION}=*")) & {
                f"{COMMIT_VERSION}={n}" for n in range(self.writes)
            }
            if partition_by:
                folders = {
                    f"{version_dir}/{partition}"
                    for version_dir in folders
                    for partition in base_dir.names(f"{version_dir}/{partition_by}=*")
                }
            superseded_paths += [
                f"{base_dir.path}/{folder}"
                for folder in sorted(folders - set(self._note[key]))
            ]
        return superseded_paths


class AppendTable(BaseTable):
    """An append-only table. Its directory holds only committed data, so any tool or stream can read it."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        super().__init__(spark, root, name)
        if "folders" in self._note:
            raise ValueError(f"{self.path} is not a table that can be appended to")
        self._publish()

    def append(self, rows: DataFrame, receipts: DataFrame | None = None) -> None:
        """Append rows. A retry reuses the version of an interrupted write and overwrites its partial output."""
        self._claim()
        rows.write.mode("overwrite").parquet(
            f"{self._log.path}/{self._incoming(self.writes)}", compression=COMPRESSION
        )
        self._finish(rows.schema, receipts)
        self._publish()

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows not already in the table, if any."""
        missing_df = rows.exceptAll(self.read()) if self.exists() else rows
        if not missing_df.isEmpty():
            self.append(missing_df)

    def _publish(self) -> None:
        latest_version = self.writes - 1
        if self._log.has(self._incoming(latest_version)):
            self._log.move(
                self._incoming(latest_version),
                f"{self.path}/{COMMIT_VERSION}={latest_version}",
            )


class Table(BaseTable):
    """A table that is overwritten in full or by partition. Writes are atomic.

    `sort_by` sorts the rows within each file, so filters on those columns can skip most of a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, name)
        self.partition_by = partition_by
        self.sort_by = sort_by
        if self.exists() and "folders" not in self._note:
            raise ValueError(f"{self.path} can only be appended to")
        if self.exists() and self._note["partition_by"] != partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {self._note['partition_by']}, not by {partition_by}"
            )

    @property
    def delivery(self) -> str | None:
        """The input batch identifier recorded by the latest commit, if any."""
        return self._note.get("delivery")

    def partitions(self) -> list[PartitionValue]:
        """Return the table's partition values as strings."""
        return [
            _parse_partition_value(folder) for folder in self._note.get("folders", [])
        ]

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in `rows`, such as hours or years."""
        return _collect_partition_values(rows, F.col(self.partition_by))

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read(
            self._rows, _filter_partition_dirs(self._note["folders"], values)
        )

    def replace(self, rows: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the whole table and return the committed data."""
        self.replace_partitions(self.partitions(), rows, arranged=arranged)
        return self.read()

    def replace_partitions(
        self,
        values: Sequence[PartitionValue],
        rows: DataFrame,
        receipts: DataFrame | None = None,
        delivery: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions listed in `values` and those present in `rows`, leaving all others unchanged.

        Set `arranged` to skip the shuffle when each task already holds only a few partition values.
        """
        self._claim()
        if (
            self.partition_by
            and not arranged
            and not 0 < len(values) <= SMALL_PARTITION_COUNT
        ):
            # Rebalance for evenly sized files: small partitions are coalesced and skewed ones are split.
            rows = rows.hint("rebalance", F.col(self.partition_by))
        if self.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [self.partition_by, *self.sort_by])
            )
        existing_dirs = self._note.get("folders", [])
        retained_dirs = list(
            set(existing_dirs) - set(_filter_partition_dirs(existing_dirs, values))
        )
        folders = self._write_folders(
            self._rows, rows, self.partition_by, retained_dirs
        )
        self._finish(
            rows.schema,
            receipts,
            folders=folders,
            partition_by=self.partition_by,
            delivery=delivery,
        )

    def merge(
        self,
        updates_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        receipts: DataFrame | None = None,
        delivery: str | None = None,
    ) -> list[PartitionValue]:
        """Rewrite affected partitions by applying `resolve` to their existing and new rows. Return their values."""
        if not self.exists():
            self.replace_partitions([], resolve(updates_df), receipts, delivery)
            return self.partitions()
        with cached(updates_df):
            affected_partitions = self.partitions_of(updates_df)
            if affected_partitions:
                combined_df = updates_df.unionByName(
                    self.read_partitions(affected_partitions), allowMissingColumns=True
                )
                target_cols = StructType.fromJson(self._note["schema"]).names
                self.replace_partitions(
                    affected_partitions,
                    resolve(combined_df).select(*target_cols),
                    receipts,
                    delivery,
                )
        return affected_partitions


class Warehouse:
    """A collection of tables under one root, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = (
            str(root).rstrip("/") if root else make_scratch_path(spark, "warehouse")
        )

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> Table:
        """Open a table for overwriting and merging."""
        return Table(self.spark, self.root, name, partition_by, sort_by)

    def append_table(self, name: str) -> AppendTable:
        """Open a table for appending."""
        return AppendTable(self.spark, self.root, name)

    def has(self, name: str) -> bool:
        """Return whether the table has at least one commit."""
        return Folder(self.spark, f"{self.root}/_log/{name}").has("0.json")

    def read(self, name: str) -> DataFrame:
        """Read a table without modifying any files."""
        return BaseTable(self.spark, self.root, name).read()

    def superseded_folders(self) -> list[str]:
        """List superseded directories across all tables. They can be deleted once in-flight readers finish."""
        table_names = Folder(self.spark, self.path("_log")).names("*")
        return [
            folder
            for name in table_names
            for folder in BaseTable(self.spark, self.root, name).superseded_folders()
        ]

    def path(self, *parts: str) -> str:
        """Build a path under the root, for streaming checkpoints and saved models."""
        return "/".join((self.root, *parts))
