"""Load the four source deliveries into their raw tables.

Reports and positions are appended; the forecast and the registry are overwritten by each new snapshot. A
delivery is fully parsed before any table is written, and an empty delivery is a no-op. Rejected files and
responses are recorded, with the failure reason, in the table `<raw table>_failures`.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.schemas import RAW_TABLES
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.emission_files import (
    DEFAULT_YEARS,
    select_files,
    decode_reports,
    report_rows,
)
from wakeline.sources.forecasts import LOADED, explode_forecasts, classify_responses
from wakeline.sources.messages import (
    Subscription,
    deduplicate_per_second,
    parse_messages,
)
from wakeline.sources.registry_files import decode_registry, registry_rows
from wakeline.sources.sheets import summarise_files
from wakeline.sources.tables import read_delivery

log = logging.getLogger(__name__)

# Deduplication keys that identify a redelivered report file or feed message.
FILE_KEY = ["folder", "file_name", "digest"]
MESSAGE_KEY = ["received_at", "seq"]


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one delivery."""

    rows: DataFrame
    """The delivery's rows with their source metadata, whether written by this run or an earlier one."""
    written: int
    already_stored: int = 0
    """Number of the delivery's rows already written by an earlier run."""
    failed_inputs: int = 0
    vessel_count: int | None = None

    @property
    def row_count(self) -> int:
        """Number of the delivery's rows now in the table. Stable across reruns."""
        return self.written + self.already_stored


def conform_to_raw_schema(df: DataFrame, raw_table: str) -> DataFrame:
    """Align columns to a raw table's schema by name, null-fill missing ones and set `loaded_at` to now (UTC)."""
    now = datetime.now(UTC).replace(tzinfo=None)
    return df.withColumn("loaded_at", F.lit(now.isoformat()).cast("timestamp_ntz")).to(
        RAW_TABLES[raw_table]
    )


def with_checksum(files: DataFrame) -> DataFrame:
    """Add a content checksum to distinguish a corrected file from an earlier one with the same name."""
    return files.withColumn("digest", F.sha2("content", 256))


def _audit_inputs(
    warehouse: Warehouse,
    raw_table: str,
    inputs: DataFrame,
    id_col: str,
    error: Column,
    row_count: Column,
) -> tuple[int, int]:
    """Record failed inputs in the failures table and return `(valid row count, failed input count)`."""
    valid_row_sum = F.coalesce(F.sum(F.when(error.isNull(), row_count)), F.lit(0))
    valid_row_count, failed_count = inputs.agg(valid_row_sum, F.count(error)).first()
    if failed_count:
        failures_table = warehouse.append_table(f"{raw_table}_failures")
        failures_table.append_missing(
            inputs.filter(error.isNotNull()).select(id_col, error.alias("reason"))
        )
        log.warning(
            "Skipped %d inputs, which are listed in %s",
            failed_count,
            failures_table.path,
        )
    return valid_row_count, failed_count


def load_emissions(
    files: DataFrame, warehouse: Warehouse, years: Sequence[int] = DEFAULT_YEARS
) -> LoadResult:
    """Append the selected file for each folder and year to `raw_emissions`, skipping files already loaded."""
    table = warehouse.append_table("raw_emissions")
    selected_files = with_checksum(select_files(files, years))
    already_stored = 0
    if (receipts := table.receipts(selected_files.select(*FILE_KEY))) is not None:
        already_stored = (
            receipts.join(selected_files, FILE_KEY, "semi")
            .agg(F.sum("row_count"))
            .first()[0]
            or 0
        )

    pending_files = table.unseen(selected_files, FILE_KEY)
    chunks = materialize(decode_reports(pending_files))
    summaries = summarise_files(chunks)
    written_count, failed_count = _audit_inputs(
        warehouse,
        table.name,
        summaries,
        "file_id",
        F.col("problem"),
        F.col("row_count"),
    )
    reports = report_rows(chunks)
    if written_count:
        receipts = pending_files.join(summaries, "file_id").select(
            *FILE_KEY, "row_count", "problem"
        )
        table.append(conform_to_raw_schema(reports, table.name), receipts)
    return LoadResult(
        report_rows(decode_reports(selected_files)) if already_stored else reports,
        written_count,
        already_stored,
        failed_count,
    )


def load_positions(
    messages: DataFrame,
    warehouse: Warehouse,
    subscription: Subscription = Subscription(),
) -> LoadResult:
    """Append the latest subscribed message per vessel and second to `raw_positions`, skipping those already loaded."""
    table = warehouse.append_table("raw_positions")
    positions = materialize(
        deduplicate_per_second(parse_messages(messages, subscription))
    )
    total_count, vessel_count = positions.agg(
        F.count("*"), F.count_distinct("mmsi")
    ).first()
    new_positions = positions
    written_count = total_count
    if table.exists():
        new_positions = materialize(table.unseen(positions, MESSAGE_KEY))
        written_count = new_positions.count()
    if written_count:
        table.append(
            conform_to_raw_schema(new_positions, table.name),
            new_positions.select(*MESSAGE_KEY),
        )
    return LoadResult(
        positions, written_count, total_count - written_count, vessel_count=vessel_count
    )


def load_weather(responses: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Overwrite `raw_weather` with the forecast entries from valid responses."""
    classified_responses = materialize(classify_responses(responses))
    error = F.nullif(F.col("outcome"), F.lit(LOADED))
    written_count, failed_count = _audit_inputs(
        warehouse,
        "raw_weather",
        classified_responses,
        "response_id",
        error,
        F.size("entries"),
    )
    forecasts = explode_forecasts(classified_responses).drop("fetched_at")
    if written_count:
        warehouse.table("raw_weather").replace(
            conform_to_raw_schema(forecasts, "raw_weather")
        )
    return LoadResult(forecasts, written_count, failed_inputs=failed_count)


def load_registry(files: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Overwrite `raw_registry` with the rows of all readable files."""
    chunks = materialize(decode_registry(files))
    summaries = summarise_files(chunks)
    written_count, failed_count = _audit_inputs(
        warehouse,
        "raw_registry",
        summaries,
        "file_id",
        F.col("problem"),
        F.col("row_count"),
    )
    registry = registry_rows(chunks)
    if written_count:
        warehouse.table("raw_registry").replace(
            conform_to_raw_schema(registry, "raw_registry")
        )
    return LoadResult(registry, written_count, failed_inputs=failed_count)


# Maps each raw table to its source delivery and loader function.
LOADS = {
    "raw_emissions": ("emission_files", load_emissions),
    "raw_positions": ("ais_messages", load_positions),
    "raw_weather": ("forecast_responses", load_weather),
    "raw_registry": ("registry_files", load_registry),
}


def ingest_emissions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Load the delivered report files (CSV or workbook) and return their rows."""
    files = read_delivery(spark, data_dir, "emission_files")
    return load_emissions(files, Warehouse(spark, warehouse_dir), years).rows


def ingest_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Load the landed AIS messages and return their positions."""
    messages = read_delivery(spark, data_dir, "ais_messages")
    return load_positions(messages, Warehouse(spark, warehouse_dir), subscription).rows


def ingest_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored forecast with the landed responses and return their rows."""
    return load_weather(
        read_delivery(spark, data_dir, "forecast_responses"),
        Warehouse(spark, warehouse_dir),
    ).rows


def ingest_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored registry with the delivered snapshot and return its rows."""
    return load_registry(
        read_delivery(spark, data_dir, "registry_files"),
        Warehouse(spark, warehouse_dir),
    ).rows
