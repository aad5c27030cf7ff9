"""Individual ingestion steps: selecting files, parsing, conforming to schemas and writing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.geo import GLOBE
from wakeline.operators.combining import union_all
from wakeline.plans.build import build_marts
from wakeline.plans.loads import conform_to_raw_schema
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources import emission_files, forecasts, messages, registry_files, sheets
from wakeline.sources.emission_files import DEFAULT_YEARS, HEADER_ALIASES
from wakeline.sources.messages import Subscription
from wakeline.sources.tables import read_delivery, read_table


def _read_report_files(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    files_df = read_delivery(spark, data_dir, "emission_files")
    return (
        files_df.filter(emission_files.file_format(F.col("file_name")) == file_format)
        if file_format
        else files_df
    )


def _compare_raw_and_parsed_cells(
    spark: SparkSession, data_dir: str, *data_types: object
) -> DataFrame:
    """Unpivot report columns of the given types into one row per cell, with its raw text and parsed value."""
    column_names = [
        name
        for name in HEADER_ALIASES
        if schemas.RAW_EMISSIONS[name].dataType in data_types
    ]
    cell_structs = [
        F.struct(
            F.col(name).alias("cell_text"),
            emission_files.parse_cell(name).alias("value"),
        ).alias(name)
        for name in column_names
    ]
    cells_df = conform_headers(spark, data_dir).unpivot(
        ["file_id", "row_no"], cell_structs, "column_name", "cell"
    )
    return cells_df.select("file_id", "row_no", "column_name", "cell.*")


def scan_periods(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """List the report file selected for each folder and year."""
    return emission_files.select_files(_read_report_files(spark, data_dir), years).drop(
        "content"
    )


def scan_emissions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every readable CSV report into typed rows, bypassing file selection."""
    return emission_files.report_rows(
        emission_files.decode_reports(_read_report_files(spark, data_dir, "csv"))
    )


def scan_emissions_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every readable XLSX report into typed rows, bypassing file selection."""
    return emission_files.report_rows(
        emission_files.decode_reports(_read_report_files(spark, data_dir, "xlsx"))
    )


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of all readable reports to target columns, leaving values as raw strings."""
    return emission_files.extract_report_cells(
        emission_files.decode_reports(_read_report_files(spark, data_dir))
    )


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leftmost matching header and the number of dropped duplicates per report file and column."""
    files_df = sheets.summarise_files(
        emission_files.decode_reports(
            _read_report_files(spark, data_dir), with_rows=False
        )
    )
    target_column = sheets.map_header_to_column(
        sheets.clean_header(F.col("header")), HEADER_ALIASES
    )
    return (
        files_df.select("file_id", F.posexplode("header").alias("index", "header"))
        .filter(target_column.isNotNull())
        .groupBy("file_id", target_column.alias("column_name"))
        .agg(
            F.min_by("header", "index").alias("header"),
            (F.count("*") - 1).alias("dropped_count"),
        )
    )


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitoring method cell in the reports alongside its parsed boolean."""
    return _compare_raw_and_parsed_cells(spark, data_dir, schemas.BOOLEAN)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric cell in the reports alongside its parsed value."""
    return _compare_raw_and_parsed_cells(
        spark, data_dir, schemas.DOUBLE, schemas.INTEGER
    )


def union_periods(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Union stored and incoming reports by column name, keeping duplicates."""
    incoming_df = emission_files.parse_emission_files(
        _read_report_files(spark, data_dir), years
    )
    return union_all([read_table(spark, data_dir, "raw_emissions"), incoming_df])


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming registry snapshot without writing it."""
    return registry_files.parse_registry_files(
        read_delivery(spark, data_dir, "registry_files")
    )


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid forecast responses into rows with their fetch timestamps, without writing them."""
    return forecasts.flatten_forecasts(
        read_delivery(spark, data_dir, "forecast_responses")
    )


def parse_ais_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all positions in the feed, regardless of location or message type."""
    return filter_subscription(
        spark, data_dir, Subscription(box=GLOBE, message_types=())
    )


def filter_subscription(
    spark: SparkSession, data_dir: str, subscription: Subscription = Subscription()
) -> DataFrame:
    """Return the positions that match the subscription, including duplicate and superseded records."""
    return messages.parse_messages(
        read_delivery(spark, data_dir, "ais_messages"), subscription
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored positions across all loads, keeping the last record received per vessel and second."""
    return messages.deduplicate_per_second(read_table(spark, data_dir, "raw_positions"))


def append_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the reports in `data_dir` to the warehouse's `raw_emissions` table and return the full table.

    Columns are matched by name and `loaded_at` is regenerated. The append is idempotent: previously
    appended reports are skipped, and nothing is written if there are no new reports.
    """
    table = Warehouse(spark, warehouse_dir).append_table("raw_emissions")
    reports_df = read_table(spark, data_dir, table.name)
    key_columns = ["loaded_at", "digest"]
    new_df = table.unseen(
        reports_df.withColumn("digest", F.sha2(F.to_json(F.struct("*")), 256)),
        key_columns,
    )
    if not new_df.isEmpty():
        table.append(
            conform_to_raw_schema(new_df, table.name),
            new_df.select(*key_columns).distinct(),
        )
    return (table.read() if table.exists() else reports_df).drop("loaded_at")


def replace_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the warehouse's `raw_registry`. An empty source leaves an existing table unchanged."""
    table = Warehouse(spark, warehouse_dir).table("raw_registry")
    registry_df = conform_to_raw_schema(
        read_table(spark, data_dir, table.name), table.name
    )
    return (
        table.read()
        if table.exists() and registry_df.isEmpty()
        else table.replace(registry_df)
    )


def materialize_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    relation: str = "fleet_overview",
) -> DataFrame:
    """Build and publish all relations, then query the given relation by name through Spark SQL."""
    build_marts(spark, data_dir, warehouse_dir)
    return spark.sql("SELECT * FROM IDENTIFIER(:relation)", {"relation": relation})
