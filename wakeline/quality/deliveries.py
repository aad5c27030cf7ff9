"""Delivery audits: report which records are loaded, which are excluded, and why."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.documents import prevent_pushdown
from wakeline.functions.numbers import whole_number
from wakeline.functions.text import clean_text, parse_number
from wakeline.functions.times import time_bucket
from wakeline.operators.selection import all_present
from wakeline.plans.staging import stage_registry
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.emission_files import (
    DEFAULT_YEARS,
    HEADER_ALIASES,
    NOT_AVAILABLE,
    select_files,
    select_file_ids,
    decode_reports,
    file_format,
    extract_report_cells,
)
from wakeline.sources.forecasts import LOADED, extract_measure, classify_responses
from wakeline.sources.messages import Subscription, classify_messages
from wakeline.sources.registry_files import parse_registry_files
from wakeline.sources.sheets import clean_header, summarise_files, map_header_to_column
from wakeline.sources.tables import read_delivery, read_table


def audit_report_files(
    files: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Report each file's format and row count, whether it is selected for loading and whether it is readable."""
    file_summaries = summarise_files(decode_reports(files, with_rows=False))
    selected_ids = select_file_ids(files, years).withColumn("chosen", F.lit(True))
    return (
        files.join(file_summaries, "file_id")
        .join(selected_ids, "file_id", "left")
        .select(
            "file_id",
            "folder",
            "file_name",
            file_format(F.col("file_name")).alias("file_format"),
            F.col("chosen").isNotNull().alias("chosen"),
            F.col("problem").isNull().alias("readable"),
            "header_row",
            "row_count",
        )
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Report the target column of each header in the readable files, and how often it is used or shadowed."""
    headers = (
        summarise_files(decode_reports(files, with_rows=False))
        .select(prevent_pushdown(F.transform("header", clean_header)).alias("headers"))
        .withColumn(
            "targets",
            F.transform(
                "headers", lambda header: map_header_to_column(header, HEADER_ALIASES)
            ),
        )
        .select("*", F.posexplode("headers").alias("index", "header"))
        .filter(F.col("header") != "")
        .withColumn("target_column", F.get("targets", F.col("index")))
    )
    position = F.col("index") + 1
    first_match_position = F.array_position("targets", F.col("target_column"))
    return headers.groupBy("header", "target_column").agg(
        F.count_if(F.array_position("headers", F.col("header")) == position).alias(
            "file_count"
        ),
        F.count_if(first_match_position == position).alias("used_count"),
        F.count_if(first_match_position < position).alias("shadowed_count"),
    )


def find_unparsed_numbers(
    files: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return populated cells in the selected files that cannot be parsed as their column's numeric type."""
    column_types = {
        name: schemas.RAW_EMISSIONS[name].dataType for name in HEADER_ALIASES
    }
    numeric_columns = [
        name
        for name, data_type in column_types.items()
        if data_type in (schemas.DOUBLE, schemas.INTEGER)
    ]
    is_integer = F.col("column_name").isin(
        [name for name in numeric_columns if column_types[name] == schemas.INTEGER]
    )
    cells = extract_report_cells(decode_reports(select_files(files, years)))
    text = F.col("cell_text")
    parsed_value = F.when(is_integer, whole_number(parse_number(text))).otherwise(
        parse_number(text)
    )
    return cells.unpivot(
        ["file_id", "row_no"], numeric_columns, "column_name", "cell_text"
    ).filter((text != NOT_AVAILABLE) & (clean_text(text) != "") & parsed_value.isNull())


def count_message_outcomes(classified: DataFrame) -> DataFrame:
    """Count messages and rows by hour and outcome, from the result of `classify_messages`.

    Duplicates are counted per message, then messages per vessel and second, which avoids joining each
    row to the message that supersedes it.
    """
    rejection = F.col("rejection")
    group_keys = ["rejection", "received_at", "mmsi"]
    per_message = classified.groupBy(*group_keys, "seq").agg(
        F.count("*").alias("copies")
    )
    per_second = per_message.groupBy(*group_keys).agg(
        F.count("*").alias("messages"),
        F.sum("copies").alias("rows"),
        F.max_by("copies", "seq").alias("rows_of_last"),
    )

    def build_counts(
        outcome: Column, message_count: Column, row_count: Column
    ) -> Column:
        return F.struct(
            outcome.alias("outcome"),
            message_count.alias("message_count"),
            row_count.alias("row_count"),
        )

    accepted = F.array(
        build_counts(F.lit("loaded"), F.lit(1), F.col("rows_of_last")),
        build_counts(
            F.lit("superseded"),
            F.col("messages") - 1,
            F.col("rows") - F.col("rows_of_last"),
        ),
    )
    rejected = F.array(build_counts(rejection, F.col("messages"), F.col("rows")))
    return (
        per_second.select(
            "received_at",
            F.inline(F.when(rejection.isNull(), accepted).otherwise(rejected)),
        )
        .filter(F.col("message_count") > 0)
        .groupBy(
            time_bucket(F.col("received_at"), "hour").alias("received_hour"), "outcome"
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each forecast response's outcome and, if loaded, its time range and missing wave height count."""
    is_loaded = F.col("outcome") == LOADED
    missing_wave_entries = F.filter(
        "entries", lambda entry: extract_measure(entry, "wave_height_m").isNull()
    )
    return classify_responses(responses).select(
        "response_id",
        "latitude",
        "longitude",
        "outcome",
        F.coalesce(F.array_size("entries"), F.lit(0)).alias("entry_count"),
        F.when(is_loaded, F.array_min("times")).alias("first_time"),
        F.when(is_loaded, F.array_max("times")).alias("last_time"),
        F.when(is_loaded, F.size(missing_wave_entries)).alias("missing_wave_count"),
    )


def compare_editions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Diff two registry snapshots, returning the change type and changed columns for each IMO number.

    An IMO number may have several rows, so a column differs when any of its values is in only one snapshot.
    """
    attributes = [name for name in schemas.RAW_REGISTRY.names if name != "imo_number"]

    def unpivot_attributes(registry: DataFrame, is_new: bool) -> DataFrame:
        string_columns = [F.col(name).cast("string").alias(name) for name in attributes]
        staged = stage_registry(registry).filter(all_present("imo_number"))
        return staged.unpivot(
            "imo_number", string_columns, "attribute", "value"
        ).withColumn("is_new", F.lit(is_new))

    value_presence = (
        unpivot_attributes(stored, False)
        .unionByName(unpivot_attributes(delivered, True))
        .groupBy("imo_number", "attribute", "value")
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
    )
    vessels = value_presence.groupBy("imo_number").agg(
        F.bool_or("in_old").alias("in_old"),
        F.bool_or("in_new").alias("in_new"),
        F.collect_set(
            F.when(F.col("in_old") != F.col("in_new"), F.col("attribute"))
        ).alias("differing"),
    )
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.size("differing") > 0, "changed")
        .otherwise("unchanged")
    )
    changed_columns = F.when(
        change_type == "changed", F.array_join(F.sort_array("differing"), ",")
    )
    return vessels.select(
        "imo_number",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def emission_file_audit(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Report the selection status, readability and row count of every delivered report file."""
    return audit_report_files(read_delivery(spark, data_dir, "emission_files"), years)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivered headers map to a column, are unknown, or are shadowed by a duplicate."""
    return audit_headers(read_delivery(spark, data_dir, "emission_files"))


def unparsed_numbers(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return the numeric cells that the emissions load fails to parse and sets to null."""
    return find_unparsed_numbers(
        read_delivery(spark, data_dir, "emission_files"), years
    )


def message_outcomes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Count all feed messages by hour and outcome, and quarantine rejected messages with the reason."""
    is_rejected = F.col("rejection").isNotNull()
    quarantine_columns = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in ("received_text", "payload")
    ]
    classified = classify_messages(
        read_delivery(spark, data_dir, "ais_messages"), subscription
    )
    classified = materialize(
        classified.select(
            "seq", "mmsi", "received_at", "rejection", *quarantine_columns
        )
    )
    rejected = classified.filter(is_rejected).selectExpr(
        "seq", "received_text AS received_at", "payload", "rejection AS reason"
    )
    Warehouse(spark, warehouse_dir).table("quarantined_messages").replace(rejected)
    return count_message_outcomes(classified)


def forecast_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome or rejection reason and the time range of every forecast response."""
    return audit_responses(read_delivery(spark, data_dir, "forecast_responses"))


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the delivered registry snapshot before it replaces the stored one."""
    delivered = parse_registry_files(read_delivery(spark, data_dir, "registry_files"))
    return compare_editions(read_table(spark, data_dir, "raw_registry"), delivered)
