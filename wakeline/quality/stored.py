"""Data quality audits of the raw tables, including the rows that staging filters out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import is_digits
from wakeline.functions.times import MINUTE, hours_between, time_bucket_index
from wakeline.operators.combining import null_safe_join, union_all
from wakeline.operators.selection import all_present
from wakeline.plans.staging import (
    emission_requirements,
    filter_valid_emissions,
    forecast_requirements,
    position_requirements,
)
from wakeline.quality.checks import is_not_positive
from wakeline.session import run_concurrently
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.tables import read_raw_tables, read_table

_REQUIREMENTS = {
    "raw_emissions": emission_requirements,
    "raw_positions": position_requirements,
    "raw_weather": forecast_requirements,
}


def summarise_loads(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct vessels or forecast points per load and per source, plus total rows."""
    entity_keys = {
        "raw_emissions": F.col("imo_number"),
        "raw_positions": F.col("mmsi"),
        "raw_weather": F.when(
            all_present("latitude", "longitude"), F.struct("latitude", "longitude")
        ),
        "raw_registry": F.col("imo_number"),
    }

    def aggregate_counts(scope: str, source: str, *group_cols: str) -> DataFrame:
        metrics = F.count("*").alias("row_count"), F.count_distinct(
            entity_keys[source]
        ).alias("subject_count")
        return (
            raw_tables[source]
            .groupBy(*group_cols)
            .agg(*metrics)
            .withColumns({"scope": F.lit(scope), "source": F.lit(source)})
        )

    load_counts = [
        aggregate_counts("load", source, "loaded_at")
        for source in entity_keys
        if "loaded_at" in raw_tables[source].columns
    ]
    source_counts = union_all(
        aggregate_counts("source", source) for source in entity_keys
    )
    total_df = source_counts.agg(F.sum("row_count").alias("row_count")).withColumn(
        "scope", F.lit("total")
    )
    return union_all([*load_counts, source_counts, total_df]).select(
        "scope",
        "source",
        "loaded_at",
        "row_count",
        "subject_count",
        (F.col("row_count") > 0).alias("success"),
    )


def with_reject_reason(source: str, df: DataFrame) -> DataFrame:
    """Add a `reason` column with the first staging rule that the row fails, or null if it is valid."""
    failures = (
        F.when(~is_valid, reason)
        for reason, is_valid in _REQUIREMENTS[source]().items()
    )
    return df.withColumn("reason", F.coalesce(*failures))


def reconcile_staging(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each raw table's rows by staging outcome: kept, dropped by downsampling, or rejection reason."""

    def outcome_struct(outcome: Column, row_count: Column) -> Column:
        return F.struct(outcome.alias("outcome"), row_count.alias("row_count"))

    def count_outcomes(source: str) -> DataFrame:
        reason, row_count = F.col("reason"), F.count("*")
        dropped_count = F.lit(0)
        if source == "raw_positions":
            dedup_key = F.when(
                reason.isNull(),
                F.struct("mmsi", time_bucket_index(F.col("received_at"), MINUTE)),
            )
            dropped_count = F.count(dedup_key) - F.count_distinct(dedup_key)
        outcome_counts = F.array(
            outcome_struct(
                F.coalesce(reason, F.lit("kept")), row_count - dropped_count
            ),
            outcome_struct(F.lit("thinned"), dropped_count),
        )
        counts_by_reason = (
            with_reject_reason(source, raw_tables[source])
            .groupBy("reason")
            .agg(outcome_counts.alias("tallies"))
        )
        return counts_by_reason.select(
            F.lit(source).alias("source"), F.inline("tallies")
        )

    return union_all(map(count_outcomes, _REQUIREMENTS)).filter(F.col("row_count") > 0)


def find_failing_reports(raw_emissions: DataFrame) -> DataFrame:
    """Return one row per raw emissions report and failed check."""
    key_cols = ["imo_number", "reporting_period"]
    co2 = F.col("total_co2_emissions_mt")
    keyed_df = raw_emissions.filter(all_present(*key_cols))
    duplicate_keys = (
        keyed_df.groupBy(*key_cols)
        .agg(F.count("*").alias("reports"))
        .filter(F.col("reports") > 1)
    )
    checks = {
        "imo_missing": F.col("imo_number").isNull(),
        "year_missing": F.col("reporting_period").isNull(),
        "co2_missing": co2.isNull(),
        "co2_not_positive": is_not_positive(co2),
        "repeated_vessel_year": F.col("reports").isNotNull(),
    }
    failed_check = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        null_safe_join(raw_emissions, duplicate_keys, key_cols, "left")
        .select(failed_check.alias("check_name"), *key_cols, co2, "loaded_at")
        .filter(all_present("check_name"))
    )


def find_duplicate_registrations(
    raw_registry: DataFrame, raw_emissions: DataFrame
) -> DataFrame:
    """Find duplicate IMO numbers in the registry and count the rows their join fan-out adds to the efficiency mart."""
    versions = (
        raw_registry.filter(all_present("imo_number"))
        .groupBy(*raw_registry.columns)
        .count()
    )
    duplicates = (
        versions.groupBy("imo_number")
        .agg(F.sum("count").alias("registry_rows"), F.count("*").alias("distinct_rows"))
        .filter(F.col("registry_rows") > 1)
    )
    report_counts = (
        filter_valid_emissions(raw_emissions)
        .groupBy("imo_number")
        .agg(F.count("*").alias("reports"))
    )
    extra_rows = (F.col("registry_rows") - 1) * F.coalesce("reports", F.lit(0))
    return duplicates.join(report_counts, "imo_number", "left").select(
        *duplicates.columns, extra_rows.alias("extra_mart_rows")
    )


def summarise_coverage_by_imo(
    raw_emissions: DataFrame, raw_positions: DataFrame, raw_registry: DataFrame
) -> DataFrame:
    """Summarise each source's row counts and freshness for every well-formed IMO number."""
    row_count = F.count("*")
    source_stats = [
        raw_emissions.groupBy("imo_number").agg(
            row_count.alias("report_rows"),
            F.max("reporting_period").alias("last_reporting_period"),
        ),
        raw_positions.groupBy("imo_number").agg(
            row_count.alias("position_rows"),
            F.count_distinct("mmsi").alias("mmsi_count"),
            F.max("received_at").alias("last_received_at"),
        ),
        raw_registry.groupBy("imo_number").agg(row_count.alias("registry_rows")),
    ]
    count_cols = ("report_rows", "position_rows", "registry_rows", "mmsi_count")
    return (
        union_all(source_stats)
        .filter(is_digits(F.col("imo_number"), 7))
        .groupBy("imo_number")
        .agg(
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_cols),
            *(
                F.max(name).alias(name)
                for name in ("last_reporting_period", "last_received_at")
            ),
        )
    )


def count_arrival_delays(raw_positions: DataFrame) -> DataFrame:
    """Count rows and vessels by load date and delay (hour boundaries since reception; null without a timestamp)."""
    delay = hours_between(F.col("received_at"), F.col("loaded_at")).alias("delay_hours")
    return raw_positions.groupBy(F.to_date("loaded_at").alias("load_date"), delay).agg(
        F.count("*").alias("row_count"), F.count_distinct("mmsi").alias("vessel_count")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of positions, which indicates when daily metrics can be treated as final."""
    return count_arrival_delays(read_table(spark, data_dir, "raw_positions"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw row and distinct entity counts per load and per source, plus total rows."""
    return summarise_loads(read_raw_tables(spark, data_dir))


def staging_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile raw and staged row counts, and quarantine invalid rows with their rejection reason."""
    raw_tables = read_raw_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def quarantine(source: str) -> None:
        invalid_df = with_reject_reason(source, raw_tables[source]).filter(
            all_present("reason")
        )
        warehouse.table(f"quarantined_{source}").replace(invalid_df)

    run_concurrently(spark, quarantine, _REQUIREMENTS)
    return reconcile_staging(raw_tables)


def emission_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reports with a missing key, missing or non-positive CO2, or a duplicate vessel and year."""
    return find_failing_reports(read_table(spark, data_dir, "raw_emissions"))


def duplicate_registry_imos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IMO numbers in the registry and the extra mart rows they cause."""
    return find_duplicate_registrations(
        read_table(spark, data_dir, "raw_registry"),
        read_table(spark, data_dir, "raw_emissions"),
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per IMO number, to find active vessels with no emissions reports."""
    sources = ("raw_emissions", "raw_positions", "raw_registry")
    return summarise_coverage_by_imo(
        *(read_table(spark, data_dir, name) for name in sources)
    )
