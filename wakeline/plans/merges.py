"""Incremental loads: merge deliveries into stored tables without a full rebuild.

Each table is partitioned by year or day, and a merge rewrites only the partitions affected by the
delivery. The delivery's identifier is committed together with the rows, so merges are idempotent.
On its first run, each job initialises its table from the raw table.

`merge_action` refers to the most recently merged delivery: a row is `inserted` or `updated` only if it
came from that delivery, and `kept` otherwise.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.times import MINUTE, time_bucket_index, time_bucket
from wakeline.operators.combining import broadcast_if_small
from wakeline.operators.lanes import SALT_COLUMN, Lanes
from wakeline.operators.selection import all_present, latest_per_key
from wakeline.plans.loads import MESSAGE_KEY, conform_to_raw_schema
from wakeline.plans.marts import prepare_voyage_forecasts, with_weather
from wakeline.plans.staging import (
    filter_complete_forecasts,
    filter_valid_positions,
    latest_per_minute,
    stage_positions,
    stg_weather,
    standardise_positions,
)
from wakeline.session import materialize, scratch_table
from wakeline.sinks.warehouse import AppendTable, Table, Warehouse
from wakeline.sources.emission_files import (
    DEFAULT_YEARS,
    select_files,
    decode_reports,
    report_rows,
)
from wakeline.sources.forecasts import (
    FORECAST_KEY,
    FORECAST_VERSION,
    MEASURE_KEYS,
    flatten_forecasts,
)
from wakeline.sources.messages import Subscription, parse_messages
from wakeline.sources.tables import read_delivery, read_table

REPORT_KEY = ["imo_number", "reporting_period"]
MINUTE_KEY = ["mmsi", "minute_start"]
RESPONSE_KEY = ["fetched_at", "response_id"]

# Ordering columns for deduplicating stored reports per vessel and year; the highest values are kept.
STORED_REPORT_VERSION = [
    "loaded_at",
    "total_co2_emissions_mt",
    "a_total_fuel_consumption_mt",
    "distance_travelled_nm",
    "vessel_name",
    "ship_type",
]

# Merge actions: the row was left unchanged, was inserted under a new key, or replaced an existing row.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def _mark_as_kept(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"merge_action": F.lit(KEPT), "merged_in": F.lit(0)})


def _mark_as_new(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumns(
        {"merge_action": F.lit(None).cast("string"), "merged_in": F.lit(table.writes)}
    )


def _latest_action(table: Table) -> Column:
    is_latest = F.col("merged_in") == table.writes - 1
    return (
        F.when(is_latest, F.col("merge_action")).otherwise(KEPT).alias("merge_action")
    )


def _resolve_upsert(
    rows: DataFrame, keys: Sequence[str], versions: Sequence[str] = ()
) -> DataFrame:
    """Keep the higher version of at most one stored and one new row per key, preferring the new row on a tie."""
    key_window = Window.partitionBy(*keys)
    action = F.col("merge_action")
    resolved_action = F.coalesce(
        action, F.when(F.count("*").over(key_window) > 1, UPDATED).otherwise(INSERTED)
    )
    rank = F.row_number().over(
        key_window.orderBy(*map(F.desc, versions), action.isNotNull())
    )
    return (
        rows.withColumns({"merge_action": resolved_action, "_place": rank})
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def _delivery_checksum(files: DataFrame) -> str:
    """Compute a checksum that changes when any file is added, removed, renumbered or modified."""
    checksum = F.xxhash64("file_id", "folder", "file_name", "content").cast(
        "decimal(38,0)"
    )
    return str(files.agg(F.sum(checksum)).first()[0])


def replace_years(table: Table, rejects: AppendTable, files: DataFrame) -> list[int]:
    """Overwrite the partition of each reporting year found in the files, and return those years."""
    delivered = report_rows(materialize(decode_reports(files)))
    reports_with_year = conform_to_raw_schema(
        delivered.filter(all_present("reporting_period")), "raw_emissions"
    )
    years = table.partitions_of(reports_with_year)
    checksum = _delivery_checksum(files)
    rejects.append_missing(delivered.filter(~all_present("reporting_period")))
    if years and checksum != table.delivery:
        table.replace_partitions(years, reports_with_year, delivery=checksum)
    return sorted(map(int, years))


def merge_reports(table: Table, rejects: AppendTable, files: DataFrame) -> None:
    """Upsert report files by vessel and year, keeping the last delivered row for each key."""
    checksum = _delivery_checksum(files)
    if checksum == table.delivery:
        return
    delivered = report_rows(materialize(decode_reports(files)))
    rejects.append_missing(delivered.filter(~all_present(*REPORT_KEY)))
    latest_reports = latest_per_key(
        delivered.filter(all_present(*REPORT_KEY)), REPORT_KEY, ["file_id", "row_no"]
    )
    updates = _mark_as_new(
        conform_to_raw_schema(latest_reports, "raw_emissions"), table
    )
    table.merge(updates, partial(_resolve_upsert, keys=REPORT_KEY), delivery=checksum)


def stage_positions_with_minute(raw_positions: DataFrame) -> DataFrame:
    """Stage the positions that have a timestamp, and add `minute_start` and `position_date`."""
    received_at = F.col("received_at")
    staged = stage_positions(raw_positions.filter(received_at.isNotNull()))
    return staged.withColumns(
        {
            "minute_start": time_bucket(received_at, "minute"),
            "position_date": F.to_date(received_at),
        }
    )


def merge_messages(
    table: Table, messages: DataFrame, subscription: Subscription = Subscription()
) -> None:
    """Upsert feed messages by vessel and minute, keeping the latest position for each key."""
    pending = materialize(
        table.unseen(parse_messages(messages, subscription), MESSAGE_KEY)
    )
    table.merge(
        _mark_as_new(
            stage_positions_with_minute(
                conform_to_raw_schema(pending, "raw_positions")
            ),
            table,
        ),
        partial(_resolve_upsert, keys=MINUTE_KEY, versions=["received_at"]),
        pending.select(*MESSAGE_KEY).distinct(),
    )


def _merge_forecast_versions(
    forecasts: DataFrame, versions: Sequence[str]
) -> DataFrame:
    """Keep the highest version's values and sum `version_count` for each location and forecast time."""
    latest = F.max_by(F.struct(*MEASURE_KEYS, *FORECAST_VERSION), F.struct(*versions))
    merged = forecasts.groupBy(*FORECAST_KEY).agg(
        latest.alias("newest"), F.sum("version_count").alias("version_count")
    )
    return merged.select(
        *FORECAST_KEY,
        "newest.*",
        "version_count",
        F.to_date("forecast_time").alias("forecast_day"),
    )


def build_initial_history(raw_weather: DataFrame) -> DataFrame:
    """Seed the history from the stored forecasts. They have no fetch time, so any response supersedes them."""
    lineage_types = {
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "entry_no": "int",
    }
    stored = filter_complete_forecasts(raw_weather).withColumns(
        {
            **{
                name: F.lit(None).cast(data_type)
                for name, data_type in lineage_types.items()
            },
            "version_count": F.lit(1),
        }
    )
    return _merge_forecast_versions(stored, ["loaded_at", *MEASURE_KEYS])


def merge_responses(table: Table, responses: DataFrame) -> None:
    """Upsert forecast responses by location and forecast time, keeping the latest fetch for each key."""
    pending = table.unseen(responses, RESPONSE_KEY)
    updates = flatten_forecasts(pending).withColumns(
        {"version_count": F.lit(1), "forecast_day": F.to_date("forecast_time")}
    )
    table.merge(
        updates,
        partial(_merge_forecast_versions, versions=FORECAST_VERSION),
        pending.select(*RESPONSE_KEY),
    )


def _merge_by_minute(stored: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Apply `latest_per_minute` across two deduplicated inputs. Stored rows are ranked only on a key match."""
    minute = time_bucket_index(F.col("received_at"), MINUTE)
    late_keys = broadcast_if_small(
        late_rows.select(F.col("mmsi").alias("_mmsi"), minute.alias("_minute"))
    )
    join_condition = [
        F.col("mmsi") == F.col("_mmsi"),
        minute.eqNullSafe(F.col("_minute")),
    ]
    latest_rows = latest_per_minute(
        stored.join(late_keys, join_condition, "semi").unionByName(late_rows)
    )
    return stored.join(late_keys, join_condition, "anti").unionByName(latest_rows)


def update_voyages(table: Table, raw_positions: DataFrame, weather: DataFrame) -> None:
    """Merge unprocessed loads into a voyage mart, in one batch per load day.

    Pending rows are scanned and joined to the weather once, regardless of the size of the backlog. Each
    day is then merged and committed separately, so an interrupted run resumes at the next day. A load is
    identified by its timestamp and row count, so rows added to it later are not missed.
    """
    loaded_at = F.col("loaded_at")
    load_day = F.to_date(loaded_at).alias("load_day")
    loads = raw_positions.groupBy("loaded_at").agg(F.count("*").alias("row_count"))
    pending_loads = materialize(table.unseen(loads, loads.columns))
    first_loads = sorted(
        pending_loads.groupBy(load_day).agg(F.min(loaded_at).cast("string")).collect()
    )
    if not first_loads:
        return

    recent = filter_valid_positions(
        raw_positions.filter(
            loaded_at >= F.lit(first_loads[0][1]).cast("timestamp_ntz")
        )
    )
    pending = recent.join(broadcast_if_small(pending_loads), "loaded_at", "semi")
    partitioner = Lanes.fitting(pending)
    salted = partitioner.deal(
        pending.select(*raw_positions.drop("loaded_at").columns, load_day)
    )
    deduplicated = latest_per_minute(salted, within=["load_day", SALT_COLUMN])
    enriched = with_weather(
        standardise_positions(deduplicated),
        prepare_voyage_forecasts(weather),
        recent,
        partitioner,
    )

    with scratch_table(enriched, "load_day", arranged=True) as batches:
        targets = (
            batches.select("load_day", "voyage_date")
            .distinct()
            .selectExpr("*", "string(voyage_date)")
            .collect()
        )
        for day, _ in first_loads:
            partitions = [
                partition for target_day, _, partition in targets if target_day == day
            ]
            batch = batches.filter(F.col("load_day") == day).drop("load_day")
            if existing_partitions := set(partitions) & set(table.partitions()):
                in_existing_partition = (
                    F.col("voyage_date")
                    .cast("string")
                    .isin(sorted(existing_partitions - {None}))
                )
                is_late = F.when(
                    all_present("voyage_date"), in_existing_partition
                ).otherwise(None in existing_partitions)
                merged = _merge_by_minute(
                    table.read_partitions(existing_partitions), batch.filter(is_late)
                )
                batch = merged.unionByName(batch.filter(~is_late))
            table.replace_partitions(
                partitions,
                batch,
                pending_loads.filter(F.to_date(loaded_at) == day),
                arranged=True,
            )


def reload_emission_years(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Overwrite the delivered reporting years, and summarise the table by year."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("emissions_by_year", "reporting_period")
    if not table.exists():
        table.replace(read_table(spark, data_dir, "raw_emissions"))
    files = select_files(read_delivery(spark, data_dir, "emission_files"), years)
    replaced_years = replace_years(
        table, warehouse.append_table("reports_without_year"), files
    )
    return (
        table.read()
        .groupBy(
            "reporting_period",
            F.col("reporting_period")
            .isin(replaced_years)
            .eqNullSafe(True)
            .alias("replaced"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("imo_number").alias("vessel_count"),
            F.sum("total_co2_emissions_mt").alias("total_co2_mt"),
        )
    )


def upsert_emissions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Upsert new and corrected reports into a table with one row per vessel and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("current_emissions", "reporting_period")
    if not table.exists():
        stored = read_table(spark, data_dir, "raw_emissions")
        warehouse.append_table("stored_reports_without_key").append_missing(
            stored.filter(~all_present(*REPORT_KEY))
        )
        reports_with_key = stored.filter(all_present(*REPORT_KEY))
        table.replace(
            _mark_as_kept(
                latest_per_key(reports_with_key, REPORT_KEY, STORED_REPORT_VERSION)
            )
        )
    files = select_files(read_delivery(spark, data_dir, "emission_files"), years)
    merge_reports(table, warehouse.append_table("delivered_reports_without_key"), files)
    return table.read().select(
        *REPORT_KEY,
        "vessel_name",
        "ship_type",
        "total_co2_emissions_mt",
        "a_total_fuel_consumption_mt",
        "distance_travelled_nm",
        _latest_action(table),
    )


def merge_new_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Merge newly captured messages into a table with one position per vessel and minute."""
    table = Warehouse(spark, warehouse_dir).table("minute_positions", "position_date")
    if not table.exists():
        table.replace(
            _mark_as_kept(
                stage_positions_with_minute(
                    read_table(spark, data_dir, "raw_positions")
                )
            )
        )
    merge_messages(table, read_delivery(spark, data_dir, "ais_messages"), subscription)
    return table.read().select(
        *MINUTE_KEY,
        "received_at",
        "imo_number",
        "vessel_name",
        "latitude",
        "longitude",
        "speed_knots",
        "destination",
        _latest_action(table),
    )


def upsert_forecast_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new forecasts into a history table, so that weather stays available for older positions."""
    table = Warehouse(spark, warehouse_dir).table("forecast_history", "forecast_day")
    if not table.exists():
        table.replace(build_initial_history(read_table(spark, data_dir, "raw_weather")))
    merge_responses(table, read_delivery(spark, data_dir, "forecast_responses"))
    return table.read().select(
        *FORECAST_KEY, *MEASURE_KEYS, "fetched_at", "version_count"
    )


def incremental_voyages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update a voyage mart from new position loads, including late-arriving rows."""
    table = Warehouse(spark, warehouse_dir).table("running_voyages", "voyage_date")
    raw_positions = read_table(spark, data_dir, "raw_positions")
    weather = stg_weather(spark, data_dir)
    update_voyages(table, raw_positions, weather)
    if not table.exists():
        table.replace(
            with_weather(
                standardise_positions(raw_positions).drop("loaded_at").limit(0),
                prepare_voyage_forecasts(weather),
            )
        )
    return table.read().select(
        "mmsi",
        "received_at",
        "voyage_date",
        "imo_number",
        "latitude",
        "longitude",
        "speed_knots",
        "wave_height_m",
        "wind_speed_ms",
        "sea_state",
    )
