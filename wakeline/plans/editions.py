"""Publish a new snapshot of the marts without downtime and compare it with the previous one.

Each mart is written to its own directory and swapped in atomically, so readers see a complete old or new
version even if the job is interrupted. The previous snapshot's files are retained and used for the comparison.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.combining import union_all
from wakeline.plans.build import (
    BUILD_STEPS,
    MARTS,
    Relation,
    publish_relations,
    refresh_raw_table,
)
from wakeline.plans.loads import LOADS
from wakeline.plans.marts import FLEET_GROUP, store_mart
from wakeline.session import run_concurrently
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.tables import read_raw_tables

# Each mart's key columns and the period expression (year or day) used to group its changes.
MART_KEYS = {
    "vessel_efficiency": (["imo_number", "reporting_period"], "reporting_period"),
    "fleet_overview": (FLEET_GROUP, "reporting_period"),
    "vessel_voyages": (["mmsi", "received_at"], "date(voyage_date)"),
    "weather_conditions": (["region", "forecast_date"], "date(forecast_date)"),
}


def store_snapshot(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the four marts. The returned DataFrames stay pinned to this snapshot after later overwrites."""
    tables = dict(raw_tables)

    def build_relation(relation: Relation) -> tuple[str, DataFrame]:
        df = relation.rows(tables)
        return relation.name, (
            store_mart(warehouse, relation.name, df) if relation.layer == MARTS else df
        )

    for step in BUILD_STEPS:
        tables.update(run_concurrently(warehouse.spark, build_relation, step))
    return {name: tables[name] for name in MART_KEYS}


def _row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit row hashes, cast to decimal so they can be summed without overflow."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)") for seed in (0, 1)
    ]


def count_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Count each snapshot's rows and the added, removed, changed and unchanged keys per period.

    A key is unchanged when both snapshots hold the same rows for it, including duplicate counts. The
    comparison is null-safe. Only the keys are shuffled, each with a 128-bit checksum of its rows.
    """
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    sign = F.col("_sign")
    combined_df = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    first_hash_matches, second_hash_matches = (
        F.sum(sign * digest) == 0 for digest in _row_hashes(old_df.columns)
    )
    key_stats_df = combined_df.groupBy(
        period.cast("string").alias("period"), *keys
    ).agg(
        F.count_if(sign < 0).alias("old_rows"),
        F.count_if(sign > 0).alias("new_rows"),
        (first_hash_matches & second_hash_matches).alias("is_same"),
    )
    row_counts = F.sum(old_rows).alias("old_rows"), F.sum(new_rows).alias("new_rows")
    return key_stats_df.groupBy("period").agg(
        *row_counts,
        F.count_if(old_rows == 0).alias("keys_added"),
        F.count_if(new_rows == 0).alias("keys_removed"),
        F.count_if((old_rows > 0) & (new_rows > 0) & ~F.col("is_same")).alias(
            "keys_changed"
        ),
        F.count_if("is_same").alias("keys_unchanged"),
    )


def compare_snapshots(
    old_snapshot: Mapping[str, DataFrame], new_snapshot: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `count_changes` on all four marts and union the results."""
    return union_all(
        count_changes(
            old_snapshot[name], new_snapshot[name], keys, F.expr(period)
        ).select(F.lit(name).alias("mart"), "*")
        for name, (keys, period) in MART_KEYS.items()
    )


def publish_mart_edition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish mart snapshots from before and after loading the four deliveries, and return the change counts.

    If all marts already exist, e.g. after a restart, the old snapshot is built in a separate warehouse for
    comparison only, so readers never see a rollback. Loads are idempotent, and `data_dir` is never modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    all_marts_exist = all(warehouse.has(name) for name in MART_KEYS)
    old_snapshot = store_snapshot(
        read_raw_tables(spark, data_dir),
        Warehouse(spark) if all_marts_exist else warehouse,
    )

    run_concurrently(
        spark, lambda name: refresh_raw_table(warehouse, data_dir, name), LOADS
    )
    raw_tables = {name: warehouse.read(name) for name in LOADS}
    new_snapshot = store_snapshot(raw_tables, warehouse)
    publish_relations(raw_tables, warehouse)
    return compare_snapshots(old_snapshot, new_snapshot)
