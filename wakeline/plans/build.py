"""Full warehouse builds: staging views and mart tables, both queryable by name in Spark SQL."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.plans import marts, staging
from wakeline.plans.loads import LOADS
from wakeline.quality.checks import check_relation, check_relations
from wakeline.schemas import RAW_TABLES
from wakeline.session import create_empty_df, run_concurrently
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.tables import (
    has_table,
    read_delivery,
    read_raw_tables,
    read_table,
)

log = logging.getLogger(__name__)

STAGING, MARTS = "staging", "marts"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

APPENDED_RAW_TABLES = ("raw_emissions", "raw_positions")


@dataclass(frozen=True)
class Relation:
    """A view or table, and the function that derives it from its named inputs."""

    name: str
    layer: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Derive this relation's DataFrame from its inputs in `tables`."""
        return self.derive(*(tables[name] for name in self.inputs))


# Relations depend only on earlier steps, so those within a step are built concurrently.
BUILD_STEPS = (
    (
        Relation("stg_emissions", STAGING, staging.stage_emissions, ("raw_emissions",)),
        Relation("stg_positions", STAGING, staging.stage_positions, ("raw_positions",)),
        Relation("stg_weather", STAGING, staging.stage_weather, ("raw_weather",)),
        Relation("stg_registry", STAGING, staging.stage_registry, ("raw_registry",)),
    ),
    (
        Relation(
            "vessel_efficiency",
            MARTS,
            marts.build_vessel_efficiency,
            ("stg_emissions", "stg_registry"),
        ),
        Relation(
            "vessel_voyages",
            MARTS,
            marts.build_voyages_by_day,
            ("stg_positions", "stg_weather", "raw_positions"),
        ),
        Relation(
            "weather_conditions",
            MARTS,
            marts.build_weather_conditions,
            ("stg_weather",),
        ),
    ),
    (
        Relation(
            "fleet_overview", MARTS, marts.build_fleet_overview, ("vessel_efficiency",)
        ),
    ),
)
RELATIONS = tuple(relation for step in BUILD_STEPS for relation in step)


class CheckMode(Enum):
    """How data quality checks affect a build."""

    OFF = auto()
    REPORT = auto()
    HOLD_BACK = auto()


@dataclass(frozen=True)
class BuildOutcome:
    """The result of building one relation."""

    relation: Relation
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


def build_relations(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse, check_mode: CheckMode
) -> list[BuildOutcome]:
    """Register the staging views and overwrite the mart tables in dependency order.

    With `CheckMode.HOLD_BACK`, relations downstream of a failed check are skipped and keep their
    existing tables.
    """
    tables = dict(raw_tables)

    def build_relation(relation: Relation) -> BuildOutcome:
        if not all(name in tables for name in relation.inputs):
            _register_stored_view(warehouse, relation.name)
            return BuildOutcome(relation, SKIPPED)
        df = relation.rows(tables)
        if relation.layer == MARTS:
            df = marts.store_mart(warehouse, relation.name, df)
        df.createOrReplaceTempView(relation.name)

        if check_mode is CheckMode.OFF:
            outcome = BuildOutcome(relation, PASSED, df.count())
        else:
            results = check_relation(relation.name, df).collect()
            failed_checks = sum(not result.passed for result in results)
            row_count = max(result.row_count or 0 for result in results)
            outcome = BuildOutcome(
                relation, FAILED if failed_checks else PASSED, row_count, failed_checks
            )
        if outcome.status == PASSED or check_mode is not CheckMode.HOLD_BACK:
            tables[relation.name] = df
        return outcome

    return [
        outcome
        for step in BUILD_STEPS
        for outcome in run_concurrently(warehouse.spark, build_relation, step)
    ]


def _register_stored_view(warehouse: Warehouse, name: str) -> None:
    if warehouse.has(name):
        warehouse.read(name).createOrReplaceTempView(name)
    else:
        warehouse.spark.catalog.dropTempView(name)


def publish_relations(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Register staging relations and stored marts as temp views in the current session, without rebuilding.

    Afterwards `spark.sql("SELECT * FROM vessel_efficiency WHERE ship_type = :kind", {"kind": ...})` works.
    """
    for relation in RELATIONS:
        if relation.layer == MARTS:
            _register_stored_view(warehouse, relation.name)
        elif all(name in raw_tables for name in relation.inputs):
            relation.rows(raw_tables).createOrReplaceTempView(relation.name)


def _create_summary_df(
    spark: SparkSession, records: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    )


def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all staging views and marts from the raw tables, and return the row count of each."""
    outcomes = build_relations(
        read_raw_tables(spark, data_dir), Warehouse(spark, warehouse_dir), CheckMode.OFF
    )
    records = (
        (outcome.relation.name, outcome.relation.layer, outcome.row_count)
        for outcome in outcomes
    )
    return _create_summary_df(
        spark, records, "relation string, layer string, row_count bigint"
    )


def checked_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and validate each relation, skipping everything downstream of a failed check."""
    outcomes = build_relations(
        read_raw_tables(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        CheckMode.HOLD_BACK,
    )
    records = (
        (
            outcome.relation.name,
            outcome.status,
            outcome.row_count,
            outcome.failed_checks,
        )
        for outcome in outcomes
    )
    return _create_summary_df(
        spark,
        records,
        "relation string, status string, row_count bigint, failed_checks int",
    )


def _build_marts_for_checks(
    staging_views: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Derive each mart's rows, omitting the expensive ranks, measures and weather join that no check uses."""
    enriched_df = marts.enrich_with_registry(
        staging_views["stg_emissions"], staging_views["stg_registry"]
    )
    return {
        "vessel_efficiency": enriched_df,
        "fleet_overview": marts.filter_positive_distance(enriched_df)
        .select(*marts.FLEET_GROUP)
        .distinct(),
        "vessel_voyages": staging_views["stg_positions"],
        "weather_conditions": marts.build_weather_conditions(
            staging_views["stg_weather"]
        ),
    }


def quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks on staging and marts, without modifying any table.

    Marts are read from `warehouse_dir` if given, and otherwise derived from the raw tables.
    """
    tables = read_raw_tables(spark, data_dir)
    for relation in RELATIONS:
        if relation.layer == STAGING:
            tables[relation.name] = relation.rows(tables)
        elif warehouse_dir:
            tables[relation.name] = Warehouse(spark, warehouse_dir).read(relation.name)
    if not warehouse_dir:
        tables |= _build_marts_for_checks(tables)
    return check_relations(tables)


def refresh_raw_table(warehouse: Warehouse, data_dir: str, name: str) -> int:
    """Load one delivery into the warehouse's copy of a raw table. Return its row count, or 0 if the load fails."""
    spark = warehouse.spark
    delivery, loader = LOADS[name]
    seed_df = (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else create_empty_df(spark, RAW_TABLES[name])
    )
    if name in APPENDED_RAW_TABLES and not warehouse.has(name):
        warehouse.append_table(name).append(seed_df)
    try:
        row_count = loader(
            read_delivery(spark, data_dir, delivery), warehouse
        ).row_count
    except Exception:
        log.exception("Could not load %s; going on with the other sources", delivery)
        row_count = 0
    # Overwrite-mode tables are seeded only if they still do not exist after the load.
    if not warehouse.has(name):
        warehouse.table(name).replace(seed_df)
    return row_count


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all four deliveries, rebuild and validate staging and marts, and return a per-table summary.

    The warehouse is seeded from the raw tables in `data_dir`, which is never modified.
    The rebuild is skipped if no source yields any rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def refresh_table(name: str) -> tuple:
        return (
            name,
            refresh_raw_table(warehouse, data_dir, name),
            warehouse.read(name).count(),
            None,
        )

    records = run_concurrently(spark, refresh_table, LOADS)
    if any(rows_loaded for _, rows_loaded, _, _ in records):
        outcomes = build_relations(
            {name: warehouse.read(name) for name in LOADS}, warehouse, CheckMode.REPORT
        )
        records += [
            (outcome.relation.name, None, outcome.row_count, outcome.failed_checks)
            for outcome in outcomes
        ]
    return _create_summary_df(
        spark,
        records,
        "relation string, rows_loaded bigint, row_count bigint, failed_checks int",
    )
