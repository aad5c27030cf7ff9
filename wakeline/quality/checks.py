"""Data quality checks for staging relations and marts.

The individual `check_*` functions return violations, so an empty result means the check passed. Reports
contain only failure counts, and evaluate all row-level checks of a relation in a single pass.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.marine import SEA_STATES
from wakeline.operators.combining import union_all
from wakeline.operators.selection import all_present
from wakeline.plans.staging import stg_emissions

# Checks to run on each relation, as (check name, column) pairs.
CHECKS = {
    "stg_emissions": [
        ("not_null", "imo_number"),
        ("not_null", "reporting_period"),
        ("not_null", "total_co2_emissions_mt"),
        ("positive_co2", "total_co2_emissions_mt"),
        ("valid_imo", "imo_number"),
    ],
    "stg_positions": [("not_null", "mmsi")],
    "stg_weather": [("not_null", "forecast_time"), ("accepted_values", "sea_state")],
    "stg_registry": [
        ("not_null", "imo_number"),
        ("not_null", "has_x_bow"),
        ("unique", "imo_number"),
    ],
    "vessel_efficiency": [("not_null", "imo_number"), ("not_null", "reporting_period")],
    "fleet_overview": [("not_null", "ship_type"), ("not_null", "reporting_period")],
    "vessel_voyages": [("not_null", "mmsi")],
    "weather_conditions": [("not_null", "region"), ("not_null", "forecast_date")],
}


def is_not_positive(amount: Column) -> Column:
    """Return whether a non-null amount is zero or negative."""
    return amount <= 0


def is_invalid_imo(imo_number: Column) -> Column:
    """Return whether an IMO number is not a seven-character integer. The check digit is not validated."""
    return ~imo_number.rlike(r"^[0-9+-][0-9]{6}\z")


def check_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return rows.filter(~all_present(*columns))


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their `row_count`."""
    value_counts = (
        rows.filter(all_present(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.filter(F.col("row_count") > 1)


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Iterable[str]
) -> DataFrame:
    """Return non-null values that are not in `accepted`, with their `row_count`."""
    return (
        rows.filter(~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def check_positive_co2(reports: DataFrame) -> DataFrame:
    """Return reports with zero or negative CO2 emissions."""
    violations = reports.filter(is_not_positive(F.col("total_co2_emissions_mt")))
    return violations.select("imo_number", "reporting_period", "total_co2_emissions_mt")


def check_valid_imo(reports: DataFrame) -> DataFrame:
    """Return reports with a malformed IMO number."""
    return reports.filter(is_invalid_imo(F.col("imo_number"))).select(
        "imo_number", "vessel_name"
    )


# Row checks count the rows matching a failure predicate; value checks count distinct failing values.
_ROW_CHECKS = {
    "not_null": F.isnull,
    "positive_co2": is_not_positive,
    "valid_imo": is_invalid_imo,
}
_VALUE_CHECKS = {
    "unique": check_unique,
    "accepted_values": partial(check_accepted_values, accepted=SEA_STATES),
}


def check_relation(name: str, rows: DataFrame) -> DataFrame:
    """Return one result row per check of a relation. Row-level results include the relation's `row_count`."""

    def build_result(check: str, column: str, failures: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            failures.alias("failures"),
        )

    row_check_results = [
        build_result(check, column, F.count_if(_ROW_CHECKS[check](F.col(column))))
        for check, column in CHECKS[name]
        if check in _ROW_CHECKS
    ]
    aggregates = [
        rows.agg(
            F.array(*row_check_results).alias("lines"), F.count("*").alias("row_count")
        )
    ]
    aggregates += [
        _VALUE_CHECKS[check](rows, column).agg(
            F.array(build_result(check, column, F.count("*"))).alias("lines")
        )
        for check, column in CHECKS[name]
        if check not in _ROW_CHECKS
    ]
    results = union_all(aggregates).select(
        F.lit(name).alias("relation"), F.inline("lines"), "row_count"
    )
    return results.withColumn("passed", F.col("failures") == 0)


def check_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the failure count of every check. A failing check is reported and does not stop the others."""
    return union_all(check_relation(name, relations[name]) for name in CHECKS).drop(
        "row_count"
    )


def invalid_imo_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged emission reports with a malformed IMO number."""
    return check_valid_imo(stg_emissions(spark, data_dir))
