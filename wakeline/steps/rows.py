"""Relational steps used by staging, marts, reports and checks: filters, joins, aggregations and sorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, coastal_region
from wakeline.functions.marine import SEA_STATES
from wakeline.functions.numbers import rounded_mean, rounded_sum
from wakeline.operators import aggregates, selection, sequences
from wakeline.operators.proximity import NearestForecast, band_maxima
from wakeline.operators.selection import ascending, descending
from wakeline.plans import marts, staging
from wakeline.quality import checks
from wakeline.sources.forecasts import FORECAST_KEY
from wakeline.sources.tables import read_table

_REPORT_COLUMNS = [
    "imo_number",
    "vessel_name",
    "ship_type",
    "reporting_period",
    "total_co2_emissions_mt",
]


def _read_staged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_emissions(spark, data_dir).select(*_REPORT_COLUMNS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast raw position columns to the staging schema, without filtering rows."""
    return staging.standardise_positions(read_table(spark, data_dir, "raw_positions"))


def filter_valid_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw emissions reports that pass staging validation."""
    return staging.filter_valid_emissions(read_table(spark, data_dir, "raw_emissions"))


def filter_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw positions that pass staging validation, before downsampling."""
    return staging.filter_valid_positions(read_table(spark, data_dir, "raw_positions"))


def filter_complete_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw forecasts that pass the staging completeness filter."""
    return staging.filter_complete_forecasts(read_table(spark, data_dir, "raw_weather"))


def filter_optional(
    spark: SparkSession,
    data_dir: str,
    ship_type: str | None = None,
    has_x_bow: bool | None = False,
    year_from: int | None = 2019,
    year_to: int | None = None,
) -> DataFrame:
    """Apply the optional vessel and fleet report filters to emissions reports enriched with design attributes."""
    return selection.filter_optional(
        marts.derive_designs(spark, data_dir),
        ship_type=ship_type,
        has_x_bow=has_x_bow,
        reporting_period=(year_from, year_to),
    )


def filter_contains(
    spark: SparkSession, data_dir: str, ship_type: str | None = "TANKER"
) -> DataFrame:
    """Filter reports by a case-insensitive substring match on ship type."""
    return selection.filter_contains(
        _read_staged_reports(spark, data_dir), "ship_type", ship_type
    )


def latest_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid raw position per vessel and minute, including its sequence number."""
    return staging.latest_per_minute(filter_valid_positions(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's report for its latest reporting year."""
    order = descending("reporting_period") + ascending(*_REPORT_COLUMNS)
    return selection.first_per_key(
        _read_staged_reports(spark, data_dir), ["imo_number"], order
    )


def enrich_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged reports to vessel design attributes from the registry."""
    return marts.derive_designs(spark, data_dir)


def efficiency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's exact peer group rank, before duplicate registry rows can cause join fan-out."""
    return marts.with_efficiency_rank(staging.stg_emissions(spark, data_dir)).select(
        *_REPORT_COLUMNS, "efficiency_rank_pct"
    )


def band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and latest time of the forecasts within range of each position fix."""
    raw_positions = read_table(spark, data_dir, "raw_positions")
    weather = staging.stg_weather(spark, data_dir)
    fixes = staging.build_track_fixes(raw_positions)
    traffic = staging.filter_timestamped_positions(raw_positions)
    return band_maxima(
        fixes, ["mmsi", "received_at"], weather, ["forecast_time"], traffic=traffic
    )


def nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and time of the nearest forecast for each position fix."""
    raw_positions = read_table(spark, data_dir, "raw_positions")
    coordinate_exprs = [f"{name} AS forecast_{name}" for name in Point._fields]
    forecasts = NearestForecast(
        staging.stg_weather(spark, data_dir).selectExpr(
            *FORECAST_KEY, *coordinate_exprs
        )
    )
    matched = forecasts.join(
        staging.build_track_fixes(raw_positions),
        staging.filter_timestamped_positions(raw_positions),
    )
    return matched.select("mmsi", "received_at", *Point._fields, "forecast.*")


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded sum and mean of CO2 per ship type and year."""
    co2 = F.col("total_co2_emissions_mt")
    measures = rounded_sum(co2, 0).alias("total_co2_mt"), rounded_mean(co2, 1).alias(
        "avg_co2_mt"
    )
    return (
        _read_staged_reports(spark, data_dir).groupBy(*marts.PEER_GROUP).agg(*measures)
    )


def group_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum wave height and the forecast count per forecast point."""
    min_max_exprs = F.min("wave_height_m").alias("min_wave_height_m"), F.max(
        "wave_height_m"
    ).alias("max_wave_height_m")
    grouped_by_point = staging.stg_weather(spark, data_dir).groupBy(*Point._fields)
    return grouped_by_point.agg(*min_max_exprs, F.count("*").alias("observation_count"))


def distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reporting vessels per ship type and year."""
    return (
        _read_staged_reports(spark, data_dir)
        .groupBy(*marts.PEER_GROUP)
        .agg(aggregates.count_distinct_vessels().alias("vessel_count"))
    )


def distinct_vessels_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reporting vessels with an inverted bow per ship type and year."""
    count = aggregates.count_distinct_vessels(where="has_x_bow").alias(
        "x_bow_vessel_count"
    )
    return marts.derive_designs(spark, data_dir).groupBy(*marts.PEER_GROUP).agg(count)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of reported CO2 per ship type and year."""
    reports = _read_staged_reports(spark, data_dir)
    return aggregates.group_median(
        reports, marts.PEER_GROUP, "total_co2_emissions_mt", 2, "median_co2_mt"
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sea state per region across all forecasts."""
    regional_weather = staging.stg_weather(spark, data_dir).withColumn(
        "region", coastal_region(Point.of())
    )
    return aggregates.group_mode(
        regional_weather, ["region"], "sea_state", "dominant_sea_state"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort reports by year descending, then ship type, treating null as the highest value."""
    return _read_staged_reports(spark, data_dir).orderBy(
        *descending("reporting_period"), *ascending("ship_type", *_REPORT_COLUMNS)
    )


def top_k(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top `limit` reports by CO2 emissions."""
    order = descending("total_co2_emissions_mt") + ascending(*_REPORT_COLUMNS)
    return selection.top_k(
        _read_staged_reports(spark, data_dir), order, limit, "list_no"
    )


def paginate(
    spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 50
) -> DataFrame:
    """Return one page of reports sorted by vessel name."""
    return sequences.paginate(
        _read_staged_reports(spark, data_dir),
        ascending("vessel_name", *_REPORT_COLUMNS),
        limit,
        offset,
        "list_no",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged reports with a null year or ship type, which would fail downstream checks."""
    return checks.check_not_null(
        _read_staged_reports(spark, data_dir), *marts.PEER_GROUP
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IMO numbers in the registry."""
    return checks.check_unique(staging.stg_registry(spark, data_dir), "imo_number")


def check_accepted_values(
    spark: SparkSession, data_dir: str, accepted: Sequence[str] = SEA_STATES
) -> DataFrame:
    """Find staged sea states that are not in `accepted`."""
    return checks.check_accepted_values(
        staging.stg_weather(spark, data_dir), "sea_state", accepted
    )


def check_positive_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw reports with zero or negative CO2."""
    return checks.check_positive_co2(read_table(spark, data_dir, "raw_emissions"))


def check_valid_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw reports with a malformed IMO number, including those that staging drops."""
    return checks.check_valid_imo(read_table(spark, data_dir, "raw_emissions"))
