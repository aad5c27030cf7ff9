"""Vessel reports. Ranks are computed over the full peer group in the mart, so filters never change them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import format_time
from wakeline.operators.combining import null_safe_join
from wakeline.operators.selection import (
    all_present,
    ascending,
    first_per_key,
    descending,
    filter_optional,
    require_between,
    top_per_key,
)
from wakeline.operators.sequences import number_rows, paginate
from wakeline.plans.marts import (
    PEER_GROUP,
    derive_designs,
    derive_efficiency,
    with_efficiency_rank,
    with_intensities,
)
from wakeline.plans.staging import stg_positions
from wakeline.session import materialize

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500
POSITIONS_PER_VESSEL = 100

_IDENTITY_COLUMNS = [
    "imo_number",
    "vessel_name",
    "ship_type",
    "is_registry_design",
    "has_x_bow",
    "design_type",
]
_YEARLY_METRICS = [
    "total_co2_emissions_mt",
    "total_fuel_consumption_mt",
    "distance_travelled_nm",
    "time_at_sea_hours",
    "average_speed_knots",
    "co2_kg_per_nm",
    "fuel_kg_per_nm",
    "eeoi",
]


def _filter_by_vessel(df: DataFrame, imo_number: str | None) -> DataFrame:
    return (
        df if imo_number is None else df.filter(F.col("imo_number") == str(imo_number))
    )


def _get_latest_reports(efficiency: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest report per vessel, breaking ties on the output columns for deterministic results."""
    sort_order = descending("reporting_period") + ascending(
        "vessel_name", "ship_type", "has_x_bow", "design_type", *extra_cols
    )
    return first_per_key(efficiency, ["imo_number"], sort_order).select(
        *_IDENTITY_COLUMNS, *extra_cols
    )


def _build_vessel_summaries(efficiency: DataFrame) -> DataFrame:
    latest_df = _get_latest_reports(efficiency, "co2_kg_per_nm", "efficiency_rank_pct")
    return latest_df.withColumnRenamed("co2_kg_per_nm", "latest_co2_kg_per_nm")


def fleet_list(efficiency: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """List all vessels by name with their latest efficiency, row number and page number."""
    require_between("page_size", page_size, 1, MAX_PAGE_SIZE)
    vessels = _build_vessel_summaries(efficiency)
    numbered_df = number_rows(
        vessels, ascending("vessel_name", "imo_number"), "list_no"
    )
    return numbered_df.select(
        "list_no",
        F.ceil(F.col("list_no") / page_size).alias("page_no"),
        *vessels.columns,
    )


def vessel_page(
    efficiency: DataFrame,
    ship_type: str | None = None,
    has_x_bow: bool | None = None,
    registry_only: bool = False,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the vessel list. Filters apply first, so each vessel shows its latest *matching* year."""
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    filtered_df = filter_optional(
        efficiency,
        ship_type=ship_type,
        has_x_bow=has_x_bow,
        is_registry_design=registry_only or None,
    )
    return paginate(
        _build_vessel_summaries(filtered_df),
        ascending("vessel_name", "imo_number"),
        limit,
        offset,
        "list_no",
    )


def vessel_particulars(
    efficiency: DataFrame, imo_number: str | None = None
) -> DataFrame:
    """Return the latest reported design and size of one or all vessels. Nulls are not filled from earlier years."""
    reports = _filter_by_vessel(efficiency, imo_number)
    return _get_latest_reports(
        reports, "hull_type", "ship_category", "deadweight_tonnes", "gross_tonnage"
    )


def emission_series(
    efficiency: DataFrame,
    imo_number: str | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Return yearly metrics for one or all vessels; `year_no` is the dense rank of the year per vessel."""
    reports = filter_optional(
        _filter_by_vessel(efficiency, imo_number), reporting_period=(year_from, year_to)
    )
    # Rank by lookup in each vessel's small array of years to avoid a skewed window on a hot IMO number.
    year = F.col("reporting_period")
    vessel_years = reports.groupBy("imo_number").agg(
        F.sort_array(F.collect_set(year)).alias("years")
    )
    series = null_safe_join(reports, vessel_years, ["imo_number"], "left").select(
        "imo_number",
        year,
        F.coalesce(F.array_position("years", year), F.size("years") + 1)
        .cast("int")
        .alias("year_no"),
        *_YEARLY_METRICS,
        "efficiency_rank_pct",
    )
    return series if imo_number is None else series.orderBy("year_no")


def newest_positions(
    positions: DataFrame,
    imo_number: str | None = None,
    limit: int = POSITIONS_PER_VESSEL,
) -> DataFrame:
    """Return the latest positions for one or every IMO number, across all of its MMSIs."""
    filtered_df = _filter_by_vessel(positions, imo_number).filter(
        all_present("imo_number")
    )
    latest_df = top_per_key(
        filtered_df,
        ["imo_number"],
        descending("received_at") + ascending("mmsi"),
        limit,
        "list_no",
    )
    return latest_df.select(
        "imo_number",
        "list_no",
        "mmsi",
        "vessel_name",
        "latitude",
        "longitude",
        "speed_knots",
        "course",
        "heading",
        "destination",
        format_time(F.col("received_at"), "second").alias("received_at"),
    )


def list_vessels(
    spark: SparkSession, data_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """List all vessels by name with their latest efficiency, in numbered pages."""
    return fleet_list(derive_efficiency(spark, data_dir), page_size)


def search_vessels(
    spark: SparkSession,
    data_dir: str,
    ship_type: str | None = None,
    has_x_bow: bool | None = None,
    registry_only: bool = False,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the vessel list, with optional filters."""
    return vessel_page(
        derive_efficiency(spark, data_dir),
        ship_type,
        has_x_bow,
        registry_only,
        limit,
        offset,
    )


def plain_bow_bulk_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved search for bulk carriers without an X-bow, returning rows 6 to 55."""
    return search_vessels(
        spark, data_dir, ship_type="Bulk carrier", has_x_bow=False, offset=5
    )


def vessel_detail(
    spark: SparkSession, data_dir: str, imo_number: str | None = None
) -> DataFrame:
    """Return the current particulars of one or all vessels."""
    return vessel_particulars(derive_designs(spark, data_dir), imo_number)


def vessel_emissions(
    spark: SparkSession,
    data_dir: str,
    imo_number: str | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Return yearly emissions and efficiency for one or all vessels within a year range."""
    # Peer groups never span years, so the year filter can be applied before ranking.
    designs = filter_optional(
        derive_designs(spark, data_dir), reporting_period=(year_from, year_to)
    )
    reports = materialize(
        with_intensities(designs).select("imo_number", *PEER_GROUP, *_YEARLY_METRICS)
    )
    return emission_series(with_efficiency_rank(reports), imo_number)


def emissions_since_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved search for every vessel's yearly emissions from 2019 onwards."""
    return vessel_emissions(spark, data_dir, year_from=2019)


def vessel_positions(
    spark: SparkSession,
    data_dir: str,
    imo_number: str | None = None,
    limit: int = POSITIONS_PER_VESSEL,
) -> DataFrame:
    """Return the latest positions for one or every IMO number."""
    return newest_positions(stg_positions(spark, data_dir), imo_number, limit)
