"""Select annual emission report files and parse their cells into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.numbers import whole_number
from wakeline.functions.text import parse_flag, parse_number
from wakeline.operators.combining import broadcast_if_small
from wakeline.operators.selection import first_per_key
from wakeline.sources.sheets import conform_headers, decode_files

DEFAULT_YEARS = (2023, 2024)

# File extensions in priority order, and the publisher's standard file name prefix.
FILE_FORMATS = ("csv", "xlsx", "xls")
STANDARD_FILE_PREFIX = "eu_mrv_"

NOT_AVAILABLE = "N/A"

# Maps each column of the raw emissions table to its headers in the published reports.
PUBLISHED_HEADERS = {
    "imo_number": ["IMO Number"],
    "vessel_name": ["Name"],
    "ship_type": ["Ship type", "Ship Type"],
    "reporting_period": ["Reporting Period"],
    "technical_efficiency": ["Technical efficiency"],
    "port_of_registry": ["Port of Registry"],
    "home_port": ["Home Port"],
    "ice_class": ["Ice Class"],
    "doc_issue_date": ["DoC issue date"],
    "doc_expiry_date": ["DoC expiry date"],
    "verifier_name": ["Verifier Name"],
    "verifier_nab": ["Verifier NAB"],
    "verifier_address": ["Verifier Address"],
    "verifier_city": ["Verifier City"],
    "verifier_country": ["Verifier Country"],
    "verifier_accreditation_number": ["Verifier Accreditation number"],
    "a_total_fuel_consumption_mt": [
        "Total fuel consumption [m tonnes]",
        "A - Total fuel consumption [m tonnes]",
    ],
    "a_on_laden_voyages_mt": [
        "Fuel consumptions assigned to On laden [m tonnes]",
        "A - Fuel consumptions assigned to On laden voyages [m tonnes]",
    ],
    "total_co2_emissions_mt": ["Total CO₂ emissions [m tonnes]"],
    "co2_emissions_on_laden_voyages_mt": [
        "CO₂ emissions assigned to On laden [m tonnes]",
        "CO₂ emissions on laden voyages [m tonnes]",
    ],
    "co2_emissions_between_ms_ports_mt": [
        "CO₂ emissions from all voyages between ports under a MS jurisdiction [m tonnes]"
    ],
    "co2_emissions_from_ms_ports_mt": [
        "CO₂ emissions from all voyages which departed from ports under a MS jurisdiction [m tonnes]"
    ],
    "co2_emissions_to_ms_ports_mt": [
        "CO₂ emissions from all voyages to ports under a MS jurisdiction [m tonnes]"
    ],
    "co2_emissions_at_berth_mt": [
        "CO₂ emissions which occurred within ports under a MS jurisdiction at berth [m tonnes]"
    ],
    "co2_emissions_passenger_transport_mt": [
        "CO₂ emissions assigned to Passenger transport [m tonnes]"
    ],
    "co2_emissions_freight_transport_mt": [
        "CO₂ emissions assigned to Freight transport [m tonnes]"
    ],
    "distance_travelled_nm": ["Distance travelled [n miles]"],
    "time_at_sea_hours": [
        "Annual Time spent at sea [hours]",
        "Annual Total time spent at sea [hours]",
    ],
    "average_speed_knots": ["Through water speed [knots]"],
    "monitoring_method_a": ["A", "Monitoring Method(s) - A"],
    "monitoring_method_b": ["B", "Monitoring Method(s) - B"],
    "monitoring_method_c": ["C", "Monitoring Method(s) - C"],
    "monitoring_method_d": ["D", "Monitoring Method(s) - D"],
    "deadweight_tonnes": ["Deadweight [tonnes]"],
    "gross_tonnage": ["Gross tonnage"],
    "annual_average_eeoi": ["EEOI (Annual average)"],
    "annual_average_co2_kg_per_nm": [
        "Annual average CO₂ emissions per distance [kg CO₂ / n mile]"
    ],
}

# Also accept upper-case column names as headers, so exports of the raw table can be loaded.
HEADER_ALIASES = {
    column: [*headers, column.upper()] for column, headers in PUBLISHED_HEADERS.items()
}


def file_format(file_name: Column) -> Column:
    """Return the file extension if it is in `FILE_FORMATS` (case-sensitive), otherwise `other`."""
    format_matches = (
        F.when(file_name.endswith(f".{extension}"), extension)
        for extension in FILE_FORMATS
    )
    return F.coalesce(*format_matches, F.lit("other"))


def select_file_ids(
    files_df: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return the file_id of the highest-priority file for each folder and year.

    Files whose names contain the year are ranked by format priority, then standard name first, then
    file name ascending. Contents are not inspected, so the selected file may be unreadable.
    """
    file_name = F.col("file_name")
    year = F.col("year")
    extension = F.col("ending")
    candidates_df = files_df.select(
        "file_id",
        "folder",
        "file_name",
        file_format(file_name).alias("ending"),
        F.explode(F.lit(list(years)).cast("array<string>")).alias("year"),
    ).filter(file_name.contains(year) & extension.isin(*FILE_FORMATS))
    order_by = [
        F.array_position(F.lit(list(FILE_FORMATS)), extension),
        file_name != F.concat(F.lit(STANDARD_FILE_PREFIX), year, F.lit("."), extension),
        file_name,
        "file_id",
    ]
    return (
        first_per_key(candidates_df, ["folder", "year"], order_by)
        .select("file_id")
        .distinct()
    )


def select_files(
    files_df: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Filter to the files chosen by `select_file_ids`. Small ID sets are broadcast to avoid shuffling file contents."""
    return files_df.join(
        broadcast_if_small(select_file_ids(files_df, years)), "file_id", "semi"
    )


def decode_reports(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode report files into chunks of string rows, inferring each file's format from its extension."""
    return decode_files(files_df, file_format(F.col("file_name")), with_rows)


def extract_report_cells(chunks_df: DataFrame) -> DataFrame:
    """Return file_id, row_no and the raw cell value for each target column."""
    return conform_headers(chunks_df, HEADER_ALIASES)


def parse_cell(column_name: str) -> Column:
    """Parse a column from `extract_report_cells` into the type declared in the raw emissions schema."""
    cell = F.col(column_name)
    data_type = schemas.RAW_EMISSIONS[column_name].dataType
    if data_type == schemas.DOUBLE:
        return parse_number(cell)
    if data_type == schemas.INTEGER:
        return whole_number(parse_number(cell))
    if data_type == schemas.BOOLEAN:
        return F.when(cell.isNotNull(), parse_flag(cell))
    return F.when(~cell.isin("", NOT_AVAILABLE), cell)


def report_rows(chunks_df: DataFrame) -> DataFrame:
    """Return file_id, row_no and the typed columns for every data row."""
    typed_columns = (
        parse_cell(column_name).alias(column_name) for column_name in HEADER_ALIASES
    )
    return extract_report_cells(chunks_df).select("file_id", "row_no", *typed_columns)


def parse_emission_files(
    files_df: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Parse the files selected for the given years into typed rows, skipping unreadable files."""
    return report_rows(decode_reports(select_files(files_df, years)))
