"""Parse the vessel design registry from manually maintained CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.text import parse_boolean, parse_digits
from wakeline.sources.sheets import conform_headers, decode_files

_PARSERS = {
    schemas.STRING: lambda cell: F.nullif(cell, F.lit("")),
    schemas.BOOLEAN: parse_boolean,
    schemas.INTEGER: parse_digits,
}


def decode_registry(files_df: DataFrame) -> DataFrame:
    """Decode registry files into chunks of string rows, reading each as CSV regardless of its extension."""
    return decode_files(files_df, F.lit("csv"))


def registry_rows(chunks_df: DataFrame) -> DataFrame:
    """Return file_id, row_no and the typed registry columns, matching headers by name regardless of case or order."""
    cells_df = conform_headers(
        chunks_df, {name: [name] for name in schemas.RAW_REGISTRY.names}, any_case=True
    )
    typed_columns = (
        _PARSERS[field.dataType](F.col(field.name)).alias(field.name)
        for field in schemas.RAW_REGISTRY
    )
    return cells_df.select("file_id", "row_no", *typed_columns)


def parse_registry_files(files_df: DataFrame) -> DataFrame:
    """Parse all files of a registry snapshot into typed rows, skipping unreadable files."""
    return registry_rows(decode_registry(files_df))
