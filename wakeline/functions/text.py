"""Column functions for cleaning strings and parsing them as booleans and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Values that mark a checkbox as selected in an emission report.
TRUTHY_VALUES = ("YES", "TRUE", "1", "X")

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def clean_text(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only strips ASCII spaces."""
    return F.btrim(text, F.lit(characters))


def none_if_blank(text: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def upper_ascii(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def is_digits(text: Column, length: int) -> Column:
    """Check whether the text is exactly `length` ASCII digits."""
    return text.rlike(rf"^[0-9]{{{length}}}\z")


def parse_flag(text: Column) -> Column:
    """Return true for any of `TRUTHY_VALUES` (case-insensitive) and false otherwise, including for null."""
    return F.coalesce(F.upper(clean_text(text)).isin(*TRUTHY_VALUES), F.lit(False))


def parse_boolean(text: Column) -> Column:
    """Parse "true" or "false" (case-insensitive), returning null for anything else."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent. A plain cast would also accept `NaN` and `12d`."""
    return F.regexp_extract(clean_text(text), DECIMAL_PATTERN, 0).try_cast("double")


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as an integer, returning null for anything else."""
    return F.regexp_extract(text, r"^[0-9]+\z", 0).try_cast("int")
