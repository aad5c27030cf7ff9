"""Strict JSON parsing with an explicit schema."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression.

    The optimizer inlines a projected expression into every predicate pushed below it, but it does
    not push predicates on a generator's output below the generator.
    """
    return F.explode(F.array(expr))


def with_parsed_payload(df: DataFrame, schema: str) -> DataFrame:
    """Parse `payload` into a `document` struct of type `schema`, or null unless it is exactly one complete JSON object.

    A type mismatch, such as a string in a numeric field, sets only that field to null.

    `from_json` ignores trailing content, so the payload is wrapped in an envelope between two random
    sentinel keys. It is a single value if and only if those keys are adjacent in the parsed map.
    `from_json` also flags both type mismatches and malformed JSON as corrupt records, so the few flagged
    records are parsed again to distinguish the two cases.
    """
    start_key = uuid.uuid4().hex
    end_key = uuid.uuid4().hex
    envelope = F.concat(
        F.lit(f'{{"members":{{"{start_key}":'),
        F.col("payload"),
        F.lit(f',"{end_key}":null}}}}'),
    )
    parsed = F.from_json(
        envelope, f"members map<string, {schema}>, doubtful string", STRICT_JSON_OPTIONS
    )
    members = F.col("document.members")
    corrupt_record = F.col("document.doubtful")
    is_single_value = F.map_keys(members) == F.lit([start_key, end_key])
    is_well_formed = (
        corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()
    )
    unwrapped = F.when(is_single_value & is_well_formed, members[start_key])
    return df.withColumn("document", prevent_pushdown(parsed)).withColumn(
        "document", prevent_pushdown(unwrapped)
    )
