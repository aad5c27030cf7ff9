"""Parse ocean forecast responses, each a JSON document with the time series for one requested point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.documents import prevent_pushdown, with_parsed_payload
from wakeline.functions.times import ISO_TIMESTAMP_PATTERN, parse_utc

# Maps each measure column to its JSON key in the forecast service's response.
MEASURE_KEYS = {
    "wave_height_m": "sea_surface_wave_height",
    "wave_direction_deg": "sea_surface_wave_from_direction",
    "wave_period_s": "sea_surface_wave_period_at_variance_spectral_density_maximum",
    "wind_speed_ms": "wind_speed",
    "wind_direction_deg": "wind_from_direction",
    "water_temperature_c": "sea_water_temperature",
    "current_speed_ms": "sea_water_speed",
    "current_direction_deg": "sea_water_to_direction",
}

RESPONSE_SCHEMA = f"""struct<properties: struct<timeseries: array<struct<
    time: string,
    data: struct<instant: struct<details: struct<{", ".join(f"{key}: double" for key in MEASURE_KEYS.values())}>>>
>>>>"""

FORECAST_KEY = ["latitude", "longitude", "forecast_time"]
# Version ordering for forecasts with the same point and time; higher values are newer.
FORECAST_VERSION = ["fetched_at", "response_id", "entry_no"]

LOADED = "loaded"


def extract_measure(entry: Column, column_name: str) -> Column:
    """Extract a measure from a time series entry, or null if it is missing or non-numeric."""
    return entry["data"]["instant"]["details"][MEASURE_KEYS[column_name]]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response with its parsed `entries`, their UTC `times` and a validation `outcome`.

    An entry without a valid timestamp invalidates its entire response; other responses are unaffected.
    """
    document = F.col("document")
    entries = F.col("entries")
    # A time series with a non-object element fails to parse, so fall back to a null array of the same length.
    length = F.array_size(
        F.try_variant_get(
            F.try_parse_json("payload"), "$.properties.timeseries", "array<variant>"
        )
    )
    timeseries = F.coalesce(
        document["properties"]["timeseries"], F.array_repeat(F.lit(None), length)
    )
    outcome = (
        F.when(document.isNull(), "malformed")
        .when(entries.isNull() | (F.size(entries) == 0), "empty")
        .when(F.exists("times", lambda timestamp: timestamp.isNull()), "bad_time")
        .otherwise(LOADED)
    )
    return (
        with_parsed_payload(responses, RESPONSE_SCHEMA)
        .withColumn("entries", F.when(document.isNotNull(), timeseries))
        .withColumn(
            "times",
            prevent_pushdown(
                F.transform(
                    entries,
                    lambda entry: parse_utc(entry["time"], (ISO_TIMESTAMP_PATTERN,)),
                )
            ),
        )
        .select(
            "response_id",
            "latitude",
            "longitude",
            "fetched_at",
            "entries",
            "times",
            outcome.alias("outcome"),
        )
    )


def explode_forecasts(classified_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per time series entry, using the requested coordinates."""
    entries_df = classified_df.filter(F.col("outcome") == LOADED).select(
        "response_id",
        "latitude",
        "longitude",
        "fetched_at",
        F.posexplode(F.arrays_zip("entries", "times")).alias("index", "step"),
    )
    return entries_df.select(
        "response_id",
        (F.col("index") + 1).alias("entry_no"),
        "latitude",
        "longitude",
        F.col("step.times").alias("forecast_time"),
        *(
            extract_measure(F.col("step.entries"), column_name).alias(column_name)
            for column_name in MEASURE_KEYS
        ),
        "fetched_at",
    )


def flatten_forecasts(responses: DataFrame) -> DataFrame:
    """Flatten JSON responses into forecast rows. Stateless, so it also supports streaming DataFrames."""
    return explode_forecasts(classify_responses(responses))
