"""Parse the AIS position feed: JSON messages with an arrival sequence number and a reception timestamp.

All transformations before `deduplicate_per_second` are stateless and support both batch and streaming input.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.documents import prevent_pushdown, with_parsed_payload
from wakeline.functions.geo import Box, Point
from wakeline.functions.numbers import whole_number
from wakeline.functions.text import clean_text
from wakeline.functions.times import parse_utc, time_bucket
from wakeline.operators.selection import latest_per_key
from wakeline.schemas import RAW_POSITIONS

MESSAGE_SCHEMA = """struct<
    MessageType: string,
    MetaData: struct<MMSI: string, IMO: string, ShipName: string, ShipType: double, Destination: string>,
    Message: struct<PositionReport: struct<
        Latitude: double, Longitude: double, Sog: double, Cog: double, TrueHeading: double, NavigationalStatus: double
    >>
>"""

POSITION_COLUMNS = [name for name in RAW_POSITIONS.names if name != "loaded_at"]


@dataclass(frozen=True)
class Subscription:
    """Message filter criteria. An empty `message_types` or `mmsis` disables that filter."""

    box: Box = Box(south=58, north=65, west=0, east=10)
    message_types: tuple[str, ...] = ("PositionReport",)
    mmsis: tuple[str, ...] = ()


def _matches_allowlist(value: Column, allowlist: tuple[str, ...]) -> Column:
    return value.isin(*map(str, allowlist)) if allowlist else F.lit(True)


def _clean_text_or_empty(text: Column) -> Column:
    return F.coalesce(clean_text(text), F.lit(""))


def classify_messages(
    messages: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Return each message with its position columns and `rejection`: the first failed check, or null.

    The raw input is preserved in `payload` and `received_text`.
    """
    received_at = prevent_pushdown(
        time_bucket(parse_utc(F.col("received_text")), "second")
    )
    timestamped_df = messages.withColumnRenamed(
        "received_at", "received_text"
    ).withColumn("received_at", received_at)
    message = F.col("document")
    metadata = message["MetaData"]
    report = message["Message"]["PositionReport"]
    positions_df = with_parsed_payload(timestamped_df, MESSAGE_SCHEMA).withColumns(
        {
            "mmsi": metadata["MMSI"],
            "imo_number": metadata["IMO"],
            "vessel_name": _clean_text_or_empty(metadata["ShipName"]),
            "ship_type": whole_number(metadata["ShipType"]),
            "latitude": report["Latitude"],
            "longitude": report["Longitude"],
            "speed_knots": report["Sog"],
            "course": report["Cog"],
            "heading": report["TrueHeading"],
            "destination": _clean_text_or_empty(metadata["Destination"]),
            "navigation_status": whole_number(report["NavigationalStatus"]),
            "message_type": message["MessageType"],
        }
    )
    # Empty and all-null reports parse to the same struct, so check the raw JSON when latitude is null.
    report_keys = F.json_object_keys(
        F.get_json_object("payload", "$.Message.PositionReport")
    )
    checks = {
        "bad_time": F.col("received_at").isNotNull(),
        "malformed": message.isNotNull(),
        "other_type": _matches_allowlist(
            F.col("message_type"), subscription.message_types
        ),
        "no_report": report.isNotNull()
        & (F.col("latitude").isNotNull() | (F.size(report_keys) > 0)),
        "outside_box": subscription.box.contains(Point.of()),
        "other_vessel": _matches_allowlist(F.col("mmsi"), subscription.mmsis),
    }
    rejection = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )
    return positions_df.select(
        *POSITION_COLUMNS, "received_text", "payload", rejection.alias("rejection")
    )


def parse_messages(
    messages: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Parse positions from valid messages that match the subscription, dropping rejected messages."""
    return (
        classify_messages(messages, subscription)
        .filter(F.col("rejection").isNull())
        .select(*POSITION_COLUMNS)
    )


def deduplicate_per_second(positions_df: DataFrame) -> DataFrame:
    """Keep the latest record by `seq` for each vessel and second. Rows with a null MMSI count as one vessel."""
    return latest_per_key(positions_df, ["received_at", "mmsi"], ["seq"])
