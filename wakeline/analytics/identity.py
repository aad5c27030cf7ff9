"""Vessel identity resolution: position jumps, name and IMO number history, and linked MMSIs.

These jobs read reports without downsampling, so a single factory-default MMSI can cause heavy skew.
They window over the evenly sized blocks of `operators.sequences`, never over an MMSI alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, great_circle_nm
from wakeline.functions.marine import MAX_PLAUSIBLE_KNOTS
from wakeline.functions.text import is_digits, none_if_blank
from wakeline.functions.times import HOUR, seconds_between
from wakeline.operators.combining import null_safe_join
from wakeline.operators.components import with_component
from wakeline.operators.selection import all_present
from wakeline.operators.sequences import (
    BLOCK_COLUMN,
    split_into_blocks,
    with_window_values,
)
from wakeline.plans.staging import filter_timestamped_positions
from wakeline.session import materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.tables import read_table

REPORT_ORDER = ["received_at", "seq"]

# Moves up to this distance are treated as position noise, regardless of the implied speed.
POSITION_NOISE_NM = 1.0

MMSI_DIGITS = 9
IMO_DIGITS = 7


def with_previous_report(
    reports: DataFrame, keys: Sequence[str], *extra_columns: str, distinct: bool = False
) -> DataFrame:
    """Add the `previous` report per key (including `extra_columns`), `elapsed_seconds` and `distance_nm`.

    If `distinct` is true, reports are deduplicated first.
    """
    blocks = split_into_blocks(reports, keys, REPORT_ORDER, distinct)
    previous = F.struct(*REPORT_ORDER, *Point._fields, *extra_columns)
    lagged = with_window_values(
        blocks, keys, REPORT_ORDER, before={"previous": previous}
    )
    return lagged.withColumns(
        {
            "elapsed_seconds": seconds_between(
                F.col("previous.received_at"), F.col("received_at")
            ),
            "distance_nm": great_circle_nm(Point.of("previous."), Point.of()),
        }
    )


def is_position_jump() -> Column:
    """Check whether a row from `with_previous_report` moved implausibly far for the elapsed time."""
    max_distance_nm = MAX_PLAUSIBLE_KNOTS * F.col("elapsed_seconds") / HOUR
    return F.col("distance_nm") > F.greatest(max_distance_nm, F.lit(POSITION_NOISE_NM))


def find_jumps(raw_positions: DataFrame) -> DataFrame:
    """Return reports that are implausibly far from the previous report of the same MMSI."""
    reports = filter_timestamped_positions(raw_positions).select(
        "mmsi", *REPORT_ORDER, *Point._fields
    )
    jumps = with_previous_report(reports, ["mmsi"], distinct=True).filter(
        is_position_jump()
    )
    return jumps.selectExpr(
        "seq",
        "previous.seq AS previous_seq",
        "mmsi",
        "received_at",
        "elapsed_seconds",
        "distance_nm",
    )


def build_identity_history(raw_positions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which an MMSI kept the same IMO number and name.

    Blank values are forward-filled from the last reported value.
    """
    tracked_columns = ["imo_number", "vessel_name"]
    reports = raw_positions.filter(all_present("mmsi", "received_at")).select(
        "mmsi",
        *REPORT_ORDER,
        *(none_if_blank(F.col(name)).alias(name) for name in tracked_columns),
    )
    blocks = split_into_blocks(reports, ["mmsi"], REPORT_ORDER, distinct=True)
    lagged = with_window_values(
        blocks,
        ["mmsi"],
        REPORT_ORDER,
        before={f"last_{name}": F.col(name) for name in tracked_columns},
    )

    current = [F.coalesce(name, f"last_{name}").alias(name) for name in tracked_columns]
    previous = [F.col(f"last_{name}").alias(name) for name in tracked_columns]
    version_starts = lagged.filter(
        (F.col("position") == 1) | (F.struct(*current) != F.struct(*previous))
    ).select(
        "mmsi",
        BLOCK_COLUMN,
        *REPORT_ORDER,
        *current,
        F.col("position").alias("first_report"),
        (F.col("sequence_length") + 1).alias("after_last_report"),
    )
    versions = with_window_values(
        materialize(version_starts),
        ["mmsi"],
        REPORT_ORDER,
        after={"next": F.struct("received_at", "first_report")},
    )
    return versions.selectExpr(
        "mmsi",
        "position AS version_no",
        *tracked_columns,
        "received_at AS valid_from",
        "next.received_at AS valid_to",
        "coalesce(next.first_report, after_last_report) - first_report AS report_count",
    )


def group_identities(raw_positions: DataFrame) -> DataFrame:
    """Assign each well-formed MMSI to its connected component of MMSIs and IMO numbers reported together."""
    # IMO node ids are offset above all MMSIs, so the lowest node of a component is its lowest MMSI.
    imo_node_offset = 10**MMSI_DIGITS
    mmsi = F.col("mmsi")
    imo = F.col("imo_number")
    node = F.col("node")
    pairs = (
        raw_positions.select(mmsi, imo).distinct().filter(is_digits(mmsi, MMSI_DIGITS))
    )
    pairs = materialize(
        pairs.select(
            mmsi.try_cast("bigint").alias("radio"),
            F.when(
                is_digits(imo, IMO_DIGITS), imo.try_cast("bigint") + imo_node_offset
            ).alias("hull"),
        )
    )
    nodes = (
        pairs.select(F.explode(F.array("radio", "hull")).alias("node"))
        .filter(node.isNotNull())
        .distinct()
    )
    components = with_component(nodes, "node", pairs.filter(all_present("hull")))

    is_mmsi = node < imo_node_offset
    component_sizes = components.groupBy("component").agg(
        F.count_if(is_mmsi).alias("mmsi_count"), F.count_if(~is_mmsi).alias("imo_count")
    )

    def format_mmsi(number: Column) -> Column:
        return F.lpad(number.cast("string"), MMSI_DIGITS, "0")

    return null_safe_join(
        components.filter(is_mmsi), component_sizes, ["component"]
    ).select(
        format_mmsi(node).alias("mmsi"),
        format_mmsi(F.col("component")).alias("group_id"),
        "mmsi_count",
        "imo_count",
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible moves, which indicate bad fixes or shared MMSIs."""
    return find_jumps(read_table(spark, data_dir, "raw_positions"))


def vessel_identity_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the versioned history of the IMO number and name broadcast by each MMSI."""
    versions = build_identity_history(read_table(spark, data_dir, "raw_positions"))
    return (
        Warehouse(spark, warehouse_dir)
        .table("vessel_identity_history")
        .replace(versions)
    )


def vessel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group MMSIs and IMO numbers that are linked by reflagging or moved transponders."""
    return group_identities(read_table(spark, data_dir, "raw_positions"))
