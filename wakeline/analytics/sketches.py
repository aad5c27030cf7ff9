"""Sketch-based approximate aggregations that need one scan and a shuffle size independent of the row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.emissions import report_intensity
from wakeline.functions.geo import Point, coastal_region
from wakeline.functions.marine import is_under_way
from wakeline.operators.combining import broadcast_if_small, null_safe_join
from wakeline.operators.ranking import percent_rank
from wakeline.operators.selection import all_present
from wakeline.plans.marts import PEER_GROUP
from wakeline.plans.staging import stg_emissions, filter_timestamped_positions
from wakeline.sources.tables import read_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of the quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
SPEED_QUANTILES = {
    "p10_knots": 0.1,
    "p50_knots": 0.5,
    "p90_knots": 0.9,
    "p99_knots": 0.99,
}
# Ranks are estimated from 2**8 - 1 quantiles per group, which is accurate to within 0.005.
RANK_GRID_BITS = 8
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
MAX_TRACKED_IDS = 4096


def estimate_distinct_vessels(raw_positions: DataFrame) -> DataFrame:
    """Estimate distinct vessels per region and day. A null key marks a total over all regions or days.

    Totals merge the sketches of each region and day, so the cube does not replicate the position rows.
    """
    # Hash the MMSI because the sketch would skip an empty string.
    sketches = (
        filter_timestamped_positions(raw_positions)
        .groupBy(
            coastal_region(Point.of()).alias("region"),
            F.to_date("received_at").alias("traffic_date"),
        )
        .agg(
            F.hll_sketch_agg(F.xxhash64("mmsi"), DISTINCT_SKETCH_BITS).alias("vessels")
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("vessels"))
    return sketches.cube("region", "traffic_date").agg(
        estimate.alias("vessel_estimate")
    )


def estimate_speed_profiles(raw_positions: DataFrame) -> DataFrame:
    """Estimate speed quantiles of vessels under way, per broadcast ship type."""
    quantiles = F.percentile_approx(
        "speed_knots", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        raw_positions.filter(is_under_way(F.col("speed_knots")))
        .groupBy(F.col("ship_type").alias("ship_type_code"))
        .agg(
            F.count("*").alias("report_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def estimate_ranks(emissions: DataFrame) -> DataFrame:
    """Estimate each report's percent rank in its peer group, using a quantile grid to avoid a sort."""
    reports = emissions.select(
        "imo_number", *PEER_GROUP, report_intensity().alias("co2_kg_per_nm")
    )
    intensity = F.col("co2_kg_per_nm")
    quantiles_below = F.col("passed")
    grid_size = 2**RANK_GRID_BITS - 1
    probabilities = F.expr(
        f"array({', '.join(f'{(index + 0.5) / grid_size}D' for index in range(grid_size))})"
    )
    grids = reports.groupBy(*PEER_GROUP).agg(
        F.percentile_approx(intensity, probabilities, QUANTILE_ACCURACY).alias("grid"),
        F.count(intensity).alias("measured"),
        F.count("*").alias("group_size"),
    )

    # Count the quantiles strictly below the value with a binary search, using one projection per bit.
    ranked = null_safe_join(reports, broadcast_if_small(grids), PEER_GROUP).withColumn(
        "passed", F.lit(0)
    )
    for step in (2**bit for bit in reversed(range(RANK_GRID_BITS))):
        is_above = F.get("grid", quantiles_below + (step - 1)) < intensity
        ranked = ranked.withColumn(
            "passed", quantiles_below + F.when(is_above, step).otherwise(0)
        )
    fraction_below = F.when(intensity.isNull(), 1.0).otherwise(
        quantiles_below / grid_size
    )
    rank = F.least(
        percent_rank(F.rint(fraction_below * F.col("measured")), F.col("group_size")),
        F.lit(1.0),
    )
    return ranked.select(*reports.columns, rank.alias("rank_estimate"))


def find_heavy_transmitters(
    raw_positions: DataFrame, min_fraction: float = 0.0075
) -> DataFrame:
    """Return the MMSIs and IMO numbers estimated to appear in at least `min_fraction` of each day's rows."""
    id_columns = ["mmsi", "imo_number"]
    top_k = 2 * int(1 / min_fraction)
    daily_top_ids = (
        raw_positions.filter(all_present("received_at"))
        .groupBy(F.to_date("received_at").alias("traffic_date"))
        .agg(
            F.count("*").alias("day_rows"),
            *(
                F.expr(f"approx_top_k({column}, {top_k}, {MAX_TRACKED_IDS})").alias(
                    column
                )
                for column in id_columns
            ),
        )
    )
    return (
        daily_top_ids.unpivot(
            ["traffic_date", "day_rows"], id_columns, "id_kind", "most_frequent"
        )
        .select("*", F.inline("most_frequent").alias("id_value", "row_estimate"))
        .filter(
            all_present("id_value")
            & (F.col("row_estimate") >= min_fraction * F.col("day_rows"))
        )
        .select("traffic_date", "id_kind", "id_value", "day_rows", "row_estimate")
    )


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per region and day, with totals over both dimensions."""
    return estimate_distinct_vessels(read_table(spark, data_dir, "raw_positions"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed profile of each broadcast ship type."""
    return estimate_speed_profiles(read_table(spark, data_dir, "raw_positions"))


def approx_efficiency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each report's efficiency rank in its peer group to within 0.01."""
    return estimate_ranks(stg_emissions(spark, data_dir))


def approx_heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the feed: every id with at least 1% of a day's rows, and none with under 0.5%."""
    return find_heavy_transmitters(read_table(spark, data_dir, "raw_positions"))
