"""Four like-for-like comparisons of carbon intensity between inverted-bow and other vessels."""

import zlib
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.emissions import pooled_intensity, report_intensity
from wakeline.operators.aggregates import count_distinct_vessels
from wakeline.operators.combining import null_safe_join
from wakeline.operators.selection import all_positive, all_present
from wakeline.operators.sequences import split_into_blocks, with_window_values
from wakeline.plans.marts import (
    CONVENTIONAL_HULL,
    PEER_GROUP,
    derive_designs,
    filter_positive_distance,
    with_design,
    with_intensities,
)
from wakeline.plans.staging import stg_emissions, stg_registry
from wakeline.session import materialize, configure_session

# Each cohort (inverted-bow or other vessels) is hash-partitioned into blocks of about this size.
VESSELS_PER_BLOCK = 2048
# Keeps the Monte Carlo error of the confidence interval's half-width within about 3%.
NUM_RESAMPLES = 2000

# Predictors are treated as linearly dependent if the determinant of their correlation matrix is below this.
SINGULARITY_THRESHOLD = 1e-12


def _with_bow_flag(vessels: DataFrame, registry: DataFrame) -> DataFrame:
    return with_design(vessels, registry).select(
        *vessels.columns, F.col("has_x_bow").alias("bow")
    )


def compare_within_peers(efficiency: DataFrame) -> DataFrame:
    """Return each hull type's mean intensity and its ratio to conventional hulls, per ship type and year."""
    hull_stats = (
        filter_positive_distance(efficiency)
        .groupBy(*PEER_GROUP, "hull_type")
        .agg(
            count_distinct_vessels().alias("vessel_count"),
            F.avg("co2_kg_per_nm").alias("avg_co2_kg_per_nm"),
            pooled_intensity().alias("pooled_co2_kg_per_nm"),
        )
    )
    hull_stats = materialize(hull_stats)
    mean = F.col("avg_co2_kg_per_nm")
    baselines = hull_stats.filter(F.col("hull_type") == CONVENTIONAL_HULL).select(
        *PEER_GROUP, mean.alias("yardstick")
    )
    ratio = F.try_divide(mean, F.col("yardstick")).alias("ratio_to_conventional")
    return null_safe_join(hull_stats, baselines, PEER_GROUP, "left").select(
        *hull_stats.columns, ratio
    )


def match_by_size(emissions: DataFrame, registry: DataFrame) -> DataFrame:
    """Match each inverted-bow vessel to the non-inverted-bow peer nearest in deadweight, per ship type and year.

    Sorting the distinct deadweights limits the candidates to the same, next lighter and next heavier
    deadweight, which avoids comparing each vessel with all of its peers.
    """
    reports = emissions.filter(
        all_present(*PEER_GROUP)
        & all_positive("distance_travelled_nm", "deadweight_tonnes")
    )
    vessels = reports.groupBy("imo_number", *PEER_GROUP).agg(
        F.max("deadweight_tonnes").alias("deadweight_tonnes"),
        pooled_intensity().alias("co2_kg_per_nm"),
    )
    flagged = materialize(_with_bow_flag(vessels, registry))

    size_keys = [*PEER_GROUP, "deadweight_tonnes"]
    peer_columns = ["imo_number", "deadweight_tonnes", "co2_kg_per_nm"]
    sizes = flagged.groupBy(*size_keys).agg(
        F.min(F.when(~F.col("bow"), F.struct(*peer_columns))).alias("same")
    )
    neighbours = with_window_values(
        split_into_blocks(sizes, PEER_GROUP, ["deadweight_tonnes"]),
        PEER_GROUP,
        ["deadweight_tonnes"],
        before={"lighter": F.col("same")},
        after={"heavier": F.col("same")},
    )

    def build_sort_key(peer: Column) -> Column:
        difference = F.abs(peer["deadweight_tonnes"] - F.col("deadweight_tonnes"))
        return F.when(
            peer.isNotNull(),
            F.struct(difference.alias("difference"), peer.alias("peer")),
        )

    nearest = F.least(
        *(build_sort_key(F.col(name)) for name in ("same", "lighter", "heavier"))
    )["peer"]
    pairs = flagged.filter(F.col("bow")).join(
        neighbours.select(*size_keys, nearest.alias("peer")), size_keys
    )
    return pairs.select(
        *vessels.columns,
        *(F.col(f"peer.{name}").alias(f"peer_{name}") for name in peer_columns),
        F.try_divide("co2_kg_per_nm", "peer.co2_kg_per_nm").alias("intensity_ratio"),
    )


def _allocate_block_draws(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Allocate each resample's draws across a cohort's blocks, sampling a multinomial one block at a time."""
    for cohort in (cohort for batch in batches for cohort in batch.to_pylist()):
        rng = np.random.default_rng(
            [zlib.crc32(cohort["ship_type"].encode()), cohort["bow"]]
        )
        remaining_vessels = sum(block["size"] for block in cohort["blocks"])
        remaining_draws = np.full(NUM_RESAMPLES, remaining_vessels)
        for block in cohort.pop("blocks"):
            draws = rng.binomial(remaining_draws, block["size"] / remaining_vessels)
            remaining_draws = remaining_draws - draws
            remaining_vessels = remaining_vessels - block["size"]
            allocation = {
                "block": block["block"],
                "seed": rng.integers(2**63),
                "draws": draws,
            }
            yield pa.RecordBatch.from_pylist([cohort | allocation])


def _resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resample vessels within each block and yield their contribution to the difference in cohort means."""
    for block in (block for batch in batches for block in batch.to_struct_array()):
        rng, values = (
            np.random.default_rng(block["seed"].as_py()),
            block["values"].values.to_numpy(),
        )
        sums = [
            values[rng.integers(len(values), size=num_draws)].sum()
            for num_draws in block["draws"].as_py()
        ]
        weight = (1 if block["bow"].as_py() else -1) / block["side_size"].as_py()
        yield pa.record_batch(
            {"ship_type": [block["ship_type"]], "parts": [weight * np.array(sums)]}
        )


def bootstrap_hull_gap(
    emissions: DataFrame, registry: DataFrame, min_vessels: int = 5
) -> DataFrame:
    """Return the inverted-bow to other ratio of geometric mean intensities per ship type, with a 95% bootstrap CI.

    Each cohort is resampled with replacement to its original size. Draws are first allocated to blocks
    and then sampled within each block, so no task holds an entire cohort. Decimal sums and seeds
    derived from the ship type make the result deterministic.
    """
    configure_session(emissions.sparkSession)
    reports = filter_positive_distance(emissions).filter(all_present("ship_type"))
    log_intensity = F.log(pooled_intensity()).try_cast("decimal(14,10)")
    is_bow = F.col("bow")
    vessels = materialize(
        _with_bow_flag(
            reports.groupBy("ship_type", "imo_number").agg(
                log_intensity.alias("value")
            ),
            registry,
        )
    )
    fleets = vessels.groupBy("ship_type").agg(
        F.count_if(is_bow).alias("bow_vessel_count"),
        F.count_if(~is_bow).alias("other_vessel_count"),
        F.exp(
            F.avg(F.when(is_bow, F.col("value")))
            - F.avg(F.when(~is_bow, F.col("value")))
        ).alias("intensity_ratio"),
    )
    fleets = fleets.filter(
        F.least("bow_vessel_count", "other_vessel_count") >= min_vessels
    )

    cohort_keys = ["ship_type", "bow"]
    cohort_size = F.expr("if(bow, bow_vessel_count, other_vessel_count)")
    block_id = F.pmod(F.xxhash64("imo_number"), F.ceil(cohort_size / VESSELS_PER_BLOCK))
    bucketed = null_safe_join(vessels, fleets, ["ship_type"]).withColumns(
        {"side_size": cohort_size, "block": block_id}
    )
    values = F.sort_array(F.collect_list(F.col("value").cast("double"))).alias("values")
    blocks = materialize(
        bucketed.filter(all_present("value"))
        .groupBy(*cohort_keys, "side_size", "block")
        .agg(values)
    )

    block_sizes = F.sort_array(
        F.collect_list(F.struct("block", F.size("values").alias("size")))
    ).alias("blocks")
    draw_schema = (
        "ship_type string, bow boolean, block bigint, seed bigint, draws array<bigint>"
    )
    draws = (
        blocks.groupBy(*cohort_keys)
        .agg(block_sizes)
        .mapInArrow(_allocate_block_draws, draw_schema)
    )
    blocks_with_draws = blocks.join(draws.hint("merge"), [*cohort_keys, "block"])
    contributions = blocks_with_draws.mapInArrow(
        _resample_blocks, "ship_type string, parts array<double>"
    )
    gaps = (
        contributions.select(
            "ship_type", F.posexplode("parts").alias("resample", "part")
        )
        .groupBy("ship_type", "resample")
        .agg(F.sum(F.col("part").cast("decimal(24,16)")).cast("double").alias("gap"))
    )
    intervals = gaps.groupBy("ship_type").agg(
        F.exp(F.percentile("gap", 0.025)).alias("ratio_low"),
        F.exp(F.percentile("gap", 0.975)).alias("ratio_high"),
    )
    return fleets.join(intervals, "ship_type")


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def regress_hull_effect(
    emissions: DataFrame, registry: DataFrame, min_reports: int = 30
) -> DataFrame:
    """Fit an OLS regression of log intensity on log deadweight, log speed and the bow flag per ship type.

    A single aggregation computes the means and covariances, and Cramer's rule solves the three normal
    equations. The coefficients are null if there is no unique solution.
    """
    predictors = ["size", "speed", "bow"]
    variables = [*predictors, "target"]
    has_measurements = all_positive(
        "distance_travelled_nm", "deadweight_tonnes", "average_speed_knots"
    )
    reports = _with_bow_flag(
        emissions.filter(all_present("ship_type") & has_measurements), registry
    ).select(
        "ship_type",
        F.log("deadweight_tonnes").alias("size"),
        F.log("average_speed_knots").alias("speed"),
        F.col("bow").cast("double"),
        F.log(report_intensity()).alias("target"),
    )
    moments = reports.groupBy("ship_type").agg(
        F.count("*").alias("report_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in variables),
        *(
            F.covar_pop(x, y).alias(f"cov_{x}_{y}")
            for x, y in combinations_with_replacement(sorted(variables), 2)
        ),
    )

    def cov(*pair: str) -> Column:
        return F.col("_".join(["cov", *sorted(pair)]))

    def normal_matrix(replaced_predictor: str | None = None) -> list[list[Column]]:
        return [
            [cov(x, "target" if y == replaced_predictor else y) for y in predictors]
            for x in predictors
        ]

    determinant = _determinant(normal_matrix())
    is_full_rank = determinant > SINGULARITY_THRESHOLD * cov("size", "size") * cov(
        "speed", "speed"
    ) * cov("bow", "bow")
    is_solvable = F.least(*(f"{name}_varies" for name in predictors)) & is_full_rank
    coefficients = {
        f"{name}_effect": _determinant(normal_matrix(name)) / F.col("determinant")
        for name in predictors
    }
    explained_variance = sum(
        F.col(f"{name}_effect") * cov(name, "target") for name in predictors
    )
    effect_at_means = sum(
        F.col(f"{name}_effect") * F.col(f"mean_{name}") for name in predictors
    )
    return (
        moments.filter(F.col("report_count") >= min_reports)
        .withColumn("determinant", F.when(is_solvable, determinant))
        .withColumns(coefficients)
        .select(
            "ship_type",
            "report_count",
            (F.col("mean_target") - effect_at_means).alias("intercept"),
            *coefficients,
            F.when(
                F.col("target_varies"),
                F.try_divide(explained_variance, cov("target", "target")),
            ).alias("r_squared"),
        )
    )


def hull_comparison_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hull type with conventional hulls of the same ship type and year."""
    return compare_within_peers(with_intensities(derive_designs(spark, data_dir)))


def matched_hull_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inverted-bow vessel with the non-inverted-bow peer closest in size."""
    return match_by_size(stg_emissions(spark, data_dir), stg_registry(spark, data_dir))


def hull_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for the efficiency gap of inverted-bow vessels, per ship type."""
    return bootstrap_hull_gap(
        stg_emissions(spark, data_dir), stg_registry(spark, data_dir)
    )


def hull_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inverted bow's effect on carbon intensity, controlling for size and speed."""
    return regress_hull_effect(
        stg_emissions(spark, data_dir), stg_registry(spark, data_dir)
    )
