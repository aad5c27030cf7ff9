"""Cluster vessels into peer groups by size and speed, for when the declared ship type is uninformative."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.selection import all_positive, all_present
from wakeline.session import materialize, run_concurrently
from wakeline.sources.tables import read_table

NUM_PEER_GROUPS = 8
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)
# A run converges when no centroid moves by more than this fraction of the RMS vessel-to-centroid distance.
CONVERGENCE_TOLERANCE = 0.015

FEATURE_COLUMNS = ["size", "volume", "pace"]


def build_vessel_profiles(raw_emissions: DataFrame) -> DataFrame:
    """Return one row per vessel with its maximum deadweight, maximum gross tonnage and mean speed."""
    is_valid = all_present("imo_number") & all_positive(
        "deadweight_tonnes", "gross_tonnage", "average_speed_knots"
    )
    return (
        raw_emissions.filter(is_valid)
        .groupBy("imo_number")
        .agg(
            F.max("deadweight_tonnes").alias("deadweight_tonnes"),
            F.max("gross_tonnage").alias("gross_tonnage"),
            F.avg("average_speed_knots").alias("average_speed_knots"),
        )
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    features = dict(
        zip(
            FEATURE_COLUMNS,
            (
                F.log("deadweight_tonnes"),
                F.log("gross_tonnage"),
                F.col("average_speed_knots"),
            ),
        )
    )
    stats = profiles.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    # A constant feature's standard deviation is floating-point noise, so don't scale it to unit variance.
    return profiles.withColumns(
        {
            name: (
                (value - mean) / stddev
                if stddev and stddev > 1e-12 * abs(mean)
                else F.lit(0.0)
            )
            for (name, value), (mean, stddev) in zip(features.items(), stats)
        }
    )


def cluster_vessels(
    profiles: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Add `peer_group` using k-means on standardised log deadweight, log gross tonnage and speed.

    The model is fitted on the distinct points, each weighted by its vessel count.
    """
    points = _standardise_features(materialize(profiles))
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    distinct_df = points.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("vessels"))
    weighted_df = materialize(
        assembler.transform(distinct_df).select("features", "vessels")
    )
    point_count, vessel_count = weighted_df.agg(F.count("*"), F.sum("vessels")).first()
    # Spark's k-means fails if k exceeds the number of points.
    num_groups = min(num_groups, point_count)
    if num_groups < 2:
        return profiles.withColumn("peer_group", F.lit(0))

    def fit_kmeans(seed: int, max_iter: int, tolerance: float) -> KMeansModel:
        return KMeans(
            k=num_groups,
            weightCol="vessels",
            maxIter=max_iter,
            tol=tolerance,
            seed=seed,
        ).fit(weighted_df)

    tolerance = CONVERGENCE_TOLERANCE * math.sqrt(
        fit_kmeans(0, 2, 0.0).summary.trainingCost / vessel_count
    )
    models = run_concurrently(
        profiles.sparkSession, lambda seed: fit_kmeans(seed, 100, tolerance), SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(points)).select(
        *profiles.columns, F.col("prediction").alias("peer_group")
    )


def vessel_peer_clusters(
    spark: SparkSession, data_dir: str, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster all vessels by size and speed into peer groups (eight by default)."""
    return cluster_vessels(
        build_vessel_profiles(read_table(spark, data_dir, "raw_emissions")), num_groups
    )
