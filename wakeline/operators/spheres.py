"""Spatial distance join for points anywhere on the globe.

Points are bucketed into the cubes of a 3D grid, which has no discontinuity at the antimeridian and does
not narrow towards the poles. A chord is never longer than its arc, so a point within a radius along the
surface is also within that radius on each axis.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import AXES
from wakeline.operators.combining import broadcast_if_small
from wakeline.session import MAX_PARTITIONS, get_shuffle_partitions

# With cubes six radii wide, each point probes 2.4 cubes on average.
RADII_PER_CUBE = 6
# Tolerance for floating-point error in the trigonometry.
MARGIN_NM = 1e-6
# Cubes with more points than this are salted into buckets of about this size, each with its own join key.
POINTS_PER_SALT = 256
PAIRS_PER_TASK = 4_000_000


def chord_nm(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two `geo.cartesian_nm` points."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _cube_indices(point_col: str, radius_nm: float) -> dict[str, Column]:
    return {
        f"_cube_{axis}": F.floor(F.col(point_col)[axis] / (RADII_PER_CUBE * radius_nm))
        for axis in AXES
    }


def count_by_cube(
    df: DataFrame, point_col: str, keys: Sequence[str], radius_nm: float
) -> DataFrame:
    """Return the row `count` per key and cube, using the same grid as `join_within` for this radius."""
    cube_cols = _cube_indices(point_col, radius_nm)
    return df.withColumns(cube_cols).groupBy(*keys, *cube_cols).count()


def join_within(
    left: DataFrame,
    left_point_col: str,
    right: DataFrame,
    right_point_col: str,
    keys: Sequence[str],
    radius_nm: float,
) -> DataFrame:
    """Join rows with equal keys whose `geo.cartesian_nm` points are within `radius_nm` by chord distance.

    Each left row is replicated to every cube in range while each right row stays in its own cube, so a
    pair matches only once. Cost scales with the number of nearby pairs, not the number of rows per key.
    The right side is counted first, so it should be cheap to read.
    """
    cube_size = RADII_PER_CUBE * radius_nm
    search_radius = radius_nm + MARGIN_NM
    left_point = F.col(left_point_col)
    right_point = F.col(right_point_col)
    cube_cols = _cube_indices(right_point_col, radius_nm)
    skewed_cubes = count_by_cube(right, right_point_col, keys, radius_nm).filter(
        F.col("count") > POINTS_PER_SALT
    )
    for axis, name in zip(AXES, cube_cols):
        indices = F.sequence(
            F.floor((left_point[axis] - search_radius) / cube_size),
            F.floor((left_point[axis] + search_radius) / cube_size),
        )
        left = left.withColumn(name, F.explode(indices))
    left, right, join_keys = _spread(
        left, right.withColumns(cube_cols), [*keys, *cube_cols], skewed_cubes
    )
    # Force a sort-merge join: size estimates ignore the exploded rows and could wrongly trigger a broadcast.
    return (
        left.hint("merge")
        .join(right, join_keys)
        .filter(chord_nm(left_point, right_point) <= search_radius)
        .drop(*cube_cols, "_share")
    )


def _spread(
    left: DataFrame, right: DataFrame, join_keys: list[str], skewed_cubes: DataFrame
) -> tuple[DataFrame, DataFrame, list]:
    """Salt the right rows of skewed cubes and replicate the matching left rows for each salt value.

    Adaptive query execution sizes tasks by input bytes and cannot see join output cardinality, so the
    partition count is set here from the estimated number of pairs.
    """
    (estimated_pairs,) = skewed_cubes.agg(F.sum(F.pow("count", 2))).first()
    if not estimated_pairs:
        return left, right, join_keys
    salt_counts = broadcast_if_small(
        skewed_cubes.select(
            *join_keys, F.ceil(F.col("count") / POINTS_PER_SALT).alias("_shares")
        )
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    right = right.join(salt_counts, join_keys, "left").withColumn(
        "_share", F.pmod(F.xxhash64(*right.columns), num_salts)
    )
    left = left.join(salt_counts, join_keys, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = min(
        get_shuffle_partitions(left.sparkSession)
        + int(estimated_pairs // PAIRS_PER_TASK),
        MAX_PARTITIONS,
    )
    join_keys = [*join_keys, "_share"]
    return (
        left.drop("_shares").repartition(num_partitions, *join_keys),
        right.drop("_shares").repartition(num_partitions, *join_keys),
        join_keys,
    )
