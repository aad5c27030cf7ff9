"""Douglas-Peucker simplification of daily tracks, for maps and long-term storage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.staging import read_fixes
from wakeline.session import configure_session

TOLERANCE_DEGREES = 0.002


def _segment_distances(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return planar distances from points to their segments. Each argument has one row per coordinate."""
    direction = end - start
    length_sq = (direction * direction).sum(axis=0)
    fraction = np.divide(
        ((point - start) * direction).sum(axis=0),
        length_sq,
        out=np.zeros_like(length_sq),
        where=length_sq > 0,
    )
    offset = point - (start + np.clip(fraction, 0, 1) * direction)
    return np.sqrt((offset * offset).sum(axis=0))


def _douglas_peucker_mask(
    points: np.ndarray, track_lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated tracks. Each pass splits all pending segments at once."""
    track_ends = np.cumsum(track_lengths)
    left = np.repeat(track_ends - track_lengths, track_lengths)
    right = np.repeat(track_ends - 1, track_lengths)
    index = np.arange(points.shape[1])
    keep_mask = (index == left) | (index == right)
    index = index[~keep_mask]
    left = left[~keep_mask]
    right = right[~keep_mask]
    while len(index):
        distance = _segment_distances(
            points[:, index], points[:, left], points[:, right]
        )
        is_segment_start = np.diff(left, prepend=-1) > 0
        offsets = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, offsets)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, index, len(keep_mask)), offsets
        )[segment_ids]
        should_split = max_distance > tolerance
        keep_mask[farthest[should_split]] = True
        left = np.where(index > farthest, farthest, left)
        right = np.where(index < farthest, farthest, right)
        is_pending = should_split & (index != farthest)
        index = index[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return keep_mask


def simplify(fixes: DataFrame, tolerance: float = TOLERANCE_DEGREES) -> DataFrame:
    """Return the fixes that preserve each vessel's daily track to within `tolerance` degrees.

    The recursion cannot be expressed in SQL, so it runs in NumPy. A daily track has at most 1,440 fixes,
    which bounds the size of the collected arrays.
    """

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["track"].value_lengths().to_numpy().astype(np.int64)
            points = pa.RecordBatch.from_struct_array(batch["track"].flatten())
            keep_mask = _douglas_peucker_mask(
                np.stack([points["longitude"], points["latitude"]]), lengths, tolerance
            )
            track_indices = np.repeat(np.arange(len(lengths)), lengths)[keep_mask]
            simplified = points.filter(keep_mask).add_column(
                0, "mmsi", batch["mmsi"].take(track_indices)
            )
            yield simplified.append_column(
                "track_fix_count", pa.array(lengths[track_indices])
            )

    configure_session(fixes.sparkSession)
    sorted_fixes = F.sort_array(
        F.collect_list(F.struct("received_at", "latitude", "longitude"))
    )
    # Map-side aggregation into lists would not reduce the data, so repartition first and collect once.
    partitioned = fixes.withColumn("day", F.to_date("received_at")).repartition(
        "mmsi", "day"
    )
    tracks = partitioned.groupBy("mmsi", "day").agg(sorted_fixes.alias("track"))
    return tracks.mapInArrow(
        simplify_partition,
        "mmsi string, received_at timestamp_ntz, latitude double, longitude double, track_fix_count bigint",
    )


def simplify_tracks(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Reduce daily tracks to the fixes needed to preserve their shape."""
    return simplify(read_fixes(spark, data_dir), tolerance)
