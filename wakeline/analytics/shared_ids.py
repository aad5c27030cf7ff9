"""Split reports into one track per vessel when several vessels share an MMSI.

Evidence is applied from strongest to weakest, and only where it is consistent with the observed motion:

1. `radio_id`: an MMSI is a single vessel if outlier fixes can explain its number of position jumps,
   unless those apparent outliers are consistent in name or location.
2. `name`: within a shared MMSI, the same test is applied to each broadcast name.
3. `motion`: a report with a missing or shared name continues the nearby track whose course and speed
   predict its position. If there is none, it starts a new track, so a vessel identified only by its
   motion gets a new track after a long reporting gap.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.analytics.identity import (
    REPORT_ORDER,
    is_position_jump,
    with_previous_report,
)
from wakeline.analytics.tracks import MAX_GAP_SECONDS
from wakeline.functions.geo import (
    AXES,
    Point,
    cartesian_knots,
    cartesian_nm,
    grid_cell,
    vector,
)
from wakeline.functions.marine import is_known_course, is_under_way
from wakeline.functions.text import clean_text
from wakeline.functions.times import HOUR, MINUTE, epoch_seconds
from wakeline.operators.combining import broadcast_if_small, null_safe_join, union_all
from wakeline.operators.components import with_component
from wakeline.operators.selection import first_per_key
from wakeline.operators.spheres import (
    POINTS_PER_SALT,
    chord_nm,
    count_by_cube,
    join_within,
)
from wakeline.plans.staging import filter_timestamped_positions
from wakeline.session import materialize
from wakeline.sources.tables import read_table

# Up to this fraction of a vessel's fixes may be outliers. Each causes two jumps: out and back.
MAX_OUTLIER_FRACTION = 0.01
# Outliers are scattered, so this many far jumps between the same two one-degree cells, or two names, indicate a
# second vessel if they are at least half of all far jumps. Coordinate rounding never causes an error of FAR_NM.
MIN_CONSISTENT_JUMPS = 4
FAR_NM = 90

# Reports are compared by extrapolating their positions to common time steps (ticks) of this length.
TICK_SECONDS = 5 * MINUTE
# Reports whose extrapolated positions fall in the same cube of this edge length form one sighting.
SIGHTING_RESOLUTION_NM = 0.05
# Maximum dead reckoning error on a steady course, as a fraction of the extrapolated distance.
DEAD_RECKONING_ERROR = 0.15
# Maximum distance from the predicted position for a vessel that turns, stops or gets under way.
MAX_PREDICTION_ERROR_NM = 1.5
# Age penalty: a prediction that is one tick older must be this much closer to be preferred.
ERROR_PER_TICK_NM = 0.1
# In dense traffic the predecessor search starts with a small radius and expands by this factor for unmatched rows.
SEARCH_EXPANSION_FACTOR = 4

NO_NAME = ""
_SIGHTING_KEYS = ["mmsi", "name", "tick", "spot"]


def _find_single_vessel_keys(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose motion is consistent with a single vessel, with their lowest seq as `track_id`."""
    columns = dict.fromkeys([*keys, "name", *REPORT_ORDER, *Point._fields])
    lagged = with_previous_report(reports.select(*columns), keys, "name")
    endpoints = (Point.of("previous."), Point.of())
    names = (F.col("previous.name"), F.col("name"))
    # A receiver without a fix reports (0, 0) or a pole, which would otherwise look like consistent jumps.
    has_fix = [
        (F.abs(point.latitude) < 90) & ((point.latitude != 0) | (point.longitude != 0))
        for point in endpoints
    ]
    is_far_jump = (
        is_position_jump() & (F.col("distance_nm") > FAR_NM) & has_fix[0] & has_fix[1]
    )
    is_name_change_jump = (
        is_position_jump() & (names[0] != names[1]) & (F.least(*names) != NO_NAME)
    )
    cells = (index for point in endpoints for index in grid_cell(point, 1))
    route = (
        F.when(is_name_change_jump, F.xxhash64(*names))
        .when(is_far_jump, F.xxhash64(*cells))
        .alias("route")
    )

    route_stats = lagged.groupBy(*keys, route).agg(
        F.count_if(is_position_jump()).alias("jumps"),
        F.count("*").alias("reports"),
        F.min("seq").alias("track_id"),
    )
    far_jumps = F.when(F.col("route").isNotNull(), F.col("jumps")).otherwise(0)
    consistent_jumps = F.sum(
        F.when(far_jumps >= MIN_CONSISTENT_JUMPS, far_jumps).otherwise(0)
    )
    # The square root of a Poisson count has a standard deviation of 0.5, so this is a three-sigma upper bound.
    max_outliers = F.pow(F.sqrt(F.sum("reports") * MAX_OUTLIER_FRACTION) + 1.5, 2)
    is_single = (F.sum("jumps") <= 2 * max_outliers) & (
        2 * consistent_jumps <= F.sum(far_jumps)
    )
    key_stats = route_stats.groupBy(*keys).agg(
        F.min("track_id").alias("track_id"), is_single.alias("is_single")
    )
    return key_stats.filter("is_single").select(*keys, "track_id")


def _extrapolate_position(motion: Column, tick: Column) -> Column:
    """Extrapolate the position to `tick` at constant velocity. A straight line is adequate for half an hour."""
    hours = (tick * TICK_SECONDS - motion["second"]) / HOUR
    return vector(
        *(motion["place"][axis] + motion["velocity"][axis] * hours for axis in AXES)
    )


def _with_sighting(reports: DataFrame) -> DataFrame:
    """Add each report's `motion`, its next `tick` and its quantized position at that tick (`spot`)."""
    has_velocity = is_under_way(F.col("speed_knots")) & is_known_course(F.col("course"))
    course, knots = (
        F.when(has_velocity, F.col(name)).otherwise(0.0)
        for name in ("course", "speed_knots")
    )
    motion = F.struct(
        epoch_seconds(F.col("received_at")).alias("second"),
        cartesian_nm(Point.of()).alias("place"),
        cartesian_knots(Point.of(), course, knots).alias("velocity"),
        knots.alias("knots"),
    )
    position = _extrapolate_position(F.col("motion"), F.col("tick"))
    return (
        reports.withColumn("motion", motion)
        .withColumn("tick", F.ceil(F.col("motion.second") / TICK_SECONDS))
        .withColumn(
            "spot",
            vector(
                *(F.floor(position[axis] / SIGHTING_RESOLUTION_NM) for axis in AXES)
            ),
        )
    )


def _predict_positions(sightings: DataFrame) -> DataFrame:
    """Return each sighting as `earlier`, with its predicted position (`foretold`) at its own and following ticks."""
    tick = F.col("tick")
    return sightings.select(
        "mmsi",
        F.struct("name", "tick", "motion", "is_known", "node").alias("earlier"),
        F.explode(F.sequence(tick, tick + MAX_GAP_SECONDS // TICK_SECONDS)).alias(
            "tick"
        ),
    ).withColumn("foretold", _extrapolate_position(F.col("earlier.motion"), tick))


def _continuations(
    seekers: DataFrame, sightings: DataFrame, most_cost: float | None
) -> DataFrame:
    """Pair each `node` in `seekers` with its candidate predecessors (`forerunner`), adding `cost` and `is_sure`."""
    tick = F.col("tick")
    motion = F.col("motion")
    earlier = F.col("earlier")
    positions = seekers.withColumn("place", _extrapolate_position(motion, tick))
    age_penalty = ERROR_PER_TICK_NM * (tick - earlier["tick"])
    predictions = _predict_positions(sightings).filter(
        age_penalty <= (most_cost or math.inf)
    )

    error_nm = chord_nm(F.col("place"), F.col("foretold"))
    extrapolated_nm = sum(
        state["knots"] * (tick * TICK_SECONDS - state["second"]) / HOUR
        for state in (motion, earlier["motion"])
    )
    is_earlier = F.array(earlier["motion"]["second"], earlier["node"]) < F.array(
        motion["second"], "node"
    )
    names_match = (F.col("name") == NO_NAME) | (F.col("name") == earlier["name"])
    return (
        join_within(
            positions,
            "place",
            predictions,
            "foretold",
            ["tick", "mmsi"],
            most_cost or MAX_PREDICTION_ERROR_NM,
        )
        .filter(
            names_match
            & (earlier["is_known"] | is_earlier)
            & (error_nm + age_penalty <= (most_cost or math.inf))
        )
        .select(
            "node",
            earlier["node"].alias("forerunner"),
            (error_nm + age_penalty).alias("cost"),
            (
                error_nm
                <= SIGHTING_RESOLUTION_NM + DEAD_RECKONING_ERROR * extrapolated_nm
            ).alias("is_sure"),
        )
    )


def _compute_cost_limits(sightings: DataFrame) -> list[float | None]:
    """Return the cost limit for each search round, from one tight enough for the densest traffic to no limit.

    Even the tightest limit looks back one tick, where most predecessors are found.
    """
    counts = count_by_cube(
        _predict_positions(sightings),
        "foretold",
        ["tick", "mmsi"],
        MAX_PREDICTION_ERROR_NM,
    )
    density_ratio = (counts.agg(F.max("count")).first()[0] or 0) / POINTS_PER_SALT
    # Vessels lie on a surface, so shrinking the radius reduces the candidates by the square of the factor.
    bounded_rounds = (
        math.ceil(math.log(density_ratio, SEARCH_EXPANSION_FACTOR**2)) + 1
        if density_ratio > 1
        else 0
    )
    return [
        *(
            ERROR_PER_TICK_NM + MAX_PREDICTION_ERROR_NM / SEARCH_EXPANSION_FACTOR**power
            for power in range(bounded_rounds, 0, -1)
        ),
        None,
    ]


def _find_lowest_cost_matches(
    seekers: DataFrame,
    sightings: DataFrame,
    key: str,
    condition: Column,
    cost_limits: Sequence[float | None],
) -> DataFrame:
    """Return the lowest-cost match that satisfies `condition` for each `key` (`node` or `forerunner`).

    A match found within a round's limit is already optimal, so its key is excluded from later rounds.
    """
    inputs = {"node": seekers, "forerunner": sightings}
    matches = []
    for limit in cost_limits:
        candidates = _continuations(*inputs.values(), limit).filter(condition)
        matches.append(
            materialize(
                first_per_key(candidates, [key], ["cost", "node", "forerunner"])
            )
        )
        if limit:
            inputs[key] = materialize(
                inputs[key].join(
                    matches[-1].select(F.col(key).alias("node")), "node", "anti"
                )
            )
    return union_all(matches)


def _assign_tracks_by_motion(shared_reports: DataFrame) -> DataFrame:
    """Assign a `track_id` to the reports of shared MMSIs that do not have one yet.

    Reports are first aggregated into sightings, which collapses repeats into one row, and each sighting
    is compared only with predictions within a few miles. Confident matches form track segments.
    Manoeuvres are then bridged only from the end of one segment to the start of one other, so a passing
    vessel cannot branch off a continuing track. Each sighting has at most one predecessor, so two
    established tracks are never merged.
    """
    sightings = materialize(
        shared_reports.groupBy(*_SIGHTING_KEYS).agg(
            F.max("motion").alias("motion"),
            F.max("track_id").isNotNull().alias("is_known"),
            F.coalesce(F.max("track_id"), F.min("seq")).alias("node"),
        )
    )
    unassigned = sightings.filter(~F.col("is_known"))
    cost_limits = _compute_cost_limits(sightings)
    predecessors, successors = (
        _find_lowest_cost_matches(
            unassigned, sightings, key, F.col("is_sure"), cost_limits
        )
        for key in ("node", "forerunner")
    )
    segment_starts = unassigned.join(predecessors, "node", "anti")
    segment_ends = unassigned.join(
        successors.select(F.col("forerunner").alias("node")), "node", "anti"
    )
    segment_links = _find_lowest_cost_matches(
        segment_starts, segment_ends, "forerunner", F.lit(True), cost_limits
    )

    edges = first_per_key(
        predecessors.union(segment_links), ["node"], ["cost", "forerunner"]
    ).select("node", "forerunner")
    tracks = with_component(unassigned, "node", edges).select(
        *_SIGHTING_KEYS, F.col("component").alias("track_id")
    )
    return (
        shared_reports.filter(F.col("track_id").isNull())
        .drop("track_id")
        .join(tracks, _SIGHTING_KEYS)
    )


def assign_tracks(raw_positions: DataFrame) -> DataFrame:
    """Return deduplicated valid, timestamped reports with their `track_id` and the `evidence` used to assign it.

    A track's id is the seq of one of its reports. All reports of an MMSI that is not shared get the
    same track id.
    """
    name = F.coalesce(F.upper(clean_text(F.col("vessel_name"))), F.lit(NO_NAME)).alias(
        "name"
    )
    columns = ["seq", "mmsi", "received_at", *Point._fields]
    reports = materialize(
        filter_timestamped_positions(raw_positions)
        .select(*columns, "speed_knots", "course", name)
        .distinct()
    )
    is_assigned = F.col("track_id").isNotNull()

    by_mmsi = reports.join(
        broadcast_if_small(_find_single_vessel_keys(reports, ["mmsi"])), "mmsi", "left"
    )
    shared_reports = by_mmsi.filter(~is_assigned).drop("track_id")
    named_vessels = _find_single_vessel_keys(
        shared_reports.filter(F.col("name") != NO_NAME), ["mmsi", "name"]
    )
    by_name = materialize(
        _with_sighting(
            null_safe_join(shared_reports, named_vessels, ["mmsi", "name"], "left")
        )
    )

    def select_assigned(df: DataFrame, evidence: str) -> DataFrame:
        return df.filter(is_assigned).select(
            *columns, "track_id", F.lit(evidence).alias("evidence")
        )

    return (
        select_assigned(by_mmsi, "radio_id")
        .union(select_assigned(by_name, "name"))
        .union(select_assigned(_assign_tracks_by_motion(by_name), "motion"))
    )


def split_shared_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the interleaved reports of vessels that share an MMSI into one track per vessel."""
    return assign_tracks(read_table(spark, data_dir, "raw_positions"))
