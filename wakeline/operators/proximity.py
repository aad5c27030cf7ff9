"""Spatiotemporal joins of positions to nearby forecasts.

A forecast matches a position when latitude, longitude and hour each differ by strictly less than the
tolerance (`reach`). This is a non-equi join, and the number of matching pairs grows with the product
of both densities. Forecasts are therefore joined first to *footprints*: the bounding boxes of the
positions in each hour and small grid cell. A footprint resolves most forecasts for all its positions
at once, leaving only a few candidates to evaluate per position. Only *dense* cells, which have many
unresolved candidates, are first subdivided into smaller footprints, and each only to the depth that
it needs.

Floating-point subtraction and addition are monotonic, so a bound computed at the edge of a footprint
holds exactly for every position inside, and no match is lost.

Positions have the columns latitude, longitude and received_at; forecasts have latitude, longitude
and forecast_time. Longitudes do not wrap at the antimeridian.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import Point, manhattan_degrees
from wakeline.functions.times import HOUR, hour_gap, time_bucket_index
from wakeline.operators.combining import broadcast_if_small, union_all
from wakeline.operators.lanes import SALT_COLUMN, Lanes
from wakeline.operators.selection import all_present, ascending, first_per_key
from wakeline.session import materialize

# A tile is as wide as the tolerance. It starts with 2**4 cells per side, and each split multiplies that by 2**2.
INITIAL_SPLIT_BITS = 4
SPLIT_BITS = 2
MAX_SPLITS = 8
# A cell with more candidates than this is dense. It is only worth splitting with more than FEW_PLACES locations.
LONGEST_SHORTLIST = 32
FEW_PLACES = 16
# Margin in degrees for floating-point error when a distance determines which tiles to search.
ROUNDING_MARGIN = 1e-9

# A footprint's own cell, its anchor (the tile or cell used as the current join key), and its bounding box.
_CELL_KEYS = ["_hour", "_row", "_column"]
_ANCHOR_KEYS = ["_hour", "_anchor_row", "_anchor_column"]
_BBOX_COLUMNS = ["_south", "_north", "_west", "_east"]
# A location groups positions with the same hour and coordinates. In a dense cell, `_spot` holds the coordinates.
_LOCATION_KEYS = ["_hour", "latitude", "longitude"]


@dataclass(frozen=True)
class JoinTolerance:
    """Exclusive limits, in degrees and hours, on the distance between a position and a matching forecast."""

    degrees: float = 2.0
    hours: int = 6

    def __post_init__(self) -> None:
        if self.degrees <= 0 or self.hours < 1:
            raise ValueError(
                "a reach needs a positive number of degrees and at least one hour"
            )

    def cell_degrees(self, splits: int) -> float:
        """Return the cell width in degrees after the initial cells are split `splits` times."""
        return self.degrees / 2 ** (INITIAL_SPLIT_BITS + SPLIT_BITS * splits)

    def spans(self, latitude_delta: Column, longitude_delta: Column) -> Column:
        """Return whether both coordinate differences are within tolerance."""
        return (F.abs(latitude_delta) < self.degrees) & (
            F.abs(longitude_delta) < self.degrees
        )

    def joins(self, left: Point, right: Point) -> Column:
        """Return whether two points are within the spatial tolerance of each other."""
        return self.spans(
            left.latitude - right.latitude, left.longitude - right.longitude
        )


def _filter_valid_forecasts(forecasts: DataFrame, reach: JoinTolerance) -> DataFrame:
    """Keep timestamped forecasts that are within tolerance of the valid coordinate range."""
    in_bounds = (F.abs("latitude") < 90 + reach.degrees) & (
        F.abs("longitude") < 180 + reach.degrees
    )
    return forecasts.filter(all_present("forecast_time") & in_bounds)


def _cell_indices(
    reach: JoinTolerance, splits: int, names: Sequence[str] = _ANCHOR_KEYS
) -> dict[str, Column]:
    return {
        name: F.floor(degrees / reach.cell_degrees(splits))
        for name, degrees in zip(names[1:], Point.of())
    }


def _with_hour(positions: DataFrame) -> DataFrame:
    return positions.withColumn("_hour", time_bucket_index(F.col("received_at"), HOUR))


def _select_locations(traffic: DataFrame) -> DataFrame:
    return _with_hour(
        traffic.filter(all_present("received_at", *Point._fields))
    ).select(*_LOCATION_KEYS)


def _explode_tile_range(low: Column, high: Column, reach: JoinTolerance) -> Column:
    return F.explode(
        F.sequence(F.floor(low / reach.degrees), F.floor(high / reach.degrees))
    )


def _with_tile_anchor(rows: DataFrame, point: Point, reach: JoinTolerance) -> DataFrame:
    return rows.withColumns(
        {
            name: F.floor(degrees / reach.degrees)
            for name, degrees in zip(_ANCHOR_KEYS[1:], point)
        }
    )


def _points_by_tile(points: DataFrame, reach: JoinTolerance) -> DataFrame:
    # Force a sort-merge join: size estimates ignore the explode by hour and could wrongly trigger a broadcast.
    return _with_tile_anchor(points, Point.of("_"), reach).hint("merge")


def _with_nearby_tile_anchors(
    footprints: DataFrame, margin: Column, reach: JoinTolerance
) -> DataFrame:
    south, north, west, east = map(F.col, _BBOX_COLUMNS)
    by_tile_row = footprints.withColumn(
        "_anchor_row", _explode_tile_range(south - margin, north + margin, reach)
    )
    return by_tile_row.withColumn(
        "_anchor_column", _explode_tile_range(west - margin, east + margin, reach)
    )


def _with_parent_anchor(footprints: DataFrame) -> DataFrame:
    return footprints.withColumns(
        {
            name: F.shiftright(key, SPLIT_BITS)
            for name, key in zip(_ANCHOR_KEYS[1:], _CELL_KEYS[1:])
        }
    )


def _select_cell_as_anchor(pairs: DataFrame, *columns: str | Column) -> DataFrame:
    return pairs.select(
        *(F.col(cell).alias(anchor) for cell, anchor in zip(_CELL_KEYS, _ANCHOR_KEYS)),
        *columns,
    )


def _footprints(places: DataFrame, reach: JoinTolerance, splits: int) -> DataFrame:
    bounds = (
        F.min("latitude"),
        F.max("latitude"),
        F.min("longitude"),
        F.max("longitude"),
    )
    cells = places.withColumns(_cell_indices(reach, splits, _CELL_KEYS)).groupBy(
        *_CELL_KEYS
    )
    return cells.agg(*(bound.alias(name) for bound, name in zip(bounds, _BBOX_COLUMNS)))


def _unresolved_candidate_pairs(
    places: DataFrame,
    dense_cells: DataFrame,
    points: DataFrame,
    reach: JoinTolerance,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair each distinct location in the dense initial cells with the candidates left after subdivision.

    `prune` takes (footprint, point) pairs and returns the remaining candidate points for each footprint.
    """
    places = materialize(
        places.withColumns(_cell_indices(reach, 0))
        .join(dense_cells, _ANCHOR_KEYS, "semi")
        .distinct()
    )
    pair_dfs = []
    for splits in range(1, MAX_SPLITS + 1):
        location_counts, point_counts = (
            df.groupBy(*_ANCHOR_KEYS).count() for df in (places, points)
        )
        point_counts = point_counts.filter(F.col("count") > LONGEST_SHORTLIST)
        to_split = broadcast_if_small(
            location_counts.filter(F.col("count") > FEW_PLACES).join(
                point_counts, _ANCHOR_KEYS, "semi"
            )
        )
        if to_split.isEmpty():
            break
        pair_dfs.append(
            places.join(to_split, _ANCHOR_KEYS, "anti").join(points, _ANCHOR_KEYS)
        )
        places = materialize(
            places.join(to_split, _ANCHOR_KEYS, "semi").withColumns(
                _cell_indices(reach, splits)
            )
        )
        points = materialize(
            prune(
                _with_parent_anchor(_footprints(places, reach, splits)).join(
                    points, _ANCHOR_KEYS
                )
            )
        )
    return union_all([*pair_dfs, places.join(points, _ANCHOR_KEYS)])


def _prepare_join_sides(
    positions: DataFrame,
    reach: JoinTolerance,
    by_cell: DataFrame,
    dense_cells: DataFrame,
    by_location: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the left side, right side and join keys for `_join_by_cell_or_location`."""
    left = _with_hour(positions).withColumns(_cell_indices(reach, 0))
    keys = _ANCHOR_KEYS
    if by_location is not None:
        coords = F.array(*Point.of())
        empty_coords = F.array().cast("array<double>")
        left = left.join(
            dense_cells.withColumn("_is_crowded", F.lit(True)), _ANCHOR_KEYS, "left"
        )
        left = left.withColumn(
            "_spot", F.when(F.col("_is_crowded"), coords).otherwise(empty_coords)
        )
        by_location = by_location.withColumns(
            {**_cell_indices(reach, 0), "_spot": coords}
        ).drop(*Point._fields)
        by_cell = (
            by_cell.join(dense_cells, _ANCHOR_KEYS, "anti")
            .withColumn("_spot", empty_coords)
            .unionByName(by_location)
        )
        keys = [*_ANCHOR_KEYS, "_spot"]
    return left, by_cell, keys


def _join_by_cell_or_location(
    positions: DataFrame,
    reach: JoinTolerance,
    by_cell: DataFrame,
    dense_cells: DataFrame,
    by_location: DataFrame | None,
) -> DataFrame:
    """Left join positions on their initial cell, or on their exact location if that cell is dense."""
    left, by_cell, keys = _prepare_join_sides(
        positions, reach, by_cell, dense_cells, by_location
    )
    # A leading hash key makes the sorts cheap. It also gives the right side its own shuffle,
    # which adaptive query execution needs in order to split a skewed cell.
    hash_key = F.xxhash64(*_ANCHOR_KEYS)
    return left.withColumn("_key", hash_key).join(
        by_cell.withColumn("_key", hash_key), ["_key", *keys], "left"
    )


def _min_axis_distances() -> tuple[Column, Column]:
    """Return the minimum latitude and longitude distances from a footprint to a forecast point."""
    south, north, west, east = map(F.col, _BBOX_COLUMNS)
    point = Point.of("_")
    return (
        F.greatest(south - point.latitude, point.latitude - north, F.lit(0.0)),
        F.greatest(west - point.longitude, point.longitude - east, F.lit(0.0)),
    )


def _max_axis_distances() -> tuple[Column, Column]:
    """Return the maximum latitude and longitude distances from a footprint to a forecast point."""
    south, north, west, east = map(F.col, _BBOX_COLUMNS)
    point = Point.of("_")
    return (
        F.greatest(north - point.latitude, point.latitude - south),
        F.greatest(east - point.longitude, point.longitude - west),
    )


def _best_per_point_and_hour(
    forecasts: DataFrame, tie_break: Sequence[str], reach: JoinTolerance
) -> DataFrame:
    """Return the forecast closest in time for each forecast point and each hour within tolerance."""
    bucketed = forecasts.withColumn(
        "_issued", time_bucket_index(F.col("forecast_time"), HOUR)
    )
    deduped = first_per_key(
        bucketed,
        ["latitude", "longitude", "_issued"],
        ascending("forecast_time", *tie_break),
    )
    # Each point now has at most one forecast per hour. A forecast covers the hours up to the midpoints
    # with its neighbours, and an hour exactly at a midpoint goes to the earlier forecast.
    window = Window.partitionBy("latitude", "longitude").orderBy("_issued")
    issued = F.col("_issued")
    first_hour = F.greatest(
        F.floor((F.lag(issued).over(window) + issued) / 2) + 1,
        issued - (reach.hours - 1),
    )
    last_hour = F.least(
        F.floor((issued + F.lead(issued).over(window)) / 2), issued + (reach.hours - 1)
    )
    hourly = deduped.withColumn(
        "_served", F.sequence(first_hour, last_hour)
    ).withColumn("_hour", F.explode("_served"))
    return hourly.select(
        "_hour",
        F.abs(F.col("_hour") - issued).alias("_hour_gap"),
        F.col("forecast_time").alias("_forecast_time"),
        F.col("latitude").alias("_latitude"),
        F.col("longitude").alias("_longitude"),
        F.struct(
            *(name for name in forecasts.columns if name not in Point._fields)
        ).alias("forecast"),
    )


class NearestForecast:
    """A forecast lookup that is built once and reused for nearest-neighbour joins, e.g. per micro-batch.

    Forecasts within tolerance are ranked by Manhattan distance in degrees, then by hour difference,
    then by forecast_time, latitude, longitude and the `tie_break` columns, all ascending.
    """

    _PREFERENCE = ["_hour_gap", "_forecast_time", "_latitude", "_longitude", "forecast"]

    def __init__(
        self,
        forecasts: DataFrame,
        tie_break: Sequence[str] = (),
        reach: JoinTolerance = JoinTolerance(),
    ):
        self.reach = reach
        self.points = materialize(
            _best_per_point_and_hour(
                _filter_valid_forecasts(forecasts, reach), tie_break, reach
            )
        )

    def join(
        self,
        positions: DataFrame,
        traffic: DataFrame | None = None,
        salting: Lanes | None = None,
    ) -> DataFrame:
        """Add the nearest forecast to each position as the struct `forecast`, or null if none is within tolerance.

        Each position joins to one candidate list, so there is no row fan-out and no second shuffle.
        `traffic` may be any superset of the positions that is cheaper to read.
        If positions are already partitioned by `salting`, the candidate lists are shuffled to match them.
        """
        traffic = positions if traffic is None else traffic
        locations = _select_locations(traffic)
        candidate_lists = materialize(self._shortlists(locations))
        dense_cells = candidate_lists.filter(F.col("_overflow").isNotNull())
        by_location = None
        if not dense_cells.isEmpty():
            points = dense_cells.select(*_ANCHOR_KEYS, F.inline("_shortlist"))
            dense_cells = broadcast_if_small(
                dense_cells.select(*_ANCHOR_KEYS).distinct()
            )
            pairs = _unresolved_candidate_pairs(
                locations, dense_cells, points, self.reach, self._narrowed
            )
            best_candidate = F.min(self._scored(F.struct(*self._PREFERENCE)))["entry"]
            by_location = pairs.groupBy(*_LOCATION_KEYS).agg(
                F.array(best_candidate).alias("_shortlist")
            )

        join_args = (
            self.reach,
            candidate_lists.drop("_overflow"),
            dense_cells,
            by_location,
        )
        if salting is None:
            matched = _join_by_cell_or_location(positions, *join_args)
        else:
            left, right, keys = _prepare_join_sides(positions, *join_args)
            salted_keys = (
                _prepare_join_sides(salting.assign(traffic), *join_args)[0]
                .select(SALT_COLUMN, *keys)
                .distinct()
            )
            matched = left.join(
                salting.move(salted_keys.join(right, keys)),
                [*keys, SALT_COLUMN],
                "left",
            )
        nearest = F.array_min(F.transform("_shortlist", self._scored))["entry"][
            "forecast"
        ]
        return matched.select(*positions.columns, nearest.alias("forecast"))

    def _scored(self, candidate: Column) -> Column:
        position = Point.of()
        point = Point(candidate["_latitude"], candidate["_longitude"])
        score = F.struct(
            manhattan_degrees(position, point).alias("distance"),
            candidate.alias("entry"),
        )
        return F.when(self.reach.joins(position, point), score)

    def _cap(self) -> Column:
        """Build an aggregate that bounds the search distance, using points that match the entire footprint."""
        max_dist = _max_axis_distances()
        return F.min(F.when(self.reach.spans(*max_dist), max_dist[0] + max_dist[1]))

    def _may_win(self) -> Column:
        min_dist = _min_axis_distances()
        return self.reach.spans(*min_dist) & (
            F.col("_cap").isNull() | (min_dist[0] + min_dist[1] <= F.col("_cap"))
        )

    def _narrowed(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.withColumn(
            "_cap", self._cap().over(Window.partitionBy(*_CELL_KEYS))
        ).filter(self._may_win())
        return _select_cell_as_anchor(candidates, *self._PREFERENCE)

    def _shortlists(self, places: DataFrame) -> DataFrame:
        """Collect the nearest-neighbour candidates for each initial cell and hour.

        Lists never exceed `LONGEST_SHORTLIST`: a dense cell gets one `_overflow` row per candidate instead.
        """
        # An initial distance bound from the footprint's own tile prunes most neighbouring tiles and
        # keeps all but a few pairs out of the shuffle.
        reach = self.reach
        corner = Point(F.col("_south"), F.col("_west"))
        points = _points_by_tile(self.points, reach)
        # Tracks go back further than forecasts. The date range bounds the distinct hours, so broadcasting is safe.
        places = places.join(
            F.broadcast(self.points.select("_hour").distinct()), "_hour", "semi"
        )
        same_tile = _with_tile_anchor(
            _footprints(places, reach, 0), corner, reach
        ).join(points, _ANCHOR_KEYS, "left")
        bounded = same_tile.groupBy(*_ANCHOR_KEYS, *_CELL_KEYS[1:], *_BBOX_COLUMNS).agg(
            self._cap().alias("_cap")
        )
        margin = F.least(F.col("_cap") + ROUNDING_MARGIN, F.lit(reach.degrees))
        pairs = (
            _with_nearby_tile_anchors(bounded, margin, reach)
            .join(points, _ANCHOR_KEYS)
            .filter(self._may_win())
        )

        is_dense = (
            F.count("*").over(Window.partitionBy(*_ANCHOR_KEYS)) > LONGEST_SHORTLIST
        )
        candidates = self._narrowed(pairs).withColumn(
            "_overflow", F.when(is_dense, F.xxhash64(*Point.of("_")))
        )
        candidate_list = F.collect_list(F.struct(*self._PREFERENCE)).alias("_shortlist")
        return candidates.groupBy(*_ANCHOR_KEYS, "_overflow").agg(candidate_list)


def band_maxima(
    positions: DataFrame,
    keys: Sequence[str],
    forecasts: DataFrame,
    measures: Sequence[str],
    reach: JoinTolerance = JoinTolerance(),
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Compute `candidate_count` and `max_<measure>` over matching forecasts per position, identified by `keys`.

    Points that match an entire footprint are pre-aggregated into one row with null coordinates, which
    applies to every position inside. Only points that match part of the footprint remain separate rows.
    """
    valid_forecasts = _filter_valid_forecasts(forecasts, reach)
    max_cols = [f"max_{name}" for name in measures]
    aggs = [
        F.sum("candidate_count").alias("candidate_count"),
        *(F.max(name).alias(name) for name in max_cols),
    ]

    point_cols = [
        F.col("latitude").alias("_latitude"),
        F.col("longitude").alias("_longitude"),
    ]
    bucketed = valid_forecasts.groupBy(
        *point_cols, time_bucket_index(F.col("forecast_time"), HOUR).alias("_issued")
    ).agg(
        F.count("*").alias("candidate_count"),
        *(F.max(name).alias(f"max_{name}") for name in measures),
    )
    hours = F.sequence(
        F.col("_issued") - (reach.hours - 1), F.col("_issued") + (reach.hours - 1)
    )
    hourly = (
        bucketed.withColumn("_hour", F.explode(hours))
        .groupBy("_hour", "_latitude", "_longitude")
        .agg(*aggs)
    )

    is_preaggregated = F.col("_latitude").isNull()
    is_partial_match = ~reach.spans(*_max_axis_distances())

    def prune_candidates(pairs: DataFrame) -> DataFrame:
        coords = [
            F.when(is_partial_match, F.col(name)).alias(name)
            for name in ("_latitude", "_longitude")
        ]
        candidates = pairs.filter(
            is_preaggregated | reach.spans(*_min_axis_distances())
        )
        points = _select_cell_as_anchor(
            candidates, *coords, "candidate_count", *max_cols
        )
        return points.groupBy(*_ANCHOR_KEYS, "_latitude", "_longitude").agg(*aggs)

    def aggregate_matches(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        is_match = is_preaggregated | reach.joins(Point.of(), Point.of("_"))
        masked = pairs.withColumns(
            {
                name: F.when(is_match, F.col(name))
                for name in ("candidate_count", *max_cols)
            }
        )
        return masked.groupBy(*group_cols).agg(*aggs)

    locations = _select_locations(positions if traffic is None else traffic)
    footprints = _with_nearby_tile_anchors(
        _footprints(locations, reach, 0), F.lit(reach.degrees), reach
    )
    points = materialize(
        prune_candidates(footprints.join(_points_by_tile(hourly, reach), _ANCHOR_KEYS))
    )
    point_counts = points.groupBy(*_ANCHOR_KEYS).count()
    dense_cells = broadcast_if_small(
        point_counts.filter(F.col("count") > LONGEST_SHORTLIST).drop("count")
    )
    by_location = (
        None
        if dense_cells.isEmpty()
        else aggregate_matches(
            _unresolved_candidate_pairs(
                locations, dense_cells, points, reach, prune_candidates
            ),
            _LOCATION_KEYS,
        )
    )
    matched = _join_by_cell_or_location(
        positions, reach, points, dense_cells, by_location
    )
    return aggregate_matches(matched, keys).fillna(0, ["candidate_count"])


def band_join(
    positions: DataFrame, forecasts: DataFrame, reach: JoinTolerance = JoinTolerance()
) -> DataFrame:
    """Left join each position to every forecast within tolerance, as the struct `forecast` (null if unmatched).

    The output size grows with both densities. Prefer `NearestForecast` or `band_maxima` unless all
    matching pairs are needed.
    """
    forecast = F.col("forecast")
    position = Point.of()
    point = Point.of("forecast.")
    period = time_bucket_index(forecast["forecast_time"], reach.hours * HOUR)
    replicated_forecasts = (
        _filter_valid_forecasts(forecasts, reach)
        .select(F.struct("*").alias("forecast"))
        .withColumn("_period", F.explode(F.sequence(period - 1, period + 1)))
        .withColumn(
            "_row",
            _explode_tile_range(
                point.latitude - reach.degrees, point.latitude + reach.degrees, reach
            ),
        )
        .withColumn(
            "_column",
            _explode_tile_range(
                point.longitude - reach.degrees, point.longitude + reach.degrees, reach
            ),
        )
    )
    join_conditions = [
        time_bucket_index(F.col("received_at"), reach.hours * HOUR) == F.col("_period"),
        F.floor(position.latitude / reach.degrees) == F.col("_row"),
        F.floor(position.longitude / reach.degrees) == F.col("_column"),
        reach.joins(position, point),
        hour_gap(F.col("received_at"), forecast["forecast_time"]) < reach.hours,
    ]
    return positions.join(replicated_forecasts, join_conditions, "left").select(
        *positions.columns, "forecast"
    )
