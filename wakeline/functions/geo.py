"""Geospatial helpers for coordinates, distances and coastal regions."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_NM = 3440.065
AXES = ("x", "y", "z")


class Point(NamedTuple):
    """A pair of coordinate columns, in degrees."""

    latitude: Column
    longitude: Column

    @classmethod
    def of(cls, prefix: str = "") -> "Point":
        """Build a point from `<prefix>latitude` and `<prefix>longitude`. Use a `name.` prefix for struct fields."""
        return cls(F.col(f"{prefix}latitude"), F.col(f"{prefix}longitude"))


class Box(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, point: Point) -> Column:
        """Check whether the point is inside the box. Never true if a coordinate is null."""
        return point.latitude.between(self.south, self.north) & point.longitude.between(
            self.west, self.east
        )


GLOBE = Box(-90, 90, -180, 180)

# Coastal regions in order of precedence, followed by the two fallback regions.
COASTAL_REGIONS = {
    "Sunnmore": Box(62, 63, 4, 6),
    "Bergen / Hordaland": Box(60, 61, 4.5, 6),
    "Trondheim / Trondelag": Box(63, 64, 9.5, 11),
    "Stavanger / Rogaland": Box(58.5, 59.5, 5, 6.5),
}
OFFSHORE_REGION = "Offshore Norwegian Sea"
OFFSHORE_MAX_LONGITUDE = 5
OTHER_REGION = "Other Norwegian Coast"


def coastal_region(point: Point) -> Column:
    """Return the first region containing the point, falling back to offshore or other coast by longitude."""
    region_matches = [
        F.when(box.contains(point), name) for name, box in COASTAL_REGIONS.items()
    ]
    offshore = F.when(point.longitude < OFFSHORE_MAX_LONGITUDE, OFFSHORE_REGION)
    return F.coalesce(*region_matches, offshore, F.lit(OTHER_REGION))


def grid_cell(point: Point, cells_per_degree: float) -> list[Column]:
    """Return the point's grid cell indexes, `cell_lat` and `cell_lon`, with the origin at (0, 0)."""
    return [
        F.floor(point.latitude * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(point.longitude * cells_per_degree).cast("int").alias("cell_lon"),
    ]


def manhattan_degrees(start: Point, end: Point) -> Column:
    """Return the Manhattan distance in degrees, without wrapping at the antimeridian."""
    return F.abs(start.latitude - end.latitude) + F.abs(start.longitude - end.longitude)


def great_circle_nm(start: Point, end: Point) -> Column:
    """Return the haversine distance in nautical miles."""
    lat_term = F.sin(F.radians(end.latitude - start.latitude) / 2)
    lon_term = F.sin(F.radians(end.longitude - start.longitude) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(start.latitude))
        * F.cos(F.radians(end.latitude))
        * lon_term
        * lon_term
    )
    # For antipodal points, floating-point error can push the haversine above 1.
    return 2 * EARTH_RADIUS_NM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def wrap_degrees(angle: Column) -> Column:
    """Wrap a longitude or angle difference to [-180, 180]."""
    return (
        F.when(angle > 180, angle - 360)
        .when(angle < -180, angle + 360)
        .otherwise(angle)
    )


def vector(*components: Column) -> Column:
    """Build a 3D vector as a struct with the fields in `AXES`."""
    return F.struct(
        *(
            component.alias(axis)
            for axis, component in zip(AXES, components, strict=True)
        )
    )


def cartesian_nm(point: Point) -> Column:
    """Convert a point to an Earth-centred Cartesian `vector` in nautical miles.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    xy_radius = EARTH_RADIUS_NM * F.cos(latitude)
    return vector(
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_NM * F.sin(latitude),
    )


def cartesian_knots(point: Point, course: Column, speed_knots: Column) -> Column:
    """Convert a course and speed at a point to a velocity `vector` in the `cartesian_nm` coordinate frame."""
    latitude = F.radians(point.latitude)
    longitude = F.radians(point.longitude)
    v_north = speed_knots * F.cos(F.radians(course))
    v_east = speed_knots * F.sin(F.radians(course))
    v_outward = -v_north * F.sin(latitude)
    return vector(
        v_outward * F.cos(longitude) - v_east * F.sin(longitude),
        v_outward * F.sin(longitude) + v_east * F.cos(longitude),
        v_north * F.cos(latitude),
    )


def bearing_degrees(start: Point, end: Point) -> Column:
    """Return the initial great-circle bearing from `start` to `end`, in degrees clockwise from north."""
    start_lat = F.radians(start.latitude)
    end_lat = F.radians(end.latitude)
    delta_lon = F.radians(end.longitude - start.longitude)
    north_component = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.sin(delta_lon) * F.cos(end_lat), north_component))


def travel(start: Point, bearing: Column, distance_nm: Column) -> Point:
    """Return the great-circle destination point given a start point, initial bearing and distance."""
    latitude = F.radians(start.latitude)
    course = F.radians(bearing)
    arc = distance_nm / EARTH_RADIUS_NM
    z = F.sin(latitude) * F.cos(arc) + F.cos(latitude) * F.sin(arc) * F.cos(course)
    x = F.cos(latitude) * F.cos(arc) - F.sin(latitude) * F.sin(arc) * F.cos(course)
    y = F.sin(arc) * F.sin(course)
    return Point(
        F.degrees(F.atan2(z, F.hypot(x, y))),
        F.pmod(start.longitude + F.degrees(F.atan2(y, x)) + 180, F.lit(360.0)) - 180,
    )
