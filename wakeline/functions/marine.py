"""Maritime column expressions: carbon intensity, sea state and AIS speed classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.numbers import round_to, rounded_ratio

KNOTS_PER_MPS = 1.94384

# Exclusive upper bound on wave height, in metres, for each sea state.
SEA_STATE_LIMITS = {
    "Calm (glassy)": 0.1,
    "Calm (rippled)": 0.5,
    "Smooth": 1.25,
    "Slight": 2.5,
    "Moderate": 4.0,
    "Rough": 6.0,
    "Very rough": 9.0,
    "High": 14.0,
}
HIGHEST_SEA_STATE = "Very high"
UNKNOWN_SEA_STATE = "Unknown"
SEA_STATES = (*SEA_STATE_LIMITS, HIGHEST_SEA_STATE, UNKNOWN_SEA_STATE)

MODERATE_SEA_THRESHOLD_M = SEA_STATE_LIMITS["Slight"]
ROUGH_SEA_THRESHOLD_M = SEA_STATE_LIMITS["Moderate"]

# Sentinel values and navigation status codes in AIS position reports.
UNKNOWN_SPEED = 102.3
UNKNOWN_COURSE = 360.0
STATUS_AT_ANCHOR = 1
STATUS_MOORED = 5

MIN_UNDER_WAY_KNOTS = 0.5
MAX_PLAUSIBLE_KNOTS = 60.0


def co2_per_nm(co2_tonnes: Column, distance_nm: Column) -> Column:
    """Return kg of CO2 per nautical mile to 2 decimal places, or null unless distance is positive."""
    return rounded_ratio(co2_tonnes, distance_nm, power_of_ten=3, places=2)


def fuel_per_nm(fuel_tonnes: Column, distance_nm: Column) -> Column:
    """Return kg of fuel per nautical mile to 2 decimal places, or null unless distance is positive."""
    return rounded_ratio(fuel_tonnes, distance_nm, power_of_ten=3, places=2)


def co2_per_dwt_nm(
    co2_tonnes: Column, distance_nm: Column, deadweight_tonnes: Column
) -> Column:
    """Return grams of CO2 per tonne-mile to 4 decimal places, or null unless distance and deadweight are positive."""
    intensity = rounded_ratio(
        co2_tonnes, distance_nm * deadweight_tonnes, power_of_ten=6, places=4
    )
    return F.when(distance_nm > 0, intensity)


def kg_per_nm(tonnes: Column, distance_nm: Column) -> Column:
    """Return unrounded kg per nautical mile, or null unless distance is positive."""
    return F.when(distance_nm > 0, tonnes * 1000 / distance_nm)


def to_knots(metres_a_second: Column) -> Column:
    """Convert wind speed from m/s to knots, rounded to 1 decimal place."""
    return round_to(metres_a_second * KNOTS_PER_MPS, 1)


def sea_state(
    wave_height_m: Column, limits: Mapping[str, float] = SEA_STATE_LIMITS
) -> Column:
    """Map a wave height to its sea state label."""
    state = F.when(wave_height_m.isNull(), UNKNOWN_SEA_STATE)
    for name, limit in limits.items():
        state = state.when(wave_height_m < limit, name)
    return state.otherwise(HIGHEST_SEA_STATE)


def is_known_speed(speed_knots: Column) -> Column:
    """Check whether an AIS speed is in the valid range, which excludes the "not available" sentinel."""
    return (speed_knots >= 0) & (speed_knots < UNKNOWN_SPEED)


def is_under_way(speed_knots: Column) -> Column:
    """Check whether an AIS speed is valid and indicates that the vessel is moving."""
    return (speed_knots >= MIN_UNDER_WAY_KNOTS) & (speed_knots < UNKNOWN_SPEED)


def is_stationary(speed_knots: Column) -> Column:
    """Check whether an AIS speed is valid and indicates that the vessel is stationary."""
    return (speed_knots >= 0) & (speed_knots < MIN_UNDER_WAY_KNOTS)


def is_known_course(course_degrees: Column) -> Column:
    """Check whether an AIS course is in the valid range, which excludes the "not available" sentinel."""
    return (course_degrees >= 0) & (course_degrees < UNKNOWN_COURSE)


def ship_class(ship_type_code: Column) -> Column:
    """Extract the ship class (tens digit) from an AIS ship type code, or null for codes outside 10-99."""
    return F.when(
        ship_type_code.between(10, 99), F.floor(ship_type_code / 10).cast("int")
    )
