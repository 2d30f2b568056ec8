"""Grid coordinates, map projection and great-circle distances.

The projection is EPSG:5179, evaluated with Krueger's series (Karney, "Transverse Mercator with
an accuracy of a few nanometers", 2011), and is accurate to a micrometre.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardgrid.functions.columns import ColumnOrName, as_column

# Grid origin (south-west corner) and cell size, in metres.
ORIGIN_X = 826208.991787
ORIGIN_Y = 1775954.14739
CELL_SIZE_METRES = 50
# A point within this distance below a cell boundary is assigned to the higher cell.
EDGE_TOLERANCE_METRES = 0.00001

MEAN_EARTH_RADIUS_METRES = 6371008.8

# EPSG:5179: transverse Mercator on the GRS80 ellipsoid.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
ORIGIN_LATITUDE = 38.0
ORIGIN_LONGITUDE = 127.5
SCALE_FACTOR = 0.9996
FALSE_EASTING = 1_000_000.0
FALSE_NORTHING = 2_000_000.0

_N = 1 / (2 * INVERSE_FLATTENING - 1)
_ECCENTRICITY = 2 * math.sqrt(_N) / (1 + _N)
_RADIUS = SCALE_FACTOR * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Series coefficients in the third flattening.
_FORWARD_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45 + 26 * _N**5 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45 + 2704 * _N**5 / 315,
    56 * _N**3 / 15 - 136 * _N**4 / 35 - 1262 * _N**5 / 105,
    4279 * _N**4 / 630 - 332 * _N**5 / 35,
    4174 * _N**5 / 315,
)


def _equator_northing() -> float:
    sin_lat = math.sin(math.radians(ORIGIN_LATITUDE))
    isometric_lat = math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(
        _ECCENTRICITY * sin_lat
    )
    conformal_lat = math.atan(math.sinh(isometric_lat))
    arc = conformal_lat + sum(
        c * math.sin(2 * j * conformal_lat)
        for j, c in enumerate(_FORWARD_COEFFICIENTS, 1)
    )
    return FALSE_NORTHING - _RADIUS * arc


def _sum_series(coefficients: Sequence[float], term: Callable[[int], Column]) -> Column:
    """Sum `coefficient * term(n)` over the coefficients, with n = 2, 4, 6 and so on."""
    return sum(
        coefficient * term(2 * j) for j, coefficient in enumerate(coefficients, 1)
    )


def to_degrees(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Convert projected x and y to longitude and latitude."""
    northing = (as_column(y) - _equator_northing()) / _RADIUS
    easting = (as_column(x) - FALSE_EASTING) / _RADIUS
    xi = northing - _sum_series(
        _INVERSE_COEFFICIENTS, lambda n: F.sin(n * northing) * F.cosh(n * easting)
    )
    eta = easting - _sum_series(
        _INVERSE_COEFFICIENTS, lambda n: F.cos(n * northing) * F.sinh(n * easting)
    )
    conformal_lat = F.asin(F.sin(xi) / F.cosh(eta))
    return (
        ORIGIN_LONGITUDE + F.degrees(F.atan2(F.sinh(eta), F.cos(xi))),
        F.degrees(
            conformal_lat
            + _sum_series(_LATITUDE_COEFFICIENTS, lambda n: F.sin(n * conformal_lat))
        ),
    )


def to_projected_xy(lon: ColumnOrName, lat: ColumnOrName) -> tuple[Column, Column]:
    """Convert longitude and latitude to projected x and y."""
    sin_lat = F.sin(F.radians(lat))
    tan_conformal_lat = F.sinh(
        F.atanh(sin_lat) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * sin_lat)
    )
    delta_lon = F.radians(as_column(lon) - ORIGIN_LONGITUDE)
    xi = F.atan2(tan_conformal_lat, F.cos(delta_lon))
    eta = F.atanh(F.sin(delta_lon) / F.hypot(F.lit(1), tan_conformal_lat))
    easting = eta + _sum_series(
        _FORWARD_COEFFICIENTS, lambda n: F.cos(n * xi) * F.sinh(n * eta)
    )
    northing = xi + _sum_series(
        _FORWARD_COEFFICIENTS, lambda n: F.sin(n * xi) * F.cosh(n * eta)
    )
    return FALSE_EASTING + _RADIUS * easting, _equator_northing() + _RADIUS * northing


def cell_position(x: ColumnOrName, y: ColumnOrName) -> dict[str, Column]:
    """Return `row_no` and `clm_no` of the grid cell containing a projected point."""
    return {
        "row_no": F.floor(
            (as_column(x) - ORIGIN_X + EDGE_TOLERANCE_METRES) / CELL_SIZE_METRES
        ),
        "clm_no": F.floor(
            (as_column(y) - ORIGIN_Y + EDGE_TOLERANCE_METRES) / CELL_SIZE_METRES
        ),
    }


def great_circle_metres(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Return the haversine distance using the mean earth radius, or null if any coordinate is null."""
    lon_a, lat_a, lon_b, lat_b = map(as_column, (lon_a, lat_a, lon_b, lat_b))
    hav_lat, hav_lon = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    central_angle = 2 * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return MEAN_EARTH_RADIUS_METRES * central_angle


def unit_vector(lon: ColumnOrName, lat: ColumnOrName) -> dict[str, Column]:
    """Return `x`, `y` and `z` on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
