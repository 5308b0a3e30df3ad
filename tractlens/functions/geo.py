"""Spherical geometry as column expressions (all JVM-side, codegen friendly).

Distances use a sphere of radius 6,371,010 m, the radius used by the
spherical geometry engine that produced the study's figures.  A centroid is
the direction of the summed unit vectors of its points, not the mean of
longitude and latitude, so it is correct across the 180th meridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_010.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_coordinate(c) -> Column:
    """Number or decimal text to double; blank, unreadable or non-finite is NULL.

    Type suffixes and hexadecimal numbers are no decimal text.
    """
    text = F.trim(_col(c).cast("string"))
    value = F.when(F.rlike(text, F.lit(DECIMAL)), text.try_cast("double"))
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value)


def valid_point(lon, lat) -> Column:
    """Both coordinates present and inside the lon/lat domain."""
    lon, lat = _col(lon), _col(lat)
    return (lon.isNotNull() & lat.isNotNull()
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def great_circle_m(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance in metres; NULL when any coordinate is NULL.

    The haversine term is clamped to [0, 1] only when all inputs are present,
    so a missing point never turns into a half-circumference default.
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    d = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))
    present = lon1.isNotNull() & lat1.isNotNull() & lon2.isNotNull() & lat2.isNotNull()
    return F.when(present, d)


def unit_vector(lon, lat) -> tuple[Column, Column, Column]:
    """Unit vector (x, y, z) of a lon/lat point."""
    lon, lat = _col(lon), _col(lat)
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def centroid_from_sums(sx, sy, sz, eps: float = 1e-12) -> tuple[Column, Column]:
    """(lon, lat) of a summed unit vector; NULL for a (near) zero vector."""
    sx, sy, sz = map(_col, (sx, sy, sz))
    norm = F.sqrt(sx * sx + sy * sy + sz * sz)
    ok = norm > F.lit(eps)
    lon = F.when(ok, F.degrees(F.atan2(sy, sx)))
    lat = F.when(ok, F.degrees(F.atan2(sz, F.sqrt(sx * sx + sy * sy))))
    return lon, lat


GREAT_CIRCLE_SQL = (
    "2 * {r} * asin(sqrt(least(greatest("
    "pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    ", 0d), 1d)))"
)


def great_circle_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """The haversine distance as SQL text, for use inside lambda functions."""
    return GREAT_CIRCLE_SQL.format(r=repr(EARTH_RADIUS_M), lon1=lon1, lat1=lat1,
                                   lon2=lon2, lat2=lat2)
