"""Positions in millionths of a degree: which are possible, how far apart, and whether a border holds them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
FARTHEST_LONGITUDE = 180_000_000
FARTHEST_LATITUDE = 90_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def possible_position(longitude_e6, latitude_e6) -> Column:
    """True for coordinates on the globe; false when either is missing or beyond its range."""
    inside = _col(longitude_e6).between(-FARTHEST_LONGITUDE, FARTHEST_LONGITUDE) & _col(latitude_e6).between(
        -FARTHEST_LATITUDE, FARTHEST_LATITUDE)
    return F.coalesce(inside, F.lit(False))


def great_circle_cm(longitude_a, latitude_a, longitude_b, latitude_b) -> Column:
    """Distance on the sphere between two positions, in whole centimetres."""
    angle = lambda e6: F.radians(e6 / F.lit(1e6))
    north, east = _col(latitude_a) - _col(latitude_b), _col(longitude_a) - _col(longitude_b)
    haversine = F.pow(F.sin(angle(north) / 2), 2) + F.cos(angle(_col(latitude_a))) * F.cos(
        angle(_col(latitude_b))) * F.pow(F.sin(angle(east) / 2), 2)
    return F.round(F.lit(200.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))).cast("bigint")


def through_globe(longitude_e6, latitude_e6) -> list[Column]:
    """A position as metres along three axes from the globe's centre.

    Straight lines between such points are never longer than the way over the ground, and
    neither the poles nor the date line part neighbours.
    """
    lon, lat = F.radians(_col(longitude_e6) / F.lit(1e6)), F.radians(_col(latitude_e6) / F.lit(1e6))
    return [F.lit(float(EARTH_RADIUS_M)) * axis for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def edges(border) -> Column:
    """The straight edges of a border (longitude_e6, latitude_e6 per corner) as structs (ax, ay, bx, by)."""
    corners = _col(border)
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    return F.zip_with(corners, following, lambda a, b: F.struct(
        a["longitude_e6"].alias("ax"), a["latitude_e6"].alias("ay"),
        b["longitude_e6"].alias("bx"), b["latitude_e6"].alias("by")))


def holds(border_edges, x, y) -> Column:
    """Whether a position lies on one of the edges or, by the even-odd rule, inside them.

    Coordinates are whole numbers, and so is every product here: no rounding moves a
    position over a border.  Edges that lie wholly above, below or left of it may be missing.
    """
    x, y = _col(x), _col(y)

    def side(e: Column) -> Column:
        """Positive left of the edge, negative right of it, zero on its line."""
        return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])

    def touches(e: Column) -> Column:
        return (side(e) == 0) & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"])) & y.between(
            F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))

    def crossed(e: Column) -> Column:
        """Whether a line from the position to the right crosses the edge."""
        return ((e["ay"] > y) != (e["by"] > y)) & ((side(e) > 0) == (e["by"] > e["ay"]))

    return F.exists(border_edges, touches) | (F.size(F.filter(border_edges, crossed)) % 2 == 1)
