"""Postal areas and comparable listings against statements and loops that compare everything with everything."""

from __future__ import annotations

import math
import random

import pytest

from domus.operators.places import _first_reach, locate, nearest_listings, with_positions
from domus.plans import places, places_sql
from tests.compare import assert_same, duck_tables

TABLES = ["listing_clean", "listing_points", "postal_areas"]
AREA = "area_id long, postal_code string, border array<struct<longitude_e6 long, latitude_e6 long>>"
POINT = "listing_id string, longitude_e6 long, latitude_e6 long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_places_match_sql_statements(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    con = duck_tables(folder, TABLES)
    assert_same(places.locate_listings(spark, folder), con, places_sql.LOCATE_LISTINGS_SQL)
    assert_same(places.comparable_listings(spark, folder), con, places_sql.COMPARABLE_LISTINGS_SQL)


def winding_holds(border, x, y) -> bool:
    """Even-odd rule with exact fractions, and the border itself."""
    inside = False
    for (ax, ay), (bx, by) in zip(border, border[1:] + border[:1]):
        turn = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if turn == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and (x - ax) * abs(by - ay) < (y - ay) * (bx - ax) * (1 if by > ay else -1):
            inside = not inside
    return inside


def test_areas_of_any_shape_and_size(spark):
    rng = random.Random(3)
    borders = {}
    for k in range(40):  # bent, crossing and overlapping borders, from 3 units to half the globe
        reach = rng.choice([3, 30, 3000, 80_000_000])
        x, y = rng.randint(-50, 50), rng.randint(-50, 50)
        borders[k] = [(x + rng.randint(-reach, reach), y + rng.randint(-reach, reach)) for _ in range(rng.randint(3, 9))]
    borders |= {50: [(0, 0), (10, 0), (10, 10), (0, 10)], 51: [(10, 0), (20, 0), (20, 10), (10, 10)], 52: [(5, 5)] * 4}
    unusable = [(60, "x", None), (61, "x", []), (62, "x", [(0, 0), (9, 9)]), (63, "x", [(0, 0), (None, 5), (9, 9)]),
                (64, "x", [(0, 0), (190_000_000, 5), (9, 9)]), (65, "x", [(0, 0), None, (9, 9)])]
    spots = {(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(300)}
    spots |= {(rng.randint(-10**8, 10**8), rng.randint(-9 * 10**7, 9 * 10**7)) for _ in range(100)}
    spots |= {c for b in borders.values() for c in b if abs(c[1]) <= 90_000_000}
    found = locate(spark.createDataFrame([("a", *s) for s in spots] * 2, POINT),
                   spark.createDataFrame([(k, "c", b) for k, b in borders.items()] + unusable, AREA))
    expected = {s: min((k for k, b in borders.items() if winding_holds(b, *s)), default=None) for s in spots}
    assert {(r[0], r[1]): r[2] for r in found.collect()} == {s: k for s, k in expected.items() if k is not None}


def test_unusable_positions_are_null(spark):
    points = [("a", 5, 6), ("b", 0, 0), ("c", None, 6), ("d", 5, 90_000_001), ("e", -180_000_001, 5), ("f", 0, 7), ("x", 1, 1), (None, 1, 1)]
    ids = spark.createDataFrame([(i,) for i in "abcdefg"] + [(None,)], "listing_id string")
    found = {r[0]: (r[1], r[2]) for r in with_positions(ids, spark.createDataFrame(points, POINT)).collect()}
    nothing = (None, None)
    assert found == {"a": (5, 6), "b": nothing, "c": nothing, "d": nothing, "e": nothing, "f": (0, 7), "g": nothing, None: nothing}


def metres(a, b) -> float:
    (x1, y1), (x2, y2) = ((math.radians(v / 1e6) for v in p) for p in (a, b))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(f"tower{k:03}", "flat", 1.0, 12_000_000, 48_000_000) for k in range(60)]  # one building
    rows += [(f"town{k:03}", rng.choice(["flat", "house"]), 2.0, 12_000_000 + rng.randint(-9000, 9000),
              48_000_000 + rng.randint(-9000, 9000)) for k in range(200)]
    rows += [(f"far{k}", "flat", 3.0, rng.choice([-1, 1]) * (180_000_000 - rng.randint(0, 50)),
              rng.randint(-90_000_000, 90_000_000)) for k in range(30)]  # on both sides of the date line
    rows += [("pole1", "house", 4.0, 5, 90_000_000), ("pole2", "house", 4.0, 170_000_000, 89_999_000),
             ("alone", "mill", 5.0, 5, 5), ("two1", None, 6.0, 5, 5), ("two2", None, 6.0, 5_000_000, 5)]
    found = nearest_listings(spark.createDataFrame(rows, "listing_id string, kind string, v double, longitude_e6 long, latitude_e6 long"),
                             "kind", "v")
    expected = {}
    for i, kind, _, *at in rows:
        near = sorted((int(100 * metres(at, o[3:]) + 0.5), o[0]) for o in rows if o[1] == kind and o[0] != i)
        expected[i] = [n for _, n in near[:5]]
    assert {r["listing_id"]: [n["listing_id"] for n in r["nearest"]] for r in found.collect()} == expected


def test_denser_positions_are_searched_less_far(spark):
    """A square of 40 by 40 positions, one metre and one kilometre apart."""
    def first_reach(metres):
        at = spark.range(1600).selectExpr("'=house' AS __kind", f"id % 40 * {metres}.0D AS x", f"id DIV 40 * {metres}.0D AS y")
        return _first_reach(at, ["x", "y"])
    assert first_reach(1) < 2 and first_reach(1000) == 400
