"""Joins by place: which area holds a position, and which listings lie nearest.

Both work on distinct positions, so a building with very many listings costs no more
than any other, and both meet their candidates by grid cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions.geometry import edges, great_circle_cm, holds, possible_position, through_globe
from domus.session import stage

POSITION = ["longitude_e6", "latitude_e6"]

#: How far neighbours are searched for, in metres, step by step; the last reaches around the globe.
SEARCH_REACH_M = [400 * 2.0 ** k for k in range(-8, 17)]
#: The search starts no farther than this, whatever lies there.
FIRST_REACH_M = 400


def with_positions(listings: DataFrame, points: DataFrame) -> DataFrame:
    """Add each listing's coordinates; both are NULL when unknown, impossible or 0, 0 (not found).

    Of several points of one listing the smallest counts.
    """
    known = points.where(possible_position(*POSITION) & ((F.col("longitude_e6") != 0) | (F.col("latitude_e6") != 0)))
    known = known.groupBy("listing_id").agg(F.min(F.struct(*POSITION)).alias("__at"))
    return listings.join(known, "listing_id", "left").withColumns({c: F.col(f"__at.{c}") for c in POSITION}).drop("__at")


def area_cells(areas: DataFrame) -> DataFrame:
    """The grid cells that each area (area_id, postal_code, border) may reach into.

    Cells are 2**level units wide; an area's level is such that at most five of them span it,
    whatever its size.  A cell keeps the edges that matter for positions inside it.
    Borders with fewer than three corners or an impossible one hold nothing.
    """
    sound = (F.size("border") >= 3) & F.forall("border", lambda c: possible_position(c["longitude_e6"], c["latitude_e6"]))
    boxed = areas.where(F.coalesce(sound, F.lit(False))).select(
        "area_id", "postal_code", edges("border").alias("edges"),
        *[f(F.transform("border", lambda c: c[axis])).alias(f"{name}_{axis}")
          for axis in POSITION for name, f in (("least", F.array_min), ("most", F.array_max))])
    span = F.greatest(*[F.col(f"most_{c}") - F.col(f"least_{c}") for c in POSITION])
    boxed = boxed.withColumn("level", F.greatest(F.length(F.bin(span)) - 2, F.lit(0)))
    for name, axis in (("cell_x", "longitude_e6"), ("cell_y", "latitude_e6")):
        boxed = boxed.withColumn(name, F.explode(F.expr(
            f"sequence(shiftright(least_{axis}, level), shiftright(most_{axis}, level))")))
    left, low, high = (F.expr(f"shiftleft({c}, level)") for c in ("cell_x", "cell_y", "cell_y + 1"))
    near = F.filter("edges", lambda e: (F.greatest(e["ay"], e["by"]) >= low) & (F.least(e["ay"], e["by"]) < high)
                    & (F.greatest(e["ax"], e["bx"]) >= left))
    return boxed.select("area_id", "postal_code", "level", "cell_x", "cell_y", near.alias("edges"))


def locate(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """For each distinct position held by an area: the smallest such area_id."""
    cells = area_cells(areas)
    levels = sorted(r[0] for r in cells.select("level").distinct().collect())  # at most 28 of them
    at = (positions.where(possible_position(*POSITION)).select(*POSITION).distinct()
          .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
          .withColumns({"cell_x": F.expr("shiftright(longitude_e6, level)"),
                        "cell_y": F.expr("shiftright(latitude_e6, level)")}))
    return (at.join(cells, ["level", "cell_x", "cell_y"]).where(holds("edges", *POSITION))
            .groupBy(*POSITION).agg(F.min("area_id").alias("area_id")))


def _first_reach(homes: DataFrame, axes: list[str]) -> float:
    """The greatest reach up to FIRST_REACH_M at which an occupied cube holds two positions or fewer on average."""
    near = [r for r in SEARCH_REACH_M if r <= FIRST_REACH_M]
    cubes = [F.approx_count_distinct(F.xxhash64("__kind", *[F.floor(F.col(a) / F.lit(2 * r)) for a in axes])) for r in near]
    positions, *occupied = homes.agg(F.count(F.lit(1)), *[c.alias(f"at_{k}") for k, c in enumerate(cubes)]).first()
    return max((r for r, n in zip(near, occupied) if positions <= 2 * n), default=near[0])


def nearest_listings(listings: DataFrame, kind: str, value: str, count: int = 5) -> DataFrame:
    """Add ``nearest``: the ``count`` nearest other listings of the same ``kind``, nearest first.

    Each is a struct (cm, listing_id, value); equal distances go by listing id.  Listings need
    coordinates (see ``with_positions``).

    A position is settled as soon as enough listings lie within reach.  All of those are in the
    two cubes along each axis, twice as wide as the reach, that it extends into.  The others go on to
    twice the reach.  These have few others around them, so however dense a town is, only a
    few positions at its edge are compared with all of it.  The first reach is the smaller the
    denser positions lie, so that each meets about as many in a large table as in a small one.
    """
    place = ["__kind", *POSITION]
    # A text for every kind, so that missing kinds are equal too.
    listings = listings.withColumn("__kind", F.coalesce(F.concat(F.lit("="), F.col(kind)), F.lit("")))
    # One more than asked for, as a listing finds itself.
    wanted = count + 1
    first = Window.partitionBy(*place).orderBy("listing_id")
    axes = ["__x", "__y", "__z"]
    homes = (listings.select(*place, "listing_id", F.col(value).alias("value"))
             .withColumn("__rank", F.row_number().over(first)).where(F.col("__rank") <= wanted)
             .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("listing_id", "value"))).alias("homes")))
    homes = stage(homes.select("*", *[c.alias(a) for a, c in zip(axes, through_globe(*POSITION))]))
    # A row is small but is compared with many others, so rows are dealt out by number, not by size.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    open_places, found = homes.drop("homes"), None
    start = _first_reach(homes, axes)
    for reach in [r for r in SEARCH_REACH_M if r >= start]:
        last = reach == SEARCH_REACH_M[-1]
        cube = lambda metres: F.floor(metres / F.lit(2 * reach)).cast("int")
        cubes = {f"{a}_cube": cube(F.col(a)) for a in axes}
        around = open_places.repartition(tasks, *place).withColumns({f"{a}_cube": cube(F.col(a) - F.lit(reach)) for a in axes})
        for name in cubes:
            around = around.withColumn(name, F.explode(F.array(F.col(name), F.col(name) + 1)))
        here, there = around.alias("here"), homes.withColumns(cubes).alias("there")
        same = [F.col(f"here.{c}") == F.col(f"there.{c}") for c in ["__kind", *cubes]]
        apart = sum((F.pow(F.col(f"here.{a}") - F.col(f"there.{a}"), 2) for a in axes), F.lit(0.0))
        if not last:
            same.append(apart <= reach ** 2)
        met = here.join(there, same).select(
            F.struct(*[f"here.{c}" for c in place]).alias("__from"), "there.homes",
            great_circle_cm(*[f"{side}.{c}" for side in ("here", "there") for c in POSITION]).alias("cm"))
        if not last:
            met = met.where(F.col("cm") < 100 * reach)
        closest = Window.partitionBy("__from").orderBy("cm", "listing_id")
        best = (met.select("__from", "cm", F.inline("homes")).withColumn("__rank", F.row_number().over(closest))
                .where(F.col("__rank") <= wanted).groupBy("__from")
                .agg(F.array_sort(F.collect_list(F.struct("cm", "listing_id", "value"))).alias("nearest")))
        settled = stage((best if last else best.where(F.size("nearest") >= wanted)).select("__from.*", "nearest"))
        found = settled if found is None else found.unionByName(settled)
        if not last:
            open_places = stage(open_places.join(settled, place, "left_anti"))
            if open_places.isEmpty():
                break
    others = F.slice(F.filter("nearest", lambda n: n["listing_id"] != F.col("listing_id")), 1, count)
    return listings.join(found, place).withColumn("nearest", others).drop("__kind")
