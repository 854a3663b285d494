"""Tables stored in clustered files, so that filters on either of two columns skip most of them.

Rows are ordered along a space-filling curve over both columns and dealt out to files of
equal size.  Each file then covers a short range of either column, and the ranges that
Parquet keeps for each file rule most of them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.session import stage

#: Each column is cut into two to this power slices with about as many rows.
SLICE_BITS = 6


def _slice(column: str, cuts: Sequence) -> Column:
    """How many of the ascending ``cuts`` a value has reached; 0 for NULL."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(column))) if cuts else F.lit(0)


def curve_position(slices: Sequence[Column]) -> Column:
    """The place along the curve: the bits of all slices take turns."""
    bits = [F.shiftleft(F.shiftright(s, bit).bitwiseAND(1), bit * len(slices) + k)
            for k, s in enumerate(slices) for bit in range(SLICE_BITS)]
    return sum(bits[1:], bits[0])


def clustered(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """``df`` in exactly ``files`` partitions of equal size (fewer only if it has fewer rows), ordered along the curve.

    A row's partition follows from its rank.  Ranks are exact, yet no task sorts more than
    its own range: it counts on from the rows in the ranges before it.
    """
    shares = [k / 2 ** SLICE_BITS for k in range(1, 2 ** SLICE_BITS)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    place = curve_position([_slice(c, cuts[c]) for c in columns])
    # Ties along the curve are cut by the columns' values, and rows equal in both by a hash of the whole row.
    order = ["__place", *columns, "__row"]
    rows = df.withColumns({"__place": place, "__row": F.xxhash64(*df.columns)})
    ranged = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__id", F.monotonically_increasing_id()).drop("__place", "__row"))
    part, within = F.shiftright("__id", 33), F.col("__id").bitwiseAND((1 << 33) - 1)
    before, total = {}, 0
    for r in ranged.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each task
        before[r["part"]], total = total, total + r["count"]
    if not total:
        return ranged.drop("__id")
    files = min(files, total)
    start = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), part)
    file = F.floor((start + within) * files / total).cast("int")
    return ranged.repartitionById(files, file).drop("__id").sortWithinPartitions(*columns)


def file_ranges(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The smallest and greatest value of each column in each file of a stored table."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("least", F.min), ("most", F.max))])


def files_read(ranges: Sequence, column: str, low: Column, high: Column) -> Column:
    """How many files can hold a value from ``low`` to ``high``; ``ranges`` are the rows of ``file_ranges``."""
    known = [r for r in ranges if r[f"least_{column}"] is not None]
    spans = F.array(*[F.struct(F.lit(r[f"least_{column}"]).alias("least"), F.lit(r[f"most_{column}"]).alias("most"))
                      for r in known])
    return F.size(F.filter(spans, lambda s: (s["least"] <= high) & (s["most"] >= low))).cast("long")
