"""Versions of each property across its deliveries, with gaps filled from earlier ones.

Deliveries are sorted over the whole table by listing and time, and each task's range is one block.
An ordinary listing lies in one block; one with a third of all deliveries spans many, which then
work in parallel.  What a block has to know of those before it is one row: the last known
attributes and the number of versions so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.history import ORDER
from domus.session import stage

KEY = "listing_id"
_BLOCK = [KEY, "__block"]


def _carried(ends: DataFrame, values: dict) -> DataFrame:
    """For each block but a listing's first: ``values`` over all of the listing's earlier blocks."""
    earlier = Window.partitionBy(KEY).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return (ends.select(*_BLOCK, F.lag("__block").over(Window.partitionBy(KEY).orderBy("__block")).alias("__before"),
                        *[value.over(earlier).alias(name) for name, value in values.items()])
            .where(F.col("__before").isNotNull()).drop("__before"))


def property_versions(deliveries: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Fill and number the versions of each listing's ``attributes``; adds ``version`` and ``starts``.

    A missing attribute keeps its last known value.  A delivery starts a version if it is
    the listing's first or any attribute then differs from the delivery before.  ``deliveries``
    has one row for each position in ``ORDER``, and a listing id in each.
    """
    in_block = Window.partitionBy(*_BLOCK).orderBy(*ORDER)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    blocks = deliveries.repartitionByRange(KEY, *ORDER).withColumn("__block", F.spark_partition_id())
    filled = stage(blocks.withColumns({a: F.last(a, ignorenulls=True).over(so_far) for a in attributes})
                   .withColumns({"__first": F.row_number().over(in_block) == 1,
                                 "__last": F.lead(F.lit(1)).over(in_block).isNull()}))
    known = _carried(filled.where("__last"), {f"__known_{a}": F.last(a, ignorenulls=True) for a in attributes})
    joined = filled.join(known.withColumn("__later", F.lit(True)), _BLOCK, "left")
    whole = joined.withColumns({a: F.coalesce(a, f"__known_{a}") for a in attributes})
    same = F.lit(True)
    for a in attributes:
        before = F.when(F.col("__first"), F.col(f"__known_{a}")).otherwise(F.lag(a).over(in_block))
        same = same & F.col(a).eqNullSafe(before)
    opening = F.col("__first") & F.col("__later").isNull()
    numbered = stage(whole.withColumn("starts", opening | ~same)
                     .withColumn("version", F.sum(F.col("starts").cast("int")).over(so_far))
                     .drop("__first", "__later", *[f"__known_{a}" for a in attributes]))
    passed = _carried(numbered.where("__last"), {"__versions": F.sum("version")})
    return (numbered.join(passed, _BLOCK, "left")
            .withColumn("version", (F.col("version") + F.coalesce("__versions", F.lit(0))).cast("int"))
            .drop("__versions", "__last", "__block"))
