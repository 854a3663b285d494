"""Medians and modes used for imputation and reports.

Exact medians are computed by rank selection over distinct values, so no
task ever holds a whole column or a whole hot group:

1. count rows per (group, value), a map-side-combined aggregate;
2. for a group with many distinct values, cut them into blocks at
   approximate quantiles and prefix-sum the block totals on the small
   per-block table (other groups are one block);
3. running-sum the counts inside each block and pick the rows that cover the
   middle rank(s).

Modes pick the most frequent non-NULL value, ties to the smallest value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.session import stage

FIELD = "field"
VALUE = "value"


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the right-hand key columns are dropped."""
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    joined = left.join(r, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def to_long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
            value_type: str = "double") -> DataFrame:
    """Unpivot ``value_cols`` into (group..., field, value) rows, dropping NULL values."""
    items = F.explode(F.array(*[
        F.struct(F.lit(c).alias(FIELD), F.col(c).cast(value_type).alias(VALUE))
        for c in value_cols]))
    return (df.select(*group_cols, items.alias("__kv"))
            .select(*group_cols, F.col(f"__kv.{FIELD}").alias(FIELD), F.col(f"__kv.{VALUE}").alias(VALUE))
            .where(F.col(VALUE).isNotNull()))


# Groups with more distinct values than this are cut into blocks before the running sum.
HOT_GROUP_VALUES = 200_000


def _covering(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From per-value rows with [lo, hi) rank ranges and the group size n, the median per group."""
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)

    def covers(k: Column) -> Column:
        return (F.col("lo") <= k) & (k < F.col("hi"))

    picked = ranked.where(covers(k1) | covers(k2))
    return (picked.groupBy(*keys).agg(
        F.max(F.when(covers(k1), F.col(VALUE))).alias("__v1"),
        F.max(F.when(covers(k2), F.col(VALUE))).alias("__v2"),
        F.first("n").alias("n"))
        .select(*keys, ((F.col("__v1") + F.col("__v2")) / 2).alias("median"), "n"))


def _ranked_plain(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(VALUE).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("hi", F.sum("cnt").over(running))
            .withColumn("lo", F.col("hi") - F.col("cnt"))
            .withColumn("n", F.sum("cnt").over(by_group)))


def _ranked_blocked(counts: DataFrame, keys: Sequence[str], blocks: int, accuracy: int) -> DataFrame:
    fractions = [i / blocks for i in range(1, blocks)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(VALUE, fractions, accuracy).alias("bounds"))
    blocked = (join_null_safe(counts, bounds, keys)
               .withColumn("blk", F.size(F.filter("bounds", lambda b: b < F.col(VALUE))))
               .drop("bounds"))
    totals = blocked.groupBy(*keys, "blk").agg(F.sum("cnt").alias("blk_cnt"))
    by_group = Window.partitionBy(*keys)
    totals = (totals
              .withColumn("offset", F.coalesce(F.sum("blk_cnt").over(
                  by_group.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("n", F.sum("blk_cnt").over(by_group))
              .drop("blk_cnt"))
    in_block = Window.partitionBy(*keys, "blk").orderBy(VALUE).rowsBetween(Window.unboundedPreceding, 0)
    return (join_null_safe(blocked, totals, list(keys) + ["blk"])
            .withColumn("hi", F.col("offset") + F.sum("cnt").over(in_block))
            .withColumn("lo", F.col("hi") - F.col("cnt")))


def exact_medians_long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                       blocks: int = 64, accuracy: int = 1000,
                       hot_group_values: int = HOT_GROUP_VALUES) -> DataFrame:
    """Exact median of each value column per group, as (group..., field, median, n) rows.

    With an even count the median is the mean of the two middle values.  NULLs
    are ignored; a group with no value for a field yields no row for it.  Rows
    are first counted per distinct value.  Groups with at most
    ``hot_group_values`` distinct values rank them in one window; larger
    groups are cut into ``blocks`` blocks at approximate quantiles first, so no
    task ever ranks a whole hot group.
    """
    keys = list(group_cols) + [FIELD]
    counts = stage(to_long(df, group_cols, value_cols).groupBy(*keys, VALUE)
                   .agg(F.count(F.lit(1)).alias("cnt")))
    hot = (counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("__d"))
           .where(F.col("__d") > F.lit(hot_group_values)).select(*keys))
    if hot.isEmpty():
        return _covering(_ranked_plain(counts, keys), keys)
    plain = _covering(_ranked_plain(join_null_safe(counts, hot, keys, "left_anti"), keys), keys)
    blocked = _covering(_ranked_blocked(join_null_safe(counts, hot, keys, "left_semi"), keys, blocks, accuracy),
                        keys)
    return plain.unionByName(blocked)


def approx_medians_long(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                        accuracy: int = 10000) -> DataFrame:
    """Approximate medians as (group..., field, median, n); rank error at most n / accuracy."""
    keys = list(group_cols) + [FIELD]
    return (to_long(df, group_cols, value_cols).groupBy(*keys)
            .agg(F.percentile_approx(VALUE, 0.5, accuracy).alias("median"),
                 F.count(F.lit(1)).alias("n")))


def widen(long: DataFrame, group_cols: Sequence[str], names: dict[str, str],
          value: str = "median") -> DataFrame:
    """Pivot (group..., field, value) rows to one column per field, named by ``names``."""
    aggs = [F.max(F.when(F.col(FIELD) == F.lit(f), F.col(value))).alias(out)
            for f, out in names.items()]
    if group_cols:
        return long.groupBy(*group_cols).agg(*aggs)
    return long.agg(*aggs)


def global_medians(df: DataFrame, names: dict[str, str], exact: bool = True) -> DataFrame:
    """One row: the median of each column in ``names`` (column -> output name); NULL when empty."""
    cols = list(names)
    long = exact_medians_long(df, [], cols) if exact else approx_medians_long(df, [], cols)
    return widen(long, [], names)


def most_frequent_by_group(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str],
                           prefix: str = "mode_") -> DataFrame:
    """Per group: row count and the mode of each column, ties to the smallest value.

    Values are counted first, each with its group, then reduced with ``min`` over
    (-count, value), which merges partial results; no task holds all values of a group.
    """
    items = F.explode(F.array(*[F.struct(F.lit(c).alias(FIELD), F.col(c).alias(VALUE)) for c in value_cols]))
    counts = (df.select(*group_cols, items.alias("__kv")).select(*group_cols, "__kv.*")
              .groupBy(*group_cols, FIELD, VALUE).agg(F.count(F.lit(1)).alias("cnt")))
    ranked = F.struct((-F.col("cnt")).alias("neg"), F.col(VALUE).alias("v"))
    best = counts.groupBy(*group_cols, FIELD).agg(
        F.sum("cnt").alias("listings"), F.min(F.when(F.col(VALUE).isNotNull(), ranked)).alias("best"))
    modes = [F.max(F.when(F.col(FIELD) == F.lit(c), F.col("best.v"))).alias(f"{prefix}{c}") for c in value_cols]
    return best.groupBy(*group_cols).agg(F.max("listings").alias("listings"), *modes)


def most_frequent_global(df: DataFrame, value_cols: Sequence[str], prefix: str = "mode_") -> DataFrame:
    """One row: the mode of each column over all rows, ties to the smallest value.

    Counted per distinct value first, then reduced with ``min`` over
    (-count, value), which merges partial results; nothing grows in one task.
    """
    long = to_long(df, [], value_cols, value_type="string")
    counts = long.groupBy(FIELD, VALUE).agg(F.count(F.lit(1)).alias("cnt"))
    best = counts.groupBy(FIELD).agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(VALUE).alias("v"))).alias("best"))
    best = best.select(FIELD, F.col("best.v").alias("mode"))
    return widen(best, [], {c: f"{prefix}{c}" for c in value_cols}, value="mode")
