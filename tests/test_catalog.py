"""The data catalog against plain counts of each column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from domus.operators.profile import column_catalog
from domus.operators.star import build_star
from domus.plans.gold import data_catalog
from domus.schema import DEFAULT_RUN_TS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_equals_plain_counts(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    clean = spark.read.parquet(f"{folder}/listing_clean.parquet")
    tables = {"bronze": spark.read.parquet(f"{folder}/listing_feed.parquet"), "silver": clean, **build_star(clean, DEFAULT_RUN_TS)}
    expected = set()
    for name, table in tables.items():
        counts = table.agg(F.count("*"), *[f(c) for c in table.columns for f in (F.count, F.countDistinct)]).first()
        expected |= {(name, c, k + 1, kind, counts[0], counts[0] - counts[2 * k + 1], counts[2 * k + 2])
                     for k, (c, kind) in enumerate(table.dtypes)}
    found = data_catalog(spark, folder).collect()
    assert set(map(tuple, found)) == expected and len(found) == 88


def test_zeros_long_texts_and_empty_tables(spark):
    long = "x" * 65
    table = spark.createDataFrame([(0.0, long), (-0.0, long + "y"), (None, ""), (1.0, long)], "a double, `b.c` string")
    rows = lambda t: sorted(tuple(r)[1:] for r in column_catalog(t, "t").collect())
    assert rows(table) == [("a", 1, "double", 4, 1, 2), ("b.c", 2, "string", 4, 0, 3)]
    assert rows(table.limit(0)) == [("a", 1, "double", 0, 0, 0), ("b.c", 2, "string", 0, 0, 0)]
