"""Clustered files: their number, their rows, and how few of them a filter needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from domus.operators.clustering import clustered, file_ranges, files_read
from domus.plans.clustered import clustered_fact_listings
from domus.sources.tables import read_snapshot


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_filters_on_months_and_places_read_few_files(spark, data_root, tmp_path, folder):
    found = clustered_fact_listings(spark, f"{data_root}/{folder}", output_root=str(tmp_path)).collect()
    fact = read_snapshot(spark, str(tmp_path), "fact_listings")
    assert len(fact.inputFiles()) == 64
    for filters in ([r for r in found if r.listing_month], [r for r in found if not r.listing_month]):
        assert sum(r.listings for r in filters) == fact.count()
        assert all(1 <= r.files_read <= 64 for r in filters)
        assert sum(r.files_read for r in filters) <= 20 * len(filters)


def test_no_file_with_a_match_is_ruled_out(spark, tmp_path):
    # Two thirds of the rows are equal; some values are missing.
    rows = [(7, 7) if k % 3 else (k, None if k % 5 == 0 else k * 37 % 100) for k in range(300)]
    path = str(tmp_path / "table")
    clustered(spark.createDataFrame(rows, "a int, b int"), ["a", "b"], 8).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(sizes) == 8 and {r["count"] for r in sizes} <= {37, 38}
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    ranges = file_ranges(stored, ["a", "b"]).collect()
    holding = stored.where("b IS NOT NULL").groupBy("b").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert holding.where(files_read(ranges, "b", F.col("b"), F.col("b")) < F.col("files")).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 5])
def test_small_tables_have_a_file_for_each_row(spark, rows):
    frame = clustered(spark.range(rows).select("id", (-F.col("id")).alias("other")), ["id", "other"], 8)
    assert frame.count() == rows
    assert rows == 0 or frame.rdd.getNumPartitions() == rows
