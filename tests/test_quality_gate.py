"""The gate: an error stops the run before any star table is stored, a warning alone does not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from domus.operators.star import build_star
from domus.plans.gold import store_if_sound
from domus.schema import DEFAULT_RUN_TS
from domus.sources.tables import read_snapshot, read_table, snapshot_ids


@pytest.mark.parametrize("ids, status", [(["L1", "L1"], "passed"), (["L1", None], "failed")])
def test_errors_stop_the_run(spark, sf0001, scratch, ids, status):
    usable = F.col("price").isNotNull() & F.col("city").isNotNull() & F.col("listing_date").isNotNull()
    clean = read_table(spark, sf0001, "listing_clean").where(usable).dropDuplicates(["listing_id"])
    tables = build_star(clean, DEFAULT_RUN_TS)
    tables["listing_feed"] = spark.createDataFrame([(i,) for i in ids], "listing_id string")
    failed = store_if_sound(tables, clean, scratch, DEFAULT_RUN_TS)
    assert [r["severity"] for r in failed.collect()] == ["warn" if status == "passed" else "error"]
    assert read_snapshot(spark, scratch, "run_status").first()["status"] == status
    assert bool(snapshot_ids(spark, scratch, "fact_listings")) == (status == "passed")
