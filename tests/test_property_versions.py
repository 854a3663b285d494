"""Property versions when one listing has most deliveries and spans many blocks."""

from __future__ import annotations

import datetime as dt
import random

from domus.operators.property_versions import property_versions

SCHEMA = "listing_id string, ingestion_timestamp timestamp_ntz, source_file string, source_line long, a int, b string"


def test_a_listing_across_many_blocks(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 1, 1)
    rows = [("hot" if k % 3 else f"L{k % 40}", start + dt.timedelta(hours=k // 50), f"f{k % 2}", k,
             rng.choice([None, None, None, None, 1, 2]), rng.choice([None] * 30 + ["x", "y"])) for k in range(1500)]
    expected, state = {}, {}
    for listing, loaded, file, line, a, b in sorted(rows, key=lambda r: r[:4]):
        version, old = state.get(listing, (0, None))
        new = tuple(o if v is None else v for v, o in zip((a, b), old or (None, None)))
        state[listing] = (version + (new != old), new)
        expected[line] = (*state[listing], new != old)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # otherwise so few rows become one block
    try:
        found = property_versions(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.source_line: (r.version, (r.a, r.b), r.starts) for r in found} == expected and len(found) == len(rows)


def test_no_deliveries(spark):
    assert property_versions(spark.createDataFrame([], SCHEMA), ["a", "b"]).count() == 0
