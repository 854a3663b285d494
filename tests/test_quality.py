"""The checks fail on tables broken on purpose, and the gate stops only on errors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domus.operators import quality, star
from domus.plans.gold import DECLARED_CHECKS, relationship_orphans
from domus.sources.tables import read_table

RUN_TS = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    clean = read_table(spark, f"{data_root}/sf0.001", "listing_clean")
    built = star.build_star(clean, RUN_TS)
    built["listing_feed"] = read_table(spark, f"{data_root}/sf0.001", "listing_feed")
    return built


def report(tables):
    return {r.check_name: (r.failures, r.severity) for r in quality.run_checks(DECLARED_CHECKS, tables).collect()}


def test_consistent_star_passes(tables):
    got = report(tables)
    assert len(got) == 17
    assert all(f == 0 for name, (f, _) in got.items() if not name.startswith("listing_feed"))


def test_removed_dimension_row_is_an_orphan(tables):
    dim = tables["dim_time"]
    gone = dim.orderBy("time_key").first().time_key
    broken = dict(tables, dim_time=dim.where(F.col("time_key") != gone))
    got = report(broken)
    assert got["fact_listings.time_key.relationships"][0] > 0
    orphans = relationship_orphans(broken["fact_listings"], broken).collect()
    assert {(r.fk_name, r.key_value) for r in orphans} == {("time_key", str(gone))}


def test_repeated_and_null_keys_fail(tables):
    fact = tables["fact_listings"]
    dup = fact.limit(1)
    nulls = fact.limit(1).withColumn("listing_key", F.lit(None).cast("string")).withColumn(
        "location_key", F.lit(None).cast("bigint"))
    broken = dict(tables, fact_listings=fact.unionByName(dup).unionByName(nulls))
    got = report(broken)
    assert got["fact_listings.listing_key.unique"][0] == 1
    assert got["fact_listings.listing_key.not_null"][0] == 1
    assert got["fact_listings.location_key.not_null"][0] == 1
    assert got["fact_listings.location_key.relationships"][0] == 0  # NULL keys are not orphans


def test_gate_stops_on_errors_only(spark):
    warn = spark.createDataFrame([("a.b.unique", 3, False, "warn"), ("a.b.not_null", 0, True, "error")],
                                 "check_name string, failures long, passed boolean, severity string")
    assert quality.enforce(warn) == [{"check_name": "a.b.unique", "failures": 3, "severity": "warn"}]
    err = spark.createDataFrame([("a.b.not_null", 2, False, "error")],
                                "check_name string, failures long, passed boolean, severity string")
    with pytest.raises(quality.QualityGateError):
        quality.enforce(err)
