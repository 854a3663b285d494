"""Runs over new loads only equal one rebuild, and running or withdrawing again changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from domus.plans import incremental_run, incremental_sql
from domus.schema import FEED_COLUMNS
from domus.sources.versions import Versions
from tests.compare import assert_same, duck_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_equal_a_rebuild(spark, data_root, folder):
    con = duck_tables(f"{data_root}/{folder}", ["listing_feed"])
    assert_same(incremental_run.incremental_medallion_run(spark, f"{data_root}/{folder}"), con,
                incremental_sql.INCREMENTAL_MEDALLION_RUN_SQL)


def test_withdrawal_equals_a_rebuild_without_the_load(spark, sf001):
    assert_same(incremental_run.withdraw_load(spark, sf001), duck_tables(sf001, ["listing_feed"]),
                incremental_sql.WITHDRAW_LOAD_SQL)


def delivery(load: int, hour: int, line: int, listing: str | None, **values) -> tuple:
    row = dict.fromkeys(FEED_COLUMNS) | {
        "listing_id": listing, "property_type": "house", "country": "X", "city": "Y", "neighborhood": "Z", "surface_m2": "100",
        "num_rooms": "4", "num_bathrooms": "1", "floor": "1", "year_built": "2000", "price": "200000", "listing_date": "2026-01-02",
        "ingestion_timestamp": dt.datetime(2026, 2, 1, hour), "load_id": load, "source_file": "f.csv", "source_line": line}
    return tuple((row | values).values())


def test_ties_late_rows_and_invalid_rows(spark, scratch):
    """Made-up deliveries: equal load times go by position, and invalid ones hide the listing."""
    schema = incremental_run.empty_feed(spark).schema
    load = lambda *rows: spark.createDataFrame(list(rows), schema)
    prices = lambda: {r["listing_key"]: r["price"] for r in incremental_run.listings_with_dimensions(
        Versions.open(spark, scratch)).collect()}
    run = lambda rows: incremental_run.run_new_loads(spark, scratch, rows)

    first = load(delivery(1, 5, 50, "a"), delivery(1, 5, 51, "b"), delivery(1, 5, 52, None), delivery(1, 5, 53, "c", price="90"))
    run(first)
    assert prices() == {"a": 200000, "b": 200000, None: 200000, "c": 90}
    files = dict(Versions.open(spark, scratch).parts)
    run(first)
    assert Versions.open(spark, scratch).parts == files

    run(load(delivery(2, 5, 9, "a", price="300000"), delivery(2, 5, 99, "b", price="1"), delivery(2, 4, 1, "c", price="1"),
             delivery(2, 6, 1, None, price="7", city="New")))
    assert prices() == {"a": 300000, "b": 200000, None: 7, "c": 90}
    kept = Versions.open(spark, scratch).parts
    run(load(delivery(3, 7, 1, "a", num_rooms="99")))
    assert prices() == {"b": 200000, None: 7, "c": 90}
    now = Versions.open(spark, scratch)
    assert sum(now.parts.get(at) == path for at, path in kept.items() if at[0] == "fact_listings") >= 2  # other buckets stay
    counts = {r["city"]: r["listing_count_city"] for r in incremental_run.star_tables(now)["dim_location"].collect()}
    assert counts == {"Y": 2, "New": 1}

    incremental_run.withdraw(spark, scratch, 3)
    assert prices() == {"a": 300000, "b": 200000, None: 7, "c": 90}
    incremental_run.withdraw(spark, scratch, 2)
    assert prices() == {"a": 200000, "b": 200000, None: 200000, "c": 90}
    incremental_run.withdraw(spark, scratch, 2)
    incremental_run.withdraw(spark, scratch, 1)
    assert prices() == {}


def test_a_run_writes_what_it_changes(spark, scratch, monkeypatch):
    """Made-up deliveries: one of 400 listings comes again in each of six loads; parts are merged after every third run."""
    monkeypatch.setattr(incremental_run, "MERGED_RUNS", 3)
    schema = incremental_run.empty_feed(spark).schema
    rows = [delivery(0, 0, n, f"l{n}") for n in range(400)]
    incremental_run.run_new_loads(spark, scratch, spark.createDataFrame(rows, schema))
    written = []
    for load in range(1, 7):
        new = spark.createDataFrame([delivery(load, load, 1, f"l{load % 4}", price=str(1000 + load))], schema)
        now = incremental_run.run_new_loads(spark, scratch, new)
        newest = max(now.numbers("stg_listings"))
        written.append([spark.read.parquet(now.parts[table, newest]).count() for table in incremental_run.PER_LISTING])
        assert len(now.numbers("fact_listings")) <= 4
    assert written == [[1] * 4] * 6
    incremental_run.withdraw(spark, scratch, 5)
    incremental_run.run_new_loads(spark, scratch, spark.createDataFrame([delivery(5, 9, 1, "l0", price="7")], schema))
    stored = Versions.open(spark, scratch)
    prices = {r["listing_key"]: r["price"] for r in incremental_run.listings_with_dimensions(stored).collect()}
    assert prices == {f"l{n}": 200000 for n in range(400)} | {"l0": 7, "l1": 1001, "l2": 1006, "l3": 1003}
    assert incremental_run.star_tables(stored)["dim_location"].first()["listing_count_neighborhood"] == 400
