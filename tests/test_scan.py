"""Blocked prefix scans and previous-row lookups agree with plain windows, block edges included."""

from __future__ import annotations

import datetime as dt
import random
from domus.operators.history import price_changes, version_history


def _feed(rows):
    """Feed rows made up for the test from (listing id, load, line, price, city)."""
    base = dt.datetime(2026, 1, 1)
    out = []
    for lid, load, line, price, city in rows:
        out.append((lid, "house", "X", city, "n", "50", "2", "1", "1", "1990", price, "2026-01-01", "good",
                    "gas", "yes", "A", "d", base + dt.timedelta(days=load), load, f"f{load}", line))
    return out


FEED_DDL = ("listing_id string, property_type string, country string, city string, neighborhood string, "
            "surface_m2 string, num_rooms string, num_bathrooms string, floor string, year_built string, "
            "price string, listing_date string, condition string, heating_type string, parking string, "
            "energy_rating string, description string, ingestion_timestamp timestamp_ntz, load_id long, "
            "source_file string, source_line long")


def test_price_changes_and_versions_on_a_hot_key(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        load = i // 50
        rows.append(("HOT", load, i, rnd.choice(["100", "100", "200", "bad"]), rnd.choice(["a", "a", "b"])))
    rows += [("L1", 0, 1000, "5", "a"), ("L1", 1, 1001, "5", "a"), ("L1", 2, 1002, "6", "a"),
             (None, 0, 2000, "7", "a")]
    rows += [rows[3]]  # an exact copy of a delivery
    df = spark.createDataFrame(_feed(rows), FEED_DDL)
    changes = {(r.listing_id, r.source_line): (r.old_price, r.new_price)
               for r in price_changes(df, line_bucket=8, hot_key_rows=50).collect()}
    want, prev = {}, {}
    seen = set()
    for lid, load, line, price, _ in sorted(rows, key=lambda r: (r[1], f"f{r[1]}", r[2])):
        if lid is None or (load, line) in seen:
            continue
        seen.add((load, line))
        if price == "bad":
            continue
        p = float(price)
        if lid in prev and prev[lid] != p:
            want[(lid, line)] = (prev[lid], p)
        prev[lid] = p
    assert changes == want

    versions = version_history(df, line_bucket=8, hot_key_rows=50).collect()
    hot = sorted((r.version, r.valid_from, r.city, r.price, r.is_current) for r in versions if r.listing_id == "HOT")
    expect, last, seen = [], None, set()
    for lid, load, line, price, city in sorted(rows, key=lambda r: (r[1], r[2])):
        if lid != "HOT" or (load, line) in seen:
            continue
        seen.add((load, line))
        if (price, city) != last:
            expect.append([len(expect) + 1, dt.datetime(2026, 1, 1) + dt.timedelta(days=load), city, price, False])
            last = (price, city)
    expect[-1][4] = True
    assert [list(v) for v in hot] == expect
    l1 = sorted((r.version, r.price) for r in versions if r.listing_id == "L1")
    assert l1 == [(1, "5"), (2, "6")]


def test_hot_and_plain_paths_agree(spark):
    rnd = random.Random(9)
    rows = [(f"L{rnd.randint(0, 30)}", i // 40, i, rnd.choice(["1", "2"]), rnd.choice(["a", "b"]))
            for i in range(600)]
    df = spark.createDataFrame(_feed(rows), FEED_DDL)

    def key(r):
        return tuple((v is not None, v if v is not None else "") for v in r)

    for job in (version_history, price_changes):
        plain = sorted((tuple(r) for r in job(df, hot_key_rows=10**9).collect()), key=key)
        blocked = sorted((tuple(r) for r in job(df, line_bucket=4, hot_key_rows=0).collect()), key=key)
        assert plain == blocked
