"""Medians and modes against brute force on test-built data with a hot group."""

from __future__ import annotations

import random
import statistics

from domus.operators import stats


def test_exact_medians_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None, "c"])
        v = None if i % 17 == 0 else float(rnd.randint(0, 400)) / 2
        w = float(rnd.randint(1, 5))
        rows.append((g, v, w))
    rows.append(("single", 3.0, None))
    rows.append(("even", 1.0, None))
    rows.append(("even", 4.0, None))
    df = spark.createDataFrame(rows, "g string, v double, w double")
    got = {(r.g, r.field): r.median for r in
           stats.exact_medians_long(df, ["g"], ["v", "w"], blocks=4, accuracy=100, hot_group_values=3).collect()}
    plain = {(r.g, r.field): r.median for r in
             stats.exact_medians_long(df, ["g"], ["v", "w"], hot_group_values=10**9).collect()}
    assert plain == got
    want = {}
    for g in {r[0] for r in rows}:
        for idx, f in ((1, "v"), (2, "w")):
            vals = [r[idx] for r in rows if r[0] == g and r[idx] is not None]
            if vals:
                want[(g, f)] = statistics.median(vals)
    assert got == want


def test_global_median_empty_and_constant(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0)], "a double, b double")
    row = stats.global_medians(df, {"a": "m_a", "b": "m_b"}).first()
    assert row.m_a is None and row.m_b == 5.0


def test_approx_median_rank_bound(spark):
    rnd = random.Random(3)
    vals = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.global_medians(df, {"v": "m"}, exact=False).first().m
    rank = sorted(vals).index(got)
    assert abs(rank - len(vals) / 2) <= 0.01 * len(vals)


def test_modes_break_ties_to_smallest(spark):
    rows = [("p", "b"), ("p", "a"), ("p", "b"), ("p", "a"), ("q", "z"), ("q", None), (None, "y"), (None, "x"),
            ("r", None)]
    df = spark.createDataFrame(rows, "city string, kind string")
    per = {r.city: r.mode_kind for r in stats.most_frequent_by_group(df, ["city"], ["kind"]).collect()}
    assert per == {"p": "a", "q": "z", None: "x", "r": None}
    glob = stats.most_frequent_global(df, ["kind"]).first()
    assert glob.mode_kind == "a"
