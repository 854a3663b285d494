"""Line breaks around values, Windows line ends, and snapshots without rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from domus.functions import dates, numbers
from domus.sources.tables import read_snapshot, write_snapshot


@pytest.mark.parametrize("parse, value", [
    (numbers.safe_double, "85"), (numbers.safe_int, "85"), (numbers.parse_price, "250000"),
    (dates.parse_listing_date, "2026-01-05"), (dates.parse_listing_date, "1/5/2026"),
    (dates.parse_listing_date, "05-Jan-2026"), (dates.parse_listing_date, "2026-01-05 10:00:00")])
def test_a_trailing_line_break_is_not_ignored(spark, parse, value):
    frame = spark.createDataFrame([(value,), (value + "\n",)], "text string")
    clean, broken = [r[0] for r in frame.coalesce(1).select(parse(F.col("text"))).collect()]
    assert clean is not None and broken is None


def test_the_newest_snapshot_may_be_empty(spark, scratch):
    write_snapshot(spark.range(3), scratch, "t")
    write_snapshot(spark.range(0), scratch, "t")
    assert read_snapshot(spark, scratch, "t").count() == 0
