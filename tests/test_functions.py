"""Scalar parsing and standardisation rules on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domus.functions import dates, keys, metrics, numbers, text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers_beyond_the_int_range_stay_numbers(spark):
    assert one_col(spark, ["99999999999", "-2.5", "2.5", "1e400", "0e400", "x", None], numbers.safe_whole) == [
        99999999999.0, -3.0, 3.0, None, 0.0, None, None]


def test_plain_decimals(spark):
    vals = ["72.5", " 85 ", "2.0", "2.5", "-2.5", "n/a", "1e2", "nan", "inf", "12d", "three", "12.", ".5",
            "1E400", "0x1p3", "2,5", "", None, "\t3"]
    assert one_col(spark, vals, numbers.safe_double) == [
        72.5, 85.0, 2.0, 2.5, -2.5, None, 100.0, None, None, None, None, 12.0, 0.5, None, None, None, None,
        None, None]
    assert one_col(spark, vals, numbers.safe_int) == [
        73, 85, 2, 3, -3, None, 100, None, None, None, None, 12, 1, None, None, None, None, None, None]


def test_int_range(spark):
    assert one_col(spark, ["2147483647", "2147483648", "-2147483648", "99999999999"], numbers.safe_int) == [
        2147483647, None, -2147483648, None]


def test_price_forms(spark):
    vals = ["250000", "250000 EUR", "EUR 250000", "250,000", "250000.50", "$250000", "250K", "2.5E5",
            "250000 eur", "250.000,00", "250 000", "0", "-1", "on request", "", None, "€300000"]
    assert one_col(spark, vals, numbers.parse_price) == [
        250000.0, 250000.0, 250000.0, 250000.0, 250000.5, None, 250.0, 2.55, None, 250.0, 250000.0, 0.0,
        -1.0, None, None, None, None]
    assert one_col(spark, vals, numbers.parse_price_symbols) == [
        250000.0, 250000.0, 250000.0, 250000.0, 250000.5, 250000.0, 250.0, 2.55, None, 250.0, 250000.0,
        0.0, -1.0, None, None, None, 300000.0]


def test_dates(spark):
    vals = ["2024-03-04", "2024-3-4", " 2024-03-04 10:30:00 ", "2024-03-04 24:00:00", "2024-03-04 10:60:00",
            "03/04/2024", "3/4/2024", "04-Mar-2024", "4-MAR-2024", "2026-02-30", "2024-02-29", "2023-02-29",
            "31/12/2025", "2025", "0000-00-00", "soon", "", None, "2024-03-04 junk", "2030-01-01",
            "04-Mai-2024", "20240-01-01"]
    d = dt.date
    assert one_col(spark, vals, dates.parse_listing_date) == [
        d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4), None, None, d(2024, 3, 4), d(2024, 3, 4), d(2024, 3, 4),
        d(2024, 3, 4), None, d(2024, 2, 29), None, None, None, None, None, None, None, None, d(2030, 1, 1),
        None, None]


def test_title_case_and_blanks(spark):
    vals = [" saint-lune ", "PORT-D'AMBRE", "", "   ", None, "a__b c", "ÉCOLE-élan", "\tx"]
    assert one_col(spark, vals, text.normalize_title) == [
        "Saint-Lune", "Port-D'ambre", None, None, None, "A__B C", "École-Élan", "\tx"]


def test_property_type_and_parking(spark):
    assert one_col(spark, [" APT ", "Apartment", "apts", "", None], text.normalize_property_type) == [
        "apartment", "apartment", "apts", None, None]
    assert one_col(spark, ["yes", " TRUE ", "1", "No", "false", "0", "maybe", None, ""], text.normalize_yes_no) == [
        "YES", "YES", "YES", "NO", "NO", "NO", None, None, None]


def test_surrogate_keys_tell_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", "b", None), ("ab", "", None),
                                ("a", "b", "")], "x string, y string, z string")
    got = [r[0] for r in df.select(keys.surrogate_key("x", "y", "z")).collect()]
    assert got[1] == got[2]
    assert len({got[0], got[1], got[3], got[4]}) == 4


@pytest.mark.parametrize("price,label", [(99999.99, "BUDGET"), (100000, "MID"), (299999, "MID"),
                                         (300000, "PREMIUM"), (600000, "LUXURY"), (599999.5, "PREMIUM")])
def test_price_segment_bounds(spark, price, label):
    df = spark.createDataFrame([(float(price),)], "p double")
    assert df.select(metrics.price_segment("p")).first()[0] == label


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 5),), (dt.date(2026, 7, 4),), (dt.date(2026, 7, 1),)], "d date")
    rows = df.select(dates.date_key("d"), dates.day_of_week_sunday0("d"), dates.is_weekend("d"),
                     dates.month_name("d"), dates.day_name("d")).collect()
    assert [tuple(r) for r in rows] == [(20260705, 0, True, "Jul", "Sun"), (20260704, 6, True, "Jul", "Sat"),
                                        (20260701, 3, False, "Jul", "Wed")]


def test_price_per_m2_rounding(spark):
    df = spark.createDataFrame([(600000.0, 72.5), (1.0, 0.0), (None, 10.0), (100.0, 8.0), (1.0, 3.0)],
                               "p double, s double")
    got = [r[0] for r in df.select(metrics.price_per_m2("p", "s")).collect()]
    assert got == [8275.86, None, None, 12.5, 0.33]
