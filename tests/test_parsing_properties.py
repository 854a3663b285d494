"""Parsing rules against plain-Python statements of the same rules, on many generated strings.

The strings are random and made up for the test; each batch is checked in one Spark job.
"""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
import random
import re

from pyspark.sql import functions as F

from domus.functions import dates, numbers, text

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_double(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return None if v in (float("inf"), float("-inf")) else v


def py_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    exact = decimal.Decimal(t)
    if exact != 0 and exact.adjusted() > 12:
        return None
    v = exact.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    return int(v) if -2**31 <= v < 2**31 else None


def py_price(s):
    if s is None:
        return None
    t = re.sub(r"[A-Z ,]", "", s)
    if not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return None if v in (float("inf"), float("-inf")) else v


def py_date(s):
    if s is None:
        return None
    t = s.strip(" ")

    def make(y, m, d):
        if 1 <= m <= 12 and 1 <= y <= 9999 and 1 <= d <= calendar.monthrange(y, m)[1]:
            return dt.date(y, m, d)
        return None

    if m := re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t):
        return make(int(m[1]), int(m[2]), int(m[3]))
    if m := re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", t):
        if int(m[4]) <= 23 and int(m[5]) <= 59 and int(m[6]) <= 59:
            return make(int(m[1]), int(m[2]), int(m[3]))
        return None
    if m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t):
        return make(int(m[3]), int(m[1]), int(m[2]))
    if m := re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})", t):
        if m[2].lower() in MONTHS:
            return make(int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1]))
    return None


def py_title(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t == "":
        return None
    out, start = [], True
    for ch in t.lower():
        out.append(ch.upper() if start else ch)
        start = ch in " _-"
    return "".join(out)


def _strings(rnd, alphabet, n, max_len=12):
    return [None] + ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))) for _ in range(n)]


def _check(spark, values, expr, expected_of):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(expr(F.col("s"))).collect()]
    bad = [(v, g, expected_of(v)) for v, g in zip(values, got) if g != expected_of(v)]
    assert not bad, bad[:5]


def test_numbers(spark):
    rnd = random.Random(11)
    values = _strings(rnd, "0123456789.+-eE dx", 3000)
    _check(spark, values, numbers.safe_double, py_double)
    _check(spark, values, numbers.safe_int, py_int)


def test_prices(spark):
    rnd = random.Random(12)
    values = _strings(rnd, "0123456789.,-eE KRU$ ", 3000)
    _check(spark, values, numbers.parse_price, py_price)


def test_dates(spark):
    rnd = random.Random(13)
    parts = ["2024", "2026", "1999", "0000", "02", "2", "29", "30", "31", "13", "1", "-", "/", " ", ":",
             "10", "23", "24", "59", "60", "Feb", "feb", "MAR", "Mai", "x"]
    values = [None] + ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 9))) for _ in range(3000)]
    values += [f"{rnd.randint(1, 12)}/{rnd.randint(1, 31)}/{rnd.randint(1990, 2030)}" for _ in range(500)]
    values += [f"{rnd.randint(1, 31)}-{rnd.choice(MONTHS).title()}-{rnd.randint(1990, 2030)}" for _ in range(500)]
    _check(spark, values, dates.parse_listing_date, py_date)


def test_title_case(spark):
    rnd = random.Random(14)
    values = _strings(rnd, "abcXYZ -_'éÉöÖ", 3000)
    _check(spark, values, text.normalize_title, py_title)
