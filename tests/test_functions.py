"""Scalar functions: window bounds, ISO weeks, parsing, classification and text forms."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stemflow.functions.classify import flag_as_int, reclassify, red_spray_class
from stemflow.functions.dates import (date_key, hour_start, iso_week, iso_year, lookback_lower_bound,
                                      week_aligned_range, week_thursday, working_day)
from stemflow.functions.parse import integer_text, number_text, parse_flag, source_timestamp


@pytest.mark.parametrize("run_ts,lower", [
    (datetime(2024, 1, 15, 10, 25), datetime(2024, 1, 15, 10, 0)),
    (datetime(2024, 1, 15, 10, 10), datetime(2024, 1, 15, 10, 0)),
    (datetime(2024, 1, 15, 10, 5), datetime(2024, 1, 15, 9, 0)),
    (datetime(2024, 1, 16, 0, 5), datetime(2024, 1, 15, 0, 0)),
    (datetime(2024, 1, 16, 0, 10), datetime(2024, 1, 16, 0, 0)),
    (datetime(2024, 3, 1, 0, 5), datetime(2024, 2, 29, 0, 0)),
])
def test_lookback_lower_bound(run_ts, lower):
    assert lookback_lower_bound(run_ts) == lower


def test_week_alignment():
    from datetime import timedelta
    assert week_aligned_range(datetime(2024, 1, 17, 12), datetime(2024, 1, 17, 12, 1)) == (
        date(2024, 1, 15), date(2024, 1, 21))
    assert week_aligned_range(datetime(2024, 1, 21, 23, 59, 30),
                              datetime(2024, 1, 21, 23, 59, 30) + timedelta(minutes=1)) == (
        date(2024, 1, 15), date(2024, 1, 28))
    assert week_aligned_range(datetime(2024, 1, 17, 12), datetime(2024, 1, 17, 12)
                              + timedelta(weeks=8)) == (date(2024, 1, 15), date(2024, 3, 17))
    assert week_aligned_range(datetime(2024, 12, 29, 23, 59, 30), datetime(2024, 12, 30, 0, 0, 30)) == (
        date(2024, 12, 23), date(2025, 1, 5))


def test_date_columns(spark):
    df = spark.createDataFrame(
        [(date(2024, 12, 30), datetime(2024, 1, 2, 5, 59, 1)),
         (date(2024, 1, 29), datetime(2024, 1, 2, 6, 0)),
         (date(2021, 1, 3), datetime(2024, 1, 2, 23, 59, 59)),
         (None, None)], "d date, ts timestamp_ntz")
    rows = df.select(date_key("d"), iso_year("d"), iso_week("d"), week_thursday("d"),
                     hour_start("ts"), working_day("ts")).collect()
    assert rows[0][:4] == (20241230, 2025, 1, date(2025, 1, 2))
    assert rows[1][3] == date(2024, 2, 1)
    assert rows[2][1:3] == (2020, 53)
    assert rows[0][4] == datetime(2024, 1, 2, 5, 0) and rows[0][5] == date(2024, 1, 1)
    assert rows[1][5] == date(2024, 1, 2)
    assert rows[3] == (None,) * 6


def test_source_timestamp(spark):
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-02-30", "2024-13-01", "31/02/2024", "N/A",
             "", "  ", None, "2024-1-5", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(source_timestamp("t"), parse_flag("t")).collect()]
    assert got == [(datetime(2024, 1, 5), True), (datetime(2024, 1, 5, 10, 11, 12), True),
                   (None, False), (None, False), (None, False), (None, False), (None, True),
                   (None, True), (None, True), (None, False), (datetime(2024, 2, 29, 23, 59, 59), True)]


def test_cell_numbers(spark):
    df = spark.createDataFrame([(" 12500.0 ",), ("2024",), ("NA",), ("",), (None,), ("9.5",),
                                ("NaN",), ("-Infinity",)], "t string")
    got = df.select(number_text("t"), integer_text("t")).collect()
    assert [tuple(r) for r in got] == [(12500.0, None), (2024.0, 2024), (None, None), (None, None),
                                       (None, None), (9.5, None), (None, None), (None, None)]


def test_red_spray_class(spark):
    df = spark.createDataFrame([("ROSES SPRAY", "RED"), ("ROSES", "RED"), ("ROSES", "red"), (None, None)],
                               "p string, c string")
    assert [r[0] for r in df.select(red_spray_class("p", "c")).collect()] == [
        "SPRAY", "ROJOS", "COLORES", "COLORES"]


def test_flag_as_int(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(flag_as_int("b")).collect()] == [1, 0, 0]


def test_reclassify_first_match(spark):
    df = spark.createDataFrame([
        ("PLANTA MADRE A", "PROPAG X", "g", 3, "T"),
        ("B ENRAIZAMIENTO", None, None, 3, "T"),
        ("ROSES", "PROPAG X", "g", 3, "T"),
        ("ROSES", "POTTED X", None, 3, "T"),
        ("ROSES", "ROSES", "g", 3, "T"),
        (None, None, None, None, None)], "p string, m string, g string, t long, n string")
    out = reclassify(F.col("p"), F.col("m"), F.col("g"), F.col("t"), F.col("n"))
    rows = [tuple(r) for r in df.select(*[e.alias(k) for k, e in out.items()]).collect()]
    assert rows == [("PLANTA MADRE", "g", 6, "ESQUEJES"), ("ENRAIZAMIENTO", None, 6, "ESQUEJES"),
                    ("PROPAG X", "PROPAG", 0, "PROPAGACION"), ("POTTED X", "POTTED", 0, "POTTED"),
                    ("ROSES", "g", 3, "T"), (None, None, None, None)]


def test_literals_and_parsing_ignore_the_session_zone(spark):
    from stemflow.functions.dates import wall_clock
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump an hour).
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
        row = df.select(source_timestamp("t"), wall_clock(datetime(2024, 3, 10, 2, 30))).first()
        assert row[0] == row[1] == datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
