"""Tolerant parsing, narrowing casts and report formulas on hand-made odd values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    click_through_rate,
    default_if_blank,
    growth_pct,
    to_float32,
    to_int32,
    try_date,
    try_timestamp_ntz,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_try_date_shapes(spark):
    cases = {
        "2024-03-05": dt.date(2024, 3, 5),
        " 2024-03-05 ": dt.date(2024, 3, 5),
        "2024/03/05": dt.date(2024, 3, 5),
        "2024-03-05 00:00:00": dt.date(2024, 3, 5),
        "2024-03-05T14:05:09": dt.date(2024, 3, 5),
        "05.03.2024": None,
        "05/03/2024": None,
        "2023-02-30": None,
        "2024-13-01": None,
        "2024-03-05 25:00:00": None,
        "2024-03": None,
        "2024": None,
        "not-a-date": None,
        "N/A": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, try_date, text, "v string") == want, text


def test_try_timestamp_shapes(spark):
    cases = {
        "2024-03-05 14:05:09": dt.datetime(2024, 3, 5, 14, 5, 9),
        "2024-03-05T14:05:09": dt.datetime(2024, 3, 5, 14, 5, 9),
        "2024-03-05": dt.datetime(2024, 3, 5),
        "2024-03-05 14:05:09.123456": dt.datetime(2024, 3, 5, 14, 5, 9, 123456),
        "2024-03-05 14:05:09+02:00": dt.datetime(2024, 3, 5, 14, 5, 9),
        "2024/03/05 14:05:09": dt.datetime(2024, 3, 5, 14, 5, 9),
        "14:05:09": None,
        "not-a-time": None,
        "NULL": None,
        "2024-02-30 10:00:00": None,
        "": None,
    }
    for text, want in cases.items():
        assert _one(spark, try_timestamp_ntz, text, "v string") == want, text


def test_float32_narrowing(spark):
    assert _one(spark, to_float32, 1e39, "v double") is None
    assert _one(spark, to_float32, -1e39, "v double") is None
    assert math.isnan(_one(spark, to_float32, float("nan"), "v double"))
    assert _one(spark, to_float32, float("inf"), "v double") == float("inf")
    assert _one(spark, to_float32, 104997.88, "v double") == 104997.8828125
    assert _one(spark, to_float32, None, "v double") is None


def test_int32_narrowing(spark):
    assert _one(spark, to_int32, 3_000_000_000, "v bigint") is None
    assert _one(spark, to_int32, -1, "v bigint") == -1


def test_click_through_rate(spark):
    df = spark.createDataFrame([(5, 0), (None, 10), (3, None), (30, 10), (1, -1)], "c int, i int")
    got = [r["r"] for r in df.select(click_through_rate("c", "i").alias("r")).collect()]
    assert got == [0.0, 0.0, 0.0, 3.0, -1.0]


def test_growth_rounding_and_guards(spark):
    df = spark.createDataFrame(
        [(150.0, 100.0), (1.0, None), (5.0, 0.0), (100.0, -50.0), (100.0 * 1.00005, 100.0), (1.5, 1.0)],
        "t double, p double",
    )
    got = [r["r"] for r in df.select(growth_pct("t", "p").alias("r")).collect()]
    assert got[0] == 50.0
    assert got[1] is None and got[2] is None
    assert got[3] == -300.0
    assert got[4] == 0.01
    assert got[5] == 50.0


def test_default_if_blank(spark):
    df = spark.createDataFrame([("East",), ("",), (None,), ("  ",)], "v string")
    got = [r["r"] for r in df.select(default_if_blank("v").alias("r")).collect()]
    assert got == ["East", "Unknown", "Unknown", "  "]
