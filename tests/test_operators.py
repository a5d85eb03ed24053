"""Operators against brute-force formulations on small inputs the tests build."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse.operators.joins import attach_in_force, lookback_join
from tallyhouse.operators.keyed import latest_per_key, upsert
from tallyhouse.operators.ranking import ranks_by_group, ranks_by_group_plain

from tests.frames import diff_rows


def _random_pairs(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["P1", "P2", None, "P3"])
        t = None if rnd.random() < 0.2 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((g, t, d, rnd.random()))
    return spark.createDataFrame(rows, "g string, t timestamp_ntz, d date, v double")


def test_bucketed_ranks_equal_window_ranks(spark):
    df = _random_pairs(spark)
    a = ranks_by_group(df, "g", "t", "d", "first", "last").collect()
    b = ranks_by_group_plain(df, "g", "t", "d", "first", "last").collect()
    cols = ["g", "t", "d", "v", "first", "last"]
    assert diff_rows([tuple(r[c] for c in cols) for r in a], [tuple(r[c] for c in cols) for r in b]) == []


def test_lookback_join_equals_condition_join(spark):
    rnd = random.Random(3)
    sales = spark.createDataFrame(
        [(f"S{i}", rnd.choice(["P1", "P2", None]), dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 40)))
         for i in range(300)],
        "sid string, product_id string, day date",
    )
    ads = spark.createDataFrame(
        [(f"A{i}", rnd.choice(["P1", "P2", None]),
          None if i % 17 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 40 * 24)))
         for i in range(200)]
        # edge cases: exactly at midnight 7 days before, one second too early, after midnight
        + [("E1", "P1", dt.datetime(2024, 1, 3)), ("E2", "P1", dt.datetime(2024, 1, 2, 23, 59, 59)),
           ("E3", "P1", dt.datetime(2024, 1, 10, 9, 0))],
        "aid string, product_id string, t timestamp_ntz",
    )
    for days in (1, 7, 30):
        got = lookback_join(sales, ads, "day", "t", ["product_id"], days=days).select("sid", "aid").collect()
        s, a = sales.alias("s"), ads.alias("a")
        midnight = F.col("s.day").cast("timestamp_ntz")
        cond = (F.col("s.product_id") == F.col("a.product_id")) & (F.col("a.t") <= midnight) & (
            midnight <= F.col("a.t") + F.make_dt_interval(F.lit(days)))
        want = s.join(a, cond, "left").select("s.sid", "a.aid").collect()
        assert diff_rows([tuple(r) for r in got], [tuple(r) for r in want]) == []


def test_latest_per_key_tie_break_and_null_key(spark):
    df = spark.createDataFrame(
        [("K", 1, "a", None), ("K", 1, "b", 1.0), ("K", 0, "z", 9.0), (None, 1, "x", 2.0), (None, 1, "y", 1.0),
         ("N", 1, "a", 1.0), ("N", 1, "a", float("nan"))],
        "k string, ts int, p string, r double",
    )
    got = {(r["k"], r["p"], r["r"] if r["r"] == r["r"] else "nan")
           for r in latest_per_key(df, ["k"], ["ts", "p", "r"]).collect()}
    assert got == {("K", "b", 1.0), (None, "y", 1.0), ("N", "a", "nan")}


def test_upsert_replaces_adds_and_keeps(spark):
    target = spark.createDataFrame([("A", 1), ("B", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("B", 2), ("C", 2), (None, 2)], "k string, v int")
    got = sorted(upsert(target, batch, ["k"]).collect(), key=lambda r: (r["k"] or "", r["v"]))
    assert [tuple(r) for r in got] == [(None, 1), (None, 2), ("A", 1), ("B", 2), ("C", 2)]


def test_stint_in_force_picks_latest_start(spark):
    stints = spark.createDataFrame(
        [("R1", dt.date(2020, 1, 1), dt.date(2022, 12, 31), "T1"),
         ("R1", dt.date(2022, 6, 1), None, "T2"),
         ("R2", dt.date(2021, 1, 1), dt.date(2020, 1, 1), "T3"),  # ends before it starts: never in force
         ("R3", dt.date(2021, 1, 1), dt.date(2021, 1, 31), "T4")],
        "rep string, start date, end date, team string",
    )
    facts = spark.createDataFrame(
        [("s1", "R1", dt.date(2021, 1, 1)), ("s2", "R1", dt.date(2022, 7, 1)), ("s3", "R1", dt.date(2019, 1, 1)),
         ("s4", "R2", dt.date(2021, 6, 1)), ("s5", None, dt.date(2021, 6, 1)), ("s6", "R3", dt.date(2021, 1, 31)),
         ("s7", "R3", dt.date(2021, 2, 1))],
        "sid string, rep string, day date",
    )
    got = {r["sid"]: r["team"] for r in attach_in_force(facts, "rep", "day", stints, "rep", "start", "end",
                                                        ["team"]).collect()}
    assert got == {"s1": "T1", "s2": "T2", "s3": None, "s4": None, "s5": None, "s6": "T4", "s7": None}


def test_plain_rank_window_agrees_with_bucketed_on_ties(spark):
    rows = [("P", dt.datetime(2024, 1, 1), dt.date(2024, 1, 2))] * 3 + [("P", None, dt.date(2024, 1, 1))] * 2
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, d date")
    got = sorted((r["first"], r["last"]) for r in ranks_by_group(df, "g", "t", "d", "first", "last").collect())
    assert got == [(1, 1), (1, 1), (1, 1), (4, 4), (4, 4)]
