"""Every kind of data-quality check passes on clean rows and fails on bad ones.

The rows are made up for the test.
"""

import datetime as dt

from tallyhouse.operators.quality import DECLARED, Check, run_checks


def _report(spark, df, checks):
    return {(r["column_name"], r["check_name"]): r["failures"] for r in run_checks(spark, df, checks).collect()}


def test_each_check_kind_detects_bad_rows(spark):
    df = spark.createDataFrame(
        [("A", "x", 0.5, 12.0, dt.date(2025, 1, 1), 1),
         ("A", "x", 1.5, 12.5, dt.date(2025, 1, 1), 2),
         ("B", None, -0.1, 100.0, dt.date(2025, 1, 2), 3),
         (None, "y", None, None, None, 4),
         (None, "y", 0.0, -100.0, dt.date(2025, 1, 3), 5)],
        "id string, name string, ctr double, growth double, day date, n int",
    )
    checks = [
        Check("t", "name", "not_null"),
        Check("t", "id", "unique"),
        Check("t", "id,name", "unique_combination"),
        Check("t", "ctr", "between", (0, 1)),
        Check("t", "growth", "accepted_values", (-100, 99)),
        Check("t", "day", "of_type", "date"),
        Check("t", "n", "of_type", "integer"),
        Check("t", "ctr", "of_type", "timestamp"),
    ]
    got = _report(spark, df, checks)
    assert got[("name", "not_null")] == 1
    assert got[("id", "unique")] == 1  # 'A' repeats; NULL ids are not counted
    assert got[("id,name", "unique_combination")] == 1  # (A, x); combinations with NULL are not counted
    assert got[("ctr", "between")] == 2  # 1.5 and -0.1; NULL passes
    assert got[("growth", "accepted_values")] == 2  # 12.5 and 100.0 are outside the integers -100..99
    assert got[("day", "of_type")] == 0
    assert got[("ctr", "of_type")] == 1  # a double column is not a timestamp
    assert got[("n", "of_type")] == 0


def test_declared_checks_count():
    assert sum(len(c) for c in DECLARED.values()) == 79
    assert len(DECLARED) == 14


def test_type_checks_see_the_types_in_the_files(spark, tmp_path):
    day, count = Check("t", "day", "of_type", "date"), Check("t", "n", "of_type", "integer")
    good = spark.sql("select date'2025-01-01' as day, 1 as n")
    good.write.parquet(str(tmp_path / "t"))

    def failures():
        table = spark.read.schema(good.schema).parquet(str(tmp_path / "t"))
        return [r["failures"] for r in run_checks(spark, table, [day, count], stored=True).collect()]

    assert failures() == [0, 0]
    spark.sql("select date'2025-01-02' as day, 2L as n").write.mode("append").parquet(str(tmp_path / "t"))
    assert failures() == [0, 1]
