"""CSV deliveries stored line by line: header binding, quoting, rejection rules.

All file contents below are made up for the test.
"""

import datetime as dt
import math

from tallyhouse import jobs
from tallyhouse.sources import feeds

DAY = dt.date(2025, 4, 1)


def _files(spark, files):
    rows = []
    for path, feed, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((path, feed, DAY, i, line))
    return spark.createDataFrame(rows, "file_path string, feed string, load_date date, line_number bigint, line string")


def test_failing_feed_leaves_the_others_landed(spark, tmp_path, monkeypatch):
    _files(spark, [
        ("s.csv", "sales_data_long", ["transaction_id,product_id,rep_id,date,revenue", "T1,P1,R1,2025-01-01,1"]),
        ("a.csv", "dsp_data_long", ["ad_id,brand,product_id,timestamp,impressions,clicks", "A1,b,P1,2025-01-01 00:00:00,1,0"]),
        ("h.csv", "crm_data_long", ["rep_id,rep_name,team,region,start_date,end_date"]),
    ]).write.parquet(str(tmp_path / "feed_files.parquet"))
    land = feeds.land

    def failing(rows, root, name):
        if name == feeds.DSP_FEED:
            raise OSError("no space left")
        return land(rows, root, name)

    monkeypatch.setattr(feeds, "land", failing)
    status = {r["file_path"]: (r["status"], r["rows"], r["reason"]) for r in jobs.land_feed_files(spark, str(tmp_path)).collect()}
    assert status == {
        "s.csv": ("landed", 1, None), "a.csv": ("rejected", 0, "landing failed: no space left"), "h.csv": ("landed", 0, None)}


def test_a_day_of_headers_only_has_a_partition_and_replaces_earlier_rows(spark, tmp_path):
    header = "transaction_id,product_id,rep_id,date,revenue"
    for name, lines in (("first", [header, "T1,P1,R1,2025-01-01,1"]), ("second", [header])):
        _files(spark, [("s.csv", "sales_data_long", lines)]).write.parquet(str(tmp_path / name / "feed_files.parquet"))
    report = jobs.landing_schema_verify(spark, str(tmp_path / "second")).collect()
    assert [tuple(r) for r in report] == [("sales_data_long", DAY, 0, True)]
    root = str(tmp_path / "landing")
    for name, count in (("first", 1), ("second", 0)):
        jobs._land_deliveries(spark, str(tmp_path / name), root)
        assert spark.read.parquet(f"{root}/sales_feed").count() == count
