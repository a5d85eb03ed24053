"""Landing real CSV files: header binding by name, rejection, per-day partitions.

The file contents are made up for the test.
"""

import datetime as dt
import os
import tempfile

from tallyhouse.sources.csv_files import ingest_files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_ingest_binds_by_name_and_rejects_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    good = _write(folder, "sales_a.csv", "revenue,transaction_id,date,product_id,rep_id,extra\r\n"
                                         "12.5,T1,2025-01-01,P1,R1,x\r\n-3,T2,2025-01-02,P2,,y\r\n")
    ordered = _write(folder, "sales_b.csv", "transaction_id,product_id,rep_id,date,revenue\n"
                                            "T3,P3,R3,2025-01-03,\"1e2\"\n")
    bad = _write(folder, "sales_c.csv", "transaction_id,product_id,rep_id,date,revenue\nT4,P4,R4,2025-01-04,abc\n")
    missing = _write(folder, "ads_a.csv", "ad_id,brand,timestamp,impressions,clicks\nA1,b,2025-01-01,1,1\n")
    root = os.path.join(folder, "landing")
    day = dt.date(2025, 4, 1)
    status = {r["file_path"]: r for r in ingest_files(
        spark, {"sales_data_long": [good, ordered, bad], "dsp_data_long": [missing]}, root, day).collect()}
    assert status[good]["status"] == "landed" and status[good]["rows"] == 2
    assert status[ordered]["status"] == "landed"
    assert status[bad]["status"] == "rejected"
    assert status[missing]["status"] == "rejected" and "product_id" in status[missing]["reason"]
    landed = {r["transaction_id"]: r for r in spark.read.parquet(os.path.join(root, "sales_feed")).collect()}
    assert set(landed) == {"T1", "T2", "T3"}
    assert landed["T1"]["revenue"] == 12.5 and landed["T2"]["rep_id"] is None and landed["T3"]["revenue"] == 100.0
    assert landed["T1"]["part_created"] == day
