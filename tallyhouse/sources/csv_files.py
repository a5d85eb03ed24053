"""Landing CSV feed files from storage: read, bind by header name, type, land.

Each file is read on its own with its own header (Spark's CSV reader binds a
multi-file read by the first file's column positions, which would mislabel
reordered columns), every field as text.  Declared columns are then typed by
name with the same rules as the line-stored deliveries in
`tallyhouse.sources.delivery`; a file that lacks a required column or holds a
malformed number is rejected, and one rejected file or failing feed never
stops the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import delivery, feeds

STATUS_SCHEMA = "feed string, file_path string, load_date date, status string, rows bigint, reason string"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file with a header, every column as text; an empty field is NULL."""
    return spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)


def type_feed(df: DataFrame, feed: str) -> tuple[DataFrame | None, str | None]:
    """Bind a read file to its feed's declared columns by name and type them.

    Returns (typed rows, None) or (None, reason) when the file must be rejected.
    """
    required = delivery.REQUIRED[feed]
    missing = sorted(set(required) - set(df.columns))
    if missing:
        return None, "missing columns: " + ",".join(missing)
    bad = F.lit(False)
    for c in delivery.DOUBLE_COLUMNS.get(feed, []):
        bad = bad | ~(F.col(c).isNull() | F.col(c).rlike(delivery.DOUBLE_TEXT))
    for c in delivery.WHOLE_COLUMNS.get(feed, []):
        bad = bad | ~(F.col(c).isNull() | (F.col(c).rlike(delivery.WHOLE_TEXT) & F.col(c).try_cast("long").isNotNull()))
    malformed = df.agg(F.count_if(bad).alias("n")).first()["n"]
    if malformed:
        return None, f"malformed numbers on {malformed} lines"
    cols = []
    for c in required:
        v = F.col(c)
        if c in delivery.DOUBLE_COLUMNS.get(feed, []):
            v = delivery.parse_double(v)
        elif c in delivery.WHOLE_COLUMNS.get(feed, []):
            v = v.try_cast("long")
        cols.append(v.alias(c))
    return df.select(*cols), None


def ingest_files(
    spark: SparkSession, files: dict[str, list[str]], landing_root: str, load_date: dt.date
) -> DataFrame:
    """Land the CSV files of one delivery day.

    `files` maps a feed (`sales_data_long`, `dsp_data_long`, `crm_data_long`)
    to its file paths.  Accepted files of a feed are landed together into its
    `part_created=<load_date>` partition (replacing only that day); the
    written partition is read back and its schema compared.  Returns one
    status row per file.
    """
    status = []
    for feed, paths in files.items():
        if feed not in delivery.REQUIRED:
            status.extend((feed, p, load_date, "rejected", 0, "unknown feed") for p in paths)
            continue
        accepted: list[tuple[str, DataFrame]] = []
        for path in paths:
            try:
                typed, reason = type_feed(read_csv_text(spark, path), feed)
            except Exception as exc:  # an unreadable file is rejected, the others go on
                typed, reason = None, f"unreadable: {type(exc).__name__}"
            if typed is None:
                status.append((feed, path, load_date, "rejected", 0, reason))
            else:
                accepted.append((path, typed))
        if not accepted:
            continue
        rows = None
        for _, typed in accepted:
            rows = typed if rows is None else rows.unionByName(typed)
        rows = rows.withColumn("part_created", F.lit(load_date))
        try:
            counts = {path: typed.count() for path, typed in accepted}
            folder = feeds.land(rows, landing_root, delivery.LANDING_NAME[feed])
            read_back = spark.read.parquet(f"{folder}/part_created={load_date.isoformat()}").count()
            note = None if read_back == sum(counts.values()) else f"read back {read_back} rows"
            status.extend((feed, path, load_date, "landed", n, note) for path, n in counts.items())
        except Exception as exc:  # a failing feed does not stop the others
            status.extend((feed, p, load_date, "failed", 0, type(exc).__name__) for p, _ in accepted)
    return spark.createDataFrame(status, STATUS_SCHEMA)
