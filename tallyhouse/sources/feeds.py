"""Reading the delivered feed tables and the landing zone.

The landing zone holds each feed as Parquet partitioned by load day
(`<root>/<feed>/part_created=YYYY-MM-DD/`).  Reading it derives
`part_created` from the directory and the landed file of every row from the
file metadata; filters on `part_created` prune whole directories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALES_FEED = "sales_feed"
DSP_FEED = "dsp_feed"
CRM_FEED = "crm_feed"
BRAND_SEED = "brand_seed"
FEED_FILES = "feed_files"
FEEDS = (SALES_FEED, DSP_FEED, CRM_FEED)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered table `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the path of the file each row was read from as `filename`."""
    return df.withColumn("filename", F.col("_metadata.file_path"))


def read_feed_as_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered feed table read as the landing zone, with each row's file."""
    return with_source_file(read_table(spark, folder, name))


def read_feed_unnamed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered feed table as `read_feed_as_landed` gives it, but with NULL for each row's file.

    For results that don't show files.  The file only decides between versions
    that are equal otherwise, and its long name would be most of every row sorted.
    """
    return read_table(spark, folder, name).withColumn("filename", F.lit(None).cast("string"))


def land(df: DataFrame, landing_root: str, feed: str, files_per_write: int | None = None) -> str:
    """Write landed rows into one Parquet partition per load day.

    Rows are range-partitioned on (load day, row hash) first: each task then
    holds a contiguous slice of one or two days and writes one file per day,
    and a day far larger than the others (the first load) is split over as
    many tasks as its size calls for.  The hash is computed from the row, so a
    retried task gets the same rows.  Dynamic partition overwrite replaces only
    the load days present in `df`, so a same-day rerun replaces that day and
    leaves the others alone.  Returns the feed's landing folder.
    """
    path = f"{landing_root.rstrip('/')}/{feed}"
    n = files_per_write or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        df.repartitionByRange(n, F.col("part_created"), spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part_created")
        .parquet(path)
    )
    return path


def land_empty(rows: DataFrame, feed_path: str, day: dt.date) -> None:
    """Make a load day's partition one file without rows, with the columns of `rows`."""
    columns = rows.drop("part_created").schema
    rows.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(partition_path(feed_path, day))


def partition_path(feed_path: str, day: dt.date) -> str:
    return f"{feed_path.rstrip('/')}/part_created={day.isoformat()}"


def landed_days(spark: SparkSession, feed_path: str) -> list[dt.date]:
    """Load days in a feed's landing folder, by the names of its partitions."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(feed_path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        spark._jvm.org.apache.hadoop.fs.Path(folder, "part_created=[0-9]*"))
    return sorted(dt.date.fromisoformat(s.getPath().getName().split("=")[1]) for s in found or [])


def scan_landing(spark: SparkSession, feed_path: str, *paths: str | None) -> DataFrame:
    """Read a feed's landing folder (or chosen sub-paths of it) with `filename`.

    `basePath` keeps `part_created` when single partitions or files are read.
    """
    reader = spark.read.option("basePath", feed_path)
    return with_source_file(reader.parquet(*([p for p in paths if p] or [feed_path])))
