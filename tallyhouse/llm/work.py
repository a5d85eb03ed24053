"""Working tables of one run, row numbers and column names that cannot clash."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.session import fresh_folder


def send_code(spark: SparkSession) -> None:
    """Give the Python workers this package, so that they can import it on any machine."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    name = f"{package.name}-code.zip"
    if not any(str(f).endswith(name) for f in context.listFiles):
        base = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / name.removesuffix(".zip")
        context.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under the shared work folder and read it back.

    The table replaces the lineage, so a lost executor costs a reread of files
    instead of the work before them, and values such as row numbers are fixed.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """`wish`, with underscores in front until no column of `df` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def identified(df: DataFrame) -> tuple[DataFrame, str]:
    """`df` with a 128-bit hash of each row's columns, and that column's name.

    Unlike a row number it is the same whenever the row is read again, so
    decisions can be joined back without a copy of the table.  Only rows that
    are equal in all columns share it: hashes pass over nulls, so where these
    stand is hashed too, and nested values are hashed as JSON.
    """
    name, values = free_name(df, "row_hash"), []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value.alias("value")), {"ignoreNullFields": "false"})
        values += [value, value.isNull()]
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)]
    return df.withColumn(name, F.unhex(F.concat(*halves))), name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The delivered table `name` in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
