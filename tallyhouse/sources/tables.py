"""Warehouse tables on plain Parquet folders, published atomically.

* Append tables (raw, staging) hold one sub-folder per run,
  `ingestion_run=<instant in microseconds>`; a filter on that column prunes
  whole runs.  A refresh puts its batch into a new `generation=<number>`
  sub-folder; from then on only the latest generation counts.
* Replace tables (reports, lookups) hold one sub-folder per version,
  `version=<tag>`; readers take the greatest committed version.
* Keyed tables (final) are dealt into parts by a hash of their key.  A run
  writes only the parts its keys fall into, as `change=<tag>`; the table is
  the newest copy of every part since its last whole `version=<tag>`.

Marks are names too: the runs, load days and versions a table holds are read
from its folders, so a run without news starts no job.

A batch or version is first written under a hidden `_pending-*` folder, which
Spark's readers skip, and becomes visible by a single folder rename once the
write job has finished.  A job that dies half-way therefore leaves nothing
visible, and marks read back from the tables never count a partial batch.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.operators.keyed import kept, upsert

RUN_COLUMN = "ingestion_run"
DAY_COLUMN = "part_created"
PART_COLUMN = "part"
#: A batch of at most this many rows sends its keys to every task, so the rows it leaves alone are written where they are read.
FEW_ROWS = 500_000


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _named(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Folders under `path` whose names match the glob `pattern`, as paths relative to it."""
    fs, p = _fs(spark, path)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(p, pattern)) if fs.exists(p) else None
    depth = pattern.count("/") + 1
    return sorted("/".join(s.getPath().toString().split("/")[-depth:]) for s in found or [])


def _publish(spark: SparkSession, df: DataFrame, path: str, name: str, inner: str = "", by: Sequence[str] = ()) -> str:
    pending = f"{path.rstrip('/')}/_pending-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(f"{pending}/{inner}".rstrip("/"))
    fs, src = _fs(spark, pending)
    dst = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
    if fs.exists(dst):
        raise FileExistsError(f"{path}/{name} is already published")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {pending} as {name}")
    return f"{path.rstrip('/')}/{name}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under `path`."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def micros(instant: dt.datetime) -> int:
    return int(instant.timestamp() * 1_000_000)


def _generations(spark: SparkSession, path: str) -> list[str]:
    return sorted(c for c in _children(spark, path) if c.startswith("generation="))


def _batches(spark: SparkSession, path: str) -> str:
    """The folder with an append table's batches: its latest generation, or the table's own before any refresh."""
    return "/".join([path.rstrip("/"), *_generations(spark, path)[-1:]])


def replace_batches(spark: SparkSession, df: DataFrame, path: str, instant: dt.datetime, by: Sequence[str] = ()) -> bool:
    """Make `df` the only batch of an append table, as that of the run at `instant`."""
    number = len(_generations(spark, path)) + 1
    _publish(spark, df, path, f"generation={number:06d}", inner=f"{RUN_COLUMN}={micros(instant)}", by=by)
    return True


def append_batch(spark: SparkSession, df: DataFrame, path: str, instant: dt.datetime, by: Sequence[str] = ()) -> bool:
    """Append `df`, in folders by the columns `by`, as the batch of the run at `instant`; False when that run's batch is already there."""
    name, path = f"{RUN_COLUMN}={micros(instant)}", _batches(spark, path)
    if name in _children(spark, path):
        return False
    _publish(spark, df, path, name, by=by)
    return True


def append_runs(spark: SparkSession, df: DataFrame, path: str, by: Sequence[str] = ()) -> int:
    """Append several runs at once: `df` carries each row's run instant in
    `ingestion_run` (epoch microseconds).  One write job produces every run's
    folder; each folder is then published on its own, skipping runs the table
    already holds.  Returns the number of runs published."""
    path = _batches(spark, path)
    pending = f"{path.rstrip('/')}/_pending-{uuid.uuid4().hex}"
    # contiguous slices of one or two runs per task: few files per run, and a
    # run much larger than the others is split by the row hash
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    df.repartitionByRange(n, F.col(RUN_COLUMN), spread).write.mode("errorifexists").partitionBy(
        RUN_COLUMN, *by).parquet(pending)
    fs, _ = _fs(spark, path)
    have = set(_children(spark, path))
    published = 0
    for name in sorted(_children(spark, pending)):
        if not name.startswith(f"{RUN_COLUMN}=") or name in have:
            continue
        src = spark._jvm.org.apache.hadoop.fs.Path(f"{pending}/{name}")
        dst = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
        if not fs.rename(src, dst):
            raise OSError(f"could not publish {name} in {path}")
        published += 1
    return published


def runs(spark: SparkSession, path: str, after: int | None = None) -> list[int]:
    """Instants (epoch microseconds) of the runs an append table holds, only those after `after` if given."""
    held = sorted(int(name.split("=")[1]) for name in _named(spark, _batches(spark, path), f"{RUN_COLUMN}=*"))
    return [run for run in held if after is None or run > after]


def last_run(spark: SparkSession, path: str) -> int | None:
    return max(runs(spark, path), default=None)


def days(spark: SparkSession, path: str, run: int | None = None) -> list[dt.date]:
    """Load days in an append table written by day, of all runs or of one."""
    names = _named(spark, _batches(spark, path), f"{RUN_COLUMN}={'*' if run is None else run}/{DAY_COLUMN}=[0-9]*")
    return sorted({dt.date.fromisoformat(name.rpartition("=")[2]) for name in names})


def read_appended(
    spark: SparkSession, path: str, schema: StructType, after: int | None = None, before: int | None = None,
) -> DataFrame:
    """All committed batches of an append table (only runs after the instant `after` and before the instant
    `before`, in epoch microseconds, if given; no other run's folder is then looked at)."""
    held, path = [run for run in runs(spark, path, after) if before is None or run < before], _batches(spark, path)
    if not held:
        return spark.createDataFrame([], schema)
    with_run = StructType(list(schema.fields) + [StructField(RUN_COLUMN, LongType())])
    folders = [path] if after is None and before is None else [f"{path}/{RUN_COLUMN}={run}" for run in held]
    return spark.read.schema(with_run).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(c.split("=", 1)[1] for c in _children(spark, path) if c.startswith("version="))


def replace_table(spark: SparkSession, df: DataFrame, path: str, tag: str) -> str:
    """Publish `df` as a new version of a replace table; it becomes current once complete."""
    return _publish(spark, df, path, f"version={tag}")


def replace_once(spark: SparkSession, df: DataFrame, path: str, tag: str) -> bool:
    """Publish version `tag` unless it already exists (for re-executed steps)."""
    if tag in versions(spark, path):
        return False
    replace_table(spark, df, path, tag)
    return True


def read_current(spark: SparkSession, path: str, schema: StructType, before: str | None = None) -> DataFrame | None:
    """The current (greatest) version of a replace table, or None before the first.

    With `before`, the greatest version older than that tag: the state a step
    that publishes `before` started from, even when it is re-executed.
    """
    v = [t for t in versions(spark, path) if before is None or t < before]
    if not v:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/version={v[-1]}")


def next_tag(spark: SparkSession, path: str, instant: dt.datetime) -> str:
    """The first free version name of a replace table for the run at `instant`."""
    used = [t for t in versions(spark, path) if t.startswith(f"{micros(instant):020d}-")]
    return version_tag(instant, len(used))


def version_tag(instant: dt.datetime, step: int = 0) -> str:
    """Sortable version name: run instant, then a step number within the run."""
    return f"{micros(instant):020d}-{step:04d}"


# ---------------------------------------------------------------- keyed tables


def tags(spark: SparkSession, path: str) -> list[str]:
    """Version names a keyed table holds, oldest first: whole versions and changes."""
    return sorted(name.split("=")[1] for kind in ("version", "change") for name in _named(spark, path, f"{kind}=*"))


def last_instant(spark: SparkSession, path: str) -> int | None:
    """Instant (epoch microseconds) of the last run that reached a keyed table."""
    held = tags(spark, path)
    return int(held[-1].split("-")[0]) if held else None


def parts(spark: SparkSession, path: str, before: str | None = None) -> dict[str, str]:
    """The folder with the newest copy of each part of a keyed table; with `before`, as of the versions older than that tag."""
    whole = [name.split("=")[1] for name in _named(spark, path, "version=*")]
    first = max((tag for tag in whole if before is None or tag < before), default="")
    newest = {}
    for folder in sorted(_named(spark, path, f"*=*/{PART_COLUMN}=*"), key=lambda name: name.split("=")[1]):
        version, part = folder.split("/")
        tag = version.split("=")[1]
        if tag >= first and (before is None or tag < before):
            newest[part] = f"{path.rstrip('/')}/{folder}"
    return newest


def read_keyed(spark: SparkSession, path: str, schema: StructType, before: str | None = None) -> DataFrame:
    """The current rows of a keyed table, or those before the version `before`; empty before the first version."""
    folders = parts(spark, path, before).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _gathered(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """`df` with each row's part: rebalancing gathers a part's rows in few files and splits a part too large for one task."""
    return df.withColumn(PART_COLUMN, _part(keys, count)).hint("rebalance", F.col(PART_COLUMN))


def _part(keys: Sequence[str], count: int) -> Column:
    return F.concat_ws("of", F.pmod(F.xxhash64(*keys), F.lit(count)).cast("string"), F.lit(str(count)))


def replace_keyed(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str], tag: str, count: int = 32) -> None:
    """Publish `df` as a whole new version of a keyed table in `count` parts."""
    _publish(spark, _gathered(df, keys, count), path, f"version={tag}", by=[PART_COLUMN])


def upsert_keyed(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType, keys: Sequence[str], tag: str, count: int = 32,
    named: DataFrame | None = None,
) -> bool:
    """Replace the rows of the batch's keys and add the new ones, as version `tag`; False when that version exists.

    Only parts that hold a key of the batch are read and written; all others
    keep their files.  A batch without rows changes no part but moves the mark.
    The rows a small batch leaves alone are not shuffled: their files are dealt into parts already.
    The number of parts is that of the last whole version, `count` for a new table.
    `named` may hold the batch's keys, repeated or not, where they are cheaper to read than the batch.
    """
    if tag in tags(spark, path):
        return False
    held, old, rows = parts(spark, path, before=tag), [], {}
    named = batch if named is None else named
    if held:
        count = int(next(iter(held)).rpartition("of")[2])
        rows = dict(map(tuple, named.groupBy(_part(keys, count)).count().collect()))  # at most `count`
        old = [folder for part, folder in held.items() if part.partition("=")[2] in rows]
    target = spark.read.schema(schema).parquet(*old) if old else None
    if old and sum(rows.values()) <= FEW_ROWS:
        left = kept(target, F.broadcast(named.select(*keys)), keys).withColumn(PART_COLUMN, _part(keys, count))
        table = left.unionByName(_gathered(batch.select(*schema.fieldNames()), keys, count))
    else:
        table = _gathered(upsert(target, batch, keys, named) if old else batch.select(*schema.fieldNames()), keys, count)
    _publish(spark, table, path, f"change={tag}", by=[PART_COLUMN])
    return True
