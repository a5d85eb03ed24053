"""The stored warehouse: landing zone, raw/staging/final tables and reports.

`Warehouse` runs the pipeline against Parquet tables under one root folder:

* `run(instant, up_to)` is one scheduled incremental run.  Each layer reads
  only what is newer than the mark held by its own target (raw: the largest
  landed day; staging and final: the last run that reached it), so a run that
  stopped half-way is completed by simply running again.  Marks are read from
  folder names, and a run without news starts no job.
* `full_refresh(instant)` replaces every table with one built from the whole
  landing zone in one batch, checking each before its dependants are built.
* `backfill(path, instant)` replays chosen landed files through every layer
  regardless of the raw mark.

Batches and versions are published atomically (see `tallyhouse.sources.tables`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.operators import quality
from tallyhouse.plans import editions, layers, replay, reports
from tallyhouse.sources import feeds, tables


class RunStopped(RuntimeError):
    """Raised by the stop hook to model a run that dies after a given write."""


class StaleRunError(ValueError):
    """A run instant older than what the warehouse already holds."""


_TYPES = {
    "string": StringType(), "double": DoubleType(), "float": FloatType(), "bigint": LongType(),
    "int": IntegerType(), "date": DateType(), "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """Schema from 'name type, name type, ...' with the flat types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)


RAW_SCHEMAS = {
    "sales": _schema("transaction_id string, product_id string, rep_id string, date string, revenue double, "
                     "filename string, part_created date, ingestion_timestamp timestamp"),
    "ads": _schema("ad_id string, brand string, product_id string, timestamp string, impressions bigint, "
                   "clicks bigint, filename string, part_created date, ingestion_timestamp timestamp"),
    "reps": _schema("rep_id string, rep_name string, team string, region string, start_date string, "
                    "end_date string, filename string, part_created date, ingestion_timestamp timestamp"),
}
STAGING_SCHEMAS = {
    "sales": _schema("sales_transaction_id string, product_id string, sales_representative_id string, "
                     "sales_transaction_date date, revenue_per_sales float, source_filename string, "
                     "ingestion_timestamp timestamp, part_created date"),
    "ads": _schema("advertisement_id string, brand string, product_id string, advertisement_timestamp timestamp_ntz, "
                   "advertisment_impression int, user_clicks_on_ad int, source_filename string, "
                   "ingestion_timestamp timestamp, part_created date"),
    "reps": _schema("sales_representative_id string, sales_representative_name string, "
                    "sales_representative_team string, sales_representative_region string, "
                    "sales_rep_start_date date, sales_rep_end_date date, source_filename string, "
                    "ingestion_timestamp timestamp, part_created date"),
}
FINAL_SCHEMAS = {
    "sales": _schema("sales_transaction_id string, product_id string, sales_representative_id string, "
                     "sales_transaction_date date, sales_year bigint, sales_month bigint, revenue_per_sales float, "
                     "source_filename string, ingestion_timestamp timestamp, part_created date"),
    "ads": _schema("advertisement_id string, brand string, product_id string, advertisement_timestamp timestamp_ntz, "
                   "advertisment_impression int, user_clicks_on_ad int, click_through_rate double, "
                   "source_filename string, ingestion_timestamp timestamp, part_created date"),
    "reps": _schema("sales_representative_id string, sales_representative_name string, "
                    "sales_representative_team string, sales_representative_region string, "
                    "sales_rep_start_date date, sales_rep_end_date date, is_team_overlapping boolean, "
                    "ingestion_timestamp timestamp"),
}
REPORT_SCHEMAS = {
    "revenue_by_sales_rep_with_yoy_growth": _schema(
        "sales_representative_id string, sales_year bigint, total_revenue_by_sales_rep double, "
        "prev_year_revenue_by_sales_rep double, yoy_growth_percentage double"),
    "revenue_per_product_with_yoy_growth": _schema(
        "product_id string, sales_year bigint, total_revenue_per_product double, prev_year_revenue double, "
        "yoy_growth_percentage double"),
    "ad_impact_on_sales": _schema(
        "product_id string, sales_transaction_date date, sales_representative_id string, revenue_per_sales float, "
        "total_impressions bigint, total_clicks bigint, click_through_rate double, total_revenue double, "
        "impressions_on_sales_day bigint"),
}
SEED_SCHEMA = _schema("product_id string, brand string")
QUALITY_SCHEMA = _schema("table_name string, column_name string, check_name string, failures bigint, passed boolean")


@dataclass(frozen=True)
class Feed:
    name: str  # sales | ads | reps
    landing: str
    raw: str
    staging: str
    final: str
    delivered: list[str]
    stage: Callable[[DataFrame], DataFrame]
    finalize: Callable[..., DataFrame]
    key: list[str]


FEEDS = {
    "sales": Feed("sales", feeds.SALES_FEED, "raw_sales", "staging_sales", "final_sales", layers.SALES_COLUMNS,
                  layers.staging_sales, layers.final_sales_batch, layers.SALES_KEY),
    "ads": Feed("ads", feeds.DSP_FEED, "raw_dsp", "staging_dsp", "final_dsp", layers.ADS_COLUMNS,
                layers.staging_dsp, layers.final_dsp_batch, layers.ADS_KEY),
    "reps": Feed("reps", feeds.CRM_FEED, "raw_sales_representative", "staging_sales_representative",
                 "final_sales_representative", layers.REPS_COLUMNS, layers.staging_reps, layers.final_reps_batch,
                 layers.STINT_KEY),
}

# Tables each table is built from (the brand lookup stands alone).
DEPENDS_ON = {
    "product_brand_mapping": [],
    "raw_sales": [], "raw_dsp": [], "raw_sales_representative": [],
    "staging_sales": ["raw_sales"], "staging_dsp": ["raw_dsp"],
    "staging_sales_representative": ["raw_sales_representative"],
    "final_sales": ["staging_sales"], "final_dsp": ["staging_dsp"],
    "final_sales_representative": ["staging_sales_representative"],
    "revenue_by_sales_rep_with_yoy_growth": ["final_sales"],
    "revenue_per_product_with_yoy_growth": ["final_sales"],
    "ad_impact_on_sales": ["final_sales", "final_dsp", "final_sales_representative"],
    quality.ATTRIBUTION_VIEW: ["final_sales", "final_dsp", "final_sales_representative"],
}
BUILD_ORDER = list(DEPENDS_ON)


class Warehouse:
    """Tables of one warehouse under `root`; `landing_root` holds the landed feeds."""

    def __init__(self, spark: SparkSession, root: str, landing_root: str | None = None,
                 stop_after_writes: int | None = None, parts: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_root = (landing_root or f"{self.root}/landing").rstrip("/")
        self.stop_after_writes = stop_after_writes
        self.writes = 0
        self.parts = parts  # of each final table; by default one for each 128 MB landed, 8 at least
        self.staged_here: dict[str, int] = {}  # by feed, the last run this object staged: it holds each key once

    # ------------------------------------------------------------ locations

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def landing(self, feed: Feed) -> str:
        return f"{self.landing_root}/{feed.landing}"

    def _wrote(self) -> None:
        self.writes += 1
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise RunStopped(f"stopped after write {self.writes}")

    # ------------------------------------------------------------ readers

    def raw(self, feed: Feed, after: int | None = None) -> DataFrame:
        return tables.read_appended(self.spark, self.path("raw", feed.raw), RAW_SCHEMAS[feed.name], after)

    def staging(self, feed: Feed, after: int | None = None) -> DataFrame:
        return tables.read_appended(self.spark, self.path("staging", feed.staging), STAGING_SCHEMAS[feed.name], after)

    def final(self, feed: Feed) -> DataFrame:
        return tables.read_keyed(self.spark, self.path("final", feed.final), FINAL_SCHEMAS[feed.name])

    def report(self, name: str) -> DataFrame:
        df = tables.read_current(self.spark, self.path("analytics", name), REPORT_SCHEMAS[name])
        return df if df is not None else self.spark.createDataFrame([], REPORT_SCHEMAS[name])

    def attribution(self) -> DataFrame:
        """The attribution report as a view: computed on read from the current final tables."""
        return reports.touch_attribution(*[self.final(f) for f in FEEDS.values()])

    def brand_mapping(self) -> DataFrame:
        df = tables.read_current(self.spark, self.path("reference_data", "product_brand_mapping"), SEED_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], SEED_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """Any warehouse table by name."""
        for f in FEEDS.values():
            if name == f.raw:
                return self.raw(f)
            if name == f.staging:
                return self.staging(f)
            if name == f.final:
                return self.final(f)
        if name in REPORT_SCHEMAS:
            return self.report(name)
        if name == quality.ATTRIBUTION_VIEW:
            return self.attribution()
        if name == "product_brand_mapping":
            return self.brand_mapping()
        raise KeyError(name)

    def checked_rows(self, name: str) -> tuple[DataFrame, str | None]:
        """The rows of a table for its declared checks, and the column with the number of rows each stands for.

        The checks of the attribution report read no ads, so its rows are counted for each sale.
        """
        if name == quality.ATTRIBUTION_VIEW:
            return reports.counted_attribution(*[self.final(f) for f in FEEDS.values()]), "rows"
        return self.table(name), None

    # ------------------------------------------------------------ marks

    def marks(self) -> DataFrame:
        """High-water marks each incremental table holds: the state a restart reads."""
        rows = []
        for f in FEEDS.values():
            for name, df in ((f.raw, self.raw(f)), (f.staging, self.staging(f)), (f.final, self.final(f))):
                has_day = "part_created" in df.columns
                m = df.agg(
                    (F.max("part_created") if has_day else F.lit(None).cast("date")).alias("p"),
                    F.max("ingestion_timestamp").alias("i"),
                ).first()
                rows.append((name, m["p"], m["i"]))
        return self.spark.createDataFrame(rows, "table_name string, part_created_mark date, ingestion_mark timestamp")

    def latest_instant(self) -> int | None:
        """Latest run instant held by the raw tables, in epoch microseconds."""
        marks = [tables.last_run(self.spark, self.path("raw", f.raw)) for f in FEEDS.values()]
        return max((m for m in marks if m is not None), default=None)

    # ------------------------------------------------------------ layer steps

    def load_raw(self, feed: Feed, instant: dt.datetime, up_to: dt.date | None = None,
                 use_mark: bool = True, path: str | None = None, replace: bool = False) -> bool:
        """Append newly landed partitions (or the files under `path`) to the raw table, or `replace` its content."""
        landing, raw = self.landing(feed), self.path("raw", feed.raw)
        chosen = [path] if path else []
        if not path and not replace:
            loaded = tables.days(self.spark, raw)[-1:] if use_mark else []
            if loaded or up_to:
                days = feeds.landed_days(self.spark, landing)
                chosen = [feeds.partition_path(landing, d) for d in days if d > (loaded or [dt.date.min])[0] and d <= (up_to or d)]
                if not chosen:
                    return False
        batch = layers.with_audit(feeds.scan_landing(self.spark, landing, *chosen), feed.delivered, instant)
        if not replace and batch.isEmpty():
            return False
        write = tables.replace_batches if replace else tables.append_batch
        wrote = write(self.spark, batch, raw, instant, by=[tables.DAY_COLUMN])
        if wrote:
            self._wrote()
        return wrote

    def stage(self, feed: Feed, instant: dt.datetime, replace: bool = False) -> bool:
        """Type and deduplicate the raw runs newer than the staging mark and append them, or `replace` all staged rows."""
        path = self.path("staging", feed.staging)
        mark = None if replace else tables.last_run(self.spark, path)
        if not replace and not tables.runs(self.spark, self.path("raw", feed.raw), mark):
            return False
        write = tables.replace_batches if replace else tables.append_batch
        wrote = write(self.spark, feed.stage(self.raw(feed, after=mark)), path, instant)
        if wrote:
            self.staged_here[feed.name] = tables.micros(instant)
            self._wrote()
        return wrote

    def finalize(self, feed: Feed, instant: dt.datetime, replace: bool = False) -> bool:
        """Upsert the valid rows of the staged runs newer than the final mark into the final table, or `replace` its content."""
        path = self.path("final", feed.final)
        mark = None if replace else tables.last_instant(self.spark, path)
        runs = tables.runs(self.spark, self.path("staging", feed.staging), mark)
        if not replace and not runs:
            return False
        batch = feed.finalize(self.staging(feed, after=mark), once=runs == [self.staged_here.get(feed.name)])
        if replace:
            tables.replace_keyed(self.spark, batch, path, feed.key, self._free_tag(path, instant), self._parts(feed))
        elif not tables.upsert_keyed(
                self.spark, batch, path, FINAL_SCHEMAS[feed.name], feed.key, tables.version_tag(instant), self._parts(feed)):
            return False
        self._wrote()
        return True

    def _parts(self, feed: Feed) -> int:
        """In how many parts to begin the feed's final table; runs rewrite only those their keys fall into."""
        return self.parts or max(8, tables.stored_bytes(self.spark, self.landing(feed)) >> 27)

    def _free_tag(self, path: str, instant: dt.datetime) -> str:
        used = [t for t in tables.tags(self.spark, path) if t.startswith(tables.version_tag(instant)[:-4])]
        return tables.version_tag(instant, len(used))

    def build_reports(self, instant: dt.datetime) -> None:
        """Rebuild the three report tables from the current final tables, except those built since these last changed."""
        changed = max((t for f in FEEDS.values() for t in tables.tags(self.spark, self.path("final", f.final))), default="")
        built = {name: tables.versions(self.spark, self.path("analytics", name)) for name in REPORT_SCHEMAS}
        old = [name for name, held in built.items() if not held or held[-1] < changed]
        if old:
            frames = self._report_frames()
            for name in old:
                tables.replace_table(self.spark, frames[name], self.path("analytics", name), tables.version_tag(instant))
                self._wrote()

    def _report_frames(self) -> dict[str, DataFrame]:
        s, a, r = self.final(FEEDS["sales"]), self.final(FEEDS["ads"]), self.final(FEEDS["reps"])
        return {
            "revenue_by_sales_rep_with_yoy_growth": reports.revenue_by_sales_rep_with_yoy_growth(s),
            "revenue_per_product_with_yoy_growth": reports.revenue_per_product_with_yoy_growth(s),
            "ad_impact_on_sales": reports.ad_impact_on_sales(s, a, r),
        }

    def publish_report(self, name: str, report: DataFrame, instant: dt.datetime) -> DataFrame:
        """Overwrite the report table `name`, run its declared checks if it has any, and read it back."""
        path = self.path("analytics", name)
        tables.replace_table(self.spark, report, path, tables.next_tag(self.spark, path, instant))
        self._wrote()
        if name in quality.DECLARED:
            self.check_and_record(name, instant)
        return self.report(name)

    def load_brand_mapping(self, seed: DataFrame, instant: dt.datetime) -> None:
        path = self.path("reference_data", "product_brand_mapping")
        tables.replace_table(self.spark, seed.select("product_id", "brand"), path, tables.next_tag(self.spark, path, instant))
        self._wrote()

    # ------------------------------------------------------------ report editions

    def publish_editions(self) -> None:
        """Keep the report tables as they stand after every run whose edition is still missing.

        Editions are computed from the staged history, for all missing runs in
        one job a report, and never changed later.
        """
        staged, days = [self.staging(f) for f in FEEDS.values()], self.loaded_days()
        for name, made in editions.MAKERS.items():
            path = self.path("editions", name)
            held = tables.last_run(self.spark, path)
            missing = [d for d in days if held is None or tables.micros(layers.day_instant(d)) > held]
            if missing:
                run = F.unix_date("run_day").cast("long") * 86_400_000_000
                tables.append_runs(self.spark, made(*staged, missing).withColumn(tables.RUN_COLUMN, run), path)
                self._wrote()

    def editions(self) -> DataFrame:
        """Every report as it stood after every run; the attribution report is a view, computed on read."""
        kept = {
            name: tables.read_appended(self.spark, self.path("editions", name), editions.schema(REPORT_SCHEMAS[name]))
            for name in editions.MAKERS}
        staged = [self.staging(f) for f in FEEDS.values()]
        return editions.side_by_side(kept | {quality.ATTRIBUTION_VIEW: editions.attribution(*staged, self.loaded_days())})

    def loaded_days(self) -> list[dt.date]:
        """Load days that runs have loaded into any raw table."""
        return sorted({d for f in FEEDS.values() for d in tables.days(self.spark, self.path("raw", f.raw))})

    # ------------------------------------------------------------ runs

    def _check_instant(self, instant: dt.datetime) -> None:
        latest = self.latest_instant()
        if latest is not None and tables.micros(instant) < latest:
            raise StaleRunError(f"run instant {instant} is older than {latest}, already loaded")

    def run(self, instant: dt.datetime, up_to: dt.date | None = None) -> None:
        """One scheduled incremental run through every layer and report."""
        self._check_instant(instant)
        for f in FEEDS.values():
            self.load_raw(f, instant, up_to=up_to)
        for f in FEEDS.values():
            self.stage(f, instant)
        for f in FEEDS.values():
            self.finalize(f, instant)
        self.build_reports(instant)

    def run_days(self, days: list[dt.date]) -> None:
        """Scheduled daily runs: one per load day, at that day's midnight UTC."""
        for d in sorted(days):
            self.run(layers.day_instant(d), up_to=d)

    def backfill(self, feed: Feed, path: str, instant: dt.datetime) -> None:
        """Replay landed files under `path` through every layer with a new instant."""
        self._check_instant(instant)
        self._check_backfill(feed, path, instant)
        self.load_raw(feed, instant, path=path)
        self.stage(feed, instant)
        self.finalize(feed, instant)
        self.build_reports(instant)

    def _check_backfill(self, feed: Feed, path: str, instant: dt.datetime) -> None:
        """An instant names one batch: reject another partition at an instant already used."""
        held = tables.days(self.spark, self.path("raw", feed.raw), tables.micros(instant))
        if not held:
            return
        asked = feeds.scan_landing(self.spark, self.landing(feed), path).select("part_created").distinct().collect()
        if any(r["part_created"] not in held for r in asked):
            raise StaleRunError(f"{feed.raw} already holds another batch of run instant {instant}; use a later one")

    def landed_days(self) -> list[dt.date]:
        """Load days present in any landed feed."""
        return sorted({d for f in FEEDS.values() for d in feeds.landed_days(self.spark, self.landing(f))})

    def full_refresh(self, seed: DataFrame, instant: dt.datetime = layers.DEFAULT_RUN_TS) -> DataFrame:
        """Build every table from the whole landing zone in one batch, in dependency
        order, running each table's checks before its dependants.  A table whose
        upstream (direct or not) failed a check is skipped.  Returns the build
        summary and keeps the check report (`self.check_report`).  Tables that
        exist already are replaced; a skipped one keeps its content."""
        self._check_instant(instant)
        failed_tables: set[str] = set()
        summary = []
        reports_out = []
        upstream = {t: self._upstream(t) for t in BUILD_ORDER}
        for name in BUILD_ORDER:
            if upstream[name] & failed_tables:
                summary.append((name, "skipped", None, None))
                continue
            self._build_one(name, seed, instant)
            df, counts = self.checked_rows(name)
            report = self.checks(name).collect()
            reports_out.extend(report)
            failed = sum(1 for r in report if not r["passed"])
            if failed:
                failed_tables.add(name)
            rows = df.agg(quality.row_count(F.col(counts))).first()[0] if counts else df.count()
            summary.append((name, "built", rows, failed))
        self.check_report = self.record_report(
            self.spark.createDataFrame(reports_out, quality.REPORT_SCHEMA), instant)
        return self.spark.createDataFrame(summary, "table_name string, status string, row_count bigint, "
                                                   "failed_checks bigint")

    def _upstream(self, name: str) -> set[str]:
        seen: set[str] = set()
        todo = list(DEPENDS_ON[name])
        while todo:
            t = todo.pop()
            if t not in seen:
                seen.add(t)
                todo.extend(DEPENDS_ON[t])
        return seen

    def _build_one(self, name: str, seed: DataFrame, instant: dt.datetime) -> None:
        if name == "product_brand_mapping":
            self.load_brand_mapping(seed, instant)
            return
        for f in FEEDS.values():
            if name == f.raw:
                self.load_raw(f, instant, replace=True)
                return
            if name == f.staging:
                self.stage(f, instant, replace=True)
                return
            if name == f.final:
                self.finalize(f, instant, replace=True)
                return
        if name == quality.ATTRIBUTION_VIEW:
            return  # a view: nothing to write
        path = self.path("analytics", name)
        tables.replace_table(self.spark, self._report_frames()[name], path, tables.next_tag(self.spark, path, instant))
        self._wrote()

    def restore(self, up_to: dt.date) -> None:
        """Write the tables the scheduled runs up to `up_to` would hold, in one job per
        table, from the landing zone (see `tallyhouse.plans.replay`).  Used to bring a
        new warehouse to a given day without replaying each run."""
        staged_fns = {"sales": replay.staged_sales_history, "ads": replay.staged_ads_history,
                      "reps": replay.staged_stints_history}
        final_fns = {"sales": replay.final_sales_state, "ads": replay.final_ads_state,
                     "reps": replay.final_stints_state}
        tag = tables.version_tag(layers.day_instant(up_to))
        for f in FEEDS.values():
            landed = feeds.scan_landing(self.spark, self.landing(f)).where(F.col("part_created") <= F.lit(up_to))
            raw = replay.raw_as_of(landed, f.delivered)
            run = F.unix_micros(F.col("ingestion_timestamp")).alias(tables.RUN_COLUMN)
            tables.append_runs(self.spark, raw.select("*", run), self.path("raw", f.raw), by=[tables.DAY_COLUMN])
            staged = staged_fns[f.name](landed)
            tables.append_runs(self.spark, staged.select("*", run), self.path("staging", f.staging))
            # the final state is built from the staging table just written, not recomputed
            tables.replace_keyed(self.spark, final_fns[f.name](self.staging(f)), self.path("final", f.final), f.key, tag, self._parts(f))
        for name, df in self._report_frames().items():
            tables.replace_table(self.spark, df, self.path("analytics", name), tag)

    def checks(self, name: str) -> DataFrame:
        """The outcome of a table's declared checks on its current rows and files."""
        df, counts = self.checked_rows(name)
        return quality.run_checks(self.spark, df, quality.DECLARED[name], name != quality.ATTRIBUTION_VIEW, counts)

    def check_and_record(self, name: str, instant: dt.datetime) -> DataFrame:
        """Run a table's declared checks and keep the report under `quality/<table>`."""
        report = self.checks(name)
        path = self.path("quality", name)
        tables.replace_table(self.spark, report, path, tables.next_tag(self.spark, path, instant))
        return tables.read_current(self.spark, path, QUALITY_SCHEMA)

    def record_report(self, report: DataFrame, instant: dt.datetime) -> DataFrame:
        """Keep a whole-warehouse check report for the run at `instant`."""
        path = self.path("quality", "all_checks")
        tables.replace_table(self.spark, report, path, tables.next_tag(self.spark, path, instant))
        return tables.read_current(self.spark, path, QUALITY_SCHEMA)

    def check_all(self) -> DataFrame:
        """Run every declared check on the current tables."""
        out = None
        for name in quality.DECLARED:
            r = self.checks(name)
            out = r if out is None else out.unionByName(r)
        return out
