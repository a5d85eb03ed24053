"""Declarative data-quality checks evaluated as Spark aggregations.

A check is (table, column, kind, argument).  `run_checks` evaluates all checks
of a table with one aggregation for the row-level kinds (not_null, between)
plus one grouped aggregation per key check.  Type checks read the footers of
the table's files, not its rows.  The result has one row per check: failures and passed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, TimestampNTZType

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"

TYPE_NAMES: dict[str, DataType] = {"date": DateType(), "integer": IntegerType(), "timestamp": TimestampNTZType()}


@dataclass(frozen=True)
class Check:
    table: str
    column: str  # comma-joined for combinations
    kind: str  # not_null | unique | unique_combination | of_type | between | accepted_values
    arg: object = field(default=None)


def row_count(rows: Column | None = None, where: Column | None = None) -> Column:
    """Number of rows, or of those that meet `where`; `rows` tells how many rows each one stands for."""
    n = F.lit(1) if rows is None else rows
    return F.coalesce(F.sum(n if where is None else F.when(where, n)), F.lit(0)).cast("long")


def is_null(column: str) -> Column:
    return F.col(column).isNull()


def outside(column: str, lo: float, hi: float) -> Column:
    """Whether a value is not NULL and not in [lo, hi]."""
    c = F.col(column)
    return c.isNotNull() & ~((c >= lo) & (c <= hi))


def repeated_keys(df: DataFrame, columns: list[str], rows: Column | None = None) -> DataFrame:
    """Distinct non-NULL values (or combinations) that occur more than once."""
    keyed = df
    for c in columns:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*columns).agg(row_count(rows).alias("n")).where(F.col("n") > 1)


def outside_integer_range(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Distinct non-NULL values that are not one of the integers lo..hi."""
    c = F.col(column)
    ok = (c == F.floor(c)) & (c >= lo) & (c <= hi)
    return df.where(c.isNotNull() & ~F.coalesce(ok, F.lit(False))).select(c).distinct()


def stored_types(df: DataFrame) -> dict[str, set[DataType]]:
    """The types under which the files behind `df` hold their columns, whatever schema `df` was read with.

    Spark merges the schemas of all files in one job.  Only when they clash is each file looked at on its own.
    """
    files, read = df.inputFiles(), df.sparkSession.read
    if not files:
        return {}
    try:
        schemas = [read.option("mergeSchema", True).parquet(*files).schema]
    except Exception:  # files that disagree on a type have no common schema
        schemas = [df.sparkSession.read.parquet(file).schema for file in files]
    found: dict[str, set[DataType]] = {}
    for field_ in (f for schema in schemas for f in schema.fields):
        found.setdefault(field_.name, set()).add(field_.dataType)
    return found


def run_checks(
    spark: SparkSession, df: DataFrame, checks: list[Check], stored: bool = False, counts: str | None = None,
) -> DataFrame:
    """Evaluate `checks` (all on the same table) into a report frame.

    With `stored`, `df` is a table as read from its files, and type checks look
    at the types in the files.  Columns kept in folder names have the type `df` gives them.
    With `counts`, each row of `df` stands for as many equal rows as that column says.
    """
    stands_for = F.col(counts) if counts else None
    rows = [c for c in checks if c.kind in ("not_null", "between")]
    parts: list[DataFrame] = []
    if rows:
        aggs = []
        for i, c in enumerate(rows):
            wrong = is_null(c.column) if c.kind == "not_null" else outside(c.column, *c.arg)
            aggs.append(row_count(stands_for, wrong).alias(f"c{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"{i}, c{i}" for i in range(len(rows)))
        long = wide.selectExpr(f"stack({len(rows)}, {stack}) as (idx, failures)")
        names = spark.createDataFrame(
            [(i, c.table, c.column, c.kind) for i, c in enumerate(rows)],
            "idx int, table_name string, column_name string, check_name string",
        )
        parts.append(long.join(F.broadcast(names), "idx").select("table_name", "column_name", "check_name",
                                                                 "failures"))
    for c in checks:
        if c.kind in ("unique", "unique_combination"):
            bad = repeated_keys(df, c.column.split(","), stands_for)
        elif c.kind == "accepted_values":
            bad = outside_integer_range(df, c.column, *c.arg)
        else:
            continue
        parts.append(bad.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
            F.lit(c.kind).alias("check_name"), "failures"))
    types = [c for c in checks if c.kind == "of_type"]
    if types:
        schema = {f.name: {f.dataType} for f in df.schema.fields} | (stored_types(df) if stored else {})
        parts.append(spark.createDataFrame(
            [(c.table, c.column, c.kind, 0 if schema.get(c.column) == {TYPE_NAMES[c.arg]} else 1) for c in types],
            "table_name string, column_name string, check_name string, failures bigint",
        ))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


#: Name of the attribution report, a view.
ATTRIBUTION_VIEW = "sales_attribution"


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check(table, c, "not_null") for c in cols]


def _date_type(table: str) -> Check:
    return Check(table, "part_created", "of_type", "date")


# The warehouse's declared checks, per table (79 in all).
DECLARED: dict[str, list[Check]] = {
    "raw_dsp": _nn("raw_dsp", "filename", "part_created", "ingestion_timestamp") + [_date_type("raw_dsp")],
    "staging_dsp": _nn("staging_dsp", "source_filename", "ingestion_timestamp", "part_created")
    + [_date_type("staging_dsp")],
    "final_dsp": _nn("final_dsp", "advertisement_id", "brand", "product_id", "advertisement_timestamp",
                     "advertisment_impression", "user_clicks_on_ad", "click_through_rate", "source_filename",
                     "ingestion_timestamp", "part_created")
    + [
        Check("final_dsp", "advertisement_id", "unique"),
        _date_type("final_dsp"),
        Check("final_dsp", "advertisment_impression", "of_type", "integer"),
        Check("final_dsp", "user_clicks_on_ad", "of_type", "integer"),
        Check("final_dsp", "advertisement_timestamp", "of_type", "timestamp"),
        Check("final_dsp", "click_through_rate", "between", (0, 1)),
    ],
    "raw_sales": _nn("raw_sales", "filename", "part_created", "ingestion_timestamp") + [_date_type("raw_sales")],
    "staging_sales": _nn("staging_sales", "source_filename", "ingestion_timestamp", "part_created")
    + [_date_type("staging_sales")],
    "final_sales": _nn("final_sales", "sales_transaction_id", "product_id", "sales_representative_id",
                       "sales_transaction_date", "sales_year", "sales_month", "revenue_per_sales",
                       "ingestion_timestamp", "part_created")
    + [Check("final_sales", "sales_transaction_id", "unique"), _date_type("final_sales")],
    "raw_sales_representative": _nn("raw_sales_representative", "filename", "part_created", "ingestion_timestamp")
    + [_date_type("raw_sales_representative")],
    "staging_sales_representative": _nn("staging_sales_representative", "source_filename", "ingestion_timestamp",
                                        "part_created")
    + [_date_type("staging_sales_representative")],
    "final_sales_representative": _nn("final_sales_representative", "sales_representative_id",
                                      "sales_representative_name", "sales_representative_team",
                                      "sales_representative_region", "sales_rep_start_date", "is_team_overlapping",
                                      "ingestion_timestamp")
    + [Check("final_sales_representative", "sales_representative_id,sales_rep_start_date", "unique_combination")],
    "revenue_by_sales_rep_with_yoy_growth": _nn("revenue_by_sales_rep_with_yoy_growth", "sales_representative_id",
                                                "sales_year", "total_revenue_by_sales_rep")
    + [Check("revenue_by_sales_rep_with_yoy_growth", "yoy_growth_percentage", "accepted_values", (-100, 99))],
    "revenue_per_product_with_yoy_growth": _nn("revenue_per_product_with_yoy_growth", "product_id", "sales_year",
                                               "total_revenue_per_product")
    + [Check("revenue_per_product_with_yoy_growth", "yoy_growth_percentage", "accepted_values", (-100, 99))],
    "ad_impact_on_sales": _nn("ad_impact_on_sales", "product_id", "sales_transaction_date", "revenue_per_sales",
                              "total_impressions"),
    ATTRIBUTION_VIEW: _nn(ATTRIBUTION_VIEW, "sales_transaction_id", "product_id", "sales_transaction_date",
                             "revenue_per_sales", "sales_representative_id"),
    "product_brand_mapping": _nn("product_brand_mapping", "product_id", "brand")
    + [Check("product_brand_mapping", "product_id", "unique")],
}
