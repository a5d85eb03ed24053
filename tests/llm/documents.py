"""Small documents made up for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession


def words(seed: int, count: int) -> str:
    """Invented words, equal for equal seeds."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstuw") for _ in range(draw.randint(2, 9))) for _ in range(count))


def made_up_rows() -> list[tuple]:
    base = words(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    passage = words(2, 120)
    return [
        (1, base, "en", "a"), (2, near, "en", "a"), (3, base.upper(), "en", None), (4, base, None, "b"), (4, base, None, "b"),
        (5, words(3, 50) + " " + passage, "en", "a"), (6, passage + " " + words(4, 60), "en", "b"), (7, None, "en", "a"),
        (8, "", "de", "b"), (9, "  \n ", "de", "b"), (None, words(5, 30), "en", None), (10, "one two", "en", "a"),
        (11, "ü" * 900, "de", "c"), (12, words(6, 9000), "en", "c"), (13, "12 34 !?", "en", "c"), (14, "ﬀ x y 文字 \x1c.. a  b", "de", "a"),
    ]


def made_up(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The rows as documents, with extra columns whose names operators use themselves."""
    rows = made_up_rows() if rows is None else rows
    schema = "doc_id long, text string, lang string, source string, row_number string, kept int, print string"
    return spark.createDataFrame([(*r, "same", 0, None) for r in rows], schema).repartition(3)


def collected(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
