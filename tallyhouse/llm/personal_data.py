"""Personal data in texts: fixed forms, and identifiers that stand where such data usually stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import stored

#: Forms by kind. A match starts at the first character it could start at, and repeats never give characters back.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
#: A word with a digit or an at sign in it.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
SPANS = "array<struct<start: int, hit: string>>"


def matches(text: Column, form: str) -> Column:
    """All matches of `form` with the places they start at, in code points.

    The text between the matches and the matches themselves alternate, so their lengths add up to the places.
    """
    parts = F.zip_with(F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + part["gap"]
        more = F.concat(state["found"], F.array(F.struct(at.alias("start"), part["hit"].alias("hit"))))
        return F.struct((at + F.coalesce(F.length(part["hit"]), F.lit(0))).alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(more).alias("found"))

    return F.aggregate(parts, start, add, lambda state: state["found"])


def is_real(kind: str, hit: Column) -> Column:
    """Whether a match of the form is a possible value: address parts, digit counts and check digit."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
        total = F.aggregate(values, F.lit(0), lambda s, v: s + v - F.when(v > 9, 9).otherwise(0))
        return F.length(digits).between(16, 19) & (total % 10 == 0)
    return F.lit(True)


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3, confidence: float = 0.8, support: int = 5,
) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every whole text, and identifiers found by their context.

    Returns (row_number, doc_id, base, found), one row for each row of `docs`.
    `base` lists the matches of the fixed forms as (kind, start, end), places in
    code points and end exclusive, by kind and place; `found` lists likewise
    those added from context.  Null texts count as empty.

    The two words before a match form a pattern.  Patterns and the words with
    digits or at signs that follow them make up a graph, in which the matches
    are seeds of score 1.  In each round a pattern scores the mean of what
    follows it, and a word the score of its best trusted pattern.  A pattern is
    trusted at a score of `confidence` with at least `support` different seeds
    or words that trusted patterns have added in the round before.
    Words of at least six characters after trusted patterns are added, as the
    kind that most often follows.
    """
    told = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row_number"), F.col(key).alias("doc_id"), told.alias("text"))
    none = F.array().cast(SPANS)
    worth = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    digit = F.col("text").rlike("[0-9@]")

    def fixed(kind: str) -> Column:
        hits = F.when(digit & worth.get(kind, F.lit(True)), matches(F.col("text"), FORMS[kind])).otherwise(none)
        span = lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["hit"])).alias("end"), m["hit"].alias("value"))
        return F.transform(F.filter(hits, lambda m: is_real(kind, m["hit"])), span)

    def two_words_before(m: Column) -> Column:
        near = F.substring(F.col("text"), F.greatest(F.lit(1), m["start"] - 79), F.least(F.lit(80), m["start"]))
        return F.array_join(F.slice(F.concat(F.array(F.lit("")), F.split(F.trim(F.regexp_replace(F.lower(near), r"\s+", " ")), " ")), -2, 2), " ")

    mentions = F.transform(
        F.when(digit, matches(F.col("text"), IDENTIFIER)).otherwise(none),
        lambda m: F.struct(m["start"].alias("start"), m["hit"].alias("word"), two_words_before(m).alias("pattern")),
    )
    rows = stored(rows.select("row_number", "doc_id", F.concat(*map(fixed, KINDS)).alias("base"), mentions.alias("mentions")), "personal-data")

    words = rows.select("row_number", "base", F.explode("mentions").alias("m")).select("row_number", "m.*", F.get(F.filter(
        "base", lambda b: (b["start"] < F.col("m.start") + F.length("m.word")) & (b["end"] > F.col("m.start"))), F.lit(0)).alias("seed"))
    words = stored(words.select("row_number", "start", "word", "pattern", F.col("seed.kind").alias("kind"), F.col("seed.value").alias("value")), "mentions")
    edges = words.groupBy("pattern", "word").agg(F.count("*").alias("n"), F.max("kind").alias("kind"))
    seeds = words.where("kind is not null").groupBy("pattern").agg(F.count_distinct("value").alias("seeds"))
    addable = F.col("kind").isNull() & (F.length("word") >= 6)
    most = edges.groupBy("pattern").agg(F.count_if(addable).alias("most")).join(seeds, "pattern", "left").withColumn("seeds", F.coalesce("seeds", F.lit(0)))
    # patterns with fewer seeds and other words than this can't gain support in any round
    edges = stored(edges.join(most.where(F.col("seeds") + F.col("most") >= support).drop("most"), "pattern"), "patterns")
    scores = edges.select("word", F.lit(0.0).alias("score"), F.lit(0).alias("told")).limit(0)
    for _ in range(rounds):
        told_by = F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        follows = F.array(*[F.sum(F.when(F.coalesce("kind", "told") == k, F.col("n")).otherwise(0)) for k in range(len(KINDS))])
        graded = edges.join(scores, "word", "left").groupBy("pattern").agg(
            (F.sum(told_by * F.col("n")) / F.sum("n")).alias("trust"), follows.alias("follows"),
            (F.max("seeds") + F.count_if(addable & F.col("score").isNotNull())).alias("support"))
        likely = (F.array_position("follows", F.array_max("follows")) - 1).cast("int")
        trusted = graded.where((F.col("trust") >= confidence) & (F.col("support") >= support))
        trusted = stored(trusted.select("pattern", "trust", likely.alias("likely")), "trusted-patterns")
        best = edges.join(trusted, "pattern").groupBy("word").agg(F.max(F.struct("trust", "likely")).alias("best"))
        scores = best.select("word", F.col("best.trust").alias("score"), F.col("best.likely").alias("told"))
    new = words.where("kind is null and length(word) >= 6").join(trusted, "pattern")
    new = new.groupBy("row_number").agg(F.sort_array(F.collect_list(F.struct(F.col("likely").alias("kind"), "start", (F.col("start") + F.length("word")).alias("end")))).alias("found"))
    plain = F.transform("base", lambda b: F.struct(b["kind"].alias("kind"), b["start"].alias("start"), b["end"].alias("end")))
    empty = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    named = lambda spans: F.transform(spans, lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(new, "row_number", "left").select("row_number", "doc_id", named(plain).alias("base"), named(F.coalesce("found", empty)).alias("found"))
