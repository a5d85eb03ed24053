"""Language of a text: its family first, then one-versus-one linear machines within the family."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import text_parts
from tallyhouse.llm.work import free_name, send_code

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "turkic": "az kk ky tk tr tt ug uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms tl",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
PLACES = 4096


def gram_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The feature place of each byte pair and byte triple of all texts, and where each text's places start."""
    data = np.frombuffer(b"".join(t + b"  " for t in texts), np.uint8).astype(np.uint32)
    pair = data[:-1] * np.uint32(256) + data[1:]
    triple = pair[:-1] * np.uint32(256) + data[2:]
    grams = np.empty((len(triple), 2), np.int32)
    grams[:, 0] = pair[:-1] * np.uint32(0x9E3779B1) >> np.uint32(20)
    grams[:, 1] = triple * np.uint32(0x85EBCA6B) + np.uint32(0xC2B2AE35) >> np.uint32(20)
    first = np.cumsum([0] + [len(t) + 2 for t in texts])
    return grams.ravel(), np.minimum(first * 2, grams.size)


def frequencies(texts: list[bytes]) -> np.ndarray:
    """One row per text: how often each place occurs among all its grams."""
    grams, first = gram_places(texts)
    return np.array([np.bincount(grams[a:b], minlength=PLACES) / max(1, b - a) for a, b in zip(first[:-1], first[1:])], np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, passes: int = 30, cost: float = 10.0) -> np.ndarray:
    """Linear support vector machine for labels -1 and 1, by dual coordinate descent; the last weight is the offset."""
    x = np.hstack([x, np.full((len(x), 1), 0.1)]).astype(np.float64)
    norm, alpha, w = (x * x).sum(1), np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = min(cost, max(0.0, alpha[i] - (y[i] * (w @ x[i]) - 1) / norm[i]))
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    w[-1] *= 0.1
    return w


class PairMachines:
    """One machine for each pair of classes; the class with the most wins is chosen."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, scale: float):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            weights.append(fit_machine(x[rows] * scale, np.where(labels[rows] == self.classes[a], 1, -1)))
        self.weights = np.array(weights).reshape(len(self.pairs), PLACES + 1)
        self.weights[:, :-1] *= scale

    def predict(self, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the chosen class and a score from 0 to 1, from each text's mean weight by machine."""
        sure = 1 / (1 + np.exp(-4 * np.clip(means + self.weights[:, -1], -50, 50)))
        votes = np.zeros((len(means), len(self.classes)))
        least = np.ones_like(votes)
        for i, (a, b) in enumerate(self.pairs):
            votes[:, a] += (sure[:, i] >= 0.5) + sure[:, i] * 1e-3
            votes[:, b] += (sure[:, i] < 0.5) + (1 - sure[:, i]) * 1e-3
            least[:, a] = np.minimum(least[:, a], sure[:, i])
            least[:, b] = np.minimum(least[:, b], 1 - sure[:, i])
        best = votes.argmax(1)
        return best, least[np.arange(len(best)), best]


class LanguageModel:
    """Machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, families: dict[str, str]):
        family = np.array([families.get(c, c) for c in labels])
        scale = 1 / max(1e-9, float(np.sqrt((x.astype(np.float64) ** 2).sum(1).mean())))
        self.top = PairMachines(x, family, scale)
        self.within = [PairMachines(x[family == f], labels[family == f], scale) for f in self.top.classes]
        stages = [self.top, *self.within]
        self.ends = np.cumsum([0] + [len(m.pairs) for m in stages])
        self.table = np.vstack([m.weights[:, :-1] for m in stages]).T.astype(np.float32).copy()

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        grams, first = gram_places(texts)
        means = np.zeros((len(texts), self.table.shape[1]))
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            means[i] = np.bincount(grams[a:b], minlength=PLACES) @ self.table / max(1, b - a)
        family, score = self.top.predict(means[:, : self.ends[1]])
        out = np.empty(len(texts), object)
        for f, machines in enumerate(self.within):
            rows = np.flatnonzero(family == f)
            best, sure = machines.predict(means[rows, self.ends[f + 1] : self.ends[f + 2]])
            out[rows] = np.array(machines.classes, object)[best]
            score[rows] *= sure
        return out.tolist(), score


def learn_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 300,
    families: dict[str, str] = FAMILY,
) -> LanguageModel | None:
    """Fit the machines on at most `per_language` labelled texts of each language, chosen by a hash of their keys.

    Rows without a key or a label and texts without letters are not used.  None if no row is left.
    """
    send_code(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    keys = rows.where("lang is not null").select("id", "lang").withColumn("place", place).where(F.col("place") <= per_language)
    limit = rows.join(F.broadcast(keys.select("id", "lang").distinct()), ["id", "lang"]).where(F.col("text").rlike(r"\p{L}"))
    limit = limit.dropDuplicates(["id", "lang"])  # repeated rows count once, so the limit holds

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_parts(batch.column(1), 1 << 19):
                found = [row.tobytes() for row in frequencies([t.lower().encode() for t in texts])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(found, pa.binary())], ["lang", "features"])

    sample = limit.select("lang", "text").mapInArrow(measure, "lang string, features binary").toPandas().sort_values(["lang", "features"])
    if sample.empty:
        return None
    x = np.vstack([np.frombuffer(f, np.float32) for f in sample["features"]])
    return LanguageModel(x, sample["lang"].to_numpy(object), families)


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with the language of each whole text and a score from 0 to 1 in two more columns.

    Texts that are null or have no letter get `und` and the score 0.  Without a
    model the other texts get a null language and the score 0.  Existing
    columns are unchanged; `into` and `score` must be new names.
    """
    send_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("name string, sure double")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, sure = np.full(len(column), None, object), np.zeros(len(column))
            for a, _, texts in text_parts(column, 1 << 19) if shared.value is not None else ():
                rows = [i for i, t in enumerate(texts) if t]
                if rows:
                    names[np.add(rows, a)], sure[np.add(rows, a)] = shared.value.predict([texts[i].lower().encode() for i in rows])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure)], ["name", "sure"])

    told = F.col(f"`{text}`").cast("string")
    has = F.coalesce(told.rlike(r"\p{L}"), F.lit(False))
    told_by = free_name(docs, "language")
    found = docs.withColumn(told_by, guess(F.when(has, told)))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(has, F.col(told_by)["name"]).otherwise(F.lit("und")).alias(into),
        F.when(has, F.col(told_by)["sure"]).otherwise(F.lit(0.0)).alias(score),
    )
