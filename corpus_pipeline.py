"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept; `run` writes every stage's result and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_duplicates, language, mixing, near_duplicates, packing
from tallyhouse.llm.jobs import tokenizer_file
from tallyhouse.llm.work import free_name, stored, table


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without a letter go."""
    into, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    told = language.predict_language(docs, language.learn_languages(docs), into=into, score=score)
    return told.where(f"`{into}` is null or `{into}` != 'und'").drop(into, score)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("row_number")


STAGES = [
    ("language", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
