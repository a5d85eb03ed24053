"""One job per operator: each reads the delivered tables in a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    byte_pairs, embeddings, exact_duplicates, fuzzy_lines, language, mixing, near_duplicates, packing, personal_data,
    repeated_passages, resampling, token_files, token_ids,
)
from tallyhouse.llm.work import table
from tallyhouse.session import fresh_folder


def tokenizer_file(name: str) -> str:
    """The content of the tokenizer `name` in the folder that TOKENIZER_DIR names."""
    return token_ids.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all places, and a digest of those with a fixed form."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = lambda s: F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"])
    ordered = F.transform(
        F.array_sort(F.transform(F.concat("base", "found"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(ordered).alias("spans"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur elsewhere too."""
    cut = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates each document belongs to, and which document of it stays."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents")).drop("row_number")


def fuzzy_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur earlier, exactly or nearly."""
    return fuzzy_lines.drop_repeated_lines(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048).drop("row_number")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors of its label each embedding nearly equals, and the group they form."""
    return embeddings.near_duplicate_embeddings(table(spark, folder, "embeddings"), cosine=0.98).drop("row_number")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and return each document's place and checksum."""
    target = fresh_folder(spark, "token-files")
    index = token_files.write_token_files(table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(index, target)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to, and which document of it stays."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents")).drop("row_number")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix in which sources meet their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents")).drop("row_number", "source")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, folder, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much their wording resembles that of the benchmark texts."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
