"""Token ids in Arrow files of equal-length sequences that are read without copying."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import text_parts
from tallyhouse.llm.token_ids import encoder, largest_id
from tallyhouse.llm.work import send_code, stored

BATCH = 256  # sequences in each record batch but the last


class TokenWriter:
    """Writes one stream of ids as record batches of `tokens` and `mask`, both fixed-size lists of `length`.

    The last sequence is filled up with zeros, which its mask marks as false.
    """

    def __init__(self, uri: str, length: int, dtype: np.dtype):
        self.length, self.dtype, self.rest, self.total = length, dtype, [], 0
        self.held = 0
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BATCH * self.length:
            self._flush(BATCH * self.length)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self.rest)
        whole = len(ids) // size * size
        for a in range(0, whole, size):
            self._write(ids[a : a + size], size)
        self.rest, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.rest)
            self._write(np.concatenate([ids, np.zeros(-len(ids) % self.length, self.dtype)]), len(ids))
        self.file.close()
        self.sink.close()


class TokenReader:
    """Random access to a file of `TokenWriter`: a local file is mapped, so ids are views of its pages."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("tokens").type.list_size

    def ids(self, start: int, count: int) -> np.ndarray:
        """`count` ids from place `start` of the stream."""
        size, parts = BATCH * self.length, []
        for b in range(start // size, -(-(start + count) // size)):
            tokens = self.file.get_batch(b).column("tokens").flatten().to_numpy()
            parts.append(tokens[max(0, start - b * size) : start + count - b * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def close(self) -> None:
        self.source.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text",
    dtype: str = "uint16",
) -> DataFrame:
    """Write every document's ids and an end id to `folder` in ascending order of the key; return the index.

    The index (shard, file, doc_id, start_in_shard, n_tokens) has one row for each
    row of `docs`: shards follow each other in key order, nulls first, and each is
    one file with documents back to back.  Null texts count as empty.  `dtype`
    must hold the vocabulary and the end id, else a ValueError is raised.  A repeated task writes a file of its own name and
    only the finished task's file is in the index.
    """
    send_code(docs.sparkSession)
    if max(end_id, largest_id(tokenizer)) > np.iinfo(dtype).max:
        raise ValueError(f"token ids of this vocabulary don't fit into {dtype}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, writer = encoder(tokenizer), TaskContext.get(), None
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for a, b, texts in text_parts(batch.column(1)):
                writer = writer or TokenWriter(f"{folder}/{name}", length, np.dtype(dtype))
                start, count = [], []
                for ids in encode(texts):
                    start.append(writer.total)
                    count.append(len(ids) + 1)
                    writer.add(np.concatenate([ids, end]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task.partitionId()] * (b - a), pa.int32()), pa.array([name] * (b - a)), batch.column(0).slice(a, b - a), pa.array(start, pa.int64()), pa.array(count, pa.int64())],
                    ["shard", "file", "doc_id", "start_in_shard", "n_tokens"],
                )
        if writer:
            writer.close()

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, f"shard int, file string, doc_id {kind}, start_in_shard long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the index, from the ids in its files.

    `start` counts the ids of all documents before it; the checksum is that of the ids as little-endian 32-bit numbers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, start, count in zip(*(batch.column(c).to_pylist() for c in (1, 3, 4))):
                if file != name:
                    if reader:
                        reader.close()
                    name, reader = file, TokenReader(f"{folder}/{file}")
                sums.append(zlib.crc32(reader.ids(start, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    checked = index.mapInArrow(read, f"shard int, file string, doc_id {kind}, start_in_shard long, n_tokens long, ids_crc32 long")
    return checked.join(shards, "shard").select("doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")
