"""Write tokenised documents as fixed-stride records in a shuffled training order.

Documents are tokenised and cut into sequences of equal length.  A keyed Feistel
permutation, walking its cycles until it lands inside the numbering range, gives
every sequence its place in the training order without any table of places.
Range partitions of that order are sorted and written as shards of fixed-length
records, so a reader streams them in order and resumes at any record by seeking.

A record is the document's id (8 bytes), the number of real tokens (2 bytes), the
token ids (2 bytes each, padded with the end token), all little-endian, and a line
feed.  Spark's own text writer stores them, so any file system that Spark writes to
will do, and a lost executor's shards are written again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import shared_dir, ship_package
from .common import table

#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Every partition may hold this many sequences; unused numbers stay free.
PARTITION_SPAN = 1 << 32
ROUNDS = 4
HEADER = 10


def record_type(length: int) -> np.dtype:
    """Layout of one record: read a shard with ``np.fromfile`` or ``np.memmap`` and this type."""
    return np.dtype([("doc_id", "<i8"), ("n_tokens", "<u2"), ("tokens", "<u2", (length,)), ("end", "u1")])


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed bijection of 0..size-1, applied to each of ``numbers``.

    The Feistel network permutes the smallest range of 4**n numbers that holds ``size``;
    results outside 0..size-1 are permuted again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    shift, out = np.uint64(half), numbers.astype(np.uint64)
    walking = np.arange(len(out))
    keys = [np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03 + 1) % 2**64) for r in range(ROUNDS)]
    while walking.size:
        x = out[walking]
        left, right = x >> shift, x & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out


def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def write_training_order(docs: DataFrame, key: str, text: str, vocabulary: str, path: str,
                         length: int = 256, shard_records: int = 32_768, seed: int = 1) -> DataFrame:
    """Write ``docs`` to shards under the new folder ``path``; return where each sequence went.

    The result has slot (place in the training order, from 0), shard, record (place in
    the shard), key, n_tokens and tokens.  Each document's token ids end with one end
    token; null and empty texts consist of that alone.  A null key is stored as -1.
    Repeated rows are sequences of their own.  ``vocabulary`` is a file of byte-pair
    ranks of fewer than 65,536 tokens, read here and sent to the executors.

    ``docs`` has to come from stored files, so that a task run again sees the same rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    end = len(ranks.value.splitlines())
    if end >= 1 << 16:
        raise ValueError("token ids must fit in two bytes")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = max(1, rows.rdd.getNumPartitions()) * PARTITION_SPAN
    # A token takes over two bytes of most texts; only the shards' size depends on that.
    most = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) / 2 + length)).first()[0] or 0
    shards = max(1, int(most / length / shard_records))
    layout = record_type(length)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoding = _tokenizer(ranks.value)
        number = TaskContext.get().partitionId() * PARTITION_SPAN
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                ids = [encoding.encode_to_numpy(t) if t else () for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) + 1 for x in ids])
                pieces = -(-sizes // length)
                tokens = np.full((pieces.sum(), length), end, "<u2")
                flat, begin = tokens.reshape(-1), (np.cumsum(pieces) - pieces) * length
                for s, x in zip(begin, ids):
                    flat[s:s + len(x)] = x
                out = np.zeros(len(tokens), layout)
                inside = np.arange(len(tokens)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                out["doc_id"] = np.repeat(part.column(0).fill_null(-1).to_numpy(), pieces)
                out["n_tokens"] = np.minimum(length, np.repeat(sizes, pieces) - inside * length)
                out["tokens"] = tokens
                place = permute(number + np.arange(len(tokens), dtype=np.uint64), size, seed)
                number += len(tokens)
                width = layout.itemsize - 1
                body = np.ascontiguousarray(out.view(np.uint8).reshape(len(out), -1)[:, :width])
                binary = pa.Array.from_buffers(pa.binary(), len(out), [None, pa.py_buffer(
                    (np.arange(len(out) + 1) * width).astype("<i4")), pa.py_buffer(body)])
                shard = (place.astype(np.float64) / size * shards).astype(np.int32).clip(0, shards - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(place.astype(np.int64)), binary], ["shard", "place", "record"])

    placed = rows.mapInArrow(encode, "shard int, place long, record binary")
    (placed.repartition(shards, "shard").sortWithinPartitions("shard", "place")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").text(path))
    return read_training_order(spark, path, length).withColumnRenamed("doc_id", key)


def read_training_order(spark: SparkSession, path: str, length: int) -> DataFrame:
    """Every record under ``path``: slot, shard, record, doc_id, n_tokens and tokens."""
    stride = record_type(length).itemsize
    files = spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("int").alias("shard"), "length", "content")
    counts = files.groupBy("shard").agg(F.sum("length").alias("bytes")).orderBy("shard").collect()
    first, slots = 0, []
    for r in counts:  # a row for each shard, not for its records
        slots.append((r["shard"], first))
        first += r["bytes"] // stride
    starts = dict(slots)
    layout = record_type(length)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for shard, content in zip(b.column(0).to_pylist(), b.column(1)):
                records = np.frombuffer(content.as_buffer(), layout)
                for at in range(0, len(records), 4096):
                    r = records[at:at + 4096]
                    place = np.arange(at, at + len(r))
                    tokens = pa.ListArray.from_arrays(
                        np.r_[0, np.cumsum(r["n_tokens"], dtype=np.int64)].astype(np.int32),
                        r["tokens"][np.arange(length) < r["n_tokens"][:, None]].astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(starts[shard] + place), pa.array(np.full(len(r), shard, np.int32)), pa.array(place),
                         pa.array(r["doc_id"]), pa.array(r["n_tokens"].astype(np.int32)), tokens],
                        ["slot", "shard", "record", "doc_id", "n_tokens", "tokens"])

    return files.select("shard", "content").mapInArrow(
        decode, "slot long, shard int, record long, doc_id long, n_tokens int, tokens array<int>")


def default_vocabulary() -> str:
    """A byte-pair vocabulary for several languages, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def training_order(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and write all documents in training order; return each sequence's slot and document."""
    path = f"{shared_dir(spark)}/training-order-{uuid.uuid4().hex}"
    written = write_training_order(table(spark, tables_dir, "documents"), "doc_id", "text",
                                   vocabulary or default_vocabulary(), path)
    return written.drop("tokens")
