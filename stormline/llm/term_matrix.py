"""The sparse document-term matrix of a corpus, in compressed rows.

Documents are cut into shards of a few megabytes.  A task numbers a shard's words,
counts them by document, and lists each word once with its number in the corpus.  Only
those lists are shuffled, to build the dictionary: a word in every document costs one
row a shard, not one a document.

A word's number in the corpus is its 64-bit hash, so that tasks agree on it without
asking each other.  Two of n words share a number with a chance of n^2 / 2^65; rows keep
an entry for each even then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 8 * 2 ** 20


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs (start, number) of neighbouring texts that fit into a shard together."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SHARD_BYTES, side="right")))
        yield start, stop - start
        start = stop


def _compressed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Starts of the rows, the word number and count of each entry, and the numbered words."""
    words = pc.ascii_split_whitespace(texts)
    row, word = pc.list_parent_indices(words), words.flatten()
    filled = pc.greater(pc.binary_length(word), 0)  # white space at the ends leaves empty words
    numbered = word.filter(filled).dictionary_encode()
    width = max(len(numbered.dictionary), 1)
    entries, counts = np.unique(row.filter(filled).to_numpy().astype(np.int64) * width + numbered.indices.to_numpy(),
                                return_counts=True)
    starts = np.searchsorted(entries, np.arange(len(texts) + 1) * width)
    return starts, entries % width, counts, numbered.dictionary


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        for start, length in _slices(pc.binary_length(texts).to_numpy()):
            starts, columns, counts, words = _compressed(texts.slice(start, length))
            terms = np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
            listed = pa.StructArray.from_arrays([terms.view(np.int64), words], ["term", "word"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, length], batch.column("row").slice(start, length)),
                 *[pa.array([values.astype("<i4").tobytes()]) for values in (starts, columns, counts)],
                 pa.ListArray.from_arrays([0, len(words)], listed)],
                ["rows", "starts", "columns", "counts", "words"])


def write_term_matrix(docs: DataFrame, row: str, text: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the matrix and its dictionary (term, word) under ``path`` and return them.

    A row of the matrix is a shard: its documents' columns ``row``; the position where
    each document's entries start, and where the last ones end; for every entry its
    column, ascending within a document, and how often the document has that word; and
    for every column the word's number in the corpus, ``terms``.  Starts, columns and
    counts are buffers of little-endian 32-bit integers, as array libraries take them.

    Words are runs of anything but ASCII white space; case counts.  Null and empty texts
    have no entries; repeated documents have a row each.
    """
    spark, kind = docs.sparkSession, docs.schema[row].dataType.simpleString()
    docs.select(F.col(row).alias("row"), F.col(text).alias("text")).mapInArrow(
        _shards, f"rows array<{kind}>, starts binary, columns binary, counts binary, "
                 "words array<struct<term: long, word: string>>").write.option("compression", "zstd").parquet(f"{path}/matrix")
    shards = spark.read.parquet(f"{path}/matrix")
    shards.select(F.explode("words").alias("entry")).select("entry.*").distinct().write.parquet(f"{path}/dictionary")
    return (shards.select("rows", "starts", "columns", "counts", F.col("words.term").alias("terms")),
            spark.read.parquet(f"{path}/dictionary"))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            starts, counts = (np.frombuffer(batch.column(name)[i].as_buffer(), "<i4") for name in ("starts", "counts"))
            running = np.r_[0, np.cumsum(counts, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rows")[i].values, pa.array(np.diff(running[starts])),
                 pa.array(np.diff(starts).astype(np.int64))], ["row", "n_words", "n_distinct"])


def row_totals(matrix: DataFrame) -> DataFrame:
    """(row, n_words, n_distinct) of every document: its row's sum and number of entries."""
    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    return matrix.select("rows", "starts", "counts").mapInArrow(
        _totals, f"row {kind}, n_words long, n_distinct long")
