"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint in which each bit is the majority vote
of its word shingles' hashes (Charikar 2002).  Two fingerprints that differ in few
bits share most of their eight bytes at the same positions, so an inverted index
over positional bytes finds every candidate pair: those sharing the guaranteed
number of bytes are verified by their exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import settled, table
from .components import connected_components, merge_labels

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
    of fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)),
                         dtype=np.uint64, count=count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = count // 255 * 255  # sums of 255 bits fit in a byte, which is fast to add
    votes = bits[full:].sum(axis=0, dtype=np.int64)
    if full:
        votes += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * votes > count, bitorder="little")
    return int(packed.view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints, computed in Arrow batches."""
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def byte_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two fingerprints within ``max_bits`` share one whole.

    At most ``max_bits`` of the eight bytes differ.  Up to four bits, at least four
    bytes agree, and by Turan's construction 20 triples meet every choice of four:
    those inside one of three blocks, and those with two positions in a block and
    one in the next.  Beyond that, single bytes do.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7")
    if max_bits > 4:
        return [(i,) for i in range(8)]
    block = [0, 0, 0, 1, 1, 1, 2, 2]
    fits = {(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2)}
    return [t for t in combinations(range(8), 3) if tuple(block[i] for i in t) in fits]


def _linked(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a list that are reachable from each other.

    ``lists`` is sorted.  Each row is compared with the one 1, 2, 3... places on, for
    all lists at once.  Pairs already joined by links found before are skipped, so a
    large group of near copies yields a spanning set of links, not all its pairs.
    """
    n = len(lists)
    label, left, right = np.arange(n), [], []
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    member = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    step, at = 1, np.arange(n - 1)
    while True:
        at = at[: np.searchsorted(at, n - step)]
        at = at[member[at] == member[at + step]]
        if not at.size:
            break
        a = at[label[at] != label[at + step]]
        other = prints[a] ^ prints[a + step]
        same_bytes = (other.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        a, other = a[same_bytes >= 8 - max_bits], other[same_bytes >= 8 - max_bits]
        a = a[np.bitwise_count(other) <= max_bits]
        if a.size:
            left.append(prints[a])
            right.append(prints[a + step])
            label = merge_labels(label, a, a + step)
            joined = np.minimum.reduceat(label, starts) == np.maximum.reduceat(label, starts)
            at = at[~joined[member[at]]]
        step += 1
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (left, right) that join all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair is listed; every pair is connected through listed ones.
    """
    positions = byte_positions(max_bits)

    def posting(number: int, places: tuple[int, ...]) -> Column:
        value = F.lit(number).cast("long")
        for p in places:
            byte = F.shiftrightunsigned(column, 8 * p).bitwiseAND(F.lit(255))
            value = F.shiftleft(value, 8) + byte
        return value

    lists = prints.select(F.explode(F.array(*[posting(i, p) for i, p in enumerate(positions)])).alias("list"),
                          F.col(column).alias("print"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]

        def links(ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            pair = _linked(ids, values, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pair], ["left", "right"])

        for b in batches:
            ids = np.r_[held[0], b.column(0).to_numpy()]
            values = np.r_[held[1], b.column(1).to_numpy().view(np.uint64)]
            cut = np.searchsorted(ids, ids[-1]) if len(ids) else 0  # the last list may go on
            if cut:
                yield links(ids[:cut], values[:cut])
            held = [ids[cut:], values[cut:]]
        if len(held[0]):
            yield links(*held)

    dealt = lists.repartition("list").sortWithinPartitions("list", "print")
    return dealt.mapInArrow(scan, "left long, right long")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key reachable over links.  Null and empty texts
    have fingerprint 0 and link like any other.  Repeated rows stay repeated; rows
    with a null key get the component of their fingerprint.
    """
    ship_package(docs.sparkSession)
    rows = settled(docs.select(F.col(key), simhash(F.col(text), shingle_words).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    groups = connected_components(fingerprint_links(prints, "fingerprint", max_bits), "left", "right")
    prints = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_key", F.coalesce("component", "fingerprint").alias("component"))
    first = prints.groupBy("component").agg(F.min("first_key").alias("component_id"))
    by_print = prints.join(first, "component").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str, shingle_words: int = 4,
                             max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint in hex and the smallest id in its near-duplicate group."""
    found = near_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words, max_bits)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
