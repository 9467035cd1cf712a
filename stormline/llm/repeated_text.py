"""Remove long passages that occur more than once anywhere in the corpus.

As in prefix-free parsing (Boucher et al. 2019), a rolling hash over the text marks
triggers that cut it into phrases; equal passages are cut alike wherever they stand.
Strings of the wanted length are identified with the first trigger inside them and
the text that follows it.  Only where such a context occurs twice are the strings'
own hashes brought together, sorted and compared, so unrepeated text never moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import row_hash, settled, table

#: A trigger is a window of this many bytes; one window in TRIGGER_EVERY is one.  Where none
#: is near, one in COMMON_EVERY serves.
WINDOW = 16
TRIGGER_EVERY = 64
COMMON_EVERY = 8
#: Strings that start up to so many bytes apart before the same trigger share a context.
STEP = 64
#: Contexts that occur twice are looked up in a bit table of 2**27 bits (16 MB).
TABLE_BITS = 27

#: Within a context, so many bytes of a string's hash tell it from others.
HASH_BYTES = 6
NAMES = ["context", "row", "start", "end", "strings"]

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any substring of ``data``: a polynomial in wrapping 64-bit arithmetic."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes.powers) <= len(data):
            size = 2 * len(data) + 1
            for name, factor in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * Hashes.powers[: len(data)], out=self.sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * Hashes.inverses[starts])

    def run(self, first: int, end: int, length: int) -> np.ndarray:
        """Hashes of the strings that start at first..end-1."""
        return _mixed((self.sums[first + length: end + length] - self.sums[first:end]) * Hashes.inverses[first:end])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def contexts(hashes: Hashes, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all strings of ``length`` bytes in a text of ``size`` bytes.

    Strings first..end-1 of an entry share its key.  Equal strings always have equal keys.
    """
    count = size - length + 1
    windows = hashes.run(0, size - WINDOW + 1, WINDOW)
    triggers = np.flatnonzero(windows < np.uint64(2**64 // TRIGGER_EVERY))
    before = np.r_[-1, triggers[:-1]] if len(triggers) else triggers
    steps = (length - WINDOW) // STEP
    used = np.minimum(-(-(triggers - before) // STEP), steps)
    trigger = np.repeat(triggers, used)
    step = np.arange(len(trigger)) - np.repeat(np.cumsum(used) - used, used)
    first = np.maximum(trigger - STEP * (step + 1) + 1, np.repeat(before, used) + 1)
    end = np.minimum(trigger - STEP * step + 1, count)
    fits = first < end
    trigger, step, first, end = trigger[fits], step[fits], first[fits], end[fits]
    keys = hashes.at(trigger, length - STEP * (step + 1)) + step.astype(np.uint64)
    # Text that repeats itself may have no trigger for long; strings there use commoner ones.
    covered = np.zeros(count + 1, np.int32)
    np.add.at(covered, first, 1)
    np.add.at(covered, end, -1)
    alone = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    common = np.flatnonzero(windows < np.uint64(2**64 // COMMON_EVERY)) if len(alone) else triggers
    following = np.r_[common, size + length][np.searchsorted(common, alone)]
    step = np.minimum((following - alone) // STEP, steps)
    following = np.where(step < steps, following, alone)  # without any, strings stand for themselves
    new = np.r_[True, (np.diff(alone) > 1) | (np.diff(following) != 0) | (np.diff(step) != 0)][: len(alone)]
    at = np.flatnonzero(new)
    begin, stop = alone[at], alone[np.r_[at[1:], len(alone)][: len(at)] - 1] + 1
    step, following = step[at], following[at]
    more = hashes.at(following, np.where(step < steps, length - STEP * (step + 1), length)) + (step + steps).astype(np.uint64)
    return np.r_[keys, more], np.r_[first, begin], np.r_[end, stop]


def _texts(batch: pa.RecordBatch, column: int, least: int) -> Iterator[tuple[int, np.ndarray]]:
    for i, t in enumerate(batch.column(column)):
        data = t.as_buffer() if t.is_valid else None
        if data is not None and data.size >= least:
            yield i, np.frombuffer(data, np.uint8)


def _runs(found: np.ndarray, rows: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Row, start and end of each run of neighbouring places that are ``found``."""
    rows, places = rows[found], places[found]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (places[1:] != places[:-1] + 1)][: len(rows)]
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(rows)][: len(starts)] - 1
    return [rows[starts], places[starts].astype(np.int32), (places[ends] + 1).astype(np.int32)]


def _seen_again(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which are the first of their kind."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    del ordered
    again, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first[order[1:][same]] = False
    return again, first


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """(row, start, end) of all strings of ``length`` bytes in ``text`` that occur more than once.

    ``rows`` has the columns row (long) and text (binary).  Strings start at start..end-1.
    """
    if length < WINDOW + STEP:
        raise ValueError(f"length must be at least {WINDOW + STEP}")
    spark = rows.sparkSession

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, data in _texts(b, 0, length):
                keys = contexts(Hashes(data), len(data), length)[0]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["context"])

    twice = rows.select("text").mapInArrow(list_keys, "context long").groupBy("context").count().where("count > 1")
    place = F.shiftrightunsigned("context", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(context, {64 - TABLE_BITS}) & 63 as int))")
    words = (twice.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
             .toArrow())  # at most 2**21 rows, however large the corpus
    filled = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    filled[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    known = spark.sparkContext.broadcast(filled)

    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings that may occur twice, by context; null strings are runs already known to."""
        for b in batches:
            ids, found = b.column(0).to_numpy(), []
            for i, data in _texts(b, 1, length):
                hashes = Hashes(data)
                keys, first, end = contexts(hashes, len(data), length)
                at = keys >> np.uint64(64 - TABLE_BITS)
                maybe = (known.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                if maybe.any():
                    keys, first, sizes = keys[maybe], first[maybe], (end - first)[maybe]
                    places = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                    found.append((keys, np.full(len(keys), i, np.int32), first, sizes, places.astype(np.int32), hashes.at(places, length)))
            if not found:
                continue
            keys, text, first, sizes, places, strings = map(np.concatenate, zip(*found))
            found.clear()  # held twice otherwise
            # What repeats within the batch is settled here; other batches need it only once.
            again, fresh = _seen_again(strings)
            row, start, end = _runs(again, np.repeat(text, sizes), places)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)[:1].repeat(len(row))), pa.array(ids[row]), pa.array(start), pa.array(end),
                 pa.nulls(len(row), pa.binary())], NAMES)
            kept = np.add.reduceat(fresh, np.cumsum(sizes) - sizes, dtype=np.int64) > 0
            short = strings[np.repeat(kept, sizes)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            keys, text, first, sizes = keys[kept], text[kept], first[kept], sizes[kept]
            offsets = np.r_[0, np.cumsum(sizes) * HASH_BYTES].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[text]), pa.array(first.astype(np.int32)),
                 pa.array((first + sizes).astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(short)])], NAMES)

    def equal(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Runs of strings that occur twice among rows that hold all strings of their contexts."""
        part = pa.Table.from_batches(held)
        context, row, first, end = (part.column(i).to_numpy() for i in range(4))
        settled_ = part.column(4).is_null().to_numpy()
        sizes = np.where(settled_, 0, end - first).astype(np.int64)
        short = np.frombuffer(b"".join(part.column(4).drop_null().to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        strings = np.zeros((len(short), 8), np.uint8)
        strings[:, :HASH_BYTES] = short
        strings = _mixed(strings.view(np.uint64).reshape(-1) ^ _mixed(np.repeat(context, sizes).view(np.uint64)))
        places = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        runs = _runs(_seen_again(strings)[0], np.repeat(row, sizes), places)
        return pa.RecordBatch.from_arrays([pa.array(np.r_[a[settled_], b]) for a, b in zip((row, first, end), runs)], NAMES[1:4])

    def find_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            keys = b.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last context may go on
            if cut:
                yield equal([*held, b.slice(0, cut)])
                held = []
            held.append(b.slice(cut))
        if held:
            yield equal(held)

    return (rows.mapInArrow(list_strings, "context long, row long, start int, end int, strings binary")
            .repartition("context").sortWithinPartitions("context").mapInArrow(find_equal, "row long, start int, end int"))


def without_repeats(docs: DataFrame, key: str, text: str, length: int = 400) -> DataFrame:
    """One row per row of ``docs``: key, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    Every byte of a string of ``length`` bytes that also starts elsewhere, in the same or
    another text, is removed.  n_spans counts the runs removed.  Null texts are empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), row_hash(key, text).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = settled(repeated_strings(rows.select("row", "text"), length))
    runs = runs.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, removed, spans = [], [], []
            for data, begin, stop in zip(*(b.column(i).to_pylist() for i in (1, 2, 3))):
                left, end, gone, pieces = [], 0, 0, 0
                for s, e in zip(begin or (), stop or ()):
                    pieces += s > end or not pieces
                    left.append(data[end:s])
                    gone += max(0, e - 1 + length - max(s, end))
                    end = max(end, e - 1 + length)
                kept.append(b"".join([*left, data[end:]]))
                removed.append(gone)
                spans.append(pieces)
            sizes = pa.compute.binary_length(b.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array(kept, pa.binary())], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(runs, "row", "left").select("key", "text", "runs.start", "runs.end")
            .mapInArrow(cut, f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_removed long, "
                             "n_spans long, kept binary").withColumnRenamed("key", key))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    cut = without_repeats(table(spark, tables_dir, "documents"), "doc_id", "text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
