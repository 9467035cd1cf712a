"""Small pieces the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir

#: A join side of at most this many narrow rows (ids and a few numbers) is broadcast.
BROADCAST_ROWS = 1_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


Batches = Iterator[pa.RecordBatch]


def settled_small(df: DataFrame, make: Callable[[Batches], Batches] = iter, kinds: str | None = None) -> DataFrame:
    """Like :func:`settled`, for many narrow rows: they are kept as compressed Arrow batches.

    Kept is what ``make`` makes of the rows' Arrow batches, in columns of the types ``kinds``.
    """
    def packed(batches: Batches) -> Batches:
        for b in make(batches):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, b.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(b)
            yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["rows"])

    def unpacked(batches: Batches) -> Batches:
        for b in batches:
            for rows in b.column(0):
                yield from pa.ipc.open_stream(rows.as_buffer())

    return settled(df.mapInArrow(packed, "rows binary")).mapInArrow(unpacked, kinds or df.schema)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a settled join side for broadcast if its counted rows are few enough.

    Beyond the bound the join shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``dropped``; null keys stay."""
    return docs.join(small_side(settled(dropped.select(key).distinct())), key, "left_anti")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def row_hash(key: str, text: str) -> Column:
    """A hash of a row's key and text, equal only for rows that are copies of each other."""
    return F.xxhash64(F.col(key).cast("string"), F.lit("|"), F.col(text))
