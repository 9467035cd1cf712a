"""Zipped CSV files ingested in parallel.

Spark's CSV reader cannot look inside ZIP archives, so a pandas function opens each
archive and reads its members' records one by one, many archives in parallel.  Every
record comes out with its archive, member and position, and its fields under the names
in the member's own header; Spark then casts them.  An archive cannot be split across
tasks and is held in memory whole (at most 2 GiB).
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormline.session import ship_package

RECORD_SCHEMA = "archive string, member string, row_idx long, fields map<string,string>, error string"
CHUNK = 20_000


def _records(name: str, content: bytes) -> Iterator[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.namelist():
                if not member.lower().endswith(".csv"):
                    continue
                with archive.open(member) as raw:
                    lines = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
                    header = [field.strip() for field in next(lines, [])]
                    filled = (line for line in lines if line)
                    for position, line in enumerate(filled):
                        yield name, member, position, dict(zip(header, line)), None
    except (zipfile.BadZipFile, zlib.error, EOFError, UnicodeDecodeError, csv.Error,
            RuntimeError, NotImplementedError) as problem:  # the last two: encrypted, or an unknown compression
        yield name, None, None, None, f"{type(problem).__name__}: {problem}"


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2 ** 31 - 1)
    columns, rows = ["archive", "member", "row_idx", "fields", "error"], []
    for batch in batches:
        for name, content in zip(batch["archive"], batch["content"]):
            for record in _records(name, bytes(content)):
                rows.append(record)
                if len(rows) == CHUNK:
                    yield pd.DataFrame(rows, columns=columns).astype({"row_idx": "Int64"})
                    rows = []
    yield pd.DataFrame(rows, columns=columns).astype({"row_idx": "Int64"})


def csv_records(archives: DataFrame) -> DataFrame:
    """Every record of every CSV member of ``archives`` (``archive`` name, ``content`` bytes).

    ``row_idx`` counts a member's records from 0, without its header and blank lines.  An
    archive that can't be read to its end adds one row with its ``error`` and no fields.
    """
    ship_package(archives.sparkSession)
    return archives.select("archive", "content").mapInPandas(_expand, RECORD_SCHEMA)


def archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The archives stored as files under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.col("path").alias("archive"), "content")


def typed(records: DataFrame, schema_ddl: str) -> DataFrame:
    """Records as typed columns; empty fields, absent columns and values that don't cast are null."""
    fields = [F.nullif(F.col("fields")[f.name], F.lit("")).try_cast(f.dataType).alias(f.name)
              for f in StructType.fromDDL(schema_ddl).fields]
    return records.where("error IS NULL").select("archive", "member", "row_idx", *fields)


def scan_zipped_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All zipped CSV archives under ``path`` as one table: ``archive, member, row_idx`` and the schema's columns."""
    return typed(csv_records(archive_files(spark, path)), schema_ddl)
