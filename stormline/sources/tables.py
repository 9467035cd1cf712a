"""Parquet and CSV tables: reading with pruning, and idempotent writing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one Parquet table; ``columns`` prunes the scan to what the job needs."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def scan_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """Scan a table written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Write a Parquet table.

    ``overwrite`` replaces the whole table in one committed job, so a rerun after a
    stop leaves one copy of every row.  With ``partition_by`` the overwrite is
    dynamic: only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sep: str = ",", null_value: str | None = None) -> DataFrame:
    """Read CSV with a header line.  Types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_columns(spark: SparkSession, path: str, columns: Sequence[str],
                     schema: StructType | None = None) -> DataFrame:
    """Read only the named CSV columns; names may contain spaces or hyphens."""
    return scan_csv(spark, path, schema=schema).select(*[F.col(f"`{c}`") for c in columns])


def scan_csv_text(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read CSV columns by their header names and cast them; a missing column is an error.

    Quotes inside fields are doubled, and fields keep their line breaks and white space.
    Empty fields and values that don't cast are null.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.col(f"`{name}`").try_cast(kind).alias(name) for name, kind in columns.items()])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write comma-separated files with a header line."""
    df.write.mode(mode).option("header", True).csv(path)


def with_file_order(df: DataFrame, name: str = "row_idx") -> DataFrame:
    """Add the 0-based line position of each row in file order.

    Parquet exposes each row's index inside its file (``_metadata.row_index``).
    Files are taken in path order; each file's rows are offset by the row counts
    of the files before it.  The offsets come from a one-row-per-file aggregate,
    so no task ever sees more than its own split.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_in_file"))
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    from pyspark.sql import Window
    offsets = per_file.select(
        "_file",
        (F.sum("_rows").over(Window.orderBy("_file")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    out = tagged.join(offsets, "_file")
    return out.select(*[F.col(f"`{c}`") for c in df.columns],
                      (F.col("_offset") + F.col("_in_file")).alias(name))
