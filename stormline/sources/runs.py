"""Stored results that stay readable while newer ones are written.

Every run writes a folder of its own below its job's folder, and is recorded there only
when it is complete.  So a result that a caller still reads never changes, an interrupted
run is never read, and a table trained on other input files is not mistaken for a current
one.  Old runs are kept: delete their folders when nothing reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.sources.tables import table_path

RECORD = "run string, inputs string, finished timestamp"


def input_version(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """A text that changes when a file of the named tables is added, removed or written again."""
    versions = []
    for name in names:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(table_path(tables_dir, name)).select("path", "length", "modificationTime"))
        found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        versions.append(f"{name}:{found[0]}:{found[1]}")
    return " ".join(versions)


def new_run(folder: str) -> str:
    """A folder that no other run uses."""
    return f"{folder}/run-{uuid.uuid4().hex}"


def record_run(spark: SparkSession, folder: str, path: str, inputs: str = "") -> None:
    """Publish the complete run at ``path``, made from the input version ``inputs``."""
    row = spark.range(1).select(F.lit(path.rsplit("/", 1)[-1]).alias("run"), F.lit(inputs).alias("inputs"),
                                F.current_timestamp().alias("finished"))
    row.coalesce(1).write.mode("append").parquet(f"{folder}/published")


def latest_run(spark: SparkSession, folder: str, inputs: str | None = None) -> str | None:
    """The path of the newest complete run, or None; with ``inputs``, of one made from that version."""
    try:
        runs = spark.read.schema(RECORD).parquet(f"{folder}/published")
    except AnalysisException:  # nothing published yet
        return None
    if inputs is not None:
        runs = runs.where(F.col("inputs") == inputs)
    newest = runs.agg(F.max_by("run", "finished")).first()[0]
    return f"{folder}/{newest}" if newest else None


def publish(df: DataFrame, folder: str, inputs: str = "") -> DataFrame:
    """Store ``df`` as a new run and return it as stored."""
    spark, path = df.sparkSession, new_run(folder)
    df.write.parquet(path)
    record_run(spark, folder, path, inputs)
    return spark.read.schema(df.schema).parquet(path)
