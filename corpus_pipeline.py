"""Prepare a corpus for training: from raw documents to token records in training order.

Every stage takes the documents that the one before it kept, as stored Parquet, and
returns their columns, whatever further ones there are.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormline.llm import decontamination, language, mixing, simhash, training_order
from stormline.llm.common import table, without
from stormline.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the declared languages, or hold no letters (null and empty ones too).

    Documents without an id stay.
    """
    model = language.text_model(docs, "doc_id", "text", "lang")
    found = language.identify(docs, "doc_id", "text", "lang", "source", model)
    return without(docs, found.where("language IS NULL"), "doc_id")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that of the smallest id, the first stored of several.

    Null and empty texts are one group, and rows without an id come last.
    """
    placed = docs.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
                         F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    ranked = placed.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place").alias("rank"), "doc.text")
    groups = simhash.near_duplicates(ranked, "rank", "text", shingle_words=4, max_bits=4)
    return without(placed, groups.where("rank.place != component_id.place").select("rank.place"), "place").select("doc.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts hold none."""
    found = decontamination.contamination(docs, "doc_id", "text", table(spark, tables_dir, "benchmark"), "item_id", "text")
    return without(docs, found.where("contaminated"), "doc_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks."""
    return mixing.mixed_texts(docs, "doc_id", "text", "source")


def token_records(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' tokens in training order; return where each sequence went."""
    path = f"{shared_dir(spark)}/training-order-{uuid.uuid4().hex}"
    return training_order.write_training_order(docs, "doc_id", "text", training_order.default_vocabulary(), path).drop("tokens")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("mix", mixed_sources),
    ("token records", token_records),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what they keep is stored in the shared folder."""
    docs, folder = table(spark, tables_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
