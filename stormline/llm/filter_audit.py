"""How a corpus's quality filters act together, in every order in which they could run.

A document fails each filter or not, whatever ran before.  So one count of documents by
the set of filters they fail is enough to know what every filter removes at every place
of every order, what it only repeats, and what it alone finds.
"""

from __future__ import annotations

import uuid
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import shared_dir
from .common import UPPER, settled, table
from .term_matrix import row_totals, write_term_matrix

LEAST_WORDS = 200
#: Least distinct words and most capital letters, in per cent.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3
SYMBOLS = "#$%&*|"


def occurrences(text: Column, characters: str) -> Column:
    """How many of the ASCII ``characters`` a text holds, repeats included; 0 for null."""
    dropped = characters.encode()

    def batch(texts: pd.Series) -> pd.Series:
        encoded = (t.encode() if t else b"" for t in texts)
        return pd.Series([len(t) - len(t.translate(None, dropped)) for t in encoded], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def interactions(docs: DataFrame, part: str, fails: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """What every filter removes at every step of every order, per part of the documents.

    ``fails`` names each filter by a letter, with its condition for removing a row; a
    null condition doesn't remove.  Returns (part, filter_order, step) with

    * ``kept``: rows left after this step;
    * ``removed``, ``good_lost``, ``toxic_lost``: rows removed here, all and labelled ones;
    * ``redundant``: rows that fail this filter but were removed earlier;
    * ``unique_fails``: rows that fail this filter only;
    * ``shapley``: rows this filter removes, summed over all orders.
    """
    letters = list(fails)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    counts = settled(docs.groupBy(part, failed.alias("failed"), F.coalesce(good, F.lit(False)).alias("good"),
                                  F.coalesce(toxic, F.lit(False)).alias("toxic")).agg(F.count("*").alias("n")))
    orders = list(permutations(range(len(letters))))
    steps = [("".join(letters[i] for i in order), at + 1, 1 << order[at], sum(1 << i for i in order[:at]))
             for order in orders for at in range(len(letters))]
    each = counts.select("*", F.explode(F.array(*[
        F.struct(F.lit(this).alias("this"), F.lit(earlier).alias("earlier")) for this, earlier in
        sorted({step[2:] for step in steps})])).alias("place"))
    each = each.select(part, "failed", "good", "toxic", "n", "place.*")
    fails_here = F.col("failed").bitwiseAND(F.col("this")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    removed = fails_here & ~gone

    def rows(condition: Column, weight: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0)).cast("long")

    # A document's first failing filter removes it, and each of k comes first in one order out of k.
    share = F.col("n") * F.expr(f"{len(orders)} div bit_count(failed)")
    found = each.groupBy(part, "this", "earlier").agg(
        rows(~gone & ~fails_here).alias("kept"), rows(removed).alias("removed"), rows(fails_here & gone).alias("redundant"),
        rows(F.col("failed") == F.col("this")).alias("unique_fails"),
        rows(removed & F.col("good")).alias("good_lost"), rows(removed & F.col("toxic")).alias("toxic_lost"),
        rows(fails_here, share).alias("shapley"))
    orders_run = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, this int, earlier int")
    return found.join(F.broadcast(orders_run), ["this", "earlier"]).select(
        part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, key: str, text: str, part: str, labels: DataFrame, path: str) -> DataFrame:
    """The interactions of five filters over ``docs``, whose term matrix is written under ``path``.

    * A: fewer than 200 words
    * B: fewer distinct words than half of all
    * C: more than 3% capital letters A-Z
    * D: any of the characters ``#$%&*|``
    * E: the same text as a row of a smaller key

    ``part`` says which counts a row belongs to; null counts as the empty text.  Null
    texts count as empty.  Rows without a key never fail E.  ``labels`` holds ``quality``
    and ``toxic`` (1 for yes) for some keys; of repeated labels the larger counts.
    """
    body = F.coalesce(text, F.lit(""))
    facts = F.struct(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                     (occurrences(body, UPPER) * 100 > F.char_length(body) * MOST_CAPITALS).alias("capitals"),
                     (occurrences(body, SYMBOLS) > 0).alias("symbols"), F.unhex(F.sha2(body, 256)).alias("same"))
    matrix, _ = write_term_matrix(docs.select(facts.alias("row"), body.alias("text")), "row", "text", path)
    rows = settled(row_totals(matrix).select("row.*", "n_words", "n_distinct"))
    # The rows to keep have keys of their own, so large groups of copies don't meet in one task.
    first = rows.groupBy("same").agg(F.min("key").alias("key")).where("key IS NOT NULL").withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    joined = rows.join(first, ["key", "same"], "left").join(marks, "key", "left")
    fails = {"A": F.col("n_words") < LEAST_WORDS,
             "B": F.col("n_distinct") * 100 < F.col("n_words") * LEAST_DISTINCT,
             "C": F.col("capitals"), "D": F.col("symbols"),
             "E": F.col("key").isNotNull() & F.col("first").isNull()}
    return interactions(joined, "part", fails, F.col("quality") == 1, F.col("toxic") == 1)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the table ``documents``, per declared language."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    return audit_filters(docs, "doc_id", "text", "lang", labels, f"{shared_dir(spark)}/term-matrix-{uuid.uuid4().hex}")
