"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents, in shuffled order, form one stream of words that is cut
into equal blocks.  Slots of the mix take the points of the golden-ratio sequence,
map them through the sources' cumulative weights, and take each source's blocks in
turn: any stretch of the mix has every source close to its share.  All of it runs as
DataFrame functions, and reruns give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import row_hash, settled, small_side, table

#: Fractional part of the golden ratio.
GOLDEN = (math.sqrt(5) - 1) / 2
#: About so many rows are numbered in one task at a time.
CHUNK_ROWS = 20_000
BINS = 1024
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09\x0A\x0B\x0C\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source_no, source, source_size, target) from one row (source, source_size) per source.

    Sources, by code point with null last, weigh ``weights`` in turn and divide
    ``share`` times the total size.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until none is above.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    number = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))))
    rows = sizes.select("source", "source_size", number.alias("source_no"), weight.alias("weight"))
    # Sources reach their limit in order of limit per weight.  Filling them in that order,
    # one stays below it if an even division of what is left gives it less.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.greatest(left / open_weight, F.lit(0.0))
    rows = rows.withColumn("full", limit <= level * F.col("weight")).withColumn("level", level)
    # The first source that is not filled has the final level; later ones compute less.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), limit).otherwise(F.least(level * F.col("weight"), limit))
    return rows.select("source_no", "source", "source_size", target.alias("target"))


def _running(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group.

    Sums run inside chunks, which follow each other within a group, and start from
    the chunks' own running totals, so that no task holds a whole group.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, chunk).agg(F.sum(value).alias("_total"))
    totals = totals.select(group, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(small_side(settled(totals)), [group, chunk])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_base"))


def _schedule(targets: DataFrame, block: int, salt: int) -> DataFrame:
    """(slot, source_no, turn): which source fills each slot, and with its how-manieth block."""
    spark = targets.sparkSession
    needs = targets.select("source_no", "target", F.ceil(F.round("target") / block).alias("needed"))
    ends = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    shares = needs.select("source_no", "needed", ((ends - F.col("target")) / total).alias("low"),
                          (ends / total).alias("high")).where("needed > 0")
    slots = shares.agg(F.sum("needed")).first()[0] or 0
    start = (salt % 1000) / 1000
    point = F.col("slot") * GOLDEN + start
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point - F.floor(point))
    # Points meet the sources of their bin, so no point is compared with every source.
    bins = F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))
    ranges = shares.select("source_no", "low", "high", F.explode(bins).alias("bin"))
    drawn = (points.withColumn("bin", F.floor(F.col("point") * BINS)).join(ranges, "bin")
             .where("point >= low AND point < high")
             .select("slot", "source_no", F.floor(F.col("slot") / CHUNK_ROWS).alias("chunk"), F.lit(1).alias("one")))
    drawn = _running(settled(drawn), "source_no", "chunk", ["slot"], "one", "turn")
    drawn = drawn.join(small_side(settled(needs)), "source_no").where("turn < needed")
    drawn = settled(drawn.select("slot", "source_no", "turn"))
    # The points' counts differ from the shares by a few; the last slots make up for that.
    had = drawn.groupBy("source_no").agg(F.count("*").alias("had"))
    rest = (needs.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0)))
            .where("had < needed")
            .select("source_no", F.explode(F.sequence("had", F.col("needed") - 1)).alias("turn")))
    return drawn.union(rest.select((F.lit(slots) + F.col("turn")).alias("slot"), "source_no", "turn"))


def mixture(docs: DataFrame, key: str, text: str, source: str, weights: tuple[float, ...] = (5, 2, 1),
            share: float = 1.5, most: float = 2.0, block: int = 2048, salt: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces that the mix takes.

    The first table has key, copy, row, size, source_size and target; the second has slot,
    copy, pass, first_word and n_words: read by slot, it is the mix.  ``copy`` joins them
    and numbers the rows, ``row`` is a hash of key and text.  ``pass`` is 1 where a document
    is taken for the second time.  Texts without words take no part.  A null source is a
    source like any other.  ``most`` is at most 2.
    """
    if not 0 < most <= 2:
        raise ValueError("most must be above 0 and at most 2")
    rows = settled(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), row_hash(key, text).alias("row"),
                               word_count(F.col(text)).alias("size"), F.monotonically_increasing_id().alias("copy")))
    counts = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settled(source_targets(counts, weights, share, most))
    known = small_side(targets)
    rows = rows.join(known, rows["source"].eqNullSafe(known["source"])).drop("source")
    # Documents in shuffled order, as intervals of their source's stream of words.
    chunks = max(1, rows.count() // CHUNK_ROWS)
    draw = F.xxhash64("row", F.lit(salt))
    placed = rows.withColumn("draw", draw).withColumn("chunk", F.floor(
        F.shiftrightunsigned("draw", 33) * (chunks / 2**31)))
    placed = settled(_running(placed, "source_no", "chunk", ["draw", "copy"], "size", "start"))
    # The stream is passed through as often as the target asks, at most twice.
    passes = placed.where("size > 0").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("pass"))
    at = F.col("pass") * F.col("source_size") + F.col("start")
    blocks = F.sequence(F.floor(at / block), F.floor((at + F.col("size") - 1) / block))
    pieces = (passes.where(at < F.round("target"))
              .select("copy", "pass", "source_no", "size", "target", at.alias("at"), F.explode(blocks).alias("turn")))
    schedule = _schedule(targets, block, salt)
    begin = F.greatest("at", F.col("turn") * block)
    end = F.least(F.col("at") + F.col("size"), (F.col("turn") + 1) * block, F.round("target").cast("long"))
    taken = (pieces.join(schedule, ["source_no", "turn"]).where(begin < end)
             .select("slot", "copy", "pass", (begin - F.col("at")).alias("first_word"), (end - begin).alias("n_words")))
    return placed.select("key", "copy", "row", "size", "source_size", "target"), taken


def mixed_texts(docs: DataFrame, key: str, text: str, source: str, **settings: float) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, a text cut where its source's share ends.

    ``settings`` are those of ``mixture``.
    """
    placed, pieces = mixture(docs, key, text, source, **settings)
    placed = placed.select("copy", "row", "size")
    takes = pieces.groupBy("copy", "pass").agg(F.sum("n_words").alias("words")).join(placed, "copy")
    takes = settled(takes.select(F.col("row").alias("_row"), F.when(F.col("words") < F.col("size"), F.col("words")).alias("_words")))
    columns = docs.columns
    docs = docs.withColumn("_row", row_hash(key, text))
    if placed.select("row").distinct().count() < placed.count():
        docs = docs.dropDuplicates(["_row"])  # ``takes`` has an entry for every copy
    start = F.array_join(F.slice(F.split(F.regexp_replace(text, f"^{SPACE}", ""), SPACE), 1, F.col("_words").cast("int")), " ")
    return (docs.join(small_side(takes), "_row")
            .withColumn(text, F.when(F.col("_words").isNull(), F.col(text)).otherwise(start)).select(*columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words the mix takes, beside its source's size and target."""
    docs, pieces = mixture(table(spark, tables_dir, "documents"), "doc_id", "text", "source")
    taken = pieces.groupBy("copy").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, "copy", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
