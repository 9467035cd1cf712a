"""Find benchmark passages in training documents by winnowed fingerprints.

From every window of ``window`` consecutive words, winnowing keeps the smallest
hash of the word k-grams inside it (Schleimer et al. 2003).  Two equal windows keep
the same hash at the same place, so joining the kept hashes of documents and
benchmark items finds every shared window.  Each match is then laid over the
document's words and compared word by word.  All of it runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import ascii_lower, row_hash, settled, small_side, table

#: Characters between words: all of ASCII but digits and (lower-cased) letters.  Listing
#: them singly lets the regex engine look each one up in a table.
SEPARATORS = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isdigit() and not chr(c).islower()) + "]+"

#: A k-gram is held in one long: the upper bits of its hash, then its word position.
PLACE = (1 << 28) - 1


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _over_runs(rows: DataFrame, column: str, width: int, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace an array's elements by the merger of each run of ``width`` neighbours.

    Runs grow by doubling, each step in a projection of its own so that it is computed once.
    """
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left = F.greatest(F.size(column) - step, F.lit(0))
        rows = rows.withColumn(column, F.zip_with(F.slice(column, 1, left), F.slice(column, 1 + step, left), merge))
        reach += step
    return rows


def _winnowed(rows: DataFrame, marks: str, window: int, gram: int) -> DataFrame:
    """Add ``marks``: the smallest k-gram of each window, from the words' ``hashes``."""
    enough = F.when(F.size("hashes") >= window, F.col("hashes"))
    rows = rows.withColumn(marks, F.coalesce(enough, F.array().cast("array<bigint>")))
    rows = _over_runs(rows, marks, gram, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn(marks, F.transform(marks, lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))))
    return _over_runs(rows, marks, window - gram + 1, lambda a, b: F.least(a, b))


def _unpacked(*keep: str | Column) -> list[str | Column]:
    return [*keep, F.col("mark").bitwiseAND(F.lit(~PLACE)).alias("hash"),
            F.col("mark").bitwiseAND(F.lit(PLACE)).cast("int").alias("place")]


def _window_text(start: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", start + 1, length))


def contamination(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
                  window: int = 10, gram: int = 4) -> DataFrame:
    """One row per document: key, n_words, n_hit, n_items, item_keys, contaminated.

    A document word is hit if it lies in a run of ``window`` words that also occurs in
    an item; an item of fewer words counts as one window.  ``item_keys`` is the sorted
    array of the items (as strings) whose windows occur.  Null and empty texts have no
    words and hit nothing.  Repeated rows each get the same result; items with a null
    key are found but not listed.
    """
    items = settled(items.select(F.col(item_key).cast("string").alias("item"),
                                 words_of(F.col(item_text)).alias("words")).where(F.size("words") > 0))
    # Items shorter than a window match as a whole, each length being a window of its own.
    shorter = items.where(F.size("words") < window).select(F.size("words")).distinct().collect()
    grams = {window: min(gram, window)} | {r[0]: r[0] for r in shorter}
    doc_words = docs.select(F.col(key), row_hash(key, text).alias("row"), words_of(F.col(text)).alias("words"))
    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")
    marked = doc_words.select(key, "row", hashes)
    for length, k in grams.items():
        marked = _winnowed(marked, f"marks_{length}", length, k)
    marked = settled(marked.select(key, "row", F.size("hashes").cast("long").alias("n_words"), *[
        F.array_distinct(f"marks_{length}").alias(f"marks_{length}") for length in grams]))
    windows, seeds = [], []
    for length, k in grams.items():
        source = items if length == window else items.where(F.size("words") == length)
        starts = _winnowed(source.select("item", "words", hashes), "marks", length, k).select("item", "words", F.posexplode("marks").alias("start", "mark"))
        windows.append(settled(starts.select(*_unpacked("item", "start"), F.lit(length).alias("length"),
                                             _window_text(F.col("start"), F.lit(length)).alias("window"))))
        known = small_side(settled(windows[-1].select(
            "hash", (F.col("place") - F.col("start")).alias("offset"), "length", "window").distinct()), 100_000)
        found = (marked.select("row", F.explode(f"marks_{length}").alias("mark")).select(*_unpacked("row"))
                 .join(known, "hash"))
        seeds.append(found.select("row", F.struct(
            (F.col("place") - F.col("offset")).alias("start"), "length", "window").alias("seed")).where("seed.start >= 0"))
    seeds = settled(reduce(DataFrame.union, seeds).groupBy("row").agg(F.collect_set("seed").alias("seeds")))
    matches = F.filter("seeds", lambda s: _window_text(s["start"], s["length"]) == s["window"])
    doc_words = docs.select(row_hash(key, text).alias("row"), F.col(text).alias("text"))
    found = settled(doc_words.join(small_side(seeds.select("row")), "row", "left_semi").distinct()
                    .join(seeds, "row").select("row", "seeds", words_of(F.col("text")).alias("words"))
                    .select("row", matches.alias("found")).where(F.size("found") > 0))
    covered = F.flatten(F.transform("found", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = found.select("row", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    window_items = reduce(DataFrame.union, windows).select("window", "length", "item").distinct()
    listed = (found.select("row", F.explode(F.array_distinct(F.transform(
        "found", lambda s: F.struct(s["window"].alias("window"), s["length"].alias("length"))))).alias("w"))
        .select("row", "w.*").join(window_items, ["window", "length"])
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("item_keys")))
    none = F.array().cast("array<string>")
    return (marked.join(hits.join(listed, "row"), "row", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("item_keys"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_keys", none).alias("item_keys"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside benchmark passages, with a digest of the items concerned."""
    found = contamination(table(spark, tables_dir, "documents"), "doc_id", "text",
                          table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_keys", ","), 256).alias("items_sha256"), "contaminated")
