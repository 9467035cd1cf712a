"""Merkle manifests: one hash for a whole dataset, and a short proof for every row.

Each row's digest is a leaf.  Runs of three neighbouring nodes are hashed into their
parent, first within every group and then over the groups, up to one root.  A row's
proof is the list of sibling digests on its way to the root: whoever holds the root
can check one row without reading any other.

Proofs are assembled by pointer jumping.  Every node starts with the siblings beside
it, which lead one level up.  Joining nodes with the ancestors they have reached
doubles that distance and concatenates the segments, so a tree of 20 levels takes five
joins.  Only levels that later joins still need take part, and they shrink ninefold
after the first join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import settled, small_side

FAN_OUT = 3
#: Nodes of this many levels, counted together, make a join side small enough to broadcast (about 25 MB).
BROADCAST_SEGMENTS = 100_000

NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def digest(*texts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the concatenated texts, null if one is null."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: `-` for a null value, else its length in UTF-8 bytes, `:` and its text."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def joined_siblings(path: Column) -> Column:
    """All sibling digests of a proof in one text, level by level and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _numbered(rows: DataFrame) -> DataFrame:
    """Every row with its ``position`` in its ``group`` by ``rank``, and the group's ``size``.

    Rows are sorted by range, so a group spreads over as many tasks as it fills.
    Repeated ranks are told apart by where they were stored, or one task would get them all.
    """
    order = ["group", "rank", "stored"]
    placed = settled(rows.withColumn("stored", F.monotonically_increasing_id()).repartitionByRange(*order)
                     .sortWithinPartitions(*order).drop("rank", "stored")
                     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")))
    pieces = placed.groupBy("group", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("group", "part", F.sum("n").over(group).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(small_side(settled(starts)), ["group", "part"])
            .select("group", "size", (F.col("line") + F.col("shift")).alias("position"), "node", "row"))


def _parents(nodes: DataFrame) -> DataFrame:
    """Runs of neighbouring nodes with the digest of their parent; a lone node is its own."""
    runs = nodes.groupBy("group", "size", F.expr(f"position div {FAN_OUT}").alias("parent")).agg(
        F.array_sort(F.collect_list(F.struct("position", "node", "row"))).alias("run"))
    lone = F.col("size") == 1
    return settled(runs.withColumn("node", F.when(lone, F.col("run")[0]["node"]).otherwise(
        F.sha2(F.array_join("run.node", ""), 256))))


def _steps(runs: DataFrame, level: int) -> DataFrame:
    """The nodes of one level, each with the siblings before and after it."""
    nodes = F.col("run.node")
    each = runs.select("group", "size", nodes.alias("nodes"), F.posexplode("run").alias("at", "child"))
    step = F.struct(F.array_join(F.slice("nodes", 1, F.col("at")), "").alias("before"),
                    F.array_join(F.slice("nodes", F.col("at") + 2, FAN_OUT), "").alias("after"))
    path = F.when(F.col("size") == 1, F.expr(NO_STEPS)).otherwise(F.array(step))
    return each.select("group", F.lit(level).alias("level"), "child.position", "child.row", path.alias("path"))


def _jump(nodes: DataFrame, ancestors: DataFrame, distance: int) -> DataFrame:
    """Extend the paths of ``nodes``, which are ``distance`` steps long, by those of their ancestors there."""
    above = ancestors.select("group", (F.col("level") - distance).alias("level"),
                             F.col("position").alias("ancestor"), F.col("path").alias("further"))
    here = nodes.withColumn("ancestor", F.expr(f"position div {FAN_OUT ** distance}L"))
    joined = here.join(small_side(above, BROADCAST_SEGMENTS // distance), ["group", "level", "ancestor"], "left")
    return joined.select("group", "level", "position", "row",
                         F.concat("path", F.coalesce("further", F.expr(NO_STEPS))).alias("path"))


def _trees(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One tree per group: (group, row, path) of every leaf, and (group, node) of every root."""
    leaves = _numbered(rows)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    runs, height = [_parents(leaves)], 1
    while largest > FAN_OUT:
        largest = -(-largest // FAN_OUT)
        level = runs[-1].where("size > 1").select(
            "group", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
            F.col("parent").alias("position"), "node", F.lit(None).cast(rows.schema["row"].dataType).alias("row"))
        runs.append(_parents(level.where("size > 1")))
        height += 1
    roots = reduce(DataFrame.unionAll, [r.where(f"size <= {FAN_OUT}").select("group", "node") for r in runs])
    found = _steps(runs[0], 0)
    if height > 1:
        inner = settled(reduce(DataFrame.unionAll, [_steps(r, level) for level, r in enumerate(runs)][1:]))
    distance = 1
    while distance < height:
        found = _jump(found, inner.where(F.col("level") == distance), distance)
        ahead = F.col("level") % (2 * distance)
        inner = settled(_jump(inner.where(ahead == 0), inner.where(ahead == distance), distance))
        distance *= 2
    return found.select("group", "row", "path"), roots


def merkle_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """(row, subroot, root, path) for every row of ``rows``, whose column ``leaf`` holds its digest.

    Within a group, leaves stand in ascending ``order``; groups stand by the bytes of
    their text, the null group first.  ``subroot`` is the group's root and ``root`` that
    of the dataset.  ``row`` holds all input columns, whatever their names.  Repeated
    rows are leaves of their own, and so are rows with nulls, which sort first.  A lone
    leaf, or a lone group, is its own root.  An empty table has no proofs.
    """
    # A prefix tells an empty name from a missing one and keeps the order of bytes.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), F.struct(*order).alias("rank"), F.col(leaf).alias("node"),
                         F.struct(*rows.columns).alias("row"))
    within, subroots = _trees(settled(leaves))
    subroots = settled(subroots)
    over, root = _trees(subroots.select(F.lit("").alias("group"), F.struct("group").alias("rank"), "node",
                                        F.struct("group", "node").alias("row")))
    upper = over.join(root, "group").select("row.group", F.col("row.node").alias("subroot"),
                                            F.col("node").alias("root"), F.col("path").alias("further"))
    return within.join(small_side(settled(upper), BROADCAST_SEGMENTS // 10), "group").select(
        "row", "subroot", "root", F.concat("path", "further").alias("path"))
