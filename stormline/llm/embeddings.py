"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products.

Vectors go to the cell of their nearest centroid.  Two vectors closer than the
threshold can still lie in neighbouring cells, so every vector also visits each cell
whose border is near enough for a partner to be behind it; no pair is missed.
Inside a cell, blocks of vectors are multiplied with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import small_side, settled, table
from .components import connected_components, merge_labels

BLOCK_ROWS = 2048


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centroids of unit ``vectors``, each the direction of its cell's sum."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def cells_of(vectors: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and which cells may be home to vectors within ``reach`` of it.

    A cell's border with the home cell is the plane halfway between their centroids.
    """
    near = vectors @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))[home]
    behind = near[np.arange(len(vectors)), home][:, None] - near
    visits = behind <= reach * apart + 1e-9
    return home, visits


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.stack(vectors.to_numpy()).astype(np.float64)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def embedding_groups(rows: DataFrame, key: str, vector: str, label: str, least_cosine: float = 0.98,
                     sample_rows: int = 5_000, cell_rows: int = 4_096) -> DataFrame:
    """One row per row of ``rows``: key, n_links, component_id, kept.

    Vectors of equal, non-null label and equal length link if their cosine is at least
    ``least_cosine``.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing.  n_links counts the other rows linked directly;
    component_id is the smallest key reachable over links, and that row is kept.
    Keys must be unique.  Centroids are fitted on up to ``sample_rows`` vectors; every
    vector is compared.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                       F.col(label).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & sound
                        & F.exists("vector", lambda x: x != 0))
    # Exact copies are compared once, and counted.
    copies = settled(usable.groupBy("label", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                     .withColumn("length", F.size("vector")))
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    centroids = {}
    for length, n in copies.groupBy("length").count().collect():
        sample = (copies.where(F.col("length") == length).orderBy(F.xxhash64("first")).limit(sample_rows)
                  .select("vector").toArrow().to_pandas())
        centroids[length] = spherical_kmeans(_unit(sample["vector"]), max(1, min(1024, n // cell_rows)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for length, part in b.groupby("length"):
                home, visits = cells_of(_unit(part["vector"]), centroids[length], reach)
                at, cell = np.nonzero(visits)
                out = part.iloc[at].assign(cell=cell, home=home[at] == cell)
                yield out[["length", "label", "cell", "home", "first", "copies", "vector"]]

    kinds = dict(copies.dtypes)
    placed = copies.select("length", "label", "first", "copies", "vector").mapInPandas(
        place, f"length int, label {kinds['label']}, cell int, home boolean, first {kinds['first']}, copies long, vector array<double>")
    placed = settled(placed)
    cell = ["length", "label", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"),
                                      F.ceil(F.count("*") / BLOCK_ROWS).alias("visitors")).where("homes > 0")
    placed = placed.join(small_side(settled(sizes)), cell)
    draw = F.xxhash64("first")
    # Each block of a cell's own vectors meets each block of all vectors that visit it.
    own = placed.where("home").select("*", F.pmod(draw, "homes").alias("a"),
                                      F.explode(F.sequence(F.lit(0), F.col("visitors") - 1)).alias("b"), F.lit(True).alias("own"))
    other = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)).alias("a"),
                          F.pmod(draw, "visitors").alias("b"), F.lit(False).alias("own"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        mine, theirs = block[block["own"]], block[~block["own"]]
        if mine.empty or theirs.empty:
            return pd.DataFrame({"first": [], "links": [], "joined": []})
        a, b = mine["first"].to_numpy(), theirs["first"].to_numpy()
        linked = (_unit(mine["vector"]) @ _unit(theirs["vector"]).T >= least_cosine) & (a[:, None] != b)
        links = linked @ theirs["copies"].to_numpy()
        # Which of the block's vectors hang together, as links to the first of each group.
        nodes, at = np.unique(np.r_[a, b], return_inverse=True)
        i, j = np.nonzero(linked)
        group = merge_labels(np.arange(len(nodes)), at[i], at[len(a) + j])
        joined = np.flatnonzero(group != np.arange(len(nodes)))
        return pd.DataFrame({"first": np.r_[a, nodes[joined]], "links": np.r_[links, np.zeros(len(joined), int)],
                             "joined": pd.array([None] * len(a) + list(nodes[group[joined]]), dtype="object")})

    blocks = own.unionByName(other).select(*cell, "a", "b", "own", "first", "copies", "vector")
    found = settled(blocks.groupBy(*cell, "a", "b").applyInPandas(
        compare, f"first {kinds['first']}, links long, joined {kinds['first']}"))
    groups = connected_components(found.where("joined IS NOT NULL"), "first", "joined")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    known = (copies.join(links, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    members = usable.join(known, ["label", "vector"]).select("key", "n_links", "component_id")
    component = F.coalesce("component_id", "key")
    return (rows.select("key").join(members, "key", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings; one of each group is kept."""
    return embedding_groups(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
