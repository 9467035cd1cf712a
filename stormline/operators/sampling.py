"""Reproducible sampling and splitting keyed by a row id.

Spark's seeded ``sample`` and ``randomSplit`` depend on how rows are
partitioned.  These operators draw one uniform number per row from a hash of
``(salt, seed, key)`` instead, so the same seed gives the same rows whatever the
input order, partition count or cluster size, and no pass over the data is
needed beyond a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.functions.expressions import keyed_uniform

DEFAULT_SEED = 5000


def bernoulli_sample(df: DataFrame, fraction: float, key: str, seed: int = DEFAULT_SEED,
                     salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in 0..1, got {fraction}")
    return df.filter(keyed_uniform(salt, seed, key) < F.lit(float(fraction)))


def class_fractions(df: DataFrame, label: str, classes: tuple[int, int] = (0, 1)) -> DataFrame:
    """Per class, the keep probability that balances the two classes.

    The minority class keeps all rows and the majority keeps minority/majority.
    With equal counts both stay whole; when a class is empty both get 0.  The
    result has one row per class, so joining it is a broadcast of two rows.
    """
    spark = df.sparkSession
    n = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    spine = spark.createDataFrame([(c,) for c in classes], f"{label} int")
    full = spine.join(n, label, "left").fillna(0, ["_n"])
    from pyspark.sql import Window
    every = Window.partitionBy()
    small = F.min("_n").over(every)
    large = F.max("_n").over(every)
    frac = (F.when(small == 0, F.lit(0.0))
            .when(F.col("_n") == small, F.lit(1.0))
            .otherwise(small.cast("double") / large))
    return full.select(label, frac.alias("_fraction"))


def undersample(df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED,
                salt: str = "balance", classes: tuple[int, int] = (0, 1)) -> DataFrame:
    """Keep the minority class whole and sample the majority down to about its size.

    Rows whose label is not one of ``classes`` are dropped.
    """
    fractions = class_fractions(df.filter(F.col(label).isin(*classes)), label, classes)
    joined = df.join(F.broadcast(fractions), label)
    kept = joined.filter(keyed_uniform(salt, seed, key) < F.col("_fraction"))
    return kept.select(*df.columns)


def train_test_split(df: DataFrame, key: str, train: float = 0.7, seed: int = DEFAULT_SEED,
                     salt: str = "split", split_col: str = "split") -> DataFrame:
    """Label each row ``train`` with probability ``train``, else ``test``; not stratified."""
    u = keyed_uniform(salt, seed, key)
    return df.withColumn(split_col, F.when(u < F.lit(float(train)), "train").otherwise("test"))
