"""Imbalanced binary classification: cleaning, balancing, splitting, features.

The labelled table has six integer features (one exported as text), a 0/1
``class`` with class 1 the minority, and dirty rows: copies, nulls and text that
does not cast.  The job casts, drops missing rows, balances by undersampling the
majority, splits 70/30 and tunes tree models (see :mod:`stormline.plans.tuning`).

Balancing happens before the split, so the test set is near 50/50 and accuracy
is measured there, not at the natural class ratio.  Every random step is keyed
by ``sample_id`` with its own salt, so reruns and repartitioned inputs agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.expressions import cast_outcome, text_to_int
from stormline.operators import sampling
from stormline.operators.metrics import binary_auc
from stormline.operators.tables import drop_missing
from stormline.sources.tables import read_table, scan_csv_text

KEY = "sample_id"
LABEL = "class"
TEXT_FEATURE = "pred_rch_r1_m4"
# The six features in the order the model sees them.
FEATURES = ["pred_sa_central", "pssm_r2_0_k", "pssm_r2_1_g", "pssm_r1_1_h", "pssm_r2_0_e",
            "pred_rch_r1_m4"]
CLASSES = (0, 1)
SEED = sampling.DEFAULT_SEED
TRAIN_SHARE = 0.7


def load_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_samples", [KEY, *FEATURES, LABEL])


def load_samples_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled table kept as CSV files with a header line."""
    kinds = {KEY: "long", **dict.fromkeys(FEATURES, "int"), TEXT_FEATURE: "string", LABEL: "int"}
    return scan_csv_text(spark, path, kinds)


def complete_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples with all features present once the text feature is cast to int."""
    cast = samples.dropDuplicates([KEY]).withColumn(TEXT_FEATURE, text_to_int(TEXT_FEATURE))
    return drop_missing(cast, FEATURES)


def clean_samples(samples: DataFrame) -> DataFrame:
    """Cast the text feature to int, then drop rows with any missing value.

    One row per distinct ``sample_id``; rows whose class is not 0 or 1 go too.
    """
    return complete_samples(samples).filter(F.col(LABEL).isin(*CLASSES)).select(KEY, *FEATURES, LABEL)


def class_counts(samples: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of class 0 and 1 as stored (copies included) and after cleaning."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        counts = df.agg(*[F.count(F.when(F.col(LABEL) == c, F.lit(1))).alias(str(c))
                          for c in CLASSES])
        long = counts.unpivot([], [str(c) for c in CLASSES], "class", "n")
        return long.select(F.lit(name).alias("stage"), F.col("class").cast("int"), "n")
    return stage(samples, "raw").unionByName(stage(clean, "clean"))


def balanced_samples(clean: DataFrame, seed: int = SEED) -> DataFrame:
    return sampling.undersample(clean, LABEL, KEY, seed, salt="balance", classes=CLASSES)


def balanced_class_counts(balanced: DataFrame) -> DataFrame:
    counts = balanced.agg(*[F.count(F.when(F.col(LABEL) == c, F.lit(1))).alias(str(c))
                            for c in CLASSES])
    long = counts.unpivot([], [str(c) for c in CLASSES], "class", "n")
    return long.select(F.col("class").cast("int"), "n")


def bernoulli_sample(clean: DataFrame, fraction: float = 0.5, seed: int = SEED) -> DataFrame:
    return sampling.bernoulli_sample(clean, fraction, KEY, seed, salt="sample")


def split_samples(balanced: DataFrame, train: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    return sampling.train_test_split(balanced, KEY, train, seed, salt="split")


def feature_vectors(clean: DataFrame) -> DataFrame:
    """The six features as an array of doubles, in model order, and the label."""
    features = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return clean.select(KEY, features.alias("features"), F.col(LABEL).cast("double").alias("label"))


def feature_auc_screen(clean: DataFrame) -> DataFrame:
    """Single-feature AUC of each feature against the class."""
    long = clean.unpivot([KEY, LABEL], FEATURES, "feature", "value")
    return binary_auc(long, "value", LABEL, by=["feature"])


def feature_cast_audit(samples: DataFrame) -> DataFrame:
    """What the integer cast does to the text feature, counted per outcome."""
    distinct = samples.select(KEY, TEXT_FEATURE).dropDuplicates([KEY])
    counts = distinct.groupBy(cast_outcome(TEXT_FEATURE).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"))
    to_null = F.col("outcome").isin("null", "empty", "not_numeric", "out_of_range")
    return counts.select("outcome", "n", to_null.alias("casts_to_null"))


def clean_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_samples(load_samples(spark, tables_dir))


def class_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = load_samples(spark, tables_dir)
    return class_counts(samples, clean_samples(samples))


def balanced_samples_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return balanced_samples(clean_samples_job(spark, tables_dir), seed)


def balanced_class_counts_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return balanced_class_counts(balanced_samples_job(spark, tables_dir, seed))


def bernoulli_sample_job(spark: SparkSession, tables_dir: str, fraction: float = 0.5,
                         seed: int = SEED) -> DataFrame:
    return bernoulli_sample(clean_samples_job(spark, tables_dir), fraction, seed)


def train_test_split_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return split_samples(balanced_samples_job(spark, tables_dir, seed), seed=seed).select(KEY, "split")


def feature_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(clean_samples_job(spark, tables_dir))


def feature_auc_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_auc_screen(clean_samples_job(spark, tables_dir))


def feature_cast_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_cast_audit(load_samples(spark, tables_dir))
