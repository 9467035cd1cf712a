"""Tree-model presets: grid search by validation AUC, refit, and test scoring.

Six presets, each an MLlib estimator and a parameter grid.  Tuning holds out
30% of the training rows (a keyed draw, salt ``tune``), fits every candidate on
the rest, scores it by exact validation AUC of its raw class-1 score, refits
the best (first in grid order on ties) on all training rows and scores the test
rows.  Candidates are fitted concurrently from a thread pool; each fit is an
ordinary distributed MLlib job over cached, deterministically partitioned
features, so reruns give the same models.

The features are whole numbers with few values each, so the more samples there are, the
more of them are alike.  Single trees, boosted trees and the AUC only need sums over the
rows, so alike samples are one row there, weighted by their number.  Forests draw every
sample by itself and are fitted on all rows.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.expressions import keyed_uniform
from stormline.operators.metrics import accuracy_pct
from stormline.operators.tables import round_labels
from stormline.plans import classify as cl
from stormline.session import ensure_checkpoint_dir, job_dir
from stormline.sources.runs import input_version, latest_run, new_run, publish, record_run

SEED = cl.SEED
TUNE_SHARE = 0.7

# Each preset's grid, parameters in the order they vary (the last fastest).
PRESETS: dict[str, tuple[type, list[tuple[str, list[int]]]]] = {
    "forest_deep": (RandomForestClassifier,
                    [("maxDepth", [2, 5, 10]), ("maxBins", [5, 10, 20]), ("numTrees", [5, 20, 50])]),
    "forest_shallow": (RandomForestClassifier,
                       [("maxDepth", [2, 4, 6]), ("maxBins", [10, 20, 30]),
                        ("numTrees", [10, 30, 50])]),
    "tree_deep": (DecisionTreeClassifier,
                  [("maxDepth", [2, 5, 10, 20, 30]), ("maxBins", [10, 20, 40, 80, 100])]),
    "tree_shallow": (DecisionTreeClassifier,
                     [("maxDepth", [2, 5, 10, 15, 20]), ("maxBins", [10, 20, 30, 40, 50])]),
    "boosted_deep": (GBTClassifier,
                     [("maxDepth", [2, 5, 10]), ("maxBins", [10, 20, 40]), ("maxIter", [5, 10, 20])]),
    "boosted_shallow": (GBTClassifier,
                        [("maxDepth", [2, 3, 5]), ("maxBins", [10, 20, 30]), ("maxIter", [2, 5, 10])]),
}
DEFAULT_PRESET = "boosted_deep"
FITTED_ON_SUMS = (DecisionTreeClassifier, GBTClassifier)


def grid(preset: str) -> list[dict[str, int]]:
    """The preset's candidates in grid order."""
    _, axes = PRESETS[preset]
    names = [n for n, _ in axes]
    return [dict(zip(names, combo)) for combo in itertools.product(*[v for _, v in axes])]


def estimator(preset: str, params: dict[str, int]):
    cls, _ = PRESETS[preset]
    kwargs = dict(featuresCol="features", labelCol="label", **params)
    if cls is DecisionTreeClassifier:
        kwargs["cacheNodeIds"] = True  # else every pass sends the whole tree to all tasks
    else:
        kwargs["seed"] = SEED
    return cls(**kwargs)


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    fit: DataFrame
    validation: DataFrame
    n_train: int
    n_test: int
    _counted: dict[str, DataFrame] = field(default_factory=dict)

    def counted(self, part: str) -> DataFrame:
        """The distinct ``features`` and ``label`` of one part, with their number of rows in ``weight``."""
        if part not in self._counted:
            self._counted[part] = _counted(getattr(self, part))
        return self._counted[part]

    def release(self) -> None:
        for df in (self.train, self.test, self.fit, self.validation, *self._counted.values()):
            df.unpersist()


def _pinned(df: DataFrame, parts: int) -> DataFrame:
    """Cache rows in a fixed partitioning and order, so seeded MLlib sampling repeats."""
    out = df.repartition(parts, cl.KEY).sortWithinPartitions(cl.KEY)
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def _counted(df: DataFrame) -> DataFrame:
    """Alike rows as one, in a partitioning and order that follow from the rows alone."""
    alike = df.groupBy("features", "label").agg(F.count("*").cast("double").alias("weight"))
    alike.persist(StorageLevel.MEMORY_AND_DISK)
    out = alike.repartition(partitions_for(alike.count()), "features").sortWithinPartitions("features", "label")
    out.persist(StorageLevel.MEMORY_AND_DISK).count()
    alike.unpersist()
    return out


def prepare_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> Split:
    return split_clean(cl.clean_samples_job(spark, tables_dir), seed)


def split_clean(clean: DataFrame, seed: int = SEED) -> Split:
    """Balance, then split 70/30 into training and test rows."""
    return prepared(cl.split_samples(cl.balanced_samples(clean, seed), seed=seed), seed)


def split_natural(clean: DataFrame, seed: int = SEED) -> Split:
    """Split 70/30, then balance the training rows only; the test rows keep the real class ratio."""
    rows = cl.split_samples(clean, seed=seed)
    train = cl.balanced_samples(rows.where("split = 'train'"), seed)
    return prepared(train.unionByName(rows.where("split = 'test'")), seed)


def features() -> VectorAssembler:
    return VectorAssembler(inputCols=cl.FEATURES, outputCol="features")


def prepared(split: DataFrame, seed: int = SEED) -> Split:
    """Assemble the features of rows marked ``train`` or ``test``; the hold-out is drawn from train."""
    assembled = features().transform(split)
    # The split rows are computed once and reused for every subset below.
    feats = assembled.select(cl.KEY, "features", F.col(cl.LABEL).cast("double").alias("label"),
                             "split").persist(StorageLevel.MEMORY_AND_DISK)
    counts = feats.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    n_train, n_test = n.get("train", 0), n.get("test", 0)
    parts = partitions_for(n_train + n_test)
    train = _pinned(feats.filter(F.col("split") == "train").drop("split"), parts)
    test = _pinned(feats.filter(F.col("split") == "test").drop("split"), parts)
    held = keyed_uniform("tune", seed, cl.KEY) < F.lit(TUNE_SHARE)
    fit = _pinned(train.filter(held), parts)
    validation = _pinned(train.filter(~held), parts)
    for df in (train, test):  # the others are read from train when they are first used
        df.count()
    feats.unpersist()
    return Split(train, test, fit, validation, n_train, n_test)


ROWS_PER_PARTITION = 200_000


def partitions_for(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for cached training data: one per ``rows_per_partition`` rows.

    Tree growing samples by partition, so the number follows from the data alone;
    the session's settings don't change the fitted models.
    """
    return max(1, -(-rows // rows_per_partition))


def predict(model, df: DataFrame, *others: Column) -> DataFrame:
    """Raw class-1 score, class-1 probability and predicted class of each row."""
    return model.transform(df).select(cl.KEY, vector_to_array("rawPrediction")[1].alias("score"),
                                      vector_to_array("probability")[1].alias("probability"),
                                      F.col("prediction").cast("int").alias("prediction"), *others)


def score(model, df: DataFrame) -> DataFrame:
    """Predictions beside the true class."""
    return predict(model, df, F.col("label").cast("int").alias("label"))


def _auc(scored: DataFrame) -> float | None:
    """Exact area under the ROC curve of ``score``, ties counting one half.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores with a range
    partitioning, so it stays distributed; it is null when a class is missing.
    A row counts ``weight`` times if there is such a column.
    """
    if "weight" not in scored.columns:
        scored = scored.withColumn("weight", F.lit(1.0))
    counts = scored.agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                        F.count(F.when(F.col("label") == 0, 1)).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", weightCol="weight",
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col("score").cast("double"),
                                            F.col("label").cast("double"), "weight"))


@dataclass
class Tuned:
    preset: str
    candidates: list[tuple[int, dict, float | None]]
    best_index: int
    model: object
    scored_test: DataFrame
    n_train: int
    n_test: int

    @property
    def best_params(self) -> dict:
        return self.candidates[self.best_index][1]

    @property
    def validation_auc(self) -> float | None:
        return self.candidates[self.best_index][2]


def _cost(params: dict[str, int]) -> float:
    """Relative fitting cost of a candidate: trees grown times their depth."""
    trees = params.get("numTrees", 1) * params.get("maxIter", 1)
    return trees * min(params.get("maxDepth", 5), 12) * (1 + params.get("maxBins", 32) / 256)


def _shared_fits(make_estimator: Callable[[dict], object], candidates: list[dict]) -> tuple[str, list[list[int]]]:
    """Candidates that one fit can score, the largest last, and the parameter in which they differ.

    Boosting adds trees one after another, so a model of few iterations is the beginning
    of one with more.  A decision tree grows level by level, so a shallow one is the top of
    a deeper one.
    """
    grown = {GBTClassifier: "maxIter", DecisionTreeClassifier: "maxDepth"}.get(type(make_estimator(candidates[0])), "")
    groups: dict[str, list[int]] = {}
    for i, params in enumerate(candidates):
        others = {k: v for k, v in params.items() if k != grown} if grown in params else {"only": i}
        groups.setdefault(json.dumps(others, sort_keys=True), []).append(i)
    return grown, [sorted(g, key=lambda i: candidates[i].get(grown, 0)) for g in groups.values()]


def _prefix_scores(model, df: DataFrame, sizes: list[int]) -> DataFrame:
    """``scores`` by the first ``n`` trees of a boosted model, for each ``n`` in ``sizes``, label and weight."""
    trees = list(zip(model.trees, model.treeWeights))
    for i, (tree, _) in enumerate(trees):
        df = tree.setPredictionCol(f"_tree{i}").transform(df)
    terms = [F.col(f"_tree{i}") * F.lit(weight) for i, (_, weight) in enumerate(trees)]
    return df.select(F.array(*[sum(terms[1:n], terms[0]) for n in sizes]).alias("scores"), "label", "weight")


def _scores_by_depth(nodes: pd.DataFrame, depths: list[int]) -> np.ndarray:
    """What each leaf's rows score in the same tree grown to each of the ``depths`` only.

    ``nodes`` has a row per node, parents before children and left before right: its
    children (-1 in leaves), its class and its class-1 rows.  As MLlib does, two leaves of
    the same class are merged into their parent.
    """
    left, right, predicted, ones = (nodes[c].to_numpy() for c in ("leftChild", "rightChild", "prediction", "ones"))
    levels = [np.zeros(1, int)]
    while len(inner := levels[-1][left[levels[-1]] >= 0]):
        levels.append(np.r_[left[inner], right[inner]])
    found = []
    for depth in depths:
        leaf, scored_by = left < 0, np.arange(len(left))
        if depth < len(levels):
            leaf[levels[depth]] = True
        for level in reversed(levels[:depth]):
            inner = level[~leaf[level]]
            a, b = left[inner], right[inner]
            leaf[inner] = leaf[a] & leaf[b] & (predicted[a] == predicted[b])
        for level in levels:
            inner = level[left[level] >= 0]
            closed = inner[leaf[inner]]
            for child in (left[closed], right[closed]):
                scored_by[child], leaf[child] = scored_by[closed], True
        found.append(ones[scored_by[left < 0]])
    return np.column_stack(found)


def _depth_scores(model, df: DataFrame, depths: list[int]) -> DataFrame:
    """``scores`` by the tree cut at each of the ``depths``, label and weight."""
    spark = df.sparkSession
    path = new_run(ensure_checkpoint_dir(spark))
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "id", "leftChild", "rightChild", "prediction", F.element_at("impurityStats", 2).alias("ones"))
    by_leaf = spark.sparkContext.broadcast(_scores_by_depth(nodes.toPandas().sort_values("id"), depths))

    @F.pandas_udf("array<double>")
    def scores(leaf: pd.Series) -> pd.Series:
        return pd.Series(list(by_leaf.value[leaf.to_numpy().astype(int)]))

    return model.setLeafCol("leaf").transform(df).select(scores("leaf").alias("scores"), "label", "weight")


def _fits_at_once(parts: int, cores: int, most: int) -> int:
    """How many fits over ``parts`` partitions each keep all cores busy, two at least.

    Every running fit caches its own copy of the rows and holds its trees in the driver,
    so more at once only cost memory.
    """
    return min(most, max(2, -(-3 * cores // parts)))


def tune_grid(spark: SparkSession, make_estimator: Callable[[dict], object],
              candidates: list[dict], split: Split, name: str = "custom",
              parallelism: int = 8) -> Tuned:
    """Hold-out grid search for any MLlib classifier.

    ``make_estimator`` builds an estimator (features in ``features``, label in
    ``label``) from one candidate's parameters.  Every candidate is fitted on
    the split's fit rows (boosted ones once for all their ``maxIter``, single trees once for
    all their ``maxDepth``) and scored by exact validation AUC; the best, first in grid order
    on ties, is refitted on all training rows and scores the test rows.  At most
    ``parallelism`` fits run at once, fewer on large data.
    """
    ensure_checkpoint_dir(spark)

    grown, groups = _shared_fits(make_estimator, candidates)
    on_sums = isinstance(make_estimator(candidates[0]), FITTED_ON_SUMS)
    fit_rows, validation = split.counted("fit") if on_sums else split.fit, split.counted("validation")

    def fitted(params: dict, rows: DataFrame):
        chosen = make_estimator(params)
        return (chosen.setWeightCol("weight") if on_sums else chosen).fit(rows)

    def evaluate(group: list[int]) -> list[tuple[int, dict, float | None]]:
        model = fitted(candidates[group[-1]], fit_rows)
        if len(group) == 1:
            scored = model.transform(validation).select(
                vector_to_array("rawPrediction")[1].alias("score"), "label", "weight")
            return [(group[0], candidates[group[0]], _auc(scored))]
        sizes = [candidates[i][grown] for i in group]
        shared = (_prefix_scores if grown == "maxIter" else _depth_scores)(model, validation, sizes)
        shared = shared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return [(i, candidates[i], _auc(shared.select(F.col("scores")[at].alias("score"), "label", "weight")))
                    for at, i in enumerate(group)]
        finally:
            shared.unpersist()

    # Start the costliest fits first so the slowest do not trail at the end.
    groups.sort(key=lambda g: -_cost(candidates[g[-1]]))
    at_once = _fits_at_once(fit_rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism, parallelism)
    with ThreadPoolExecutor(max_workers=max(1, min(at_once, len(groups)))) as pool:
        results = sorted(itertools.chain.from_iterable(pool.map(evaluate, groups)), key=lambda r: r[0])
    best = max(results, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -r[0]))[0]
    model = fitted(candidates[best], split.counted("train") if on_sums else split.train)
    return Tuned(name, results, best, model, score(model, split.test), split.n_train,
                 split.n_test)


def tune(spark: SparkSession, preset: str, split: Split, parallelism: int = 8) -> Tuned:
    """Tune one of the named presets (its estimator and grid)."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {sorted(PRESETS)}")
    return tune_grid(spark, lambda params: estimator(preset, params), grid(preset), split,
                     preset, parallelism)


def evaluation_row(t: Tuned) -> dict:
    labels = round_labels(t.scored_test, ["prediction", "label"])
    m = accuracy_pct(labels, "prediction", "label").first()
    return {"preset": t.preset, "best_params": json.dumps(t.best_params),
            "validation_auc": t.validation_auc, "accuracy_pct": m["accuracy_pct"],
            "auc": _auc(t.scored_test), "n_train": t.n_train, "n_test": t.n_test}


EVALUATION_SCHEMA = ("preset string, best_params string, validation_auc double, "
                     "accuracy_pct double, auc double, n_train bigint, n_test bigint")


def classification_experiment(spark: SparkSession, tables_dir: str,
                              preset: str = DEFAULT_PRESET) -> DataFrame:
    """The whole job on the stored table; the tuned model is saved for later predictions."""
    return experiment(spark, cl.load_samples(spark, tables_dir), tables_dir, preset,
                      input_version(spark, tables_dir, ["contact_samples"]))


def classification_from_csv(spark: SparkSession, path: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """The whole classification job on a labelled table kept as CSV files."""
    return experiment(spark, cl.load_samples_csv(spark, path), path, preset)


def experiment(spark: SparkSession, samples: DataFrame, source: str, preset: str, inputs: str = "") -> DataFrame:
    """The whole job: counts before and after cleaning are written for ``source``, then one evaluation row.

    The tuned model is saved as made from the input version ``inputs``.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {sorted(PRESETS)}")
    clean = cl.clean_samples(samples).persist(StorageLevel.MEMORY_AND_DISK)
    publish(cl.class_counts(samples, clean), job_dir(spark, source, "class_counts"))
    publish(cl.balanced_class_counts(cl.balanced_samples(clean)), job_dir(spark, source, "balanced_class_counts"))
    split = split_clean(clean)
    try:
        tuned = tune(spark, preset, split)
        row = evaluation_row(tuned)
    finally:
        split.release()
        clean.unpersist()
    folder = job_dir(spark, source, f"classifiers/{preset}")
    path = new_run(folder)
    PipelineModel([features(), tuned.model]).write().save(path)
    record_run(spark, folder, path, inputs)
    return spark.createDataFrame([row], EVALUATION_SCHEMA)


def saved_classifier(spark: SparkSession, tables_dir: str, preset: str = DEFAULT_PRESET) -> PipelineModel:
    """The tuned model as saved; the job that tunes it runs first if the samples changed since."""
    folder, inputs = job_dir(spark, tables_dir, f"classifiers/{preset}"), input_version(spark, tables_dir, ["contact_samples"])
    if latest_run(spark, folder, inputs) is None:
        classification_experiment(spark, tables_dir, preset)
    return PipelineModel.load(latest_run(spark, folder, inputs))


def unlabelled_predictions(spark: SparkSession, tables_dir: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Score and class of every sample without a class, by the saved model.

    Samples that lack a feature after the cast of the text feature give no row.
    """
    samples = cl.load_samples(spark, tables_dir)
    return predict(saved_classifier(spark, tables_dir, preset), cl.complete_samples(samples.where(F.col(cl.LABEL).isNull())))


def confusion(scored: DataFrame) -> dict:
    """Test rows by predicted and true class, and the rates that follow from them."""
    def rows(prediction: int, label: int) -> Column:
        return F.count_if((F.col("prediction") == prediction) & (F.col("label") == label))

    def percent(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, F.round(100.0 * part / whole, 3))

    tp, fp, tn, fn = rows(1, 1), rows(1, 0), rows(0, 0), rows(0, 1)
    return scored.agg(tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
                      percent(tp + tn, tp + fp + tn + fn).alias("accuracy_pct"), percent(tp, tp + fp).alias("precision_pct"),
                      percent(tp, tp + fn).alias("recall_pct")).first().asDict()


def natural_rate_evaluation(spark: SparkSession, tables_dir: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """The tuned preset judged on test rows at the real class ratio, where its false alarms show."""
    split = split_natural(cl.clean_samples_job(spark, tables_dir))
    try:
        scored = tune(spark, preset, split).scored_test
        row = {"preset": preset, **confusion(scored), "auc": _auc(scored)}
    finally:
        split.release()
    return spark.createDataFrame([row], "preset string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy_pct double, "
                                        "precision_pct double, recall_pct double, auc double")


def preset_job(preset: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return classification_experiment(spark, tables_dir, preset)
    run.__name__ = preset
    run.__doc__ = f"Tune and evaluate the {preset} preset."
    return run


forest_deep = preset_job("forest_deep")
forest_shallow = preset_job("forest_shallow")
tree_deep = preset_job("tree_deep")
tree_shallow = preset_job("tree_shallow")
boosted_deep = preset_job("boosted_deep")
boosted_shallow = preset_job("boosted_shallow")


def tuning_candidates(spark: SparkSession, tables_dir: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Every grid candidate with its validation AUC; the chosen one is marked."""
    split = prepare_split(spark, tables_dir)
    try:
        t = tune(spark, preset, split)
    finally:
        split.release()
    rows = [(preset, i, json.dumps(params), auc, i == t.best_index) for i, params, auc in t.candidates]
    return spark.createDataFrame(
        rows, "preset string, grid_index int, params string, validation_auc double, chosen boolean")


def scored_test_rows(spark: SparkSession, tables_dir: str, preset: str = DEFAULT_PRESET) -> DataFrame:
    """Every test row scored by the tuned model, written and read back."""
    split = prepare_split(spark, tables_dir)
    try:
        t = tune(spark, preset, split)
        return publish(t.scored_test, job_dir(spark, tables_dir, f"scored_test_rows_{preset}"))
    finally:
        split.release()


def preset_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six presets on one shared split, ranked by test AUC."""
    split = prepare_split(spark, tables_dir)
    rows = []
    try:
        for preset in PRESETS:
            row = evaluation_row(tune(spark, preset, split))
            row["n_candidates"] = len(grid(preset))
            rows.append(row)
    finally:
        split.release()
    df = spark.createDataFrame(rows, EVALUATION_SCHEMA + ", n_candidates int")
    from pyspark.sql import Window
    rank = F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int")
    return df.select("preset", "n_candidates", "best_params", "validation_auc", "accuracy_pct",
                     "auc", rank.alias("auc_rank"), "n_train", "n_test")
