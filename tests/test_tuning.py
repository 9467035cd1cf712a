from __future__ import annotations

import json
import re

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from stormline.plans import classify as cl
from stormline.plans import tuning
from tests.conftest import tables

GRID_SIZES = {"forest_deep": 27, "forest_shallow": 27, "tree_deep": 25, "tree_shallow": 25,
              "boosted_deep": 27, "boosted_shallow": 27}


def test_grids_are_exact():
    for preset, size in GRID_SIZES.items():
        grid = tuning.grid(preset)
        assert len(grid) == size
        assert len({json.dumps(g, sort_keys=True) for g in grid}) == size
    assert tuning.grid("tree_deep")[-1] == {"maxDepth": 30, "maxBins": 100}
    assert tuning.grid("boosted_deep")[:2] == [{"maxDepth": 2, "maxBins": 10, "maxIter": 5},
                                               {"maxDepth": 2, "maxBins": 10, "maxIter": 10}]


def test_unknown_preset_rejected(spark):
    with pytest.raises(ValueError):
        tuning.classification_experiment(spark, tables("sf0.01"), "forest_huge")


@pytest.fixture(scope="module")
def tuned(spark):
    split = tuning.prepare_split(spark, tables("sf0.01"))
    result = tuning.tune(spark, "boosted_shallow", split)
    yield split, result
    split.release()


def test_split_is_the_balanced_rows(spark, tuned):
    split, _ = tuned
    balanced = cl.balanced_samples(cl.clean_samples(cl.load_samples(spark, tables("sf0.01"))))
    assert split.n_train + split.n_test == balanced.count()
    assert split.train.join(split.test, cl.KEY).count() == 0
    assert split.fit.count() + split.validation.count() == split.n_train


def test_chosen_candidate_has_top_validation_auc(tuned):
    _, t = tuned
    aucs = [auc for _, _, auc in t.candidates]
    assert len(aucs) == 27
    best = max(aucs)
    assert t.validation_auc == best
    assert t.best_index == aucs.index(best)


def test_shared_boosted_fits_score_like_their_own(tuned):
    split, t = tuned
    index, params, auc = t.candidates[0]
    model = tuning.estimator("boosted_shallow", params).fit(split.fit)
    assert abs(tuning._auc(tuning.score(model, split.validation)) - auc) < 1e-6


def test_any_estimator_and_grid_can_be_tuned(spark, tuned):
    from pyspark.ml.classification import LogisticRegression
    split, _ = tuned
    grid = [{"regParam": 0.0}, {"regParam": 0.1}]
    t = tuning.tune_grid(spark, lambda p: LogisticRegression(featuresCol="features",
                                                             labelCol="label", **p),
                         grid, split, name="logistic")
    assert [c[1] for c in t.candidates] == grid
    assert t.scored_test.count() == split.n_test


@pytest.fixture
def two_candidates(monkeypatch):
    """Every preset with the ends of its grid only, so that all of them can be fitted."""
    monkeypatch.setattr(tuning, "PRESETS", {name: (kind, [(axis, [values[-1]]) for axis, values in axes[1:]] + [
        (axes[0][0], [axes[0][1][0], axes[0][1][2]])]) for name, (kind, axes) in tuning.PRESETS.items()})


def test_every_preset_ranks_test_rows(spark, two_candidates):
    rows = {r.preset: r for r in tuning.preset_comparison(spark, tables("sf0.01")).collect()}
    assert set(rows) == set(GRID_SIZES) and min(r.auc_rank for r in rows.values()) == 1
    for preset, row in rows.items():
        assert row.n_candidates == 2 and row.auc >= (0.65 if preset.startswith("tree") else 0.7)


def test_saved_classifier_predicts_unlabelled_samples(spark, two_candidates, monkeypatch, tmp_path):
    source = spark.read.parquet(f"{tables('odd')}/contact_samples.parquet")
    source.unionByName(source.where("class IS NULL").limit(20)).write.parquet(f"{tmp_path}/contact_samples.parquet")
    d = str(tmp_path)
    report = tuning.classification_experiment(spark, d).collect()
    assert len(report) == 1 and report[0].auc >= 0.7
    monkeypatch.setattr(tuning, "tune", None)  # the saved model is enough
    first = sorted(tuning.unlabelled_predictions(spark, d).collect())
    other = spark.newSession()
    other.conf.set("stormline.warehouse.dir", spark.conf.get("stormline.warehouse.dir"))
    again = sorted(tuning.unlabelled_predictions(other, d).collect())
    assert first == again and first
    unlabelled = {r[cl.KEY]: r for r in source.where("class IS NULL").collect()}
    whole = {key for key, r in unlabelled.items()
             if all(r[c] is not None for c in cl.FEATURES) and re.fullmatch(r"\s*[+-]?\d{1,9}(\.\d*)?\s*", r[cl.TEXT_FEATURE])}
    assert [r.sample_id for r in first] == sorted(whole)
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in first)


def test_evaluation_at_the_real_class_ratio(spark, two_candidates):
    d = tables("sf0.01")
    row = tuning.natural_rate_evaluation(spark, d).first()
    clean = cl.clean_samples(cl.load_samples(spark, d))
    test = dict(cl.split_samples(clean).where("split = 'test'").groupBy(cl.LABEL).count().collect())
    assert (row.tp + row.fn, row.fp + row.tn) == (test[1], test[0]) and row.auc >= 0.7
    assert row.precision_pct == round(100 * row.tp / (row.tp + row.fp), 3)
    assert row.recall_pct == round(100 * row.tp / (row.tp + row.fn), 3)


def test_rates_without_rows_are_null(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0)], "prediction int, label int")
    assert tuning.confusion(scored) == {"tp": 0, "fp": 0, "tn": 2, "fn": 0, "accuracy_pct": 100.0,
                                        "precision_pct": None, "recall_pct": None}


def test_shared_trees_score_like_their_own(spark, tuned):
    split, _ = tuned
    candidates = [{"maxDepth": depth, "maxBins": 20} for depth in (2, 5, 10, 30)]
    shared = tuning.tune_grid(spark, lambda params: tuning.estimator("tree_deep", params), candidates, split)
    own = [tuning._auc(tuning.score(tuning.estimator("tree_deep", params).fit(split.fit), split.validation)) for params in candidates]
    assert [auc for _, _, auc in shared.candidates] == pytest.approx(own, abs=1e-12)


def test_large_data_is_fitted_by_few_fits_at_once():
    assert [tuning._fits_at_once(parts, 12, 8) for parts in (1, 6, 36, 200)] == [8, 6, 2, 2]


def test_alike_samples_are_tuned_as_one_row(spark):
    columns = [f"x{i}" for i in range(3)]
    few = spark.range(600).select(*[F.expr(f"double(pmod(hash(id, {i}), 5))").alias(c) for i, c in enumerate(columns)], "id")
    few = few.withColumn("label", F.expr("double(x0 + pmod(hash(id), 4) > 4)"))
    rows = few.select(F.explode(F.sequence(F.lit(0), F.expr("id % 40"))).alias("copy"), "*")
    rows = rows.select(F.expr("id * 100 + copy").alias(cl.KEY), *columns, "label")
    features = VectorAssembler(inputCols=columns, outputCol="features").transform(rows).cache()
    held = F.col(cl.KEY) % 3 == 0
    split = tuning.Split(features, features, features.where(~held), features.where(held), features.count(), features.count())
    for part in ("fit", "validation", "train"):
        counted = split.counted(part)
        assert counted.count() <= 250 and counted.agg(F.sum("weight")).first()[0] == getattr(split, part).count()
    for preset, grown in (("tree_deep", "maxDepth"), ("boosted_deep", "maxIter")):
        candidates = [{grown: 2, "maxBins": 10}, {grown: 4, "maxBins": 10}]
        tuned = tuning.tune_grid(spark, lambda params: tuning.estimator(preset, params), candidates, split)
        own = [tuning._auc(tuning.score(tuning.estimator(preset, params).fit(split.fit), split.validation)) for params in candidates]
        assert [auc for _, _, auc in tuned.candidates] == pytest.approx(own, abs=1e-9)
    split.release()
