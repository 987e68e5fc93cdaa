"""Fold assignment, quality metrics, a planted-signal fit with save / load, and forest Shapley values."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrorank.functions import boosting
from hydrorank.operators import models
from hydrorank.operators.features import MODEL_FEATURES, model_features, unlabelled_features


def test_fold_assignment_balances_whole_sectors(spark):
    sizes = {"A": 246, "B": 107, "C": 1, "D": 1, "E": 1, "F": 1}
    rows = [(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)]
    folds = models.fold_assignment(spark.createDataFrame(rows, "symbol string, sector string"))
    per = {r["sector"]: r["fold"] for r in folds.select("sector", "fold").distinct().collect()}
    assert per == {"A": 0, "B": 1} and folds.count() == 353
    small = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y")], "symbol string, sector string")
    assert models.fold_assignment(small).count() == 0


def test_quality_metrics_on_formula_predictions(spark):
    rows = [(f"S{i}", "g1" if i < 6 else "g2", 0, float(i), float(i) * 2 + (1 if i % 3 == 0 else 0))
            for i in range(12)]
    df = spark.createDataFrame(rows, "symbol string, sector string, fold int, label double, prediction double")
    q = models.quality_by(df, "label", "prediction", ["fold"]).first()
    y = np.arange(12.0)
    p = y * 2 + (np.arange(12) % 3 == 0)
    assert q["r2"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert q["ic"] == pytest.approx(1.0) and q["n"] == 12


def test_small_tree_worked_out_by_hand():
    # Labels 0, 0, 6, 10 at x = 1, 2, 3, 4: the mean is 4; the best split is between 2 and 3 and
    # leaves mean residuals -4 and 4; then 3 and 4 part into 2 and 6.
    x = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([0.0, 0.0, 6.0, 10.0])
    params = {"max_depth": 2, "learning_rate": 0.5, "subsample": 1.0, "seed": 7}
    trees = boosting.grow(x[None], y, np.arange(4), np.ones((1, 4), bool), [[x[:, 0]]], [[]], 2, params, lambda a, how: a)
    _, _, base, feature, threshold, value, cover = trees[0]
    assert base == 4.0 and feature == [0, 0, 0]
    assert threshold == [2.5, np.inf, 3.5]
    assert value == pytest.approx([-2.0, 0.0, 1.0, 3.0]) and cover == [2, 0, 1, 1]
    # The second tree is shrunk alike: the residuals have halved.
    assert trees[1][5] == pytest.approx([-1.0, 0.0, 0.5, 1.5])


def _planted(spark, n=200):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, len(MODEL_FEATURES)))
    y = (x[:, 0] > 0).astype(float) * 0.8 + 0.1 * rng.random(n)
    rows = [(f"S{i}", f"sector{i % 4}", *map(float, x[i]), float(y[i])) for i in range(n)]
    schema = "symbol string, sector string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", target_rank double"
    return spark.createDataFrame(rows, schema)


def test_models_find_a_planted_signal_and_do_not_depend_on_tasks(spark):
    df = _planted(spark)
    folds = models.fold_assignment(df)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    setup, found = models.train(df, folds, f"{base}/one", {"n_trees": 60}, tasks=1)
    assert found == 0 and setup["models"] == [0, 1, 2, 3, models.FINAL_MODEL]
    models.train(df, folds, f"{base}/four", {"n_trees": 60}, tasks=4)
    one, four = models.saved_trees(spark, f"{base}/one"), models.saved_trees(spark, f"{base}/four")
    assert one == four and len(one[0]) == 60
    oof = models.out_of_fold(df, folds, f"{base}/one", setup)
    assert oof.count() == 200 and oof.select(F.corr("label", "prediction")).first()[0] > 0.9


def test_fold_models_ignore_held_out_rows(spark):
    """Changing rows of a fold, labels and features alike, leaves the model that holds them out as it was."""
    df = _planted(spark, 120)
    folds = models.fold_assignment(df).checkpoint()
    held = folds.where("fold = 1").select("symbol", F.lit(True).alias("held"))
    moved = df.join(held, "symbol", "left").select("symbol", "sector", *[
        F.when(F.col("held"), F.col(c) * 40 - 7).otherwise(F.col(c)).alias(c) for c in [*MODEL_FEATURES, "target_rank"]])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    setups = [models.train(rows, folds, f"{base}/{name}", {"n_trees": 15})[0] for name, rows in (("first", df), ("moved", moved))]
    first, second = (models.saved_trees(spark, f"{base}/{name}") for name in ("first", "moved"))
    place = setups[0]["models"].index(1)
    assert first[1] == second[1] and first[0] != second[0] and setups[0]["bins"][place]["cuts"] == setups[1]["bins"][place]["cuts"]
    own = df.join(held, "symbol", "left_anti").toPandas()[MODEL_FEATURES]
    assert np.allclose(setups[0]["bins"][place]["mean"], own.mean()) and np.allclose(setups[0]["bins"][place]["std"], own.std(ddof=0))


def test_explanations_add_up_to_the_prediction(spark):
    df = _planted(spark, 80)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    setup, _ = models.train(df, models.fold_assignment(df), store, {"n_trees": 20})
    rows = models.design(df)
    both = models.explain(rows, store, setup).join(models.predict(rows, store, setup), "symbol").toPandas()
    assert len(both) == 80 and both["base"].nunique() == 1
    assert np.allclose(both["base"] + both["phi"].map(sum), both["prediction"], atol=1e-9)
    shares = np.abs(np.stack(both["phi"])).mean(axis=0)
    assert shares.argmax() == 0  # the planted feature


def test_unlabelled_securities_score_like_labelled_twins(spark):
    water = spark.createDataFrame(
        [(s, sec, v, 0.5, 0.3) for s, sec, v in (("A", "x", 1.0), ("B", "x", 3.0), ("C", "y", 2.0), ("twin", "x", 3.0),
                                                 ("alone", "z", 4.0))],
        "symbol string, sector string, w_stress_weighted double, pct_ops_high_stress double, water_vulnerability double")
    labels = spark.createDataFrame([("A", 0.1), ("B", 0.2), ("C", 0.3)], "symbol string, target double")
    money = spark.createDataFrame([], "symbol string, pb double, roe double, profit_margin double")
    known = {r["symbol"]: r for r in model_features(water, labels, money).collect()}
    new = {r["symbol"]: r for r in unlabelled_features(water, labels, money).collect()}
    assert set(new) == {"twin", "alone"}
    assert [new["twin"][c] for c in MODEL_FEATURES] == [known["B"][c] for c in MODEL_FEATURES]
    assert new["twin"]["w_stress_weighted_z_sec"] == pytest.approx(2 ** -0.5)
    assert new["alone"]["w_stress_weighted_z_sec"] == 0.0 and new["alone"]["stress_sq"] == 16.0


def test_training_goes_on_from_saved_trees(spark, monkeypatch):
    df = _planted(spark, 60)
    folds = models.fold_assignment(df)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    models.train(df, folds, f"file://{base}/whole", {"n_trees": 12})
    monkeypatch.setattr(models, "TREES_PER_JOB", 5)
    models.train(df, folds, f"file://{base}/parts", {"n_trees": 5})
    _, found = models.train(df, folds, f"file://{base}/parts", {"n_trees": 12})
    assert found == 5
    assert models.saved_trees(spark, f"file://{base}/parts") == models.saved_trees(spark, f"file://{base}/whole")
    assert models.train(df, folds, f"file://{base}/parts", {"n_trees": 12})[1] == 12
