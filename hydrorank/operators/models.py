"""Boosted-tree return model: sector-grouped folds, cross-validation, fit, save, score.

The fold models and the final model grow together (``functions/boosting.py``) in
tasks that exchange histograms at a barrier, each holding a part of the training
rows.  Trees are saved in batches, so a stopped run goes on from the last batch.
Only trees, whose number and size the settings fix, and metric rows reach the driver.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions import boosting
from hydrorank.functions.ranks import rank_correlation
from hydrorank.functions.treeshap import Tree, forest_shap
from hydrorank.operators.common import checked_broadcast, one_row
from hydrorank.operators.features import MODEL_FEATURES

GBT_PARAMS = {"n_trees": 600, "max_depth": 3, "learning_rate": 0.03, "subsample": 0.8, "seed": 7, "max_bins": 64}
LABEL = "target_rank"
FINAL_MODEL = -1  # id of the model fit on all rows; a fold's model bears the fold's number
TREES_PER_JOB = 100  # trees grown before they are saved
ROWS_PER_TASK = 100_000  # training rows a task holds while slots are free; the trees don't depend on it
TREE_SCHEMA = ("model int, tree int, base double, feature array<int>, threshold array<double>, "
               "value array<double>, cover array<bigint>")


def fold_assignment(features: DataFrame, group: str = "sector", min_group_rows: int = 2,
                    min_rows: int = 6, min_groups: int = 2, max_folds: int = 5) -> DataFrame:
    """Whole groups to folds: groups under ``min_group_rows`` are dropped; with
    fewer than ``min_rows`` rows or ``min_groups`` groups left the result is
    empty.  k = max(2, min(max_folds, groups)); groups by size descending (ties
    by name) go to the fold with the fewest rows so far (ties: lowest fold)."""
    spark = features.sparkSession
    sizes = [(r[group], r["n"]) for r in features.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()]
    kept = [(g, n) for g, n in sizes if n >= min_group_rows]
    schema = f"symbol string, {group} string, fold int"
    if sum(n for _, n in kept) < min_rows or len(kept) < min_groups:
        return spark.createDataFrame([], schema)
    k = max(2, min(max_folds, len(kept)))
    load = [0] * k
    fold_of = []
    for g, n in sorted(kept, key=lambda t: (-t[1], "" if t[0] is None else t[0])):
        f = min(range(k), key=lambda i: (load[i], i))
        load[f] += n
        fold_of.append((g, f))
    table = checked_broadcast(spark.createDataFrame(fold_of, f"_g string, fold int"))
    return features.join(table, features[group].eqNullSafe(table["_g"])).select("symbol", group, "fold")


def design(df: DataFrame, features: list[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Features and label with NULL as 0."""
    keep = [c for c in ("symbol", "sector", "fold") if c in df.columns]
    return df.select(*keep, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features],
                     F.coalesce(F.col(label), F.lit(0.0)).alias("label") if label in df.columns else F.lit(0.0).alias("label"))


def value_bins(rows: DataFrame, models: list[int], max_bins: int) -> list[dict]:
    """For each model, from the rows it learns from: mean and population std of each feature (std 0 -> 1),
    and upper bounds of up to ``max_bins`` bins of the scaled values."""
    learns = F.filter(F.array(*[F.lit(m) for m in models]),
                      lambda m: (m == FINAL_MODEL) | F.coalesce(F.col("fold") != m, F.lit(False)))
    shares = [k / max_bins for k in range(1, max_bins + 1)]
    found = {r["model"]: r for r in rows.withColumn("model", F.explode(learns)).groupBy("model").agg(
        *[f(c).alias(f"{k}_{c}") for c in MODEL_FEATURES for k, f in (("mean", F.avg), ("std", F.stddev_pop))],
        *[F.percentile_approx(c, shares, 100_000).alias(f"cuts_{c}") for c in MODEL_FEATURES]).collect()}
    out = []
    for m in models:
        mean, std, cuts = ([found[m][f"{k}_{c}"] if m in found else None for c in MODEL_FEATURES] for k in ("mean", "std", "cuts"))
        scale = {"mean": [v or 0.0 for v in mean], "std": [v or 1.0 for v in std]}
        out.append({**scale, "cuts": [sorted({(v - a) / s for v in c or [a]}) for c, a, s in zip(cuts, scale["mean"], scale["std"])]})
    return out


def scaled(x: np.ndarray, scale: dict) -> np.ndarray:
    """Rows of feature values, centred and scaled as the model's training rows are."""
    return (x - np.array(scale["mean"])) / np.array(scale["std"])


def fingerprint(df: DataFrame, params: dict | None = None) -> str:
    """Content key of a training table and settings: row count and XOR of row hashes."""
    import hashlib
    r = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("h")).first()
    text = json.dumps({"n": r["n"], "h": r["h"], "cols": df.columns, "scale": "by model",
                       "params": {**GBT_PARAMS, **(params or {})}}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _over_tasks(context: BarrierTaskContext, tasks: int) -> boosting.Combine:
    """Combines arrays of all tasks of a barrier stage."""
    def combine(part: np.ndarray, how: np.ufunc) -> np.ndarray:
        if tasks == 1:
            return part
        texts = context.allGather(base64.b64encode(part.tobytes()).decode())
        return how.reduce([np.frombuffer(base64.b64decode(t), part.dtype).reshape(part.shape) for t in texts])
    return combine


def grow_trees(rows: DataFrame, earlier: list, setup: dict, n_trees: int, params: dict, tasks: int) -> DataFrame:
    """The next ``n_trees`` trees of every model (``TREE_SCHEMA``), from rows of symbol, fold, x and label."""
    models, bins = setup["models"], setup["bins"]
    cuts = [[np.array(c) for c in b["cuts"]] for b in bins]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = BarrierTaskContext.get()
        parts = [b for b in batches if len(b)]
        data = pd.concat(parts) if parts else pd.DataFrame({"key": [], "fold": [], "x": [], "label": []})
        x = np.array(data["x"].tolist(), dtype=float).reshape(len(data), setup["n_features"])
        fold = data["fold"].to_numpy(dtype=np.int64)
        member = np.array([(fold >= 0) & (fold != m) if m != FINAL_MODEL else fold == fold for m in models])
        grown = boosting.grow(np.stack([scaled(x, b) for b in bins]), data["label"].to_numpy(dtype=float), data["key"].to_numpy(dtype=np.int64), member,
                              cuts, earlier, n_trees, params, _over_tasks(context, tasks))
        if context.partitionId() == 0:  # every task grows the same trees
            yield pd.DataFrame([(models[m], *rest) for m, *rest in grown],
                               columns=["model", "tree", "base", "feature", "threshold", "value", "cover"])

    keyed = rows.select(F.xxhash64("symbol").alias("key"), F.coalesce("fold", F.lit(-1)).alias("fold"), "x", "label")
    return keyed.repartition(tasks, "key").mapInPandas(run, TREE_SCHEMA, barrier=True)


def saved_trees(spark: SparkSession, store: str) -> dict[int, list]:
    """The trees of each model in ``store``, in order."""
    found = {}
    for r in spark.read.schema(TREE_SCHEMA).parquet(f"{store}/trees").dropDuplicates(["model", "tree"]) \
            .orderBy("model", "tree").collect():
        found.setdefault(r["model"], []).append(r)
    return found


def _setup(spark: SparkSession, rows: DataFrame, store: str, params: dict) -> dict:
    """What all batches of trees share, saved with the model: features, models with their scale and value bins, and counts."""
    path = f"{store}/setup"
    spark.createDataFrame([], "value string").write.mode("append").text(path)
    saved = spark.read.text(path).first()
    if saved is not None:
        return json.loads(saved[0])
    folds = sorted(r["fold"] for r in rows.where("fold IS NOT NULL").select("fold").distinct().collect())
    models = [*folds, FINAL_MODEL]
    setup = {"features": MODEL_FEATURES, "n_features": len(MODEL_FEATURES), "n_samples": rows.count(), "models": models,
             "bins": value_bins(rows, models, params["max_bins"]), "params": params}
    spark.createDataFrame([(json.dumps(setup),)], "value string").coalesce(1).write.mode("append").text(path)
    return setup


def train(features: DataFrame, folds: DataFrame, store: str, params: dict | None = None,
          tasks: int | None = None) -> tuple[dict, int]:
    """Grow and save the trees that ``store`` lacks: one model for each fold, from the
    rows of the other folds, and the final model from all rows.

    Returns the saved setup and how many trees of each model were there already.
    """
    spark = features.sparkSession
    params = {**GBT_PARAMS, **(params or {})}
    rows = design(features.join(folds.select("symbol", "fold"), "symbol", "left")).checkpoint(eager=True)
    setup = _setup(spark, rows, store, params)
    spark.createDataFrame([], TREE_SCHEMA).write.mode("append").parquet(f"{store}/trees")
    trees = saved_trees(spark, store)
    found = len(trees.get(FINAL_MODEL, []))
    tasks = tasks or max(1, min(-(-setup["n_samples"] // ROWS_PER_TASK), spark.sparkContext.defaultParallelism))
    data = rows.select("symbol", "fold", F.array(*setup["features"]).alias("x"), "label")
    for start in range(found, params["n_trees"], TREES_PER_JOB):
        earlier = [[tuple(np.array(t[k]) for k in ("feature", "threshold", "value")) for t in trees.get(m, [])]
                   for m in setup["models"]]
        grow_trees(data, earlier, setup, min(TREES_PER_JOB, params["n_trees"] - start), params, tasks) \
            .write.mode("append").parquet(f"{store}/trees")
        trees = saved_trees(spark, store)
    return setup, found


def predict(rows: DataFrame, store: str, setup: dict, model: str | int = FINAL_MODEL) -> DataFrame:
    """``rows`` (a ``design`` table) with the ``prediction`` of a saved model, or of the one named in a column."""
    trees = {m: (ts[0]["base"], [tuple(np.array(t[k]) for k in ("feature", "threshold", "value")) for t in ts])
             for m, ts in saved_trees(rows.sparkSession, store).items()}
    scales = dict(zip(setup["models"], setup["bins"]))

    @F.pandas_udf("double")
    def score(x: pd.Series, model: pd.Series) -> pd.Series:
        out = np.zeros(len(x))
        values, models = np.array(x.tolist(), dtype=float), model.to_numpy()
        for m in np.unique(models):
            part = scaled(values[models == m], scales[m])
            base, grown = trees[m]
            out[models == m] = base + sum(v[boosting.leaves(part, f, t)] for f, t, v in grown)
        return pd.Series(out)

    return rows.withColumn("prediction", score(F.array(*setup["features"]),
                                               F.col(model) if isinstance(model, str) else F.lit(model)))


def explain(rows: DataFrame, store: str, setup: dict) -> DataFrame:
    """Shapley values of the final model for each row of a ``design`` table: symbol, ``phi`` (one
    value a feature) and ``base``, the expected prediction."""
    grown = saved_trees(rows.sparkSession, store)[FINAL_MODEL]
    start, n_features = grown[0]["base"], setup["n_features"]
    scale = setup["bins"][setup["models"].index(FINAL_MODEL)]
    trees = [Tree(**boosting.split_nodes(t["feature"], t["threshold"], t["value"], t["cover"])) for t in grown]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = scaled(np.array(batch["x"].tolist(), dtype=float), scale)
                phi, base, _ = forest_shap(trees, [1.0] * len(trees), x, n_features)
                yield pd.DataFrame({"symbol": batch["symbol"].values, "phi": list(phi), "base": base + start})

    return rows.select("symbol", F.array(*setup["features"]).alias("x")) \
        .mapInPandas(run, "symbol string, phi array<double>, base double")


def out_of_fold(features: DataFrame, folds: DataFrame, store: str, setup: dict) -> DataFrame:
    """Prediction of each fold's rows by the saved model fit on the other folds."""
    rows = design(features.join(folds.select("symbol", "fold"), "symbol"))
    return predict(rows, store, setup, "fold").select("symbol", "sector", "fold", "label", "prediction")


def r2_by(df: DataFrame, y: str, pred: str, by: list[str]) -> DataFrame:
    """1 - SSE/SST per group in one aggregation; NULL under 2 rows or zero SST."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("_sy"), F.sum(F.col(y) ** 2).alias("_syy"),
        F.sum((F.col(y) - F.col(pred)) ** 2).alias("_sse"))
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("n")
    return agg.select(*by, "n", F.when((F.col("n") >= 2) & (sst > 1e-12 * F.greatest(F.col("_syy"), F.lit(1e-300))),
                                       1 - F.col("_sse") / sst).alias("r2"))


def quality_by(df: DataFrame, y: str, pred: str, by: list[str], group: str = "sector") -> DataFrame:
    """n, r2, ic (Spearman) and ic_sec (mean within-group Spearman) per ``by`` (``[]`` for overall)."""
    r2 = r2_by(df, y, pred, by)
    ic = rank_correlation(df, y, pred, by).select(*by, F.col("rho").alias("ic"))
    sec = rank_correlation(df, y, pred, [*by, group]).where((F.col("n") >= 2) & F.col("rho").isNotNull())
    ic_sec = sec.groupBy(*by).agg(F.avg("rho").alias("ic_sec"))
    if by:
        return r2.join(ic, by, "left").join(ic_sec, by, "left")
    return _one_row_join(r2, ic, ic_sec)


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row results (each collected as one row)."""
    from pyspark.sql.types import StructType
    spark = frames[0].sparkSession
    values, fields = [], []
    for f in frames:
        r = f.first()
        for field in f.schema.fields:
            values.append(r[field.name] if r is not None else None)
            fields.append(field)
    return spark.createDataFrame([tuple(values)], StructType(fields))


def save_model(model: PipelineModel, path: str, meta: dict, spark: SparkSession) -> str:
    """Save the fitted pipeline and its metadata (ordered features, sample and feature counts).

    Each save goes to a new ``attempt=<id>`` folder under ``path``; an attempt is
    complete once its ``meta`` is written, so an interrupted save is ignored
    and nothing is ever overwritten.
    """
    import uuid
    attempt = os.path.join(path, f"attempt={uuid.uuid4().hex[:12]}")
    model.save(os.path.join(attempt, "pipeline"))
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(os.path.join(attempt, "meta"))
    return attempt


def complete_attempt(path: str) -> str | None:
    """The first complete saved attempt under ``path``, or None."""
    if not os.path.isdir(path):
        return None
    done = sorted(a for a in os.listdir(path) if os.path.exists(os.path.join(path, a, "meta", "_SUCCESS")))
    return os.path.join(path, done[0]) if done else None


def scale_0_100(df: DataFrame, col: str, out: str, constant_value: float) -> DataFrame:
    """100 (x - min) / (max - min) over all rows; ``constant_value`` when all are equal."""
    b = one_row(df, F.min(col).alias("lo"), F.max(col).alias("hi"))
    lo, hi = b.get("lo"), b.get("hi")
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if hi == lo:
        return df.withColumn(out, F.when(F.col(col).isNotNull(), F.lit(float(constant_value))))
    return df.withColumn(out, 100.0 * (F.col(col) - F.lit(lo)) / F.lit(hi - lo))
