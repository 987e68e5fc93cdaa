"""Jobs of the return model: features, folds, training, scores, leaderboards, backtests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions.ranks import (consecutive_buckets, group_row_numbers, rank_correlation,
                                       value_ranks)
from hydrorank.operators import models
from hydrorank.operators.features import MODEL_FEATURES, unlabelled_features
from hydrorank.plans.inputs import Inputs
from hydrorank.sources.storage import publish, work_root

MODEL_NAME = "return_model"
CV_SCHEMA = ("r2_cv_mean double, r2_cv_std double, ic_cv_mean double, ic_cv_std double, ic_sec_mean double, "
             "ic_sec_std double, n_splits int, cv string, n_samples bigint, n_features int, features array<string>")


def leaderboard_order() -> list:
    """Best first: percentile descending with NULLs last, then symbol."""
    return [F.col("ml_score_pct").desc_nulls_last(), F.col("symbol").asc()]


def _model_features_sql() -> str:
    from hydrorank.plans.ingest import LATEST_FUNDAMENTALS_SQL
    from hydrorank.plans.labels import RESIDUAL_LABELS_SQL
    from hydrorank.plans.water import WATER_FEATURES_SQL
    labels_only = RESIDUAL_LABELS_SQL
    zs = []
    for c in ["w_stress_weighted", "pct_ops_high_stress", "water_vulnerability", "bm", "roe", "profit_margin"]:
        zs.append(f"""CASE WHEN count({c}) OVER w < 2 OR min({c}) OVER w = max({c}) OVER w THEN 0.0
             ELSE ({c} - avg({c}) OVER w) / stddev_samp({c}) OVER w END AS {c}_z_sec""")
    features = f"""
WITH j AS (
  SELECT w.symbol, coalesce(w.sector, 'UNK') AS sector, w.w_stress_weighted, w.pct_ops_high_stress,
         w.water_vulnerability, CASE WHEN f.pb > 0 THEN -ln(f.pb) END AS bm, f.roe, f.profit_margin, l.target
  FROM ({WATER_FEATURES_SQL}) w JOIN ({labels_only}) l USING (symbol)
  LEFT JOIN ({LATEST_FUNDAMENTALS_SQL}) f USING (symbol)),
r AS (SELECT sector, target, dense_rank() OVER (PARTITION BY sector ORDER BY target) * 1.0
             / count(*) OVER (PARTITION BY sector) AS target_rank
      FROM (SELECT DISTINCT sector, target FROM j WHERE target IS NOT NULL))
SELECT j.symbol, j.sector, {", ".join(zs)},
       w_stress_weighted * water_vulnerability AS stress_x_vuln, w_stress_weighted * w_stress_weighted AS stress_sq,
       CASE WHEN pct_ops_high_stress > 0 THEN 1.0 ELSE 0.0 END AS hs_flag, r.target_rank
FROM j LEFT JOIN r USING (sector, target)
WINDOW w AS (PARTITION BY j.sector)
"""
    return features


# Reference SQL (DuckDB, raw tables as views) for the model feature table.
MODEL_FEATURES_SQL = _model_features_sql()


def model_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """The return model's training table; published."""
    return publish(Inputs.shared(spark, root).model_features, "model_features")


def group_kfold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Sector-grouped fold of every model-features symbol (empty when validation is skipped)."""
    return models.fold_assignment(Inputs.shared(spark, root).model_features)


def trained(spark: SparkSession, features: DataFrame, params: dict | None = None,
            state: str | None = None) -> tuple[str, dict, DataFrame, int]:
    """The saved models of this training table and settings, trained as far as they are
    missing: their folder, their setup, the folds and the number of trees found there."""
    store = os.path.join(state or os.path.join(work_root(spark), "models"), MODEL_NAME,
                         models.fingerprint(features, params))
    folds = models.fold_assignment(features)
    setup, found = models.train(features, folds, store, params)
    return store, setup, folds, found


def cross_validate(spark: SparkSession, features: DataFrame, params: dict | None = None,
                   state: str | None = None) -> tuple[DataFrame, int, str]:
    """Cross-validated r2 / ic / ic_sec (mean and population std over folds), the number of
    trees found already saved and the models' folder."""
    store, setup, folds, found = trained(spark, features, params, state)
    n_folds = len(setup["models"]) - 1
    oof = models.out_of_fold(features, folds, store, setup)
    m = models.quality_by(oof, "label", "prediction", ["fold"]).agg(
        *[f(c).alias(f"{c}_{k}") for c in ("r2", "ic", "ic_sec") for k, f in (("mean", F.avg), ("std", F.stddev_pop))]
    ).first()
    row = (*m, n_folds, "group_kfold" if n_folds else "skipped", setup["n_samples"], setup["n_features"],
           setup["features"])
    return spark.createDataFrame([row], CV_SCHEMA), found, store


def return_model_training(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Sector-grouped cross-validation and the final fit on all rows; the final
    model is saved with its feature list and counts, the metrics are published."""
    metrics, _, _ = cross_validate(spark, Inputs.shared(spark, root).model_features, params)
    return publish(metrics, "cv_metrics")


def model_training_restart(spark: SparkSession, root: str, state: str | None = None,
                           params: dict | None = None) -> DataFrame:
    """Cross-validation and final fit going on from the trees saved under ``state`` (default:
    the shared work folder).  Trees depend only on the data and the settings, so a
    resumed run gives the same model; ``n_resumed_trees`` of each model were loaded."""
    metrics, found, store = cross_validate(spark, Inputs.shared(spark, root).model_features, params, state)
    return metrics.withColumn("n_resumed_trees", F.lit(found)).withColumn("state", F.lit(store))


def out_of_fold_scores(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Each symbol scored by the model fit on the other folds (NULL outside the folds)."""
    features = Inputs.shared(spark, root).model_features
    store, setup, folds, _ = trained(spark, features, params)
    oof = models.out_of_fold(features, folds, store, setup)
    return features.select("symbol").join(
        oof.select("symbol", "fold", F.col("prediction").alias("ml_score_oof")), "symbol", "left")


def prediction_quality_report(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Per fold and overall (fold NULL): n, r2, ic and within-sector ic of the out-of-fold scores.
    Empty when there are too few rows or sectors for folds."""
    features = Inputs.shared(spark, root).model_features
    store, setup, folds, _ = trained(spark, features, params)
    cols = ["fold", "n", "r2", "ic", "ic_sec"]
    if len(setup["models"]) == 1:
        return spark.createDataFrame([], "fold int, n bigint, r2 double, ic double, ic_sec double")
    oof = models.out_of_fold(features, folds, store, setup).checkpoint(eager=True)
    per_fold = models.quality_by(oof, "label", "prediction", ["fold"])
    overall = models.quality_by(oof, "label", "prediction", [])
    return per_fold.select(*cols).unionByName(
        overall.select(F.lit(None).cast("int").alias("fold"), "n", "r2", "ic", "ic_sec"))


def _names(inp: Inputs) -> DataFrame:
    return inp.universe.groupBy("symbol").agg(F.min("name").alias("name"))


def model_scores(inp: Inputs, params: dict | None = None) -> DataFrame:
    store, setup, _, _ = trained(inp.spark, inp.model_features, params)
    raw = models.predict(models.design(inp.model_features), store, setup) \
        .select("symbol", F.col("prediction").alias("ml_score_raw"))
    scored = models.scale_0_100(raw, "ml_score_raw", "ml_score", 100.0)
    return scored.join(_names(inp), "symbol", "left").select("symbol", "ml_score_raw", "ml_score", "name")


def score_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Saved return model applied to the model features, rescaled to 0-100; published with its ranking."""
    scores = publish(model_scores(Inputs.shared(spark, root)), "scores")
    publish(scores, "score_ranking", sort_by=[F.col("ml_score").desc_nulls_last(), "symbol"])
    return scores


def return_score_explanations(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature raised or lowered every security's model score (exact Shapley values); published."""
    inp = Inputs.shared(spark, root)
    store, setup, _, _ = trained(spark, inp.model_features)
    rows = models.design(inp.model_features)
    names = setup["features"]
    long = models.explain(rows, store, setup).join(rows, "symbol").select("symbol", "base", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col("phi")[i].alias("contribution"))
        for i, c in enumerate(names)])).alias("_f"))
    return publish(long.select("symbol", "_f.*", F.col("base").alias("base_value")), "score_explanations")


def unlabelled_score_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Saved return model applied to securities without a return label, such as new listings, on the
    0-100 scale of the labelled ones; published."""
    inp = Inputs.shared(spark, root)
    store, setup, _, _ = trained(spark, inp.model_features)
    known = models.predict(models.design(inp.model_features), store, setup) \
        .agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).first()
    rows = unlabelled_features(inp.water_features, inp.labels, inp.fundamentals)
    raw = F.col("prediction")
    if known["lo"] == known["hi"]:
        score = F.lit(100.0)
    else:
        score = F.least(F.greatest(100.0 * (raw - known["lo"]) / (known["hi"] - known["lo"]), F.lit(0.0)), F.lit(100.0))
    return publish(models.predict(models.design(rows), store, setup).select(
        "symbol", "sector", raw.alias("ml_score_raw"), score.alias("ml_score")), "unlabelled_scores")


def percentile(scores: DataFrame) -> DataFrame:
    """ml_score_pct = 100 x average rank / non-null count, rounded half-to-even on the binary value."""
    ranks = value_ranks(scores, "ml_score_raw")
    pct = F.rint(F.col("avg_rank") / F.col("group_rows") * 100.0 * 100.0) / 100.0
    return scores.join(ranks.select("ml_score_raw", pct.alias("ml_score_pct")), "ml_score_raw", "left")


def leaderboard(inp: Inputs) -> DataFrame:
    scored = percentile(model_scores(inp))
    wf = inp.water_features.select("symbol", "sector", "w_stress_weighted", "pct_ops_high_stress",
                                   "water_vulnerability")
    return scored.join(wf, "symbol", "left").select(
        "symbol", "ml_score_raw", "ml_score", "ml_score_pct", "name", "sector", "w_stress_weighted",
        "pct_ops_high_stress", "water_vulnerability")


def leaderboard_publish(spark: SparkSession, root: str) -> DataFrame:
    """Percentile leaderboard enriched with sector and water features, best first; published."""
    board = leaderboard(Inputs.shared(spark, root))
    publish(board.select("symbol", "ml_score_raw", "ml_score", "ml_score_pct", "name"), "percentile_ranking",
            sort_by=leaderboard_order())
    return publish(board, "leaderboard", sort_by=leaderboard_order())


def model_top100(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k best securities of the model leaderboard."""
    return leaderboard(Inputs.shared(spark, root)).orderBy(*leaderboard_order()).limit(k) \
        .select("symbol", "ml_score_raw", "ml_score", "ml_score_pct", "name")


def covered_model_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard rows of securities with at least one operating site on record."""
    inp = Inputs.shared(spark, root)
    sited = inp.raw("facilities").select("symbol").distinct()
    return leaderboard(inp).join(sited, "symbol", "left_semi").orderBy(*leaderboard_order()) \
        .select("symbol", "ml_score_raw", "ml_score", "ml_score_pct", "sector", "w_stress_weighted")


def sector_top_model(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best leaderboard rows of each sector (NULL sector as ``UNK``)."""
    board = leaderboard(Inputs.shared(spark, root)).select(
        F.coalesce("sector", F.lit("UNK")).alias("sector"), "symbol", "ml_score_pct", "w_stress_weighted")
    ranked = group_row_numbers(board, ["sector"], [F.col("ml_score_pct").desc_nulls_last(), F.col("symbol").asc()])
    return ranked.where(F.col("position") <= k).select(
        "sector", F.col("position").cast("int").alias("position"), "symbol", "ml_score_pct", "w_stress_weighted")


def approx_percentile_leaderboard(spark: SparkSession, root: str, boundaries: int = 400,
                                  accuracy: int = 100_000) -> DataFrame:
    """Leaderboard percentiles from a quantile sketch: within 0.5 points, monotone, ties equal.

    The sketch's ``boundaries`` quantiles bracket each score: the shares of
    boundaries below and at-or-below it estimate the rows before and through
    its tie block; their mean plus half a row is the average rank.
    """
    inp = Inputs.shared(spark, root)
    scores = model_scores(inp)
    probs = [k / boundaries for k in range(1, boundaries + 1)]
    stats = scores.agg(F.count("ml_score_raw").alias("n"),
                       F.percentile_approx("ml_score_raw", probs, accuracy).alias("q")).first()
    n, q = stats["n"], stats["q"] or []
    qs = F.array(*[F.lit(float(v)) for v in q]) if q else F.array().cast("array<double>")
    v = F.col("ml_score_raw")
    lt = F.size(F.filter(qs, lambda b: b < v))
    le = F.size(F.filter(qs, lambda b: b <= v))
    pct = F.when(v.isNotNull(), 100.0 * (lt + le) / (2.0 * boundaries) + (50.0 / n if n else 0.0))
    wf = inp.water_features.select("symbol", "sector", "w_stress_weighted")
    return scores.select("symbol", "ml_score_raw", pct.alias("ml_score_pct")).join(wf, "symbol", "left")


def quintile_backtest(spark: SparkSession, root: str, n_buckets: int = 5) -> DataFrame:
    """Mean, sample std and count of forward returns per model-score quintile; published."""
    inp = Inputs.shared(spark, root)
    from hydrorank.functions.text import finite
    rows = (model_scores(inp).join(inp.forward_returns.select("symbol", finite("ret_fwd_12m").alias("ret")), "symbol")
            .where(F.col("ml_score_raw").isNotNull() & F.col("ret").isNotNull()))
    cut = consecutive_buckets(rows, ["ml_score_raw", "symbol"], n_buckets, "quintile")
    out = cut.groupBy("quintile").agg(F.avg("ret").alias("mean"), F.stddev_samp("ret").alias("std"),
                                      F.count(F.lit(1)).alias("count"))
    return publish(out, "backtest_quintiles", sort_by=["quintile"])


def water_feature_ic(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of each model feature with the label, overall and within sectors."""
    inp = Inputs.shared(spark, root)
    j = inp.model_features.join(inp.labels.select("symbol", "target"), "symbol")
    long = j.select("sector", "target", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in MODEL_FEATURES])).alias("_r")) \
        .select("sector", "target", "_r.feature", "_r.value")
    overall = rank_correlation(long, "value", "target", ["feature"]).select("feature", "n", F.col("rho").alias("ic"))
    sec = rank_correlation(long, "value", "target", ["feature", "sector"]) \
        .where((F.col("n") >= 2) & F.col("rho").isNotNull()) \
        .groupBy("feature").agg(F.avg("rho").alias("ic_sec"))
    names = spark.createDataFrame([(c,) for c in MODEL_FEATURES], "feature string")
    return names.join(overall, "feature", "left").join(sec, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "ic", "ic_sec")


def composite_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Spearman agreement of composite and model scores, overall (sector NULL) and per sector."""
    from hydrorank.plans.composite import composite_scores
    inp = Inputs.shared(spark, root)
    j = (composite_scores(inp).select("symbol", "overall_score")
         .join(model_scores(inp).select("symbol", "ml_score_raw"), "symbol")
         .join(inp.profiles.select("symbol", "sector"), "symbol", "left")
         .select("symbol", F.coalesce("sector", F.lit("UNK")).alias("sector"), "overall_score", "ml_score_raw"))
    overall = rank_correlation(j, "overall_score", "ml_score_raw").select(
        F.lit(None).cast("string").alias("sector"), "n", "rho")
    per = rank_correlation(j, "overall_score", "ml_score_raw", ["sector"]).select("sector", "n", "rho")
    return overall.unionByName(per)
