"""Distributed ranks, quantiles and bucket cuts against pandas, with a hot tied value."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hydrorank.functions.ranks import (consecutive_buckets, exact_quantiles, group_row_numbers, rank_correlation,
                                       value_ranks, with_average_rank)
from hydrorank.operators.features import sector_target_rank
from hydrorank.plans.models import percentile


def _frame(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    vals = rng.integers(0, 40, n).astype(float)
    vals[: n // 3] = 7.0  # one value held by a third of the rows
    groups = np.where(rng.random(n) < 0.5, "big", rng.choice(["a", "b", "c"], n))
    pdf = pd.DataFrame({"symbol": [f"S{i:04d}" for i in range(n)], "g": groups, "v": vals})
    pdf.loc[::17, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    return pdf, df


def test_average_and_dense_ranks_match_pandas(spark):
    pdf, df = _frame(spark)
    got = with_average_rank(df, "v", "r", ["g"]).toPandas().set_index("symbol").sort_index()
    exp = pdf.groupby("g")["v"].rank(method="average")
    exp.index = pdf["symbol"]
    assert np.allclose(got["r"].fillna(-1).values, exp.sort_index().fillna(-1).values)
    dense = value_ranks(df, "v", ["g"]).toPandas()
    pdf2 = pdf.dropna().drop_duplicates(["g", "v"]).copy()
    pdf2["dense"] = pdf2.groupby("g")["v"].rank(method="dense")
    m = dense.merge(pdf2, on=["g", "v"], suffixes=("", "_exp"))
    assert len(m) == len(pdf2) and (m["dense"] == m["dense_exp"]).all()


def test_target_rank_and_percentile_examples(spark):
    df = spark.createDataFrame([("A", "s", 10.0), ("B", "s", 20.0), ("C", "s", 20.0), ("D", "s", 30.0),
                                ("E", "s", None)], "symbol string, sector string, target double")
    tr = {r["symbol"]: r["target_rank"] for r in sector_target_rank(df).collect()}
    assert tr == {"A": pytest.approx(1 / 3), "B": pytest.approx(2 / 3), "C": pytest.approx(2 / 3), "D": 1.0, "E": None}
    pct = {r["symbol"]: r["ml_score_pct"] for r in
           percentile(df.withColumnRenamed("target", "ml_score_raw")).collect()}
    assert pct == {"A": 25.0, "B": 62.5, "C": 62.5, "D": 100.0, "E": None}


def test_exact_quantiles_match_numpy(spark):
    pdf, df = _frame(spark)
    got = exact_quantiles(df, "v", [0.05, 0.25, 0.5, 0.95], group="g")
    for g, sub in pdf.dropna().groupby("g"):
        assert np.allclose(got[g], np.quantile(sub["v"], [0.05, 0.25, 0.5, 0.95]))


def test_buckets_and_group_positions(spark):
    pdf, df = _frame(spark)
    rows = df.where(F.col("v").isNotNull())
    cut = consecutive_buckets(rows, ["v", "symbol"], 5, "q").toPandas().sort_values(["v", "symbol"])
    sizes = cut.groupby("q").size().tolist()
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert cut["q"].is_monotonic_increasing
    pos = group_row_numbers(rows, ["g"], [F.col("v").desc(), F.col("symbol").asc()]).toPandas()
    exp = pdf.dropna().sort_values(["g", "v", "symbol"], ascending=[True, False, True])
    exp["p"] = exp.groupby("g").cumcount() + 1
    m = pos.merge(exp, on="symbol")
    assert (m["position"] == m["p"]).all()


def test_rank_correlation_matches_pandas(spark):
    pdf, df = _frame(spark)
    pdf["w"] = (pdf["v"].fillna(0) * 3 + np.arange(len(pdf)) % 5).astype(float)
    df = df.join(spark.createDataFrame(pdf[["symbol", "w"]]), "symbol")
    got = {r["g"]: r["rho"] for r in rank_correlation(df, "v", "w", ["g"]).collect()}
    for g, sub in pdf.dropna().groupby("g"):
        assert got[g] == pytest.approx(sub["v"].rank().corr(sub["w"].rank()))
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert rank_correlation(const, "x", "y").first()["rho"] is None
