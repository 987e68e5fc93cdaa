"""Residual labels against a dense least-squares solve, their laws, and the t / F routines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrorank.functions import distributions as dist
from hydrorank.operators.labels import OlsFit

ROWS = "symbol string, sector string, y double, bm double, prof double"


def _rows(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    sectors = rng.choice(["Tech", "Energy", None, "Solo"], n, p=[0.5, 0.3, 0.19, 0.01])
    sectors[0] = "Solo"
    sectors[1:] = np.where(sectors[1:] == "Solo", "Tech", sectors[1:])
    bm, prof = rng.normal(size=n), rng.normal(size=n)
    y = 0.3 * bm - 0.2 * prof + rng.normal(scale=0.5, size=n)
    data = [(f"S{i}", None if s is None else str(s), float(y[i]), float(bm[i]), float(prof[i]))
            for i, s in enumerate(sectors)]
    return data, spark.createDataFrame(data, ROWS)


def test_residuals_match_dense_solve_and_laws(spark):
    data, df = _rows(spark)
    fit = OlsFit(df)
    res = {r["symbol"]: r["target"] for r in fit.residuals().collect()}
    levels = sorted({d[1] for d in data}, key=lambda s: "nan" if s is None else s)
    x = np.array([[1.0, d[3], d[4]] + [1.0 if d[1] == lv else 0.0 for lv in levels[1:]] for d in data])
    yv = np.array([d[2] for d in data])
    beta, *_ = np.linalg.lstsq(x, yv, rcond=None)
    expected = yv - x @ beta
    assert np.allclose([res[d[0]] for d in data], expected, atol=1e-9)
    assert abs(res["S0"]) < 1e-9  # a one-row sector has a zero residual
    r = np.array([res[d[0]] for d in data])
    assert abs(r @ x[:, 1]) < 1e-8 and abs(r @ x[:, 2]) < 1e-8
    assert fit.terms[:3] == ["const", "bm", "prof"]
    assert fit.terms[3:] == [f"sec_{'nan' if lv is None else lv}" for lv in levels[1:]]


def test_summary_statistics(spark):
    data, df = _rows(spark)
    rows = {r["term"]: r for r in OlsFit(df).summary()}
    n, p = rows["bm"]["n"], rows["bm"]["p"]
    x = np.array([[1.0, d[3], d[4]] for d in data])
    assert n == len(data) and p == 3 + 3
    assert 0 < rows["bm"]["p_value"] < 0.01 and rows["bm"]["ci_low"] < rows["bm"]["coef"] < rows["bm"]["ci_high"]
    assert rows["bm"]["t"] == pytest.approx(rows["bm"]["coef"] / rows["bm"]["std_err"])
    assert 0 < rows["const"]["r2"] < 1 and rows["const"]["adj_r2"] < rows["const"]["r2"]
    del x


def test_rank_deficient_summary_fails_but_residuals_exist(spark):
    df = spark.createDataFrame([("A", "s", 1.0, 1.0, 2.0), ("B", "s", 2.0, 2.0, 4.0), ("C", "s", 4.0, 3.0, 6.0),
                                ("D", "t", 0.0, 1.0, 2.0)], ROWS)
    fit = OlsFit(df)
    with pytest.raises(ValueError, match="rank-deficient"):
        fit.summary()
    res = fit.residuals().groupBy("sector").agg(F.sum("target").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in res)


def test_distribution_tails(spark):
    assert dist.t_sf_two_sided(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert dist.t_ppf(0.975, 20) == pytest.approx(2.08596345, abs=1e-7)
    assert dist.f_sf(3.0, 4, 30) == pytest.approx(0.0339769, abs=1e-6)
    assert dist.f_sf(1.0, 6, 4) == pytest.approx(0.5248, abs=1e-4)


def test_summary_matches_numpy_statistics(spark):
    data, df = _rows(spark, n=80, seed=11)
    rows = OlsFit(df).summary()
    levels = sorted({d[1] for d in data}, key=lambda s: "nan" if s is None else s)
    x = np.array([[1.0, d[3], d[4]] + [1.0 if d[1] == lv else 0.0 for lv in levels[1:]] for d in data])
    y = np.array([d[2] for d in data])
    beta = np.linalg.solve(x.T @ x, x.T @ y)
    resid = y - x @ beta
    n, p = x.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    sst = ((y - y.mean()) ** 2).sum()
    f_stat = ((sst - resid @ resid) / (p - 1)) / sigma2
    for i, r in enumerate(rows):
        assert r["coef"] == pytest.approx(beta[i], abs=1e-9)
        assert r["std_err"] == pytest.approx(se[i], rel=1e-9)
        assert r["t"] == pytest.approx(beta[i] / se[i], rel=1e-9)
    assert rows[0]["f_stat"] == pytest.approx(f_stat, rel=1e-9)
    assert rows[0]["r2"] == pytest.approx(1 - resid @ resid / sst, rel=1e-9)
