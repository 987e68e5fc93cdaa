"""Approximate jobs against their exact counterparts on the same data."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from hydrorank.operators import models
from hydrorank.plans import ingest
from hydrorank.plans import models as model_jobs
from hydrorank.plans.inputs import Inputs


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(models.GBT_PARAMS, "n_trees", 8)


def test_percentiles_within_half_a_point_and_monotone(spark, sf001):
    exact = model_jobs.leaderboard_publish(spark, sf001).toPandas().set_index("symbol")
    approx = model_jobs.approx_percentile_leaderboard(spark, sf001).toPandas().set_index("symbol")
    both = exact.join(approx, rsuffix="_a")
    assert len(both) == len(exact) == len(approx)
    assert (both["ml_score_pct"] - both["ml_score_pct_a"]).abs().max() <= 0.5
    ordered = both.sort_values(["ml_score_raw", "ml_score_pct_a"])
    assert ordered["ml_score_pct_a"].is_monotonic_increasing
    assert (ordered.groupby("ml_score_raw")["ml_score_pct_a"].nunique() == 1).all()


def _rank_ok(values: pd.Series, got: float, q: float, tol: float) -> bool:
    v = values.dropna().sort_values().reset_index(drop=True)
    n = len(v)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def test_fundamentals_ingest_is_idempotent_over_repeated_runs(spark, odd):
    first = ingest.fundamentals_ingest(spark, odd).collect()
    again = ingest.fundamentals_ingest(spark, odd).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_sector_shortlist_and_covered_leaderboard(spark, sf001):
    board = model_jobs.leaderboard_publish(spark, sf001).toPandas()
    board["sector"] = board["sector"].fillna("UNK")
    top = model_jobs.sector_top_model(spark, sf001, k=3).toPandas()
    for sector, g in board.groupby("sector"):
        expect = g.sort_values(["ml_score_pct", "symbol"], ascending=[False, True], na_position="last").head(3)
        got = top[top["sector"] == sector].sort_values("position")
        assert list(got["position"]) == list(range(1, len(expect) + 1))
        assert list(got["symbol"]) == list(expect["symbol"])
    covered = model_jobs.covered_model_ranking(spark, sf001).toPandas()
    sited = set(Inputs.shared(spark, sf001).raw("facilities").toPandas()["symbol"])
    assert set(covered["symbol"]) == set(board["symbol"]) & sited
