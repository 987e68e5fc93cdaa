"""Jobs against reference SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

import pytest

from hydrorank.plans import exposure, history
from tests.conftest import duckdb_rows

TABLES = ["listings", "ticker_registry", "vendor_payloads", "facilities", "manual_features", "daily_closes",
          "stress_lookup", "sector_vulnerability", "exchange_country", "water_snapshots", "leaderboard_snapshots"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sector_trend_matches_reference_sql(spark, request, which):
    # Means of a few six-digit values can end in a 5 at the seventh digit, so they are compared unrounded.
    root = request.getfixturevalue(which)
    cols, expected = duckdb_rows(root, history.SECTOR_EXPOSURE_TREND_SQL, TABLES)
    got = sorted(tuple(r) for r in history.sector_exposure_trend(spark, root).select(*cols).collect())
    expected = sorted(expected)
    assert [r[:2] for r in got] == [r[:2] for r in expected] and len(got) > 0
    for mine, theirs in zip(got, expected):
        assert mine[2:] == pytest.approx(theirs[2:], abs=1e-12)
