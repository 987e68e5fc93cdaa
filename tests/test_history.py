"""River basins, dated tables, past universes and outcomes after a date, against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hydrorank.operators import basins, prices
from hydrorank.plans import exposure, history

BASINS = "basin_id string, name string, baseline_water_stress double, ring array<struct<lon: double, lat: double>>"


def holds(ring, x, y):
    """Even-odd rule by exact fractions; points on a line are inside."""
    from fractions import Fraction as Q
    ring = [(Q(p[0]), Q(p[1])) for p in ring or [] if p and None not in p and all(map(math.isfinite, p))]
    if len(ring) < 3 or x is None or y is None or not (math.isfinite(x) and math.isfinite(y)):
        return False
    x, y, inside = Q(x), Q(y), False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def test_sites_find_their_basin(spark):
    draw = random.Random(6)
    rows = []
    for i in range(40):
        x, y = draw.randint(-20, 20), draw.randint(-20, 20)
        ring = [(x + draw.randint(-12, 12) / 4, y + draw.randint(-12, 12) / 4) for _ in range(draw.randint(3, 8))]
        rows.append((f"b{i:02}", "n", None if i % 9 == 0 else i / 10, ring))
    rows += [("odd", "n", float("nan"), [(0.0, 0.0), None, (4.0, 0.0), (None, 1.0), (float("nan"), 2.0), (4.0, 4.0), (0.0, 4.0)]),
             ("line", "n", 1.0, [(0.0, 0.0), (9.0, 9.0), None]), ("none", "n", 1.0, None), ("far", "n", 2.0, [(500.0, 0.0), (900.0, 0.0), (700.0, 9.0)])]
    points = [(i, draw.randint(-100, 100) / 4, draw.randint(-100, 100) / 4) for i in range(1500)]
    points += [(2000 + i, x, y) for i, (x, y) in enumerate(p for r in rows[:40] for p in r[3])]  # corners
    points += [(3000, None, 1.0), (3001, float("nan"), 1.0), (3002, 0.0, float("inf")), (3003, 700.0, 1.0), (3004, 700.0, 1.0), (3003, 700.0, 1.0)]
    got = basins.site_basins(spark.createDataFrame(points, "site int, lon double, lat double"), spark.createDataFrame(rows, BASINS)).collect()
    want = [(p[0], min((r[0] for r in rows if holds(r[3], p[1], p[2])), default=None)) for p in points]
    assert sorted((r.site, r.basin_id) for r in got) == sorted(want, key=lambda w: (w[0], w[1] or ""))
    assert sum(w[1] is not None for w in want) > 200
    assert all(r.basin_stress is None for r in got if r.basin_id in ("odd", "b00", "b09", None))


def test_basin_exposure_of_companies(spark, odd):
    """The job equals a test of every site against every basin."""
    got = {r.symbol: r for r in exposure.basin_exposure_build(spark, odd).collect()}
    table = spark.read.parquet(f"{odd}/basins.parquet").collect()
    sites = exposure.exposure.site_stress(spark.read.parquet(f"{odd}/facilities.parquet"), spark.read.parquet(f"{odd}/stress_lookup.parquet"),
                                          keep=("lon", "lat")).collect()
    boxes = [(min(p.lon for p in b.ring), max(p.lon for p in b.ring), min(p.lat for p in b.ring), max(p.lat for p in b.ring), b)
             for b in table if b.ring and all(p and None not in p for p in b.ring)]
    whole = [b for b in table if all(b is not box[4] for box in boxes)]
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0, 0])
    for s in sites:
        near = whole + [b for x1, x2, y1, y2, b in boxes if s.lon is not None and s.lat is not None and x1 <= s.lon <= x2 and y1 <= s.lat <= y2]
        found = min((b for b in near if holds(b.ring, s.lon, s.lat)), key=lambda b: b.basin_id, default=None)
        known = found is not None and found.baseline_water_stress is not None and math.isfinite(found.baseline_water_stress)
        stress = found.baseline_water_stress if known else s.baseline_water_stress
        for i, value in enumerate((s.weight, s.weight * stress, s.weight * (stress >= 4), 1, known)):
            sums[s.symbol][i] += value
    assert got.keys() == sums.keys() and sum(v[4] for v in sums.values()) > 0
    for symbol, (weight, stress, high, n, known) in sums.items():
        row = got[symbol]
        assert (row.n_sites, row.n_basin_sites) == (n, known)
        assert math.isclose(row.w_stress_weighted, stress / (weight or 1e-9), abs_tol=1e-9)
        assert math.isclose(row.pct_ops_high_stress, high / (weight or 1e-9), abs_tol=1e-9)


def test_publishing_a_snapshot_twice_changes_nothing(spark, odd, tmp_path):
    asof = dt.date(2025, 9, 30)  # a date that the history already holds
    where = str(tmp_path / "history")
    first = sorted(map(str, history.exposure_snapshot_publish(spark, odd, asof, where).collect()))
    again = history.exposure_snapshot_publish(spark, odd, asof, where)
    assert sorted(map(str, again.collect())) == first
    old = spark.read.parquet(f"{odd}/water_snapshots.parquet").distinct().where(F.col("asof") != asof)
    kept = again.where(F.col("asof") != asof)
    assert sorted(map(str, kept.select(*old.columns).collect())) == sorted(map(str, old.collect()))
    features = history.Inputs.shared(spark, odd).water_features
    assert sorted(r.symbol for r in again.where(F.col("asof") == asof).collect()) == sorted(r.symbol for r in features.collect())


def test_outcomes_come_from_the_first_date_within_a_week(spark):
    asof = dt.date(2024, 3, 31)
    day = (lambda n: asof + dt.timedelta(days=n))
    rows = [("a", day(0), 1.0), ("a", day(7), 2.0), ("a", day(8), 3.0), ("b", day(8), 4.0), ("c", day(1), None), ("c", day(2), 5.0)]
    days = spark.createDataFrame([(asof,), (day(1),)], "asof date")
    got = prices.returns_after(spark.createDataFrame(rows, "symbol_yf string, date date, ret_fwd_12m double"), days).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(asof, "a", 2.0), (asof, "c", None), (day(1), "a", 2.0), (day(1), "b", 4.0),
                                                       (day(1), "c", 5.0)], key=str)


def test_snapshot_quantiles_build_on_stored_summaries(spark, tmp_path):
    """Quartiles keep within their rank error, snapshots may arrive in any order, and earlier results stay."""
    draw = random.Random(3)
    schema = ("symbol string, asof date, sector string, water_vulnerability double, w_stress_weighted double, "
              "pct_ops_high_stress double, n_sites bigint")
    days = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31)]
    rows = {day: [(f"s{i}", day, None, draw.random(), draw.choice([None, math.nan, math.inf, 1.0, 2.5, draw.gauss(0, 9)]), None, 1)
                  for i in range(size)] for day, size in zip(days, (5, 7000, 1, 3000))}
    seen, earlier = [], set()
    for day in (days[0], days[1], days[3], days[2]):
        seen.append(day)
        spark.createDataFrame(rows[day] + rows[day][:3], schema).write.mode("append").parquet(f"{tmp_path}/water_snapshots")
        got = history.snapshot_quantile_history(spark, str(tmp_path)).collect()
        assert len({(r.asof, r.column, r.scope) for r in got}) == len(got) == len(seen) * 6
        for r in got:
            place = {"water_vulnerability": 3, "w_stress_weighted": 4, "pct_ops_high_stress": 5}[r.column]
            values = sorted(row[place] for d in seen if d == r.asof or (d < r.asof and r.scope == "to_date") for row in rows[d]
                            if row[place] is not None and math.isfinite(row[place]))
            n = len(values)
            assert (r["count"], r.min, r.max) == (n, values[0] if n else None, values[-1] if n else None)
            for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                if n:
                    first, last, wanted = values.index(value) + 1, n - values[::-1].index(value), math.ceil(share * n)
                    assert first - 0.01 * n <= wanted <= last + 0.01 * n
                else:
                    assert value is None
        unchanged = {tuple(r) for r in got if r.asof < day or r.scope == "snapshot"}
        assert {r for r in earlier if r[0] < day or r[2] == "snapshot"} <= unchanged
        earlier = {tuple(r) for r in got}
