"""Site stress precedence, weight parsing, company roll-up and feature defaults."""

from __future__ import annotations

import pytest

from hydrorank.operators import exposure
from hydrorank.operators.features import water_features

FAC = "symbol string, site_id string, country string, region string, lat double, lon double, weight string"
LOOKUP = "country string, region string, baseline_water_stress string"


def test_country_wide_row_wins_unless_region_first(spark):
    lookup = spark.createDataFrame([("US", "ANY", "3"), ("US", "WEST", "4.5")], LOOKUP)
    fac = spark.createDataFrame([("A", "s1", "US", "west", None, None, "1")], FAC)
    first = exposure.site_stress(fac, lookup).first()
    region = exposure.site_stress(fac, lookup, precedence="region").first()
    assert (first["baseline_water_stress"], first["hs_flag"]) == (3.0, 0.0)
    assert (region["baseline_water_stress"], region["hs_flag"]) == (4.5, 1.0)


def test_lookup_fallbacks_and_repeats(spark):
    lookup = spark.createDataFrame([
        ("united kingdom", "ANY", "n/a"), ("FR", " north ", "4.2"), ("FR", "NORTH", "1.0"), ("fr", "north", None),
        ("DE", "", "1.5")], LOOKUP)
    fac = spark.createDataFrame([
        ("A", "s1", "UK", None, None, None, None),        # UK stays UK: no row -> 2.5
        ("A", "s2", "Great Britain", "x", None, None, "x"),  # GB has an ANY row with no value -> 2.5
        ("B", "s3", "France", "North", None, None, " 2 "),  # repeated key keeps the highest value
        ("C", "s4", "germany", None, None, None, ""),     # empty lookup region is ANY
        ("D", "s5", None, "ANY", None, None, "0"),        # no country matches nothing
    ], FAC)
    got = {r["site_id"]: (r["baseline_water_stress"], r["weight"], r["country_norm"], r["region_norm"])
           for r in exposure.site_stress(fac, lookup).collect()}
    assert got == {"s1": (2.5, 1.0, "UK", "ANY"), "s2": (2.5, 1.0, "GB", "X"), "s3": (4.2, 2.0, "FR", "NORTH"),
                   "s4": (1.5, 1.0, "DE", "ANY"), "s5": (2.5, 0.0, "", "ANY")}


def test_company_rollup(spark):
    sites = spark.createDataFrame([("A", 4.0, 1.0, 3.0), ("A", 2.0, 0.0, 1.0), ("Z", 5.0, 1.0, 0.0)],
                                  "symbol string, baseline_water_stress double, hs_flag double, weight double")
    got = {r["symbol"]: (r["w_stress_weighted"], r["pct_ops_high_stress"], r["n_sites"])
           for r in exposure.facility_water_stress(sites).collect()}
    assert got["A"] == (pytest.approx(3.5), pytest.approx(0.75), 2)
    assert got["Z"] == (0.0, 0.0, 1)


def test_feature_defaults(spark):
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")
    profiles = spark.createDataFrame([("A", "Energy"), ("B", "Unknown")], "symbol string, sector string")
    stress = spark.createDataFrame([("A", 3.0, 0.5, 2)], "symbol string, w_stress_weighted double, "
                                   "pct_ops_high_stress double, n_sites long")
    secmap = spark.createDataFrame([("Energy", "0.9"), ("energy", "0.1")], "sector string, water_vulnerability string")
    got = {r["symbol"]: tuple(r)[1:] for r in water_features(symbols, profiles, stress, secmap).collect()}
    assert got == {"A": ("Energy", 0.9, 3.0, 0.5), "B": ("Unknown", 0.3, 2.5, 0.0)}


def test_seed_and_conflicts(spark):
    lookup = spark.createDataFrame([("US", "ANY", "1"), ("usa", "any", "2"), ("FR", "EAST", "x")], LOOKUP)
    fac = spark.createDataFrame([("A", "s", "France", None, None, None, None),
                                 ("B", "s", "US", None, None, None, None)], FAC)
    seeded = {(r["country"], r["region"], r["seeded"]): r["baseline_water_stress"]
              for r in exposure.seed_lookup(lookup, fac).collect()}
    assert seeded[("FR", "ANY", True)] == 2.5 and ("US", "ANY", True) not in seeded
    conflicts = exposure.lookup_conflicts(lookup).collect()
    assert [(r["country"], r["n_rows"], r["values"], r["kept"]) for r in conflicts] == [("US", 2, [1.0, 2.0], 2.0)]


def test_sector_fallback_is_table_wide(spark):
    from hydrorank.operators.features import ensure_sector
    profiles = spark.createDataFrame([("A", "Energy"), ("B", "Tech")], "symbol string, sector string")
    partial = spark.createDataFrame([("A", "Mining"), ("B", None)], "symbol string, sector string")
    empty = spark.createDataFrame([("A", None), ("B", None), ("C", None)], "symbol string, sector string")
    missing = spark.createDataFrame([("A",), ("C",)], "symbol string")
    assert dict(map(tuple, ensure_sector(partial, profiles).collect())) == {"A": "Mining", "B": "UNK"}
    assert dict(map(tuple, ensure_sector(empty, profiles).select("symbol", "sector").collect())) == {
        "A": "Energy", "B": "Tech", "C": "UNK"}
    assert dict(map(tuple, ensure_sector(missing, profiles).collect())) == {"A": "Energy", "C": "UNK"}
