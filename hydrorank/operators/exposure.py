"""Site-level water stress and its roll-up to companies and countries.

Sites (many rows per company, heavily skewed: 1 to 400 sites, or more) meet
the stress lookup (a small reference table, broadcast after a size check), so
attaching stress never shuffles the sites.  Roll-ups are plain ``groupBy``
aggregations, which combine partially on the map side: a company holding a
third of all sites costs one partial sum per task, not one task for its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.country import normalize_country
from hydrorank.functions.text import region_key, to_double
from hydrorank.operators.common import checked_broadcast

DEFAULT_STRESS = 2.5
HIGH_STRESS = 4.0
ZERO_WEIGHT_FLOOR = 1e-9


def normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Normalised lookup rows (repeats kept): ISO country, upper-case region
    (null or empty = ``ANY``), stress as a number (junk = NULL)."""
    return lookup.select(
        normalize_country("country").alias("country"),
        region_key("region").alias("region"),
        to_double("baseline_water_stress").alias("baseline_water_stress"))


def dedupe_lookup(norm_lookup: DataFrame) -> DataFrame:
    """One row per (country, region); a repeated key keeps its highest non-null value."""
    return (norm_lookup.where(F.col("country") != "")
            .groupBy("country", "region")
            .agg(F.max("baseline_water_stress").alias("baseline_water_stress")))


def parse_weight(c) -> F.Column:
    """Operating weight from text; null, empty, junk or non-finite give 1.0."""
    return F.coalesce(to_double(c), F.lit(1.0))


def high_stress_flag(stress: F.Column) -> F.Column:
    return F.when(stress >= HIGH_STRESS, 1.0).otherwise(0.0)


def site_stress(facilities: DataFrame, lookup: DataFrame, precedence: str = "country", keep: tuple = ()) -> DataFrame:
    """Attach baseline water stress and a high-stress flag to every site row; columns in ``keep`` stay.

    ``precedence="country"``: a country's ``ANY`` row overrides region rows
    (its null value gives 2.5); otherwise the exact (country, region) row;
    otherwise 2.5.  ``precedence="region"``: the exact row's non-null value,
    else the country's non-null ``ANY`` value, else 2.5.  An empty country
    matches nothing.  One output row per input row, repeats included.
    """
    if precedence not in ("country", "region"):
        raise ValueError("precedence must be 'country' or 'region'")
    keys = dedupe_lookup(normalize_lookup(lookup))
    country_wide = checked_broadcast(
        keys.where(F.col("region") == "ANY")
        .select(F.col("country").alias("_c"), F.col("baseline_water_stress").alias("_any"),
                F.lit(True).alias("_has_any")))
    exact = checked_broadcast(
        keys.select(F.col("country").alias("_c2"), F.col("region").alias("_r2"),
                    F.col("baseline_water_stress").alias("_exact")))
    sites = facilities.select(
        "symbol", "site_id",
        normalize_country("country").alias("country_norm"),
        region_key("region").alias("region_norm"),
        parse_weight("weight").alias("weight"), *keep)
    joined = (sites
              .join(country_wide, sites["country_norm"] == country_wide["_c"], "left")
              .join(exact, (F.col("country_norm") == exact["_c2"]) & (F.col("region_norm") == exact["_r2"]), "left"))
    if precedence == "country":
        stress = F.when(F.col("_has_any").isNotNull(), F.coalesce("_any", F.lit(DEFAULT_STRESS))) \
            .otherwise(F.coalesce("_exact", F.lit(DEFAULT_STRESS)))
    else:
        stress = F.coalesce("_exact", "_any", F.lit(DEFAULT_STRESS))
    return joined.select(
        "symbol", "site_id", "country_norm", "region_norm", "weight",
        stress.alias("baseline_water_stress"),
        high_stress_flag(stress).alias("hs_flag"), *keep)


def facility_water_stress(sites: DataFrame, **counts: F.Column) -> DataFrame:
    """Per company: weight-averaged stress, weighted high-stress share and site count.

    ``counts`` adds columns with the number of sites that meet a condition.  A zero total weight is replaced by 1e-9, so all-zero weights give 0 and 0.
    """
    agg = sites.groupBy("symbol").agg(
        F.sum("weight").alias("_w"),
        F.sum(F.col("baseline_water_stress") * F.col("weight")).alias("_sw"),
        F.sum(F.col("hs_flag") * F.col("weight")).alias("_hw"),
        F.count(F.lit(1)).alias("n_sites"), *[F.count_if(condition).alias(name) for name, condition in counts.items()])
    w = F.when(F.col("_w") == 0, F.lit(ZERO_WEIGHT_FLOOR)).otherwise(F.col("_w"))
    return agg.select(
        "symbol",
        (F.col("_sw") / w).alias("w_stress_weighted"),
        (F.col("_hw") / w).alias("pct_ops_high_stress"),
        "n_sites", *counts)


def seed_lookup(lookup: DataFrame, facilities: DataFrame, default: float = DEFAULT_STRESS) -> DataFrame:
    """Every normalised lookup row (``seeded`` false) plus a country-wide
    default row for each site country lacking one (``seeded`` true)."""
    norm = normalize_lookup(lookup)
    has_any = norm.where(F.col("region") == "ANY").select("country").distinct()
    site_countries = (facilities.select(normalize_country("country").alias("country"))
                      .where(F.col("country") != "").distinct())
    seeds = (site_countries.join(has_any, "country", "left_anti")
             .select("country", F.lit("ANY").alias("region"),
                     F.lit(default).alias("baseline_water_stress"), F.lit(True).alias("seeded")))
    return norm.select("*", F.lit(False).alias("seeded")).unionByName(seeds)


def lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Normalised lookup keys that occur more than once, with their distinct values."""
    return (normalize_lookup(lookup).groupBy("country", "region")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("baseline_water_stress")).alias("values"),
                 F.max("baseline_water_stress").alias("kept"))
            .where(F.col("n_rows") >= 2))


def country_exposure(sites: DataFrame) -> DataFrame:
    """Per normalised country: companies, sites, total weight and its stress."""
    agg = sites.groupBy("country_norm").agg(
        F.count_distinct("symbol").alias("n_companies"),
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("weight").alias("total_weight"),
        F.sum(F.col("baseline_water_stress") * F.col("weight")).alias("_sw"),
        F.sum(F.when(F.col("hs_flag") == 1.0, F.col("weight")).otherwise(0.0)).alias("_hw"))
    w = F.when(F.col("total_weight") != 0, F.col("total_weight"))
    return agg.select("country_norm", "n_companies", "n_sites", "total_weight",
                      F.try_divide(F.col("_sw"), w).alias("w_stress"),
                      F.try_divide(F.col("_hw"), w).alias("high_weight_share"))


def duplicate_sites(facilities: DataFrame) -> DataFrame:
    """(symbol, site_id) delivered more than once: copies, distinct variants
    (nulls equal to nulls) and the distinct weight texts, sorted.

    Whole rows are first collapsed to distinct variants with their copy
    counts, so the per-site lists only ever hold distinct values.
    """
    variants = facilities.groupBy(*facilities.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (variants.groupBy("symbol", "site_id")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_variants"),
                 F.array_sort(F.collect_set("weight")).alias("weights"))
            .where(F.col("n_rows") > 1))
