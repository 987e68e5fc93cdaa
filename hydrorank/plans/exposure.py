"""Jobs on operating sites and water stress: site lookup, company roll-up, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions.country import normalize_country
from hydrorank.operators import basins, exposure
from hydrorank.plans import sqltext as q
from hydrorank.plans.inputs import Inputs
from hydrorank.sources.storage import publish

# Reference SQL (DuckDB, raw tables as views) stating what the jobs below return.
COUNTRY_CODES_SQL = f"""
WITH {q.ALIASES_CTE}
SELECT raw, {q.iso2('raw')} AS iso2 FROM (SELECT DISTINCT country AS raw FROM facilities)
"""

_SITE_INPUTS = f"""
WITH {q.ALIASES_CTE},
lookup_keys AS (
  SELECT country, region, max(v) AS v FROM (
    SELECT {q.iso2('country')} AS country, {q.region('region')} AS region,
           {q.number('baseline_water_stress')} AS v FROM stress_lookup)
  WHERE country <> '' GROUP BY country, region),
sites AS (
  SELECT symbol, site_id, {q.iso2('country')} AS country_norm, {q.region('region')} AS region_norm,
         coalesce({q.number('weight')}, 1.0) AS weight FROM facilities)"""

SITE_STRESS_SQL = _SITE_INPUTS + """,
stressed AS (
  SELECT s.*, CASE WHEN a.country IS NOT NULL THEN coalesce(a.v, 2.5) ELSE coalesce(e.v, 2.5) END AS stress
  FROM sites s
  LEFT JOIN lookup_keys a ON a.country = s.country_norm AND a.region = 'ANY'
  LEFT JOIN lookup_keys e ON e.country = s.country_norm AND e.region = s.region_norm)
SELECT symbol, site_id, country_norm, region_norm, weight, stress AS baseline_water_stress,
       CASE WHEN stress >= 4.0 THEN 1.0 ELSE 0.0 END AS hs_flag FROM stressed
"""

SITE_STRESS_REGION_FIRST_SQL = _SITE_INPUTS + """,
stressed AS (
  SELECT s.*, coalesce(e.v, a.v, 2.5) AS stress
  FROM sites s
  LEFT JOIN lookup_keys a ON a.country = s.country_norm AND a.region = 'ANY'
  LEFT JOIN lookup_keys e ON e.country = s.country_norm AND e.region = s.region_norm)
SELECT symbol, site_id, country_norm, region_norm, weight, stress AS baseline_water_stress,
       CASE WHEN stress >= 4.0 THEN 1.0 ELSE 0.0 END AS hs_flag FROM stressed
"""

COMPANY_WATER_STRESS_SQL = f"""
WITH site_rows AS ({SITE_STRESS_SQL})
SELECT symbol,
       sum(baseline_water_stress * weight) / (CASE WHEN sum(weight) = 0 THEN 1e-9 ELSE sum(weight) END)
         AS w_stress_weighted,
       sum(hs_flag * weight) / (CASE WHEN sum(weight) = 0 THEN 1e-9 ELSE sum(weight) END) AS pct_ops_high_stress,
       count(*) AS n_sites
FROM site_rows GROUP BY symbol
"""

COUNTRY_EXPOSURE_SQL = f"""
WITH site_rows AS ({SITE_STRESS_SQL})
SELECT country_norm, count(DISTINCT symbol) AS n_companies, count(*) AS n_sites, sum(weight) AS total_weight,
       CASE WHEN sum(weight) <> 0 THEN sum(baseline_water_stress * weight) / sum(weight) END AS w_stress,
       CASE WHEN sum(weight) <> 0 THEN sum(CASE WHEN hs_flag = 1.0 THEN weight ELSE 0 END) / sum(weight) END
         AS high_weight_share
FROM site_rows GROUP BY country_norm
"""

COUNTRY_CODES_STRICT_SQL = f"""
WITH {q.ALIASES_CTE}
SELECT raw, {q.iso2_strict('raw')} AS iso2 FROM (SELECT DISTINCT country AS raw FROM facilities)
"""

SEEDED_LOOKUP_SQL = f"""
WITH {q.ALIASES_CTE},
norm AS (SELECT {q.iso2('country')} AS country, {q.region('region')} AS region,
                {q.number('baseline_water_stress')} AS baseline_water_stress FROM stress_lookup),
site_countries AS (SELECT DISTINCT {q.iso2('country')} AS country FROM facilities)
SELECT *, false AS seeded FROM norm
UNION ALL
SELECT country, 'ANY', 2.5, true FROM site_countries
WHERE country <> '' AND country NOT IN (SELECT country FROM norm WHERE region = 'ANY')
"""

DUPLICATE_SITES_SQL = """
SELECT symbol, site_id, count(*) AS n_rows,
       count(DISTINCT (country, region, lat, lon, weight)::VARCHAR) AS n_variants,
       coalesce(list_sort(list(DISTINCT weight) FILTER (WHERE weight IS NOT NULL)), []) AS weights
FROM facilities GROUP BY symbol, site_id HAVING count(*) > 1
"""

HIGH_STRESS_SITES_SQL = f"""
WITH site_rows AS ({SITE_STRESS_SQL}),
u AS (SELECT symbol, min(name) AS name FROM ({{universe}}) GROUP BY symbol)
SELECT s.symbol, site_id, country_norm, region_norm, baseline_water_stress, weight, u.name
FROM site_rows s LEFT JOIN u USING (symbol) WHERE hs_flag = 1.0
ORDER BY baseline_water_stress DESC, symbol, site_id
"""

ORPHAN_SITES_SQL = f"""
WITH u AS (SELECT DISTINCT symbol FROM ({{universe}}))
SELECT f.symbol, count(*) AS n_sites,
       bool_or(upper({q.strip('f.symbol')}) IN (SELECT upper({q.strip('symbol')}) FROM u)) AS upper_match
FROM facilities f WHERE f.symbol NOT IN (SELECT symbol FROM u) GROUP BY f.symbol
"""

LOOKUP_CONFLICTS_SQL = f"""
WITH {q.ALIASES_CTE},
norm AS (SELECT {q.iso2('country')} AS country, {q.region('region')} AS region,
                {q.number('baseline_water_stress')} AS v FROM stress_lookup)
SELECT country, region, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)), []) AS "values", max(v) AS kept
FROM norm GROUP BY country, region HAVING count(*) >= 2
"""


def _with_universe(sql: str) -> str:
    from hydrorank.plans.universe import UNIVERSE_SQL
    return sql.replace("{universe}", UNIVERSE_SQL)


def country_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct facility country value (null too) and its two-letter code."""
    fac = Inputs.shared(spark, root).raw("facilities")
    return fac.select(F.col("country").alias("raw")).distinct().select(
        "raw", normalize_country("raw").alias("iso2"))


def country_normalization_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict codes: ``UK`` maps to ``GB``; unknown names, null and empty give NULL."""
    fac = Inputs.shared(spark, root).raw("facilities")
    return fac.select(F.col("country").alias("raw")).distinct().select(
        "raw", normalize_country("raw", strict=True).alias("iso2"))


def site_stress_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stress and high-stress flag for every site row; country-wide rows take precedence."""
    return Inputs.shared(spark, root).sites


def site_stress_region_first(spark: SparkSession, root: str) -> DataFrame:
    """Stress per site row where the exact (country, region) row takes precedence."""
    inp = Inputs.shared(spark, root)
    return exposure.site_stress(inp.raw("facilities"), inp.raw("stress_lookup"), precedence="region")


def facility_water_stress(spark: SparkSession, root: str) -> DataFrame:
    """Per company: weight-averaged site stress, weighted high-stress share, site count."""
    return Inputs.shared(spark, root).facility_stress


def stress_lookup_seed(spark: SparkSession, root: str) -> DataFrame:
    """The stress lookup completed with a default country-wide row per site country lacking one."""
    inp = Inputs.shared(spark, root)
    seeded = exposure.seed_lookup(inp.raw("stress_lookup"), inp.raw("facilities"))
    return publish(seeded, "stress_lookup_seeded")


def stress_lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys repeated after normalisation, with competing values and the one kept."""
    return exposure.lookup_conflicts(Inputs.shared(spark, root).raw("stress_lookup"))


def country_site_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised country: companies, sites, operating weight and its stress."""
    return exposure.country_exposure(Inputs.shared(spark, root).sites)


def high_stress_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every site row in a high-stress place with the company name, most stressed first."""
    inp = Inputs.shared(spark, root)
    names = inp.universe.groupBy("symbol").agg(F.min("name").alias("name"))
    hot = inp.sites.where(F.col("hs_flag") == 1.0)
    return (hot.join(names, "symbol", "left")
            .select("symbol", "site_id", "country_norm", "region_norm", "baseline_water_stress", "weight", "name")
            .orderBy(F.col("baseline_water_stress").desc(), "symbol", "site_id"))


def facility_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Sites delivered more than once and whether their copies disagree."""
    return exposure.duplicate_sites(Inputs.shared(spark, root).raw("facilities"))


def orphan_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Companies with sites on record but missing from the universe."""
    inp = Inputs.shared(spark, root)
    from hydrorank.functions.text import strip_ws
    counts = inp.raw("facilities").groupBy("symbol").agg(F.count(F.lit(1)).alias("n_sites"))
    orphans = counts.join(inp.universe_symbols, "symbol", "left_anti")
    upper_u = inp.universe_symbols.select(F.upper(strip_ws("symbol")).alias("_u")).distinct()
    return (orphans.join(upper_u, F.upper(strip_ws("symbol")) == F.col("_u"), "left")
            .select("symbol", "n_sites", F.col("_u").isNotNull().alias("upper_match")))


HIGH_STRESS_SITES_SQL = _with_universe(HIGH_STRESS_SITES_SQL)
ORPHAN_SITES_SQL = _with_universe(ORPHAN_SITES_SQL)


def basin_exposure_build(spark: SparkSession, root: str) -> DataFrame:
    """Company water exposure from the stress of the river basin that each site lies in.

    A site outside all basins, or in one without a known stress, keeps the stress of its
    country or region.  The sites with their basins are published as ``site_basins``.
    """
    inp = Inputs.shared(spark, root)
    sites = exposure.site_stress(inp.raw("facilities"), inp.raw("stress_lookup"), keep=("lon", "lat"))
    stress = F.coalesce("basin_stress", "baseline_water_stress")
    placed = publish(basins.site_basins(sites, inp.raw("basins")).select(
        "symbol", "site_id", "country_norm", "region_norm", "lon", "lat", "weight", "basin_id", "basin_stress",
        stress.alias("baseline_water_stress"), exposure.high_stress_flag(stress).alias("hs_flag")), "site_basins")
    return exposure.facility_water_stress(placed, n_basin_sites=F.col("basin_stress").isNotNull())
