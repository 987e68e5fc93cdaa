"""Jobs that ingest landed vendor payloads and price responses.

The incremental jobs run a Structured Streaming query with an
``availableNow`` trigger: every landed file not yet committed in the state
folder's checkpoint is processed once, then the query stops.  By default the
state lies in the shared work folder, one for each job and input, so the next run,
in this application or a later one, resumes without redoing finished files.
``state`` names another folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions.ranks import exact_quantiles
from hydrorank.functions.text import strip_ws
from hydrorank.operators import ingest, prices
from hydrorank.operators.features import sector_scores
from hydrorank.plans.inputs import Inputs
from hydrorank.plans import sqltext as q
from hydrorank.sources.storage import publish, standing_folder
from hydrorank.sources.tables import table_path
from hydrorank.streaming import price_history, upserts

# Reference SQL (DuckDB, raw tables as views) stating what the jobs below return.
_PARSED_PAYLOADS = f"""
checked AS (
  SELECT *, CASE WHEN payload IS NULL OR {q.strip('payload')} = '' THEN 'missing'
                 WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
                 WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) END) <> 'OBJECT' THEN 'malformed'
                 WHEN list_contains(json_keys(payload), 'Note')
                   OR list_contains(json_keys(payload), 'Error Message') THEN 'vendor_error' END AS reason
  FROM vendor_payloads),
parsed AS (
  SELECT payload_id, batch_id, symbol, source, reason,
         coalesce({q.text_or_null("json_extract_string(payload, '$.Sector')")},
                  {q.text_or_null("json_extract_string(payload, '$.sector')")}) AS sector,
         upper(coalesce({q.text_or_null("json_extract_string(payload, '$.Country')")},
                        {q.text_or_null("json_extract_string(payload, '$.country')")})) AS country,
         {q.number("json_extract_string(payload, '$.priceToBook')")} AS pb,
         {q.number("json_extract_string(payload, '$.returnOnEquity')")} AS roe,
         {q.number("json_extract_string(payload, '$.profitMargins')")} AS profit_margin
  FROM checked WHERE reason IS NULL)"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH {_PARSED_PAYLOADS}
SELECT payload_id, any_value(batch_id) AS batch_id, any_value(symbol) AS symbol, any_value(source) AS source,
       any_value(reason) AS reason
FROM checked WHERE reason IS NOT NULL GROUP BY payload_id
"""

LATEST_FUNDAMENTALS_SQL = f"""
WITH {_PARSED_PAYLOADS}
SELECT symbol, pb, roe, profit_margin, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_id DESC, payload_id DESC) AS rn
  FROM parsed WHERE source = 'quote_info') WHERE rn = 1
"""

FIRST_FUNDAMENTALS_SQL = f"""
WITH {_PARSED_PAYLOADS}
SELECT symbol, pb, roe, profit_margin, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_id, payload_id) AS rn
  FROM parsed WHERE source = 'quote_info') WHERE rn = 1
"""

PROFILES_SQL = f"""
WITH {_PARSED_PAYLOADS},
sheet AS (
  SELECT symbol, sector, country, water_intensity_m3, baseline_water_stress, has_water_targets, env_score,
         social_score, gov_score, 'sheet' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY sector NULLS FIRST, country NULLS FIRST,
      water_intensity_m3 NULLS FIRST, baseline_water_stress NULLS FIRST, has_water_targets NULLS FIRST,
      env_score NULLS FIRST, social_score NULLS FIRST, gov_score NULLS FIRST) AS rn
    FROM manual_features) WHERE rn = 1),
vendor AS (
  SELECT symbol, sector, country FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_id, payload_id) AS rn
    FROM parsed WHERE sector IS NOT NULL OR country IS NOT NULL) WHERE rn = 1)
SELECT * FROM sheet
UNION ALL
SELECT symbol, sector, country, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       'vendor' FROM vendor WHERE symbol NOT IN (SELECT symbol FROM sheet)
"""


def _state(spark: SparkSession, purpose: str, state: str | None, source: str) -> tuple[str, str]:
    folder = state or standing_folder(spark, purpose, source)
    return os.path.join(folder, "log"), os.path.join(folder, "checkpoint")


def profile_ingest(spark: SparkSession, root: str, state: str | None = None,
                   files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Incrementally build the profile table: sheet rows win, other symbols take
    their first usable vendor payload.  Also quarantines unusable payloads and
    publishes the facilities extended with country-wide placeholder sites."""
    inp = Inputs.shared(spark, root)
    log, checkpoint = _state(spark, "profile_ingest", state, table_path(root, "vendor_payloads"))
    upserts.ingest_payloads(spark, upserts.stream_path(root, "vendor_payloads"), log, checkpoint,
                            {"profiles": upserts.profile_candidates, "quarantine": upserts.quarantine_rows},
                            files_per_trigger, bytes_per_trigger=bytes_per_trigger)
    profiles = publish(upserts.resolve_profiles(spark, log, inp.raw("manual_features")), "profiles")
    publish(upserts.resolve_quarantine(spark, log), "payload_quarantine")
    publish(ingest.backfill_sites(inp.raw("facilities"), profiles), "facilities_extended")
    return profiles


def profile_stream_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The profile table kept current from a payload stream, in micro-batches of bounded size."""
    return profile_ingest(spark, root, state, bytes_per_trigger=upserts.BATCH_BYTES)


def fundamentals_ingest(spark: SparkSession, root: str, state: str | None = None,
                        files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """Incrementally keep one fundamentals row per symbol; the newest usable quote wins whole."""
    log, checkpoint = _state(spark, "fundamentals_ingest", state, table_path(root, "vendor_payloads"))
    upserts.ingest_payloads(spark, upserts.stream_path(root, "vendor_payloads"), log, checkpoint,
                            {"quotes": upserts.latest_quotes}, files_per_trigger, bytes_per_trigger=bytes_per_trigger)
    return publish(upserts.resolve_quotes(spark, log, keep="last"), "fundamentals")


def fundamentals_stream_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Fundamentals kept current from a quote stream; late older batches never overwrite newer ones."""
    return fundamentals_ingest(spark, root, state, bytes_per_trigger=upserts.BATCH_BYTES)


def fundamentals_keep_first(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Fundamentals where a symbol's first usable quote is kept and later ones ignored."""
    log, checkpoint = _state(spark, "fundamentals_keep_first", state, table_path(root, "vendor_payloads"))
    upserts.ingest_payloads(spark, upserts.stream_path(root, "vendor_payloads"), log, checkpoint,
                            {"first_quotes": upserts.first_quotes})
    return publish(upserts.resolve_quotes(spark, log, keep="first"), "fundamentals_first")


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable landed payloads with the reason, as a separate table."""
    return publish(ingest.quarantine(Inputs.shared(spark, root).payloads), "payload_quarantine")


def batch_ingest_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per ingest batch counts of landed, usable and quarantined payloads, from the payload stream."""
    log, checkpoint = _state(spark, "batch_ingest_monitor", state, table_path(root, "vendor_payloads"))
    upserts.ingest_payloads(spark, upserts.stream_path(root, "vendor_payloads"), log, checkpoint,
                            {"payload_counts": upserts.payload_counts, "batch_symbols": upserts.batch_symbols},
                            bytes_per_trigger=upserts.BATCH_BYTES)
    return upserts.resolve_batch_monitor(spark, log)


def close_history_merge(spark: SparkSession, root: str, state: str | None = None, files_per_trigger: int | None = None,
                        bytes_per_trigger: int | None = None) -> DataFrame:
    """One clean close per vendor symbol and date, the newest batch winning.

    The price history is a table by month in the state folder.  A run merges the price responses
    that landed since the last one and rewrites only the months they deliver.
    """
    folder = state or standing_folder(spark, "price_history", table_path(root, "daily_closes"))
    return price_history.update_history(spark, upserts.stream_path(root, "daily_closes"), folder, files_per_trigger, bytes_per_trigger)


def close_stream_merge(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The merged price history kept current from a stream of price responses, in micro-batches of bounded size."""
    return close_history_merge(spark, root, state, bytes_per_trigger=upserts.BATCH_BYTES)


def latest_close_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Each vendor symbol's most recent valid close, from the streaming price history."""
    log, checkpoint = _state(spark, "latest_close_stream", state, table_path(root, "daily_closes"))
    upserts.ingest_closes(spark, upserts.stream_path(root, "daily_closes"), log, checkpoint, bytes_per_trigger=upserts.BATCH_BYTES)
    return prices.latest_valid_close(upserts.resolve_closes(spark, log))


def facility_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Facilities plus one placeholder site per profiled company with a country and no site."""
    inp = Inputs.shared(spark, root)
    return publish(ingest.backfill_sites(inp.raw("facilities"), inp.profiles), "facilities_extended")


def profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose usable payloads disagree on sector or country."""
    return ingest.profile_conflicts(Inputs.shared(spark, root).payloads)


def pending_symbols(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Universe symbols still lacking a profile, optionally the k smallest."""
    inp = Inputs.shared(spark, root)
    return ingest.pending_symbols(inp.universe, inp.profiles, limit)


def sector_vulnerability_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Profile sectors that fall back to the default vulnerability, with a near-miss sector name."""
    inp = Inputs.shared(spark, root)
    secmap = inp.raw("sector_vulnerability")
    scored = sector_scores(secmap).where(F.col("water_vulnerability").isNotNull()).select("sector")
    used = (inp.profiles.where(F.col("sector").isNotNull())
            .groupBy("sector").agg(F.count(F.lit(1)).alias("n_symbols")))
    gaps = used.join(scored, "sector", "left_anti")
    near = secmap.select(F.lower(strip_ws("sector")).alias("_k"), F.col("sector").alias("_near")) \
        .groupBy("_k").agg(F.min("_near").alias("near_match"))
    return (gaps.join(near, F.lower(strip_ws("sector")) == F.col("_k"), "left")
            .select("sector", "n_symbols", "near_match"))


def fundamentals_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fundamentals field: rows, missing and non-positive values, mean and median."""
    fund = Inputs.shared(spark, root).fundamentals
    fields = list(ingest.FUNDAMENTAL_FIELDS)
    long = fund.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                          for f in fields])).alias("_r")).select("_r.*")
    stats = long.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("value").isNull().cast("long")).alias("n_null"),
        F.sum((F.col("value") <= 0).cast("long")).alias("n_nonpositive"),
        F.avg("value").alias("mean"))
    medians = exact_quantiles(long, "value", [0.5], group="field")
    med_df = spark.createDataFrame([(f, (medians.get(f) or [None])[0]) for f in fields], "field string, median double")
    return stats.join(med_df, "field", "right").select(
        "field", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_null", F.lit(0)).alias("n_null"),
        F.coalesce("n_nonpositive", F.lit(0)).cast("long").alias("n_nonpositive"), "mean", "median")


def _ingest_sql():
    from hydrorank.plans.universe import UNIVERSE_SQL
    backfill = f"""
WITH prof AS ({PROFILES_SQL})
SELECT symbol, site_id, country, region, lat, lon, weight FROM facilities
UNION ALL
SELECT symbol, symbol || '_ANY_1', country, 'ANY', NULL::DOUBLE, NULL::DOUBLE, '1.0' FROM prof
WHERE country IS NOT NULL AND {q.strip('country')} <> '' AND symbol NOT IN (SELECT symbol FROM facilities)
"""
    pending = f"""
WITH prof AS ({PROFILES_SQL})
SELECT DISTINCT symbol FROM ({UNIVERSE_SQL}) WHERE symbol NOT IN (SELECT symbol FROM prof)
"""
    gaps = f"""
WITH prof AS ({PROFILES_SQL}),
scored AS (SELECT sector FROM sector_vulnerability WHERE {q.number('water_vulnerability')} IS NOT NULL),
near AS (SELECT lower({q.strip('sector')}) AS k, min(sector) AS near_match FROM sector_vulnerability GROUP BY 1)
SELECT p.sector, count(*) AS n_symbols, any_value(near.near_match) AS near_match
FROM prof p LEFT JOIN near ON near.k = lower({q.strip('p.sector')})
WHERE p.sector IS NOT NULL AND p.sector NOT IN (SELECT sector FROM scored) GROUP BY p.sector
"""
    conflicts = f"""
WITH {_PARSED_PAYLOADS},
s AS (SELECT symbol, count(DISTINCT sector) AS n_sectors, list_sort(list(DISTINCT sector)) AS sectors
      FROM parsed WHERE sector IS NOT NULL GROUP BY symbol),
c AS (SELECT symbol, count(DISTINCT country) AS n_countries, list_sort(list(DISTINCT country)) AS countries
      FROM parsed WHERE country IS NOT NULL GROUP BY symbol)
SELECT symbol, coalesce(n_sectors, 0) AS n_sectors, coalesce(n_countries, 0) AS n_countries,
       coalesce(sectors, []) AS sectors, coalesce(countries, []) AS countries
FROM s FULL JOIN c USING (symbol) WHERE coalesce(n_sectors, 0) >= 2 OR coalesce(n_countries, 0) >= 2
"""
    return backfill, pending, gaps, conflicts


# Reference SQL for the site backfill, pending symbols, vulnerability gaps and payload conflicts.
EXTENDED_FACILITIES_SQL, PENDING_SYMBOLS_SQL, VULNERABILITY_GAPS_SQL, PROFILE_CONFLICTS_SQL = _ingest_sql()


FUNDAMENTALS_QUALITY_SQL = f"""
WITH f AS ({LATEST_FUNDAMENTALS_SQL}),
l AS (SELECT 'pb' AS field, pb AS v FROM f UNION ALL SELECT 'roe', roe FROM f
      UNION ALL SELECT 'profit_margin', profit_margin FROM f)
SELECT field, count(*) AS n_rows, count(*) - count(v) AS n_null, count(*) FILTER (WHERE v <= 0) AS n_nonpositive,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median FROM l GROUP BY field
"""

BATCH_MONITOR_SQL = f"""
WITH {_PARSED_PAYLOADS},
p AS (SELECT batch_id, payload_id, count(*) AS copies, bool_or(reason IS NULL) AS usable FROM checked
      GROUP BY batch_id, payload_id)
SELECT p.batch_id, count(*) AS n_payloads, sum(copies) - count(*) AS n_redelivered,
       count(*) FILTER (WHERE usable) AS n_usable, count(*) FILTER (WHERE NOT usable) AS n_quarantined,
       any_value(s.n_symbols) AS n_symbols, any_value(s.f0) AS first_fetch, any_value(s.f1) AS last_fetch
FROM p JOIN (SELECT batch_id, count(DISTINCT symbol) AS n_symbols, min(timezone('UTC', fetched_at)) AS f0,
                    max(timezone('UTC', fetched_at)) AS f1 FROM vendor_payloads GROUP BY batch_id) s USING (batch_id)
GROUP BY p.batch_id
"""
