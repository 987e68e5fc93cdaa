"""Jobs over published snapshots: what changed from one snapshot date to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrorank.functions.ranks import group_row_numbers, rank_correlation
from hydrorank.functions.text import finite
from hydrorank.operators import prices, sketches
from hydrorank.operators.common import checked_broadcast
from hydrorank.operators.universe import UNIVERSE_ASOF
from hydrorank.plans.inputs import Inputs
from hydrorank.plans.prices import FORWARD_RETURNS_SQL
from hydrorank.plans.water import NUMERIC_WATER_COLS
from hydrorank.sources.dated import DatedTable
from hydrorank.sources.storage import scratch_dir, standing_folder
from hydrorank.sources.tables import read_raw, table_path

# Reference SQL (DuckDB, raw tables as views); asof is a keyword there.
LEADERBOARD_CHANGES_SQL = """
WITH days AS (SELECT "asof", lag("asof") OVER (ORDER BY "asof") AS previous_asof
              FROM (SELECT DISTINCT "asof" FROM leaderboard_snapshots)),
places AS (SELECT "asof", symbol, row_number() OVER (PARTITION BY "asof" ORDER BY ml_score_raw DESC, symbol) AS place
           FROM (SELECT DISTINCT * FROM leaderboard_snapshots) WHERE isfinite(ml_score_raw)),
pairs AS (
  SELECT d."asof", d.previous_asof, p.symbol, max(p.place) FILTER (WHERE p."asof" = d.previous_asof) AS place_before,
         max(p.place) FILTER (WHERE p."asof" = d."asof") AS place_after
  FROM days d JOIN places p ON p."asof" IN (d."asof", d.previous_asof)
  WHERE d.previous_asof IS NOT NULL GROUP BY ALL)
SELECT "asof", previous_asof, symbol, CASE WHEN place_after <= 100 THEN 'entered' ELSE 'left' END AS change,
       place_before, place_after
FROM pairs WHERE coalesce(place_before <= 100, false) <> coalesce(place_after <= 100, false)
"""

SECTOR_EXPOSURE_TREND_SQL = """
WITH s AS (SELECT DISTINCT "asof", symbol, coalesce(sector, 'UNK') AS sector, coalesce(n_sites, 0) AS n_sites,
                  CASE WHEN isfinite(w_stress_weighted) THEN w_stress_weighted END AS stress,
                  CASE WHEN isfinite(pct_ops_high_stress) THEN pct_ops_high_stress END AS high
           FROM water_snapshots),
days AS (SELECT "asof", lag("asof") OVER (ORDER BY "asof") AS previous_asof FROM (SELECT DISTINCT "asof" FROM s)),
j AS (SELECT s.*, p.n_sites < s.n_sites AS growing, p.stress AS before
      FROM s JOIN days USING ("asof") LEFT JOIN s p ON p.symbol = s.symbol AND p."asof" = days.previous_asof)
SELECT "asof", sector, count(*) AS n_securities, sum(n_sites)::BIGINT AS n_sites, avg(stress) AS avg_stress,
       avg(high) AS avg_high_share, count(*) FILTER (WHERE growing) AS n_growing,
       avg(before) FILTER (WHERE growing AND stress IS NOT NULL) AS growing_stress_before,
       avg(stress) FILTER (WHERE growing AND before IS NOT NULL) AS growing_stress_after
FROM j GROUP BY "asof", sector
"""

LEADERBOARD_PERFORMANCE_SQL = f"""
WITH scored AS (SELECT DISTINCT * FROM leaderboard_snapshots),
priced AS (SELECT DISTINCT symbol_yf FROM daily_closes WHERE close IS NOT NULL AND date >= DATE '2022-11-05'),
suffixes AS (SELECT unnest({list(prices.VENDOR_SUFFIXES)}) AS suffix, generate_subscripts({list(prices.VENDOR_SUFFIXES)}, 1) AS place),
candidates AS (
  SELECT symbol, 0 AS place, symbol AS candidate FROM scored
  UNION SELECT symbol, place, split_part(symbol, '.', 1) || suffix FROM scored, suffixes WHERE NOT ends_with(symbol, suffix)),
vendor AS (SELECT symbol, arg_min(candidate, place) AS symbol_yf
           FROM candidates JOIN priced ON candidate = symbol_yf GROUP BY symbol),
fwd AS ({FORWARD_RETURNS_SQL}),
next_day AS (SELECT "asof", symbol_yf, min(date) AS date FROM fwd, (SELECT DISTINCT "asof" FROM scored)
             WHERE date > "asof" GROUP BY ALL),
rows AS (
  SELECT s."asof", s.symbol, s.ml_score_raw AS score, f.ret_fwd_12m AS outcome
  FROM scored s LEFT JOIN vendor USING (symbol)
  LEFT JOIN next_day n ON n.symbol_yf = vendor.symbol_yf AND n."asof" = s."asof" AND n.date <= s."asof" + 7
  LEFT JOIN fwd f ON f.symbol_yf = n.symbol_yf AND f.date = n.date),
used AS (
  SELECT *, ntile(5) OVER (PARTITION BY "asof" ORDER BY score, symbol) AS quintile,
         rank() OVER (PARTITION BY "asof" ORDER BY score) + (count(*) OVER (PARTITION BY "asof", score) - 1) / 2 AS score_rank,
         rank() OVER (PARTITION BY "asof" ORDER BY outcome) + (count(*) OVER (PARTITION BY "asof", outcome) - 1) / 2 AS outcome_rank
  FROM rows WHERE isfinite(score) AND outcome IS NOT NULL),
results AS (
  SELECT "asof", count(*) AS n, CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT outcome) > 1
                                     THEN corr(score_rank, outcome_rank) END AS ic,
         avg(outcome) FILTER (WHERE quintile = 5) AS top_return, avg(outcome) FILTER (WHERE quintile = 1) AS bottom_return
  FROM used GROUP BY "asof")
SELECT "asof", count(*) FILTER (WHERE isfinite(score)) AS n_scored, coalesce(any_value(n), 0) AS n, any_value(ic) AS ic,
       any_value(top_return) AS top_return, any_value(bottom_return) AS bottom_return
FROM rows LEFT JOIN results USING ("asof") GROUP BY "asof"
"""


def _following(snapshots: DataFrame) -> DataFrame:
    """Each snapshot date (``asof``) with the next one; one row a date, so one task orders them."""
    return checked_broadcast(snapshots.select("asof").distinct().select(
        "asof", F.lead("asof").over(Window.orderBy("asof")).alias("next_asof")))


def leaderboard_changes(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Securities in the top ``k`` of one published leaderboard but not of the one before or after.

    Places go to finite scores, best first, ties by symbol.  A security's places in both
    snapshots meet by aggregation on (date, symbol).
    """
    rows = read_raw(spark, root, "leaderboard_snapshots").distinct()
    scored = rows.where(finite("ml_score_raw").isNotNull()).select("asof", "symbol", "ml_score_raw")
    places = group_row_numbers(scored, ["asof"], [F.col("ml_score_raw").desc(), F.col("symbol").asc()], "place")
    days = _following(rows)
    none = F.lit(None).cast("long")
    after = places.join(days.select(F.col("next_asof").alias("asof"), F.col("asof").alias("previous_asof")), "asof") \
        .select("asof", "previous_asof", "symbol", none.alias("before"), F.col("place").alias("after"))
    before = places.join(days, "asof").where(F.col("next_asof").isNotNull()) \
        .select(F.col("next_asof").alias("asof"), F.col("asof").alias("previous_asof"), "symbol",
                F.col("place").alias("before"), none.alias("after"))
    pairs = after.unionByName(before).groupBy("asof", "previous_asof", "symbol").agg(
        F.max("before").cast("long").alias("place_before"), F.max("after").cast("long").alias("place_after"))
    was_in, is_in = (F.coalesce(F.col(c) <= k, F.lit(False)) for c in ("place_before", "place_after"))
    return pairs.where(was_in != is_in).select(
        "asof", "previous_asof", "symbol", F.when(is_in, "entered").otherwise("left").alias("change"),
        "place_before", "place_after")


def sector_exposure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Water exposure of each sector at each snapshot, and how stress moved for companies that added sites.

    A company's previous values are joined on (symbol, date), so no sector or date is a join key of its own.
    """
    rows = read_raw(spark, root, "water_snapshots").select(
        "asof", "symbol", F.coalesce("sector", F.lit("UNK")).alias("sector"),
        F.coalesce("n_sites", F.lit(0)).alias("sites"), finite("w_stress_weighted").alias("stress"),
        finite("pct_ops_high_stress").alias("high")).distinct()
    earlier = rows.join(_following(rows), "asof").where(F.col("next_asof").isNotNull()).select(
        F.col("next_asof").alias("asof"), "symbol", F.col("sites").alias("sites_before"),
        F.col("stress").alias("stress_before"))
    growing = F.col("sites_before") < F.col("sites")
    both = growing & F.col("stress").isNotNull() & F.col("stress_before").isNotNull()
    return rows.join(earlier, ["asof", "symbol"], "left").groupBy("asof", "sector").agg(
        F.count(F.lit(1)).alias("n_securities"), F.sum("sites").alias("n_sites"), F.avg("stress").alias("avg_stress"),
        F.avg("high").alias("avg_high_share"), F.count(F.when(growing, 1)).alias("n_growing"),
        F.avg(F.when(both, F.col("stress_before"))).alias("growing_stress_before"),
        F.avg(F.when(both, F.col("stress"))).alias("growing_stress_after"))


def published_leaderboard_performance(spark: SparkSession, root: str) -> DataFrame:
    """How well each published leaderboard ordered the returns that followed it.

    Per snapshot: scored securities, those with a known outcome, the rank correlation of score
    and outcome, and the mean outcome of the best and the worst fifth.
    """
    inp = Inputs.shared(spark, root)
    board = inp.raw("leaderboard_snapshots").select("asof", "symbol", finite("ml_score_raw").alias("score")).distinct()
    days = board.select("asof").distinct()
    vendor = prices.resolve_vendor_symbols(board, prices.priced_symbols(inp.raw("daily_closes")))
    outcomes = prices.returns_after(prices.forward_returns(inp.merged_closes), days).where("outcome is not null")
    used = (board.where("score is not null").join(vendor.where("symbol_yf is not null"), "symbol")
            .join(outcomes, ["asof", "symbol_yf"]).select("asof", "symbol", "score", "outcome"))
    placed = group_row_numbers(used, ["asof"], ["score", "symbol"], "place")
    sizes = checked_broadcast(placed.groupBy("asof").agg(F.count(F.lit(1)).alias("n")))  # one row a snapshot
    top, bottom = F.col("place") > F.col("n") - F.floor(F.col("n") / 5), F.col("place") <= F.ceil(F.col("n") / 5)
    fifths = placed.join(sizes, "asof").groupBy("asof").agg(
        F.avg(F.when(top, F.col("outcome"))).alias("top_return"), F.avg(F.when(bottom, F.col("outcome"))).alias("bottom_return"))
    return (board.groupBy("asof").agg(F.count("score").alias("n_scored"))
            .join(rank_correlation(used, "score", "outcome", ["asof"]), "asof", "left").join(fifths, "asof", "left")
            .select("asof", "n_scored", F.coalesce("n", F.lit(0)).alias("n"), F.col("rho").alias("ic"), "top_return", "bottom_return"))


def exposure_snapshot_publish(spark: SparkSession, root: str, asof: dt.date = UNIVERSE_ASOF, history: str | None = None) -> DataFrame:
    """Publish the current water features as the snapshot of ``asof`` and return the history with it.

    ``history`` is the folder of the published history; it starts with the table ``water_snapshots``.
    Without one, a new history is made for this run.  An earlier snapshot of the same date is replaced
    as a whole, all others keep their files.
    """
    inp = Inputs.shared(spark, root)
    table = DatedTable(spark, history or scratch_dir(spark, "exposure-history"))
    if not table.dates():
        table.replace(inp.raw("water_snapshots").distinct())
    sites = inp.facility_stress.select("symbol", "n_sites")
    table.replace(inp.water_features.join(sites, "symbol", "left").select(
        "symbol", F.lit(asof).alias("asof"), "sector", "water_vulnerability", "w_stress_weighted", "pct_ops_high_stress",
        F.coalesce("n_sites", F.lit(0)).alias("n_sites")), [asof])
    return table.read().select("symbol", "asof", "sector", "water_vulnerability", "w_stress_weighted", "pct_ops_high_stress", "n_sites")


def snapshot_quantile_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """How the distribution of each water feature shifts between published snapshots.

    Per snapshot date and feature: count, extremes and approximate quartiles of that snapshot and of all
    up to it (``scope`` snapshot, to_date).  Summaries are kept in ``state``, so a run reads only the rows
    of new snapshots; earlier results never change.  A snapshot that arrives late renews the ``to_date``
    rows after it from the stored summaries.
    """
    raw = read_raw(spark, root, "water_snapshots")
    table = DatedTable(spark, state or standing_folder(spark, "snapshot_quantiles", table_path(root, "water_snapshots")))
    known = table.dates()
    new = sorted({r.asof for r in raw.select("asof").distinct().collect()} - set(known))  # bounded by the calendar
    kept = ("asof", "column", "count", "min", "max", "sketch")
    if new:
        single = sketches.summarize(raw.where(F.col("asof").isin(new)).distinct(), NUMERIC_WATER_COLS)
        later = table.read([day for day in known if day > new[0]])
        if later is not None:
            single = single.unionByName(later.where("scope = 'snapshot'").select(*kept))
        single = single.checkpoint()  # both scopes come from the same sketches
        before = table.read([day for day in known if day < new[0]][-1:])
        start = single if before is None else single.unionByName(before.where("scope = 'to_date'").select(*kept))
        both = single.withColumn("scope", F.lit("snapshot")).unionByName(
            sketches.running(start).where(F.col("asof") >= new[0]).withColumn("scope", F.lit("to_date")))
        quartiles = {f"p{share}": sketches.quartile(share / 100) for share in (25, 50, 75)}
        table.replace(both.withColumns(quartiles).hint("rebalance", F.col("asof")))
    stored = table.read()
    columns = ("asof", "column", "scope", "count", "min", "p25", "p50", "p75", "max")
    if stored is None:
        return spark.createDataFrame([], "asof date, column string, scope string, count bigint, "
                                         "min double, p25 double, p50 double, p75 double, max double")
    return stored.select(*columns)
