"""Daily closes: merging vendor responses, forward returns and symbol resolution.

``daily_closes`` is the largest table.  Merging is a ``groupBy`` on
(vendor symbol, date) — the benchmark series, a tenth of all rows, spreads
over its dates, and repeated responses pre-aggregate on the map side.  After
the merge a vendor symbol holds at most one row per trading day, so the
forward-return window per symbol is bounded by the calendar (about 1,300 rows
for five years), not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.operators.common import checked_broadcast

HORIZON = 252
PRICED_SINCE = dt.date(2022, 11, 5)
# Vendor venue suffixes tried, in order, after the bare symbol.
VENDOR_SUFFIXES = (".TO", ".V", ".L", ".PA", ".AS", ".BR", ".MC", ".MI", ".DE", ".SW", ".VI", ".CO",
                   ".OL", ".ST", ".HE", ".DK", ".SI", ".HK", ".NS", ".BO", ".AX", ".NZ", ".SA", ".MX")


def valid_close(c="close") -> F.Column:
    """The close when finite and positive, else NULL."""
    v = F.col(c)
    return F.when(~F.isnan(v) & (v > 0) & (v < F.lit(float("inf"))), v)


def merge_closes(closes: DataFrame) -> DataFrame:
    """One row per (symbol_yf, date) from the highest batch; invalid closes become NULL.

    Rows repeated within one batch are copies, so ``max_by`` on the batch id
    picks one whole row; its fixed-width buffers keep the aggregation hash-based
    with map-side partial results on the largest table.
    """
    best = closes.groupBy("symbol_yf", "date").agg(
        F.max("batch_id").alias("batch_id"),
        F.max_by("close", "batch_id").alias("_close"),
        F.max_by("volume", "batch_id").alias("volume"))
    return best.select("symbol_yf", "date", valid_close("_close").alias("close"), "volume", "batch_id")


def forward_returns(merged: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """close h rows later / close - 1 at every row; NULL when either close is NULL
    or fewer than h rows follow.  Rows with a NULL close still count as positions."""
    w = Window.partitionBy("symbol_yf").orderBy("date")
    ahead = F.lead("close", horizon).over(w)
    return merged.select("symbol_yf", "date",
                         (F.try_divide(ahead, F.col("close")) - 1).alias("ret_fwd_12m"))


def returns_after(returns: DataFrame, days: DataFrame, within: int = 7) -> DataFrame:
    """The forward return at each vendor symbol's first date after each ``asof`` of ``days``: asof, symbol_yf, outcome.

    A first date more than ``within`` days later counts as none.  Every ``asof`` is entered at the
    days that may follow it, so prices meet it by equal dates and no date range is searched.
    """
    following = days.select("asof", F.explode(F.sequence(F.date_add("asof", 1), F.date_add("asof", within))).alias("date"))
    return (returns.join(checked_broadcast(following), "date").groupBy("asof", "symbol_yf")
            .agg(F.min(F.struct("date", "ret_fwd_12m")).alias("_first"))
            .select("asof", "symbol_yf", F.col("_first.ret_fwd_12m").alias("outcome")))


def latest_return(returns: DataFrame) -> DataFrame:
    """Per vendor symbol, the latest dated non-null forward return."""
    return (returns.where(F.col("ret_fwd_12m").isNotNull())
            .groupBy("symbol_yf").agg(F.max("date").alias("date"),
                                      F.max_by("ret_fwd_12m", "date").alias("ret_fwd_12m")))


def priced_symbols(closes: DataFrame, since: dt.date = PRICED_SINCE) -> DataFrame:
    """Vendor symbols with a non-null close dated on or after ``since``."""
    return (closes.where(F.col("close").isNotNull() & (F.col("date") >= F.lit(since)))
            .select("symbol_yf").distinct())


def resolve_vendor_symbols(symbols: DataFrame, priced: DataFrame,
                           suffixes: tuple = VENDOR_SUFFIXES) -> DataFrame:
    """First priced candidate per symbol: the symbol, then its part before the
    first '.' plus each suffix in order (skipping one it already ends with)."""
    base = F.substring_index(F.col("symbol"), ".", 1)
    cands = [F.struct(F.lit(0).alias("pos"), F.col("symbol").alias("cand"))]
    for i, suf in enumerate(suffixes, start=1):
        cands.append(F.struct(F.lit(i).alias("pos"),
                              F.when(~F.col("symbol").endswith(suf), F.concat(base, F.lit(suf))).alias("cand")))
    exploded = (symbols.select("symbol").distinct()
                .select("symbol", F.explode(F.array(*cands)).alias("_c"))
                .select("symbol", "_c.pos", "_c.cand").where(F.col("cand").isNotNull()))
    hits = exploded.join(priced.select(F.col("symbol_yf").alias("cand")), "cand", "left_semi")
    first = hits.groupBy("symbol").agg(F.min_by("cand", "pos").alias("symbol_yf"))
    return symbols.select("symbol").distinct().join(first, "symbol", "left")


def returns_for_symbols(symbols: DataFrame, symbol_map: DataFrame, latest: DataFrame) -> DataFrame:
    """Each symbol's latest forward return through its vendor symbol (mapped, else itself)."""
    mapped = symbols.select("symbol").distinct().join(symbol_map, "symbol", "left") \
        .select("symbol", F.coalesce("symbol_yf", "symbol").alias("symbol_yf"))
    return mapped.join(latest, "symbol_yf").select("symbol", "symbol_yf", "date", "ret_fwd_12m")


def close_quality(closes: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """Per vendor symbol: rows, dates, batches, invalid merged dates, revised dates, date span.

    Two aggregations over the price responses: per (symbol, date) for the row
    count, the winning batch's close and the distinct finite closes (revisions),
    and per (symbol, batch) for the batch count.  Both group on keys that spread
    the benchmark series, and the merged history is not needed separately.
    """
    fin = F.when(~F.isnan("close") & (F.abs(F.col("close")) < F.lit(float("inf"))), F.col("close"))
    per_date = closes.groupBy("symbol_yf", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by("close", "batch_id").alias("_win"),
        F.count_distinct(fin).alias("_nv"))
    per_symbol = per_date.groupBy("symbol_yf").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_dates"),
        F.sum(valid_close("_win").isNull().cast("long")).alias("n_invalid"),
        F.sum((F.col("_nv") >= 2).cast("long")).alias("n_revised"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    batches = closes.select("symbol_yf", "batch_id").distinct().groupBy("symbol_yf") \
        .agg(F.count(F.lit(1)).alias("n_batches"))
    return per_symbol.join(batches, "symbol_yf").select(
        "symbol_yf", "n_rows", "n_dates", "n_batches", "n_invalid", "n_revised", "first_date", "last_date")


def latest_valid_close(merged: DataFrame) -> DataFrame:
    """Per vendor symbol with a valid merged close: its latest such date, close, batch and count."""
    valid = merged.where(F.col("close").isNotNull())
    return valid.groupBy("symbol_yf").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        F.count(F.lit(1)).alias("n_days"), F.max_by("batch_id", "date").alias("last_batch"))
