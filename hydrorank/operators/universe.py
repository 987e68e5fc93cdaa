"""The investable equity universe from a raw listing snapshot.

One security per ISIN (else per symbol and venue) is kept with a preference
order.  The choice is a ``min`` over a struct whose leading fields encode the
preference, so it is an ordinary aggregation with map-side partial results:
a group holding a third of all rows never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.symbols import well_formed_symbol

UNIVERSE_ASOF = dt.date(2025, 11, 5)
# Venues kept in the universe.
UNIVERSE_EXCHANGES = ("NYSE", "NASDAQ", "NYSE AMERICAN", "XPAR", "XAMS", "XBRU", "XDUB",
                      "XLIS", "XMIL", "XOSL")
# Asset types counted as equities.
EQUITY_TYPES = ("Stock", "Common Stock", "Equity")
# Whole words (any case) in the asset type or name that mark a non-equity line.
EXCLUDED_WORDS = ("ETF", "ETN", "Fund", "Preferred", "Preference", "Warrant", "Certificate",
                  "ADR", "Note", "Unit", "SPAC")
# Asset types preferred when one security has several rows.
PREFERRED_TYPES = ("Common Stock", "Stock")

LISTING_COLS = ["symbol", "name", "exchange", "assetType", "ipoDate", "delistingDate", "status", "isin"]


def clean_symbols(listings: DataFrame) -> DataFrame:
    """Distinct well-formed symbols to request from data vendors, case kept."""
    return listings.select("symbol").where(well_formed_symbol("symbol")).distinct()


def _keyword_hit(c) -> Column:
    words = "|".join(EXCLUDED_WORDS)
    return F.coalesce(F.col(c).rlike(rf"(?i)\b({words})\b"), F.lit(False))


def rejection_reason(exchanges=UNIVERSE_EXCHANGES, asset_types=EQUITY_TYPES, listed: Column | None = None) -> Column:
    """First failed universe rule of a listing row, NULL when it passes them all.

    ``listed`` says whether a row is listed at all; by default its status must be ``Active``.
    """
    listed = F.col("status") == "Active" if listed is None else listed
    return (F.when(~well_formed_symbol("symbol"), F.lit("symbol"))
            .when(~F.coalesce(F.col("exchange").isin(*exchanges), F.lit(False)), F.lit("exchange"))
            .when(~F.coalesce(F.col("assetType").isin(*asset_types), F.lit(False)), F.lit("asset_type"))
            .when(~F.coalesce(listed, F.lit(False)), F.lit("status"))
            .when(_keyword_hit("assetType") | _keyword_hit("name"), F.lit("keyword")))


def _group_key() -> Column:
    return F.when(F.col("isin").isNotNull(), F.concat(F.lit("I|"), F.col("isin"))) \
        .otherwise(F.concat(F.lit("S|"), F.col("symbol"), F.lit("|"), F.coalesce(F.col("exchange"), F.lit(""))))


PREFERENCE_FIELDS = ["p_no_isin", "p_type", "p_no_name", "p_name", "p_symbol", "p_exchange", *LISTING_COLS]


def _preference() -> Column:
    """Struct ordered like the preference: ISIN, preferred type, name (nulls last), symbol, venue."""
    return F.struct(
        F.col("isin").isNull().alias("p_no_isin"),
        (~F.coalesce(F.col("assetType").isin(*PREFERRED_TYPES), F.lit(False))).alias("p_type"),
        F.col("name").isNull().alias("p_no_name"),
        F.col("name").alias("p_name"),
        F.col("symbol").alias("p_symbol"),
        F.col("exchange").alias("p_exchange"),
        *[F.col(c).alias(c) for c in LISTING_COLS])


def winners(candidates: DataFrame, *within: str) -> DataFrame:
    """The preferred listing row of each security group, in each value of the columns ``within``."""
    best = (candidates.withColumn("_key", _group_key())
            .groupBy(*within, "_key").agg(F.min(_preference()).alias("_best")))
    return best.select(*within, "_key", *[F.col(f"_best.{c}").alias(c) for c in LISTING_COLS])


def build_universe(listings: DataFrame, registry: DataFrame, asof: dt.date = UNIVERSE_ASOF,
                   exchanges=UNIVERSE_EXCHANGES, asset_types=EQUITY_TYPES) -> DataFrame:
    """Clean, filter and de-duplicate listings; attach filer id, security id and as-of date."""
    candidates = listings.where(rejection_reason(exchanges, asset_types).isNull())
    kept = winners(candidates).drop("_key")
    reg = registry.select(F.col("ticker").alias("_ticker"), "cik")
    joined = kept.join(reg, kept["symbol"] == reg["_ticker"], "left")
    return joined.select(
        F.coalesce(F.col("isin"), F.col("cik").cast("string"), F.col("symbol")).alias("security_id"),
        *LISTING_COLS[:-1], "isin", "cik",
        F.lit(asof).cast("date").alias("asof"))


def universe_at(listings: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The universe as it stood at each of ``dates``: asof and the kept listing's columns.

    A listing is valid from its first trading day (or always, if unknown) until the day before
    its delisting; without a delisting date, only if it is active today.  Each valid pair of
    listing and date is one row, and repeats of a listing meet in the aggregation.
    """
    periods = listings.where(rejection_reason(listed=F.lit(True)).isNull()).where(
        F.col("delistingDate").isNotNull() | (F.col("status") == "Active"))
    valid = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: F.coalesce(F.col("ipoDate") <= day, F.lit(True))
                     & F.coalesce(F.col("delistingDate") > day, F.lit(True)))
    return winners(periods.withColumn("asof", F.explode(valid)), "asof").drop("_key")


def universe_rejections(listings: DataFrame, exchanges=UNIVERSE_EXCHANGES,
                        asset_types=EQUITY_TYPES) -> DataFrame:
    """Every listing row that does not become a universe row, with the first rule it failed.

    Rows passing every rule but losing their group are ``duplicate``; of exact
    repeats of the winning row, one is kept and the others are duplicates.
    Each row gets an id (fixed by a checkpoint) that breaks ties between exact
    repeats, the winner is an aggregation per group, and the losers are found by
    a join on the group key, so a group of copies holding a third of all rows is
    never expanded or ordered inside one task.
    """
    from hydrorank.functions.ranks import _ensure_checkpoint_dir
    _ensure_checkpoint_dir(listings)
    reasoned = (listings.withColumn("reason", rejection_reason(exchanges, asset_types))
                .withColumn("_rid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    failed = reasoned.where(F.col("reason").isNotNull()).select("symbol", "exchange", "isin", "name", "reason")
    passed = reasoned.where(F.col("reason").isNull()).withColumn("_key", _group_key())
    pref = _preference()
    best = (passed.groupBy("_key")
            .agg(F.min(F.struct(*[pref.getField(f) for f in PREFERENCE_FIELDS], F.col("_rid"))).alias("_b"))
            .select("_key", F.col("_b._rid").alias("_win")))
    dups = (passed.join(best, "_key").where(F.col("_rid") != F.col("_win"))
            .select("symbol", "exchange", "isin", "name", F.lit("duplicate").alias("reason")))
    return failed.unionByName(dups)


def exchange_country_fallback(universe: DataFrame, profiles: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Country of each universe row: its profile country when non-empty, else its venue's."""
    prof = profiles.select(F.col("symbol").alias("_ps"), F.col("country").alias("_pc"))
    venues = exchanges.select(F.col("exchange").alias("_ex"), F.col("country").alias("_ec"))
    from hydrorank.operators.common import checked_broadcast
    from hydrorank.functions.text import strip_ws
    j = (universe.join(prof, universe["symbol"] == prof["_ps"], "left")
         .join(checked_broadcast(venues), F.col("exchange") == F.col("_ex"), "left"))
    pc = strip_ws("_pc")
    use_profile = pc.isNotNull() & (pc != "")
    return j.select(
        "security_id", "symbol", "exchange",
        F.when(use_profile, F.col("_pc")).otherwise(F.col("_ec")).alias("country"),
        F.when(use_profile, F.lit("profile")).when(F.col("_ec").isNotNull(), F.lit("exchange")).alias("source"))
