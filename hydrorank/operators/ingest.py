"""Company profiles, fundamentals and placeholder sites from landed vendor payloads.

Operators take payloads parsed once by ``parse_payloads`` (reason, sector,
country, pb, roe, profit_margin next to the landing columns); the ``build_*``
helpers accept raw payloads and parse them.

Keep-first / keep-last upserts are ``min`` / ``max`` aggregations over a
struct led by the ordering columns ``(batch_id, payload_id)``.  They never
depend on file order, give the same answer for any arrival order and for
repeated deliveries, and aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.payloads import parse_payloads

PROFILE_INDICATORS = ["water_intensity_m3", "baseline_water_stress", "has_water_targets",
                      "env_score", "social_score", "gov_score"]
PROFILE_COLS = ["symbol", "sector", "country", *PROFILE_INDICATORS, "origin"]
FUNDAMENTAL_FIELDS = {"pb": "priceToBook", "roe": "returnOnEquity", "profit_margin": "profitMargins"}


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads if "reason" in payloads.columns else parse_payloads(payloads)


def quarantine(payloads: DataFrame) -> DataFrame:
    """One row per distinct unusable payload id with its reason."""
    return (_parsed(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "batch_id", "symbol", "source", "reason")
            .dropDuplicates(["payload_id"]))


def vendor_profiles(payloads: DataFrame) -> DataFrame:
    """Usable payloads of either shape with a cleaned sector or country."""
    parsed = _parsed(payloads).where(F.col("reason").isNull()).select(
        "payload_id", "batch_id", "symbol", "sector", "country")
    return parsed.where(F.col("sector").isNotNull() | F.col("country").isNotNull())


def first_vendor_profile(parsed: DataFrame) -> DataFrame:
    """Per symbol, the kept payload with the smallest (batch_id, payload_id)."""
    best = parsed.groupBy("symbol").agg(
        F.min(F.struct("batch_id", "payload_id", "sector", "country")).alias("_b"))
    return best.select("symbol", F.col("_b.sector").alias("sector"), F.col("_b.country").alias("country"),
                       F.col("_b.batch_id").alias("batch_id"), F.col("_b.payload_id").alias("payload_id"))


def sheet_profiles(manual: DataFrame) -> DataFrame:
    """One manual-sheet row per symbol (of differing repeats, the smallest row)."""
    cols = ["sector", "country", *PROFILE_INDICATORS]
    best = manual.groupBy("symbol").agg(F.min(F.struct(*cols)).alias("_b"))
    return best.select("symbol", *[F.col(f"_b.{c}").alias(c) for c in cols], F.lit("sheet").alias("origin"))


def merge_profiles(sheet: DataFrame, vendor_first: DataFrame) -> DataFrame:
    """Sheet rows win; other symbols take their first kept vendor payload."""
    vendor = (vendor_first.join(sheet.select("symbol"), "symbol", "left_anti")
              .select("symbol", "sector", "country",
                      *[F.lit(None).cast("double").alias(c) for c in PROFILE_INDICATORS],
                      F.lit("vendor").alias("origin")))
    return sheet.select(*PROFILE_COLS).unionByName(vendor)


def build_profiles(manual: DataFrame, payloads: DataFrame) -> DataFrame:
    """The company profile table from the manual sheet and landed payloads."""
    return merge_profiles(sheet_profiles(manual), first_vendor_profile(vendor_profiles(payloads)))


def parsed_quotes(payloads: DataFrame) -> DataFrame:
    """Usable ``quote_info`` payloads with numeric price-to-book, ROE and margin."""
    return _parsed(payloads).where((F.col("source") == "quote_info") & F.col("reason").isNull()).select(
        "symbol", "batch_id", "payload_id", *FUNDAMENTAL_FIELDS)


def pick_fundamentals(quotes: DataFrame, keep: str = "last") -> DataFrame:
    """One whole row per symbol: the latest (``keep="last"``) or earliest
    (``keep="first"``) quote by (batch_id, payload_id); its nulls are kept."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.max if keep == "last" else F.min
    best = quotes.groupBy("symbol").agg(
        pick(F.struct("batch_id", "payload_id", *FUNDAMENTAL_FIELDS)).alias("_b"))
    return best.select("symbol", *[F.col(f"_b.{c}").alias(c) for c in FUNDAMENTAL_FIELDS],
                       F.col("_b.batch_id").alias("batch_id"))


def build_fundamentals(payloads: DataFrame, keep: str = "last") -> DataFrame:
    return pick_fundamentals(parsed_quotes(payloads), keep)


def backfill_sites(facilities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add one country-wide placeholder site for each profiled company with a
    country and no site; re-running adds nothing new."""
    from hydrorank.functions.text import strip_ws
    has_site = facilities.select("symbol").distinct()
    cand = (profiles.where(F.col("country").isNotNull() & (strip_ws("country") != ""))
            .join(has_site, "symbol", "left_anti")
            .select("symbol", F.concat(F.col("symbol"), F.lit("_ANY_1")).alias("site_id"),
                    F.col("country"), F.lit("ANY").alias("region"),
                    F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
                    F.lit("1.0").alias("weight")))
    existing = facilities.select("symbol", "site_id").distinct()
    added = cand.join(existing, ["symbol", "site_id"], "left_anti")
    return facilities.select(*added.columns).unionByName(added)


def profile_conflicts(payloads: DataFrame) -> DataFrame:
    """Symbols whose usable payloads disagree on sector or on country."""
    parsed = _parsed(payloads).where(F.col("reason").isNull()).select("symbol", "sector", "country")
    sectors = parsed.where(F.col("sector").isNotNull()).select("symbol", "sector").distinct() \
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_sectors"),
                               F.array_sort(F.collect_list("sector")).alias("sectors"))
    countries = parsed.where(F.col("country").isNotNull()).select("symbol", "country").distinct() \
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_countries"),
                               F.array_sort(F.collect_list("country")).alias("countries"))
    j = sectors.join(countries, "symbol", "full")
    out = j.select("symbol",
                   F.coalesce("n_sectors", F.lit(0)).cast("long").alias("n_sectors"),
                   F.coalesce("n_countries", F.lit(0)).cast("long").alias("n_countries"),
                   F.coalesce("sectors", F.array().cast("array<string>")).alias("sectors"),
                   F.coalesce("countries", F.array().cast("array<string>")).alias("countries"))
    return out.where((F.col("n_sectors") >= 2) | (F.col("n_countries") >= 2))


def pending_symbols(universe: DataFrame, profiles: DataFrame, limit: int | None = None) -> DataFrame:
    """Universe symbols with no profile row; with ``limit``, the k smallest
    (the cap applies after finished symbols are removed)."""
    todo = universe.select("symbol").distinct().join(profiles.select("symbol"), "symbol", "left_anti")
    if limit is not None:
        todo = todo.orderBy("symbol").limit(int(limit))
    return todo


def batch_monitor(payloads: DataFrame) -> DataFrame:
    """Per ingest batch: landed, redelivered, usable and quarantined payloads, symbols, fetch times."""
    parsed = _parsed(payloads)
    per_payload = parsed.groupBy("batch_id", "payload_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("reason").isNull().cast("int")).alias("_usable"),
        F.min("fetched_at").alias("_f0"), F.max("fetched_at").alias("_f1"))
    per_batch = per_payload.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_redelivered"),
        F.sum("_usable").alias("n_usable"),
        F.min("_f0").alias("first_fetch"), F.max("_f1").alias("last_fetch"))
    symbols = parsed.groupBy("batch_id").agg(F.count_distinct("symbol").alias("n_symbols"))
    return per_batch.join(symbols, "batch_id").select(
        "batch_id", "n_payloads", "n_redelivered", F.col("n_usable").cast("long").alias("n_usable"),
        (F.col("n_payloads") - F.col("n_usable")).cast("long").alias("n_quarantined"),
        "n_symbols", "first_fetch", "last_fetch")


def upsert(old: DataFrame, new: DataFrame, keys: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """Append ``new`` to ``old`` (columns unioned by name) and keep one whole row per key.

    ``keep="first"`` keeps the row with the smallest ``order`` values (existing
    rows win when they carry earlier batches), ``keep="last"`` the largest,
    nulls included.  The choice is a min / max over a struct led by ``order``,
    so it never depends on file order and aggregates partially per task.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    both = old.unionByName(new, allowMissingColumns=True)
    rest = [c for c in both.columns if c not in keys and c not in order]
    pick = F.min if keep == "first" else F.max
    best = both.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + rest])
