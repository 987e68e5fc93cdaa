"""Per-security water features and the return model's training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.ranks import value_ranks
from hydrorank.functions.text import to_double
from hydrorank.operators.common import checked_broadcast

DEFAULT_VULNERABILITY = 0.3
DEFAULT_STRESS = 2.5
DEFAULT_HIGH_SHARE = 0.0
WATER_FEATURE_COLS = ["symbol", "sector", "water_vulnerability", "w_stress_weighted", "pct_ops_high_stress"]
Z_SOURCES = ["w_stress_weighted", "pct_ops_high_stress", "water_vulnerability", "bm", "roe", "profit_margin"]
MODEL_FEATURES = ["w_stress_weighted_z_sec", "pct_ops_high_stress_z_sec", "water_vulnerability_z_sec",
                  "bm_z_sec", "roe_z_sec", "profit_margin_z_sec", "stress_x_vuln", "stress_sq", "hs_flag"]


def sector_scores(secmap: DataFrame) -> DataFrame:
    """Sector vulnerability as numbers; unparsable values become NULL."""
    return secmap.select("sector", to_double("water_vulnerability").alias("water_vulnerability"))


def water_features(symbols: DataFrame, profiles: DataFrame, facility_stress: DataFrame,
                   secmap: DataFrame) -> DataFrame:
    """Sector, vulnerability (exact sector match, default 0.3), site-weighted
    stress (default 2.5) and high-stress share (default 0) per symbol."""
    vul = checked_broadcast(sector_scores(secmap).select(F.col("sector").alias("_sec"), "water_vulnerability"))
    prof = profiles.select("symbol", "sector")
    stress = facility_stress.select("symbol", "w_stress_weighted", "pct_ops_high_stress")
    j = (symbols.join(prof, "symbol", "left")
         .join(vul, F.col("sector") == F.col("_sec"), "left")
         .join(stress, "symbol", "left"))
    return j.select(
        "symbol", "sector",
        F.coalesce("water_vulnerability", F.lit(DEFAULT_VULNERABILITY)).alias("water_vulnerability"),
        F.coalesce("w_stress_weighted", F.lit(DEFAULT_STRESS)).alias("w_stress_weighted"),
        F.coalesce("pct_ops_high_stress", F.lit(DEFAULT_HIGH_SHARE)).alias("pct_ops_high_stress"))


def ensure_sector(df: DataFrame, profiles: DataFrame, default: str = "UNK") -> DataFrame:
    """Keep ``df``'s sector column when any row has a sector; when none has (or the
    column is missing), take each symbol's profile sector.  Remaining nulls become
    ``default``.  The choice is made once for the whole table from a one-row count."""
    has_any = "sector" in df.columns and df.where(F.col("sector").isNotNull()).limit(1).count() > 0
    if not has_any:
        base = df.drop("sector") if "sector" in df.columns else df
        df = base.join(profiles.select("symbol", "sector"), "symbol", "left")
    return df.withColumn("sector", F.coalesce(F.col("sector"), F.lit(default)))


def book_to_market(pb) -> F.Column:
    """Value factor: -ln(price-to-book) where it is positive, else NULL."""
    c = F.col(pb) if isinstance(pb, str) else pb
    return F.when(c > 0, -F.ln(F.when(c > 0, c)))


def sector_zscores(df: DataFrame, cols: list[str], group: str = "sector", suffix: str = "_z_sec",
                   known: DataFrame | None = None) -> DataFrame:
    """(x - mean) / sample std within ``group`` for each column.

    A group whose non-null values of a column are fewer than two or all equal
    gets 0.0 on every row, nulls included; otherwise NULL stays NULL.  The
    statistics come from one ``groupBy`` (partial aggregation, no skewed
    window) joined back on the group; they describe the rows of ``known`` (default:
    ``df`` itself), and a group without rows there gets 0.0.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}"),
                 F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    stats = checked_broadcast((df if known is None else known).groupBy(group).agg(*aggs))
    j = df.join(stats, group, "left")
    out = []
    for c in cols:
        flat = F.col(f"_n_{c}").isNull() | (F.col(f"_n_{c}") < 2) | (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
        z = F.when(flat, F.lit(0.0)).otherwise(
            F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")))
        out.append(z.alias(f"{c}{suffix}"))
    return j.select(*df.columns, *out)


def sector_target_rank(df: DataFrame, target: str = "target", group: str = "sector",
                       out: str = "target_rank") -> DataFrame:
    """Dense rank of ``target`` ascending within the group / distinct non-null targets there."""
    ranks = value_ranks(df, target, [group]).select(
        group, target, (F.col("dense") / F.col("group_distinct")).alias(out))
    return df.join(ranks, [group, target], "left")


def factors(water: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Water features and fundamentals of each security, before standardising."""
    return water.join(fundamentals.select("symbol", "pb", "roe", "profit_margin"), "symbol", "left").select(
        "symbol", F.coalesce("sector", F.lit("UNK")).alias("sector"), "w_stress_weighted", "pct_ops_high_stress",
        "water_vulnerability", book_to_market("pb").alias("bm"), "roe", "profit_margin")


def with_interactions(df: DataFrame) -> DataFrame:
    return df.select("*",
                     (F.col("w_stress_weighted") * F.col("water_vulnerability")).alias("stress_x_vuln"),
                     (F.col("w_stress_weighted") * F.col("w_stress_weighted")).alias("stress_sq"),
                     F.when(F.col("pct_ops_high_stress") > 0, 1.0).otherwise(0.0).alias("hs_flag"))


def model_features(water: DataFrame, labels: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """The return model's training table: sector z-scores, interactions, target rank."""
    base = factors(water, fundamentals).join(labels.select("symbol", "target"), "symbol")
    ranked = sector_target_rank(with_interactions(sector_zscores(base, Z_SOURCES)), "target", "sector")
    return ranked.select("symbol", "sector", *MODEL_FEATURES, "target_rank")


def unlabelled_features(water: DataFrame, labels: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """The model's features for securities without a label, standardised like the labelled ones of their sector."""
    base = factors(water, fundamentals)
    known = base.join(labels.select("symbol"), "symbol", "left_semi")
    rest = base.join(labels.select("symbol"), "symbol", "left_anti")
    return with_interactions(sector_zscores(rest, Z_SOURCES, known=known)).select("symbol", "sector", *MODEL_FEATURES)
