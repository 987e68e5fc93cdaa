"""Factor-adjusted return labels: residuals of a regression with sector effects.

The design (constant, value, profitability, one indicator per sector) is
never materialised.  One ``groupBy(sector)`` yields the cross-product
moments, a (2 + number of sectors)-square system reaches the driver, and the
fitted coefficients go back as a small sector table.  Residuals are computed
row by row on the executors, so the work is one scan plus one tiny shuffle
however many securities there are.  Rank-deficient designs are solved with
the pseudo-inverse, which leaves the residuals (a projection) unique.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.functions import distributions as dist
from hydrorank.functions.text import finite
from hydrorank.operators.common import checked_broadcast, one_row
from hydrorank.operators.features import book_to_market

NULL_SECTOR_NAME = "nan"


def global_zscore(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / sample std over the whole table; a zero or undefined std gives 0 on every row."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    stats = one_row(df, *aggs)
    out = []
    for c in cols:
        m, s = stats.get(f"m_{c}"), stats.get(f"s_{c}")
        if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*[c for c in df.columns if c not in cols], *out)


def regression_rows(returns: DataFrame, profiles: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Rows of the label regression: finite return, z-scored value and profitability, sector."""
    base = (returns.select("symbol", finite("ret_fwd_12m").alias("y"))
            .where(F.col("y").isNotNull())
            .join(profiles.select("symbol", "sector"), "symbol", "left")
            .join(fundamentals.select("symbol", "pb", "roe", "profit_margin"), "symbol", "left")
            .select("symbol", "sector", "y", book_to_market("pb").alias("bm"),
                    F.coalesce("roe", "profit_margin").alias("prof")))
    z = global_zscore(base, ["bm", "prof"])
    return z.where(F.col("bm").isNotNull() & F.col("prof").isNotNull()).select("symbol", "sector", "y", "bm", "prof")


class OlsFit:
    """Least-squares fit of y on [const, bm, prof, sec_<s> for all but the first sector]."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        moments = rows.groupBy("sector").agg(
            F.count(F.lit(1)).alias("n"), F.sum("bm").alias("b"), F.sum("prof").alias("p"), F.sum("y").alias("y"),
            F.sum(F.col("bm") * F.col("bm")).alias("bb"), F.sum(F.col("bm") * F.col("prof")).alias("bp"),
            F.sum(F.col("prof") * F.col("prof")).alias("pp"), F.sum(F.col("bm") * F.col("y")).alias("by"),
            F.sum(F.col("prof") * F.col("y")).alias("py"), F.sum(F.col("y") * F.col("y")).alias("yy")).collect()
        self.sectors = sorted([r["sector"] for r in moments], key=lambda s: NULL_SECTOR_NAME if s is None else s)
        by_sector = {r["sector"]: r for r in moments}
        self.n = int(sum(r["n"] for r in moments))
        s_rest = self.sectors[1:]
        self.terms = ["const", "bm", "prof"] + [f"sec_{NULL_SECTOR_NAME if s is None else s}" for s in s_rest]
        p = len(self.terms)
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        tot = {k: sum(r[k] for r in moments) for k in ["n", "b", "p", "y", "bb", "bp", "pp", "by", "py", "yy"]}
        xtx[0, 0], xtx[0, 1], xtx[0, 2] = tot["n"], tot["b"], tot["p"]
        xtx[1, 1], xtx[1, 2], xtx[2, 2] = tot["bb"], tot["bp"], tot["pp"]
        xty[:3] = [tot["y"], tot["by"], tot["py"]]
        for j, s in enumerate(s_rest, start=3):
            r = by_sector[s]
            xtx[0, j], xtx[1, j], xtx[2, j], xtx[j, j] = r["n"], r["b"], r["p"], r["n"]
            xty[j] = r["y"]
        self.xtx = np.triu(xtx) + np.triu(xtx, 1).T
        self.xty = xty
        self.yy = tot["yy"]
        self.sum_y = tot["y"]
        self.p = p
        self.rank = int(np.linalg.matrix_rank(self.xtx)) if self.n else 0
        self.beta = np.linalg.pinv(self.xtx) @ self.xty if self.n else np.zeros(p)

    def sector_intercepts(self) -> DataFrame:
        """(sector, intercept) for every sector: const plus its indicator coefficient."""
        spark = self.rows.sparkSession
        vals = [(s, float(self.beta[0] + (self.beta[2 + i] if i > 0 else 0.0)))
                for i, s in enumerate(self.sectors)]
        return spark.createDataFrame(vals, "sector string, _icpt double")

    def residuals(self) -> DataFrame:
        """symbol, sector, y, bm, prof, fitted and target = y - fitted."""
        icpt = checked_broadcast(self.sector_intercepts().withColumnRenamed("sector", "_s"))
        j = self.rows.join(icpt, self.rows["sector"].eqNullSafe(icpt["_s"]), "left")
        fitted = F.col("_icpt") + F.lit(float(self.beta[1])) * F.col("bm") + F.lit(float(self.beta[2])) * F.col("prof")
        return j.select("symbol", "sector", "y", "bm", "prof", fitted.alias("fitted"),
                        (F.col("y") - fitted).alias("target"))

    def summary(self) -> list[dict]:
        """Per-term coefficient, standard error, t, p-value and 95% interval, plus fit statistics."""
        n, p = self.n, self.p
        if self.rank < p or n <= p:
            raise ValueError(
                f"label regression design is rank-deficient or too small (n={n}, terms={p}, rank={self.rank}); "
                "coefficient statistics are undefined")
        res = self.residuals()
        sse = one_row(res, F.sum(F.col("target") * F.col("target")).alias("sse"))["sse"]
        sst = self.yy - self.sum_y * self.sum_y / n
        df_resid = n - p
        sigma2 = sse / df_resid
        cov = np.linalg.inv(self.xtx) * sigma2
        r2 = 1.0 - sse / sst if sst > 0 else float("nan")
        adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid
        df_model = p - 1
        f_stat = ((sst - sse) / df_model) / sigma2 if df_model > 0 and sigma2 > 0 else float("nan")
        f_p = dist.f_sf(f_stat, df_model, df_resid) if df_model > 0 else float("nan")
        tq = dist.t_ppf(0.975, df_resid)
        out = []
        for i, term in enumerate(self.terms):
            coef = float(self.beta[i])
            se = math.sqrt(cov[i, i]) if cov[i, i] > 0 else float("nan")
            t = coef / se if se and not math.isnan(se) else float("nan")
            out.append({"term": term, "coef": coef, "std_err": se, "t": t,
                        "p_value": dist.t_sf_two_sided(t, df_resid), "ci_low": coef - tq * se,
                        "ci_high": coef + tq * se, "n": n, "p": p, "r2": r2, "adj_r2": adj,
                        "f_stat": f_stat, "f_pvalue": f_p})
        self.sse, self.sst = sse, sst
        return out


def skew_z(skewness: float, n: int) -> float:
    """Standard normal score of a sample skewness (D'Agostino 1970).

    Under normality the skewness has variance 6(n-2) / ((n+1)(n+3)) and a known
    kurtosis; an inverse hyperbolic sine with the same moments makes it normal.
    """
    scaled = skewness / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    kurtosis = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(scaled * math.sqrt((spread - 1) / 2)) / math.sqrt(math.log(spread) / 2)


def kurtosis_z(kurtosis: float, n: int) -> float:
    """Standard normal score of a sample kurtosis, 3 for a normal sample (Anscombe and Glynn 1983).

    The standardised kurtosis is matched by its third moment to a scaled inverse
    chi-square, whose cube root is nearly normal (Wilson and Hilferty).
    """
    mean = 3 - 6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third**2))
    ratio = 1 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4))
    if ratio == 0:
        return float("nan")
    noise = 2 / (9 * freedom)
    return (1 - noise - math.cbrt((1 - 2 / freedom) / ratio)) / math.sqrt(noise)


def sector_dummies(df: DataFrame, col: str = "sector", drop_first: bool = True, prefix: str = "sec_") -> DataFrame:
    """0/1 indicator columns ``<prefix><level>``, levels sorted with NULL as the text ``nan``;
    the first level is dropped when ``drop_first``.  Only the distinct levels reach the driver."""
    levels = sorted((r[0] for r in df.select(col).distinct().collect()),
                    key=lambda s: NULL_SECTOR_NAME if s is None else s)
    if drop_first:
        levels = levels[1:]
    cols = []
    for lv in levels:
        hit = F.col(col).isNull() if lv is None else (F.col(col) == lv)
        cols.append(F.when(hit, 1.0).otherwise(0.0).alias(f"{prefix}{NULL_SECTOR_NAME if lv is None else lv}"))
    return df.select("*", *cols)
