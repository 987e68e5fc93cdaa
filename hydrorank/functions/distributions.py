"""Student t, F and chi-square tail probabilities for regression reports.

A handful of fitted numbers is looked up on the driver in Apache Commons Math,
which comes with Spark; an active Spark session is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _distributions():
    """The package of distributions in the running session's JVM."""
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3.distribution


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return 2.0 * _distributions().TDistribution(float(df)).cumulativeProbability(-abs(float(t)))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student t."""
    return _distributions().TDistribution(float(df)).inverseCumulativeProbability(float(p))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    # 1 / F has the degrees of freedom swapped; its lower tail keeps small probabilities exact.
    return _distributions().FDistribution(float(d2), float(d1)).cumulativeProbability(1.0 / float(f))


def chi2_sf_2df(x: float) -> float:
    """P(X >= x) for chi-square with 2 degrees of freedom."""
    return math.exp(-x / 2.0)
