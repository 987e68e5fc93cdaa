"""Quantile summaries that can be stored and merged, so that later runs need not read old rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.text import finite

SKETCH_SIZE = 2000  # a KLL sketch of this size errs by about 0.15% of the rows in rank; smaller tables come out exact


def summarize(rows: DataFrame, columns: list[str], by: str = "asof") -> DataFrame:
    """Per date ``by`` and column: count, min, max and a quantile sketch of the finite values."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), finite(c).alias("value")) for c in columns]))
    return rows.select(by, values.alias("_v")).select(by, "_v.*").groupBy(by, "column").agg(
        F.count("value").alias("count"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def running(summaries: DataFrame, by: str = "asof") -> DataFrame:
    """The same columns for all dates up to and including each one, merged from its summaries alone."""
    so_far = Window.partitionBy("column").orderBy(by)  # one small row a date
    return summaries.select(by, "column", F.sum("count").over(so_far).alias("count"), F.min("min").over(so_far).alias("min"),
                            F.max("max").over(so_far).alias("max"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far).alias("sketch"))


def quartile(share: float) -> F.Column:
    """The value at ``share`` of a summary's values; null if it has none."""
    return F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
