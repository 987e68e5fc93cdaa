"""Distributed ranks, row numbers and exact quantiles.

A window without ``partitionBy`` runs in a single task, and a window
partitioned by a hot key (one sector holding a third of the rows) runs that
key in a single task.  These helpers instead compute a global running sum in
two levels:

1. range-partition the rows on the full sort key (ties on the value are split
   across partitions by the remaining key columns) and checkpoint the result,
   which pins each row's partition and cuts the lineage;
2. a running sum inside each range partition, plus the total of all earlier
   partitions, taken from a table of one row per partition (bounded by the
   partition count, so broadcasting it is safe).

Ranks are then derived from counts per distinct value, so a value repeated by
millions of rows is one row of the rank table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.text import col_of


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    from hydrorank.sources.storage import work_root
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))


def prefix_sums(df: DataFrame, order: list, sums: dict[str, object],
                partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums over the whole table in the total order ``order``.

    ``sums`` maps an output column to the column (or expression) to add up;
    ``None`` counts rows.  ``order`` must be a total order (end it with a unique
    key) for row numbers to be deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [col_of(c) for c in order]
    plain = [F.col(c).asc() if isinstance(c, str) else c for c in order]
    weighted = df
    names = []
    for i, (out, weight) in enumerate(sums.items()):
        name = f"_w{i}"
        names.append((out, name))
        expr = F.lit(1).cast("long") if weight is None else col_of(weight)
        weighted = weighted.withColumn(name, expr)
    _ensure_checkpoint_dir(df)
    ranged = (weighted.repartitionByRange(n_parts, *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*plain).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(*[F.sum(name).alias(f"{name}_t") for _, name in names])
    offsets = totals.select("_part", *[
        F.coalesce(F.sum(f"{name}_t").over(before), F.lit(0)).alias(f"{name}_o") for _, name in names])
    local = ranged.select("*", *[F.sum(name).over(within).alias(f"{name}_l") for _, name in names])
    joined = local.join(F.broadcast(offsets), "_part")
    result = joined.select(*df.columns, *[
        (F.col(f"{name}_o") + F.col(f"{name}_l")).alias(out) for out, name in names])
    return result


def row_numbers(df: DataFrame, order: list, out: str = "row_number") -> DataFrame:
    """1-based global row number in the total order ``order``."""
    return prefix_sums(df, order, {out: None})


def value_ranks(df: DataFrame, value: str, groups: tuple | list = (),
                descending: bool = False) -> DataFrame:
    """Rank statistics per distinct non-null ``(groups, value)``.

    Columns: the group columns, ``value``, ``cnt`` (rows holding it), ``n_less``
    (rows of the group ordered strictly before it), ``dense`` (1-based dense
    rank), ``avg_rank`` (mean 1-based position of its tied rows),
    ``group_rows`` (non-null rows in the group), ``group_distinct``.
    """
    groups = list(groups)
    v = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(counts, [*groups, v], {"_cum": "cnt", "_dcum": None})
    if groups:
        starts = ranked.groupBy(*groups).agg(
            F.min(F.col("_cum") - F.col("cnt")).alias("_rows_before"),
            F.min(F.col("_dcum") - 1).alias("_dense_before"),
            F.sum("cnt").alias("group_rows"),
            F.count(F.lit(1)).alias("group_distinct"))
        ranked = ranked.join(starts, groups)
    else:
        tot = counts.agg(F.sum("cnt").alias("r"), F.count(F.lit(1)).alias("d")).first()
        ranked = ranked.select("*", F.lit(0).alias("_rows_before"), F.lit(0).alias("_dense_before"),
                               F.lit(tot["r"] or 0).cast("long").alias("group_rows"),
                               F.lit(tot["d"] or 0).cast("long").alias("group_distinct"))
    n_less = F.col("_cum") - F.col("cnt") - F.col("_rows_before")
    return ranked.select(
        *groups, value, "cnt",
        n_less.alias("n_less"),
        (F.col("_dcum") - F.col("_dense_before")).alias("dense"),
        (n_less + (F.col("cnt") + 1) / 2.0).alias("avg_rank"),
        "group_rows", "group_distinct")


def with_average_rank(df: DataFrame, value: str, out: str, groups: tuple | list = ()) -> DataFrame:
    """Add the average (ties share their mean position) 1-based rank of ``value`` within ``groups``.

    NULL values get a NULL rank.  The rank table is joined back on the group
    and value; adaptive execution splits a join key that holds many rows.
    """
    groups = list(groups)
    ranks = value_ranks(df, value, groups).select(*groups, value, F.col("avg_rank").alias(out))
    return df.join(ranks, [*groups, value], "left")


def exact_quantiles(df: DataFrame, value: str, qs: list[float],
                    group: str | None = None) -> dict:
    """Exact quantiles with linear interpolation between order statistics.

    Returns ``{group_value: [quantile per q]}`` (key ``None`` when ungrouped);
    a group with no non-null value gets NULLs.  Only the few order statistics
    that bracket each quantile reach the driver.
    """
    groups = [group] if group else []
    ranks = value_ranks(df, value, groups)
    ranks = ranks.withColumn("_lo", F.col("n_less")).withColumn("_hi", F.col("n_less") + F.col("cnt") - 1)
    sizes = {(r[group] if group else None): r["group_rows"]
             for r in ranks.select(*groups, "group_rows").distinct().collect()}
    wanted = []
    for key, n in sizes.items():
        for q in qs:
            h = (n - 1) * q
            wanted.append((key, math.floor(h)))
            wanted.append((key, math.ceil(h)))
    if not wanted:
        return {}
    key_col = F.col(group).cast("string") if group else F.lit(None).cast("string")
    cond = F.lit(False)
    for key, pos in sorted(set(wanted), key=lambda t: (str(t[0]), t[1])):
        term = (F.col("_lo") <= pos) & (F.col("_hi") >= pos)
        if group:
            term = term & (key_col.eqNullSafe(F.lit(None if key is None else str(key))))
        cond = cond | term
    hits = ranks.where(cond).select(key_col.alias("_g"), "_lo", "_hi", F.col(value).alias("_v")).collect()
    lookup = {}
    for r in hits:
        for key, pos in wanted:
            skey = None if key is None else str(key)
            if r["_g"] == skey and r["_lo"] <= pos <= r["_hi"]:
                lookup[(skey, pos)] = r["_v"]
    out = {}
    for key, n in sizes.items():
        skey = None if key is None else str(key)
        vals = []
        for q in qs:
            h = (n - 1) * q
            lo, hi = math.floor(h), math.ceil(h)
            a, b = lookup.get((skey, lo)), lookup.get((skey, hi))
            vals.append(None if a is None or b is None else a + (h - lo) * (b - a))
        out[key] = vals
    return out


def rank_correlation(df: DataFrame, x: str, y: str, groups: tuple | list = ()) -> DataFrame:
    """Pearson correlation of average ranks (Spearman) of ``x`` and ``y`` per group.

    Rows with a NULL in either column are left out.  ``rho`` is NULL for
    fewer than two rows or when either side is constant.  Both columns are
    ranked in one distributed pass over a tagged union of their values.
    """
    groups = list(groups)
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *groups, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    tagged = both.select(*groups, F.lit("x").alias("_side"), F.col("_x").alias("_v")).unionByName(
        both.select(*groups, F.lit("y").alias("_side"), F.col("_y").alias("_v")))
    ranks = value_ranks(tagged, "_v", [*groups, "_side"]).select(*groups, "_side", "_v", "avg_rank")
    rx = ranks.where(F.col("_side") == "x").select(*groups, F.col("_v").alias("_x"), F.col("avg_rank").alias("_rx"))
    ry = ranks.where(F.col("_side") == "y").select(*groups, F.col("_v").alias("_y"), F.col("avg_rank").alias("_ry"))
    ranked = both.join(rx, [*groups, "_x"]).join(ry, [*groups, "_y"])
    agg = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("_rx", "_ry").alias("_c"),
        F.var_samp("_rx").alias("_vx"),
        F.var_samp("_ry").alias("_vy"))
    rho = F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                 F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return agg.select(*groups, "n", rho.alias("rho"))


def consecutive_buckets(df: DataFrame, order: list, n_buckets: int, out: str) -> DataFrame:
    """Cut rows, in the total order ``order``, into ``n_buckets`` runs of
    consecutive rows whose sizes differ by at most one, larger runs first
    (1-based, like SQL ``ntile``) without a single-task window.
    """
    numbered = row_numbers(df, order, "_rn")
    n = df.count()
    base, extra = divmod(n, n_buckets)
    cut = extra * (base + 1)
    rn0 = F.col("_rn") - 1
    bucket = F.when(rn0 < cut, F.floor(rn0 / (base + 1)) + 1).otherwise(
        F.floor((rn0 - cut) / F.greatest(F.lit(base), F.lit(1))) + extra + 1)
    return numbered.withColumn(out, bucket.cast("int")).drop("_rn")


def group_row_numbers(df: DataFrame, groups: list[str], order: list, out: str = "position") -> DataFrame:
    """1-based row number within each group in the total order ``order``.

    A global running count over (groups, order) minus the group's starting
    offset, so a group holding a third of all rows is still spread over many
    range partitions instead of one window task.
    """
    numbered = prefix_sums(df, [*groups, *order], {"_rn": None})
    starts = numbered.groupBy(*groups).agg((F.min("_rn") - 1).alias("_start")) \
        .withColumnsRenamed({g: f"_g_{g}" for g in groups})
    cond = None
    for g in groups:
        term = numbered[g].eqNullSafe(starts[f"_g_{g}"])
        cond = term if cond is None else cond & term
    joined = numbered.join(starts, cond)
    return joined.select(*df.columns, (F.col("_rn") - F.col("_start")).alias(out))
