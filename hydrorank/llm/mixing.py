"""Mixing sources to target sizes by Pareto order sampling.

Every source has a target number of words, and every document an expected number of
copies: longer documents get more, since they hold more connected text, and all
together they meet the target.  The whole part of that number is certain.  The rest is
a document's chance of one more copy: documents are ranked by the odds of a fixed
random number over the odds of their own chance, and taken in that order until the
target is met.  The random numbers come from the documents themselves, so a mix can be
repeated.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hydrorank.llm.common import checkpointed, hash_share, word_count
from hydrorank.operators.common import checked_broadcast

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
RANK_BINS = 4096
SIZE_LEAN = 0.5  # a document twice as long gets 2 ** SIZE_LEAN times the copies


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in order of their names, null last, get the weights in turn, and
    share the total size by weight.  No target exceeds ``max_repeats`` times its
    source; what is over is shared again among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources reach their limit in the order of limit over weight.  With the first ones at their limit, the
    # others get the rest by weight: so many words a unit of weight.  The largest such level is the one at
    # which exactly the sources below it are at their limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = capped.withColumn("level", (F.sum("source_size").over(every) - before) / sharing)
    return levels.select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(every)).alias("target"))


def expected_copies(classes: DataFrame, lean: float = SIZE_LEAN, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``expected`` to ``classes(source, size_class, words, target)``, one row per source and size class.

    Copies grow with the class, by ``2 ** lean`` each, up to ``max_repeats``, and their words add up to the target.
    """
    weight = F.pow(F.lit(2.0 ** lean), F.col("size_class"))
    # The longest documents reach the limit first; the level is found as in ``source_targets``.
    order = Window.partitionBy("source").orderBy(F.col("size_class").desc())
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_repeats
    sharing = F.sum(F.col("words") * weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = classes.withColumn("level", (F.col("target") - before) / F.nullif(sharing, F.lit(0.0)))
    level = F.greatest(F.coalesce(F.max("level").over(Window.partitionBy("source")), F.lit(0.0)), F.lit(0.0))
    return levels.withColumn("expected", F.least(F.lit(float(max_repeats)), weight * level)).drop("level")


def mix(docs: DataFrame, seed: int = 0, lean: float = SIZE_LEAN) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with size, source_size, target, expected and copies.

    ``copies`` is how often the mix takes the document (0 to 3), whole each time, and
    ``expected`` its mean over all seeds.  Null texts have size 0.  Sizes of a source's copies add
    up to its target as nearly as whole documents allow.  Rows alike in id and text share one random
    number, so they are taken or left together.  A column of ``docs`` with the name of a
    result gives way to it; all others come out unchanged.
    """
    draw = hash_share("doc_id", "text", F.lit(seed))
    size_class = F.length(F.bin("size"))  # sizes of as many binary digits
    sized = checkpointed(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
                         .withColumn("size_class", size_class))
    classes = checkpointed(sized.groupBy("source", "size_class").agg(F.sum("size").alias("words")))
    sources = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")))

    def with_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
        keys = ("source", *also)
        named = checked_broadcast(right.withColumnsRenamed({k: f"_{k}" for k in keys}))
        same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return left.join(named, same).drop(*[f"_{k}" for k in keys])

    whole = F.floor("expected").cast("int")
    certain = F.sum(F.col("words") * F.col("whole")).over(Window.partitionBy("source"))
    classes = checkpointed(expected_copies(with_source(classes, sources), lean)
                           .withColumns({"whole": whole, "chance": F.col("expected") - whole})
                           .withColumn("wanted", F.col("target") - certain))

    # Odds of the draw over odds of inclusion, as a number from 0 to 1 in the same order.
    against = F.col("draw") * (1 - F.col("chance"))
    rank = against / F.nullif(against + (1 - F.col("draw")) * F.col("chance"), F.lit(0.0))

    ranked = with_source(sized, classes.where("chance > 0").select("source", "size_class", "chance", "wanted"), "size_class") \
        .select("source", "size", "wanted", rank.alias("rank"))
    ranked = ranked.withColumn("bin", F.least(F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)))
    # Sizes are first summed by narrow bins of the rank, then row by row only in the bin where the target is met.
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (ranked.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"), F.first("wanted").alias("wanted"))
            .withColumn("earlier", F.coalesce(F.sum("in_bin").over(running), F.lit(0))))
    last = checkpointed(bins.where("earlier < wanted").groupBy("source").agg(
        F.max("bin").alias("last_bin"), F.max("earlier").alias("earlier")))
    taken = F.col("earlier") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))  # equal ranks together
    near = (with_source(ranked, last).where("bin = last_bin")
            .select("source", "rank", "last_bin", F.abs(taken - F.col("wanted")).alias("off"),
                    (F.col("wanted") - F.col("earlier")).alias("off_without")))
    cuts = near.groupBy("source").agg(
        F.when(F.min("off") <= F.min("off_without"), F.min_by("rank", "off"))
        .otherwise(F.min("last_bin") / F.lit(float(RANK_BINS)) - 1e-12).alias("cut"))
    cuts = checked_broadcast(cuts.withColumnRenamed("source", "_source"))
    plan = checkpointed(classes.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "size_class", "source_size", "target", "expected", "whole", "chance", F.coalesce("cut", F.lit(-1.0)).alias("cut")))

    results = ("size", "source_size", "target", "expected", "copies")
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in results]).alias("document"), "source",
                       word_count(F.col("text")).alias("size"), draw.alias("draw")).withColumn("size_class", size_class)
    extra = F.when((F.col("chance") > 0) & (rank <= F.col("cut")), 1).otherwise(0)
    return with_source(kept, plan, "size_class").withColumn("copies", F.col("whole") + extra).select("document.*", *results)
