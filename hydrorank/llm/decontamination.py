"""Documents that repeat benchmark passages, found by spaced-seed hashing.

Each mask ignores some of seven to ten successive word positions, so a changed
word does not hide a match: however the words that may differ are spread, one of
the masks misses them.  Items under eight words must agree in all of them.  Hashes of the words under each mask are joined between
benchmark and documents.  A hit proposes an alignment of an item and a document;
it counts when a stretch of the item agrees with the document in most of its
words.  Words are lower-cased runs of letters and digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import any_columns, checkpointed
from hydrorank.operators.common import checked_broadcast

MASKS = ("11011011", "10111101", "11100111", "1011111", "1110100011", "1100010111")
SHORT = 8           # items under so many words are found by all their words
STRETCH = 20        # words of an item that are compared at a time; shorter items are compared whole
MANY = 1 << 20      # more partitions than any table has
MIN_SHARE = 0.8     # of these words must agree


def _words(text: str) -> Column:
    """Generator of one row with the hashes of a text's words.

    As a generator it is evaluated once, however often the words are used afterwards.
    """
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.explode(F.array(F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))))


def _hashed_windows(table: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """A row (key, at, seed) for each mask and each place where it fits into the array ``words``."""
    count = F.size("words") - min(map(len, masks)) + 1
    columns = [F.slice("words", i + 1, count).alias(f"w{i}") for i in range(max(map(len, masks)))]
    runs = (table.where(count > 0)
            .select(key, F.inline(F.arrays_zip(F.sequence(F.lit(0), count - 1).alias("at"), *columns))))
    # Past the last word there are nulls.
    seeds = [F.when(F.col(f"w{len(mask) - 1}").isNotNull(),
                    F.xxhash64(F.lit(int(mask, 2)), *[f"w{i}" for i, used in enumerate(mask) if used == "1"]))
             for mask in masks]
    return runs.select(key, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` give one row per pair:
    doc_id, item_id, share (agreeing words in the best stretch).  Null and empty
    texts repeat nothing, and items under eight words count only word for word.  If an id is repeated, a pair counts when any of its rows has it.
    """
    items = benchmark.where("text is not null").select("item_id", _words("text").alias("words")).distinct()
    # One position for a seed that an item repeats: the alignment is tested over the whole item anyway.
    windows = _hashed_windows(items.where(F.size("words") >= SHORT), "item_id", MASKS)
    lengths = items.select(F.size("words").alias("n")).where(F.col("n").between(1, SHORT - 1)).distinct()
    whole = {r.n: "1" * r.n for r in lengths.collect()}
    for n, mask in whole.items():
        windows = windows.unionByName(_hashed_windows(items.where(F.size("words") == n), "item_id", [mask]))
    seeds = (windows.groupBy("seed", "item_id").agg(F.min("at").alias("item_at")))
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("content"), "text")
    windows = _hashed_windows(texts.select("content", _words("text").alias("words")), "content",
                              [*MASKS, *whole.values()])
    # Merges no partitions, but ends the generated function here: hashing and joining in one would be too
    # long for the JVM to compile, and ten times slower.
    windows = windows.coalesce(MANY)
    hits = (windows.join(checked_broadcast(checkpointed(seeds)), "seed")
            .select("content", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    aligned = (texts.join(checked_broadcast(checkpointed(hits)), "content")
               .select("doc_id", "item_id", "shift", _words("text").alias("words"))
               .join(checked_broadcast(items.withColumnRenamed("words", "item")), "item_id"))
    same = F.transform("item", lambda word, i: F.when(F.get("words", i + F.col("shift")) == word, 1).otherwise(0))
    stretch = F.least(F.size("item"), F.lit(STRETCH))
    agreeing = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("item") - stretch + 1),
        lambda start: F.aggregate(F.slice("same", start, stretch), F.lit(0), lambda total, one: total + one)))
    return (aligned.withColumn("same", same)
            .select("doc_id", "item_id", (agreeing / stretch).alias("share"), stretch.alias("length"))
            .where(F.col("share") >= F.when(F.col("length") < SHORT, 1.0).otherwise(MIN_SHARE))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


@any_columns("doc_id", "text")
def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item; rows without an id stay only if no such row does."""
    leaked = checkpointed(benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct())
    return docs.join(checked_broadcast(leaked), F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")
