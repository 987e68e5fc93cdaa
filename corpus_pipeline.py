"""The document pipeline: filter, deduplicate, decontaminate, mask secrets and mix sources.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's documents, so a lost executor
costs no more than work of the current stage.  Columns beside those of ``documents``
pass through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm import decontamination, mixing, secrets, simhash_dedup, toxicity
from hydrorank.llm.common import load, shared_folder

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM`` for toxicity, learned from the table ``labels``."""
    model = toxicity.fit(docs, load(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model, TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest doc_id."""
    return simhash_dedup.keep_first(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the table ``benchmark``."""
    return decontamination.keep_clean(docs, load(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark and ``n_chars`` to match."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's weight calls for, numbered by ``copy``.

    If the documents have a column of that name, it stays and the number is left out.
    """
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct("*").alias("row"))).where("copies > 0")
    numbered = mixed.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return numbered.select("row.*") if "copy" in docs.columns else numbered.select("row.*", "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; stage tables go to the shared checkpoint folder."""
    docs = load(spark, folder, "documents")
    base = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
