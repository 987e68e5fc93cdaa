"""Shared pieces of the corpus operators: words, sampling by hash, and batch mapping."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (any file system that Spark reads)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hash_share(*cols: str | Column) -> Column:
    """A number in [0, 1) that depends only on the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def crc_bucket(key: str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor reaches.

    A local session without that setting gets a temporary folder of its own.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        shared = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(shared)
    return shared


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    folder = shared_folder(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def map_rows(df: DataFrame, convert: Callable[[dict], Iterator[dict] | dict], schema: str) -> DataFrame:
    """Map each Arrow batch of ``df``, given as a dict of column lists, to dicts of column lists.

    Strings arrive as ``str``; a function that yields several dicts gives several batches.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            made = convert(batch.to_pydict())
            for columns in [made] if isinstance(made, dict) else made:
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def any_columns(*fields: str) -> Callable:
    """Decorate an operator that works on the columns ``fields`` of its first argument and returns rows of it.

    All other columns travel in one struct and come out unchanged, whatever their names.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = [F.col(f"`{c}`") for c in docs.columns if c not in fields]
            if not others:
                return operator(docs, *args, **kwargs)
            kept = operator(docs.select(*fields, F.struct(*others).alias("others")), *args, **kwargs)
            return kept.select(*[F.col(c if c in fields else f"others.`{c}`").alias(c) for c in docs.columns])
        return run
    return decorate
