"""Where jobs keep their results and scratch state.

Result tables are written as immutable snapshots ``<work>/tables/<name>/v=<stamp>``;
readers take the newest.  Publishing never deletes an earlier snapshot, so a
reader is never left with a half-overwritten table and a failed write leaves
the previous snapshot in force.

The work area is the shared folder the cluster names in ``spark.checkpoint.dir``
(or ``hydrorank.work.dir`` when set), so it survives the loss of any executor and
later applications find saved models and tables there.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _plain(path: str) -> str:
    """``file:`` URIs as plain local paths; other URIs unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``hydrorank.work.dir`` or the session's checkpoint dir."""
    configured = spark.conf.get("hydrorank.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _plain(configured)
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir (or hydrorank.work.dir) "
                "to a folder every executor can reach.")
        # A local session runs on one machine, so a fresh private folder is shared by all its tasks.
        import tempfile
        context.setCheckpointDir(tempfile.mkdtemp(prefix="hydrorank-"))
    # Spark adds a folder of its own for each application; saved models must outlive that.
    return os.path.dirname(_plain(context.getCheckpointDir()).rstrip("/"))


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work area for one run's state (checkpoints, models)."""
    return os.path.join(work_root(spark), "runs", purpose, _stamp())


def standing_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the work area that keeps a job's state from one application to the next.

    Each ``source`` has its own.  A landing folder keeps its state while files arrive; a table in a
    single file counts as a new source whenever the file is replaced.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    key = status.getPath().toString()
    if status.isFile():
        key += f" {status.getLen()} {status.getModificationTime()}"
    return os.path.join(work_root(spark), "state", purpose, hashlib.sha256(key.encode()).hexdigest()[:16])


def publish(df: DataFrame, name: str, base: str | None = None,
            sort_by: list | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and return the snapshot as read back.

    ``sort_by`` range-partitions and sorts the output, so rankings are stored
    in their order across files without funnelling through one task.  ``fmt``
    is ``parquet`` (default), ``csv`` (with a header, for ranking exports) or
    ``json`` (one object per line; non-finite doubles are written as null).
    """
    spark = df.sparkSession
    root = base or os.path.join(work_root(spark), "tables")
    path = os.path.join(root, name, f"v={_stamp()}")
    out = df.orderBy(*sort_by) if sort_by else df
    if fmt == "parquet":
        out.write.mode("errorifexists").parquet(path)
        result = spark.read.parquet(path)
    elif fmt == "csv":
        out.write.mode("errorifexists").option("header", True).csv(path)
        result = spark.read.option("header", True).schema(df.schema).csv(path)
    elif fmt == "json":
        from pyspark.sql import functions as F
        from pyspark.sql.types import DoubleType
        clean = out.select(*[
            F.when(F.isnan(c) | (F.abs(F.col(c)) == float("inf")), None).otherwise(F.col(c)).alias(c)
            if isinstance(t, DoubleType) else F.col(c) for c, t in ((f.name, f.dataType) for f in df.schema.fields)])
        clean.write.mode("errorifexists").json(path)
        result = spark.read.schema(df.schema).json(path)
    else:
        raise ValueError("fmt must be parquet, csv or json")
    return result.orderBy(*sort_by) if sort_by else result


def latest_table(spark: SparkSession, name: str, base: str | None = None) -> DataFrame | None:
    """The newest published snapshot of ``name``, or None when there is none."""
    root = os.path.join(base or os.path.join(work_root(spark), "tables"), name)
    if "://" in root:
        raise NotImplementedError("listing snapshots needs a local or mounted work folder")
    if not os.path.isdir(root):
        return None
    versions = sorted(v for v in os.listdir(root)
                      if v.startswith("v=") and os.path.exists(os.path.join(root, v, "_SUCCESS")))
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, versions[-1]))

