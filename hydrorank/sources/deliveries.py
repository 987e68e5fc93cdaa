"""CSV files as people keep them: padded or loosely spelled headers, records over several lines, bad numbers.

Fields arrive as text, so that what was no number can still be counted.  A file whose
records may span lines is read by one task; large deliveries come as folders of files.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrorank.functions.text import strip_ws, to_double
from hydrorank.sources.storage import publish
from hydrorank.sources.tables import RAW_SCHEMAS

TEXT_COLUMNS = ("symbol", "site_id", "sector", "country", "region")
# Found in any spelling of case and blanks, such as "Baseline Water Stress".
LOOSE_COLUMNS = ("baseline_water_stress",)


def _position(header: list[str], name: str) -> int | None:
    """Where a declared column stands in the header; an exact name goes before a loose one."""
    names = [text.strip() for text in header]
    if name in names:
        return names.index(name)
    loose = [re.sub(r"\s+", "_", text).lower() for text in names]
    return loose.index(name) if name in LOOSE_COLUMNS and name in loose else None


def read_delivery(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The declared columns of a comma-separated file with a header, as text.

    Columns may stand in any order; a missing one is null, others are left out.  Quoted fields
    keep commas, quotes, line breaks and white space.  Empty fields are null, and so are
    numbers of blanks only.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    header = raw.columns
    raw = raw.toDF(*[f"c{i}" for i in range(len(header))])
    found = {name: _position(header, name) for name in columns}
    fields = {name: F.lit(None).cast("string") if at is None else F.col(f"c{at}") for name, at in found.items()}
    return raw.select(*[F.nullif(value if name in TEXT_COLUMNS else strip_ws(value), F.lit("")).alias(name)
                        for name, value in fields.items()])


def _value(name: str) -> Column:
    return F.col(name) if name in TEXT_COLUMNS else to_double(name)


def _column_counts(raw: DataFrame, table: str) -> DataFrame:
    """Per column: records, filled fields, invalid numbers and distinct values; equal fields are counted together first."""
    fields = [F.struct(F.lit(at).alias("at"), F.col(name).isNotNull().alias("filled"),
                       (F.lit(None).cast("double") if name in TEXT_COLUMNS else _value(name) + 0.0).alias("number"),
                       (F.col(name) if name in TEXT_COLUMNS else F.lit(None).cast("string")).alias("text"))
              for at, name in enumerate(raw.columns)]
    values = raw.select(F.explode(F.array(*fields)).alias("f")).groupBy("f").agg(F.count(F.lit(1)).alias("n")).select("f.*", "n")
    valid = F.col("number").isNotNull() | F.col("text").isNotNull()
    counted = values.groupBy("at").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("filled"), F.col("n"))).alias("n_filled"),
        F.sum(F.when(F.col("filled") & ~valid, F.col("n"))).alias("n_invalid"), F.count_if(valid).alias("n_distinct"))
    names = raw.sparkSession.createDataFrame([(table, name, at) for at, name in enumerate(raw.columns)],
                                             "table_name string, column_name string, at int")
    counts = ["n_rows", "n_filled", "n_invalid", "n_distinct"]
    return names.join(counted, "at", "left").select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def import_deliveries(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Import CSV files, given by the name of their raw table, and report what arrived in each column.

    The tables are published as ``imported_<name>`` with their declared types; what is no finite
    decimal number is null there and counted as ``n_invalid`` in the report.
    """
    reports = []
    for name, path in files.items():
        schema = StructType.fromDDL(RAW_SCHEMAS[name])
        raw = read_delivery(spark, path, schema.fieldNames())
        publish(raw.select(*[_value(c).alias(c) for c in raw.columns]), f"imported_{name}")
        reports.append(_column_counts(raw, name))
    return reduce(DataFrame.unionByName, reports)
