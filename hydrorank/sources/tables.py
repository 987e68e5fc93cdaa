"""Declared schemas of the raw input tables and their readers.

Every raw table is read with its declared schema and conformed by name at the
boundary, so later operators never probe for columns.  Parquet readers get the
schema pushed into the scan; only the columns a job selects are read
(``ReadSchema`` in the plan) and its filters are pushed to the row groups.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw tables as landed.  Text columns that hold numbers stay text here and are
# parsed by the operators, which decide what counts as unparsable.
RAW_SCHEMAS: dict[str, str] = {
    "listings": ("symbol STRING, name STRING, exchange STRING, assetType STRING, "
                 "ipoDate DATE, delistingDate DATE, status STRING, isin STRING"),
    "ticker_registry": "ticker STRING, cik BIGINT, title STRING",
    "vendor_payloads": ("payload_id BIGINT, batch_id BIGINT, fetched_at TIMESTAMP, "
                        "symbol STRING, source STRING, payload STRING"),
    "facilities": ("symbol STRING, site_id STRING, country STRING, region STRING, "
                   "lat DOUBLE, lon DOUBLE, weight STRING"),
    "manual_features": ("symbol STRING, sector STRING, country STRING, "
                        "water_intensity_m3 DOUBLE, baseline_water_stress DOUBLE, "
                        "has_water_targets DOUBLE, env_score DOUBLE, social_score DOUBLE, "
                        "gov_score DOUBLE"),
    "daily_closes": ("symbol_yf STRING, date DATE, close DOUBLE, volume BIGINT, "
                     "batch_id BIGINT, fetched_at TIMESTAMP"),
    "stress_lookup": "country STRING, region STRING, baseline_water_stress STRING",
    "sector_vulnerability": "sector STRING, water_vulnerability STRING",
    "exchange_country": "exchange STRING, country STRING",
    "water_snapshots": ("symbol STRING, asof DATE, sector STRING, water_vulnerability DOUBLE, "
                        "w_stress_weighted DOUBLE, pct_ops_high_stress DOUBLE, n_sites BIGINT"),
    "leaderboard_snapshots": "symbol STRING, asof DATE, ml_score_raw DOUBLE",
    "basins": ("basin_id STRING, name STRING, baseline_water_stress DOUBLE, "
               "ring ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>"),
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table under ``root``: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, path: str, schema: str | StructType,
               fmt: str = "parquet", optional: bool = False) -> DataFrame:
    """Read Parquet or headered CSV, keep the declared columns in declared order.

    A missing optional input becomes an empty table of the declared schema.  A
    ``ticker`` column is accepted for ``symbol``.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if optional and "://" not in path and not os.path.exists(path):
        return spark.createDataFrame([], struct)
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    if "symbol" in struct.fieldNames() and "symbol" not in raw.columns and "ticker" in raw.columns:
        raw = raw.withColumnRenamed("ticker", "symbol")
    cols = []
    for field in struct.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name)
                        if fmt == "csv" else F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of ``RAW_SCHEMAS`` from the folder ``root``."""
    return read_table(spark, table_path(root, name), RAW_SCHEMAS[name])
