"""Reading declared schemas, keyed upserts, indicator columns and published snapshots."""

from __future__ import annotations

import os
import tempfile

from hydrorank.operators.ingest import upsert
from hydrorank.operators.labels import sector_dummies
from hydrorank.sources.storage import publish
from hydrorank.sources.tables import read_table


def test_upsert_keep_first_and_last(spark):
    old = spark.createDataFrame([("X", 1, 1.0)], "symbol string, batch_id long, pb double")
    new = spark.createDataFrame([("X", 2, None, "n"), ("Y", 2, 3.0, "m")], "symbol string, batch_id long, pb double, note string")
    first = {r["symbol"]: (r["pb"], r["note"]) for r in upsert(old, new, ["symbol"], ["batch_id"], "first").collect()}
    last = {r["symbol"]: (r["pb"], r["note"]) for r in upsert(old, new, ["symbol"], ["batch_id"], "last").collect()}
    assert first == {"X": (1.0, None), "Y": (3.0, "m")}
    assert last == {"X": (None, "n"), "Y": (3.0, "m")}
    again = upsert(upsert(old, new, ["symbol"], ["batch_id"], "last"), new, ["symbol"], ["batch_id"], "last")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upsert(old, new, ["symbol"], ["batch_id"], "last").collect()))


def test_sector_dummies_drop_first_and_name_null(spark):
    df = spark.createDataFrame([("a", "Tech"), ("b", None), ("c", "Energy")], "symbol string, sector string")
    out = sector_dummies(df)
    assert out.columns == ["symbol", "sector", "sec_Tech", "sec_nan"]
    assert {r["symbol"]: (r["sec_Tech"], r["sec_nan"]) for r in out.collect()} == {
        "a": (1.0, 0.0), "b": (0.0, 1.0), "c": (0.0, 0.0)}


def test_csv_reader_and_optional_inputs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "fund.csv")
    with open(path, "w") as fh:
        fh.write("ticker,pb,roe\nAAA,1.5,x\nBBB,,0.2\n")
    df = read_table(spark, path, "symbol STRING, pb DOUBLE, roe DOUBLE, profit_margin DOUBLE", fmt="csv")
    assert sorted(map(tuple, df.collect())) == [("AAA", 1.5, None, None), ("BBB", None, 0.2, None)]
    empty = read_table(spark, os.path.join(folder, "absent.csv"), "symbol STRING", fmt="csv", optional=True)
    assert empty.count() == 0 and empty.columns == ["symbol"]


def test_publish_formats_keep_earlier_snapshots(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("A", 2.0), ("B", float("nan"))], "symbol string, score double")
    publish(df, "t", base=base)
    publish(df, "t", base=base, fmt="csv", sort_by=["symbol"])
    js = publish(df, "t", base=base, fmt="json")
    assert len(os.listdir(os.path.join(base, "t"))) == 3
    assert sorted(map(tuple, js.collect())) == [("A", 2.0), ("B", None)]
