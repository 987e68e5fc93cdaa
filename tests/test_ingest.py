"""Profiles and fundamentals from payloads: keep-first / keep-last, and streaming upserts
that give the batch answer for any arrival order, re-delivery and restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrorank.operators import ingest
from hydrorank.sources.tables import RAW_SCHEMAS
from tests.conftest import norm_rows

PAYLOADS = RAW_SCHEMAS["vendor_payloads"]
T0 = dt.datetime(2025, 9, 1)


def _payloads(spark, rows):
    return spark.createDataFrame([(pid, b, T0, s, src, p) for pid, b, s, src, p in rows], PAYLOADS)


def test_keep_first_and_last_take_whole_rows(spark):
    # Made-up quote payloads for the test: the newest quote has a null price-to-book.
    rows = [(1, 1, "X", "quote_info", '{"priceToBook": 1.0, "returnOnEquity": 0.1}'),
            (2, 2, "X", "quote_info", '{"priceToBook": null, "returnOnEquity": 0.2}'),
            (3, 3, "X", "quote_info", '{"Note": "rate limited"}'),
            (4, 1, "Y", "overview", '{"PriceToBookRatio": "3"}')]
    df = _payloads(spark, rows)
    last = ingest.build_fundamentals(df, "last").collect()
    first = ingest.build_fundamentals(df, "first").collect()
    assert [(r["symbol"], r["pb"], r["roe"], r["batch_id"]) for r in last] == [("X", None, 0.2, 2)]
    assert [(r["symbol"], r["pb"], r["roe"], r["batch_id"]) for r in first] == [("X", 1.0, 0.1, 1)]


def test_sheet_rows_win_over_vendor_payloads(spark):
    manual = spark.createDataFrame([("A", "Energy", "US", None, None, None, 50.0, None, None)],
                                   RAW_SCHEMAS["manual_features"])
    rows = [(1, 2, "A", "overview", '{"Sector": "Tech", "Country": "FR"}'),
            (2, 3, "B", "quote_info", '{"sector": " Tech ", "country": "fr"}'),
            (3, 2, "B", "quote_info", '{"sector": "None", "country": null}'),
            (4, 4, "B", "overview", '{"Sector": "Energy", "Country": "DE"}'),
            (5, 1, "C", "overview", "")]
    got = {r["symbol"]: (r["sector"], r["country"], r["env_score"], r["origin"])
           for r in ingest.build_profiles(manual, _payloads(spark, rows)).collect()}
    assert got == {"A": ("Energy", "US", 50.0, "sheet"), "B": ("Tech", "FR", None, "vendor")}


def _land(spark, df, folder, key):
    """Write one Parquet file per batch, in shuffled batch order."""
    batches = [r[0] for r in df.select(key).distinct().collect()]
    random.Random(7).shuffle(batches)
    files = []
    for i, b in enumerate(batches):
        out = os.path.join(folder, f"part{i:03d}")
        df.where(F.col(key) == b).coalesce(1).write.parquet(out)
        files.append(out)
    return files


def test_backfill_is_idempotent(spark):
    fac = spark.createDataFrame([("A", "A_1", "US", "ANY", None, None, "1")], RAW_SCHEMAS["facilities"])
    prof = spark.createDataFrame([("A", "US"), ("B", " FR "), ("C", ""), ("D", None)], "symbol string, country string")
    once = ingest.backfill_sites(fac, prof)
    twice = ingest.backfill_sites(once, prof)
    assert sorted((r["symbol"], r["site_id"]) for r in once.collect()) == [("A", "A_1"), ("B", "B_ANY_1")]
    assert once.count() == twice.count()


def test_price_history_resumes_and_rewrites_only_new_months(spark, tmp_path):
    """Later runs without a state folder take only new files, and leave the files of other months alone."""
    from hydrorank.operators import prices
    from hydrorank.plans.ingest import close_history_merge
    day = dt.date
    landings = [[("a", day(2024, 1, 31), 1.0, 1, 1), ("a", day(2024, 2, 1), 2.0, 2, 1), ("b", day(2024, 2, 1), -1.0, 3, 1)],
                [("a", day(2024, 2, 1), 5.0, 9, 3), ("a", day(2024, 3, 1), float("nan"), 9, 3), ("a", day(2024, 3, 1), float("nan"), 9, 3)],
                [("a", day(2024, 2, 1), 4.0, 8, 2), ("b", day(2024, 2, 1), 7.0, 8, 2)]]  # an older batch that lands late
    files, all_rows = [], spark.createDataFrame([], RAW_SCHEMAS["daily_closes"])
    for rows in landings:
        landed = spark.createDataFrame([(*r, None) for r in rows], RAW_SCHEMAS["daily_closes"])
        landed.coalesce(1).write.mode("append").parquet(f"{tmp_path}/daily_closes")
        all_rows = all_rows.unionByName(landed)
        got, want = close_history_merge(spark, str(tmp_path)), prices.merge_closes(all_rows)
        assert norm_rows(got.collect(), want.columns) == norm_rows(want.collect(), want.columns)
        files.append({r.month: r.file for r in got.select(F.trunc("date", "month").alias("month"), F.input_file_name().alias("file")).collect()})
    january, february, march = (day(2024, m, 1) for m in (1, 2, 3))
    assert files[0][january] == files[2][january] and files[1][march] == files[2][march]
    assert len({f[february] for f in files}) == 3
    again = close_history_merge(spark, str(tmp_path))  # nothing new has landed
    assert set(again.inputFiles()) == set(got.inputFiles())
