"""Column expressions on hand-built rows: country codes, symbol rules, payloads, numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from hydrorank.functions.country import normalize_country
from hydrorank.functions.payloads import payload_reason, profile_country, profile_sector, quote_number
from hydrorank.functions.symbols import well_formed_symbol
from hydrorank.functions.text import to_double


def test_country_codes(spark):
    rows = [(" usa ",), ("United Kingdom",), ("uk",), ("Bermuda",), (None,), ("côte d'ivoire",), ("\tfrance\n",), ("",)]
    df = spark.createDataFrame(rows, "c string")
    got = [tuple(r) for r in df.select(normalize_country("c"), normalize_country("c", strict=True)).collect()]
    assert got == [("US", "US"), ("GB", "GB"), ("UK", "GB"), ("BE", None), ("", None), ("CI", "CI"),
                   ("FR", "FR"), ("", None)]


def test_symbol_rules(spark):
    cases = {"ABC": True, "ABC.B": True, "ABC-B": True, "ABC-P-J": False, "ABC-u": False, "ABC-WS": False,
             "-ABC": False, " ABC": False, "ABCDEFGHIJKLM": False, "ABC/D": False, "^ABC": False, "": False,
             "abc.wt": False, "X.PRA": False, "ABCDEFGHIJKL": True}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["ok"] for r in df.select("s", well_formed_symbol("s").alias("ok")).collect()}
    assert got == cases


def test_payload_reasons_and_fields(spark):
    # Made-up vendor payloads for the test.
    rows = [
        (None,), ("  ",), ("{}",), ('{"Note": "request limit reached"}',), ('{"Error Message": "bad"}',),
        ('{"Symbol": "AB", "Sec',), ('[1, 2]',),
        ('{"Symbol": "AB", "Sector": " ENERGY ", "Country": "None", "PriceToBookRatio": "2.5"}',),
        ('{"symbol": "AB", "sector": "Energy", "country": "usa", "priceToBook": "Infinity", '
         '"returnOnEquity": 0.12, "profitMargins": "n/a"}',),
    ]
    df = spark.createDataFrame(rows, "p string")
    got = df.select(payload_reason("p").alias("r"), profile_sector("p").alias("s"), profile_country("p").alias("c"),
                    quote_number("p", "priceToBook").alias("pb"), quote_number("p", "returnOnEquity").alias("roe"),
                    quote_number("p", "profitMargins").alias("pm")).collect()
    assert [r["r"] for r in got] == ["missing", "missing", None, "vendor_error", "vendor_error", "malformed",
                                     "malformed", None, None]
    assert (got[7]["s"], got[7]["c"]) == ("ENERGY", None)
    assert (got[8]["s"], got[8]["c"], got[8]["pb"], got[8]["roe"], got[8]["pm"]) == ("Energy", "USA", None, 0.12, None)


def test_numbers(spark):
    df = spark.createDataFrame([("2",), (" 3.5 ",), ("x",), ("",), (None,), ("NaN",), ("-Infinity",)], "t string")
    assert [r[0] for r in df.select(to_double("t")).collect()] == [2.0, 3.5, None, None, None, None, None]
