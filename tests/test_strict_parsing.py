"""Values that look almost valid; all inputs are made up for the tests."""

from pyspark.sql import functions as F

from hydrorank.functions.payloads import payload_reason
from hydrorank.functions.symbols import well_formed_symbol
from hydrorank.functions.text import strip_ws, to_double
from hydrorank.operators.labels import kurtosis_z, skew_z


def _one(spark, values, column):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in rows.select("i", column("v").alias("r")).orderBy("i").collect()]


def test_symbols_end_where_the_text_ends(spark):
    assert _one(spark, ["AAPL", "AAPL\n", "BRK.B", "ABC-WS", None], well_formed_symbol) == [True, False, True, False, False]


def test_numbers_are_plain_decimals(spark):
    values = ["5", " 5.5 ", "-1e3", ".5", "5d", "2f", "0x1p3", "Infinity", "", None]
    assert _one(spark, values, to_double) == [5.0, 5.5, -1000.0, 0.5, None, None, None, None, None, None]


def test_edges_lose_every_kind_of_space(spark):
    assert _one(spark, [" a b \n"], strip_ws) == ["a b"]


def test_payloads_are_exactly_one_json_object(spark):
    values = ['{"a": 1}', "{'sector': 'X'}", '{"a":1} junk', '{"a":1}}', '{"a":1},{"b":2}', '[1]', "", '{"Note": "x"}']
    assert _one(spark, values, payload_reason) == [
        None, "malformed", "malformed", "malformed", "malformed", "malformed", "missing", "vendor_error"]


def test_symmetric_samples_have_no_skewness_score():
    assert skew_z(0.0, 100) == 0.0
    assert abs(skew_z(0.3, 100) + skew_z(-0.3, 100)) < 1e-12
    assert kurtosis_z(4.5, 200) > 2 > -2 > kurtosis_z(2.0, 200)


def test_an_object_may_repeat_a_key(spark):
    assert _one(spark, ['{"a":1,"a":2}', "{'a':1}", '{"a":1} x', '{"a":1},{"b":2}', '{"a":', '[1]'], payload_reason) == [
        None, *["malformed"] * 5]
