"""CSV deliveries with untidy headers and fields; all rows are made up for the test."""

from __future__ import annotations

from hydrorank.sources.deliveries import import_deliveries, read_delivery


def test_untidy_file(spark, tmp_path):
    path = tmp_path / "sites.csv"
    path.write_text(' weight ,extra,"symbol", country\n 5 ,x,"A,""B""\nC ",FR\n5d,,  D,\n,,"",""\n 1e400,y,D,"  "\n5.0,,D,FR\n', newline="")
    raw = read_delivery(spark, str(path), ["symbol", "country", "region", "weight"]).collect()
    assert [tuple(r) for r in raw] == [('A,"B"\nC ', "FR", None, "5"), ("  D", None, None, "5d"), (None,) * 4, ("D", "  ", None, "1e400"),
                                       ("D", "FR", None, "5.0")]
    report = {r.column_name: tuple(r)[2:] for r in import_deliveries(spark, {"facilities": str(path)}).collect()}
    assert report["symbol"] == (5, 4, 0, 3) and report["country"] == (5, 3, 0, 2)
    assert report["weight"] == (5, 4, 2, 1) and report["lat"] == (5, 0, 0, 0)


def test_loose_stress_header_and_no_records(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    path.write_text("Region , BASELINE water  Stress,country,region\nx,3.5,FR,ANY\n")
    assert [tuple(r) for r in read_delivery(spark, str(path), ["country", "region", "baseline_water_stress"]).collect()] == [("FR", "ANY", "3.5")]
    path.write_text("country,region,baseline_water_stress\n")
    assert {tuple(r)[2:] for r in import_deliveries(spark, {"stress_lookup": str(path)}).collect()} == {(0, 0, 0, 0)}
