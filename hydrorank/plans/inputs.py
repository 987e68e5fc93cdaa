"""Shared derived tables of one job run, built lazily from a folder of raw tables.

Each derived table is built once per ``Inputs`` and reused by every consumer.
The per-security tables (universe, profiles, fundamentals, symbol map,
forward returns, water features) are checkpointed to the shared checkpoint
folder when first built: they are small next to their inputs (the price
history above all), later stages read them instead of recomputing the
scans, and the cut lineage means a lost executor only recomputes from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hydrorank.operators import exposure, ingest, prices, universe
from hydrorank.sources.tables import read_raw


_SHARED: dict[tuple, "Inputs"] = {}


def _fingerprint(root: str) -> tuple:
    """Sizes and modification times of the raw tables under ``root`` (changes when data lands)."""
    import os
    from hydrorank.sources.tables import RAW_SCHEMAS, table_path
    marks = []
    for name in sorted(RAW_SCHEMAS):
        path = table_path(root, name)
        if "://" in path or not os.path.exists(path):
            marks.append((name, None))
            continue
        files = [path] if os.path.isfile(path) else [
            os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if not f.startswith((".", "_"))]
        marks.append((name, tuple(sorted((os.path.getsize(f), os.stat(f).st_mtime_ns) for f in files))))
    return tuple(marks)


class Inputs:
    """Raw tables under ``root`` and the standard tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> "Inputs":
        """The derived tables of ``root`` for this Spark application, reused by every job
        of the run while the raw files are unchanged (a new landing starts afresh)."""
        key = (spark.sparkContext.applicationId, root, _fingerprint(root))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, root)
        return _SHARED[key]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        from hydrorank.functions.ranks import _ensure_checkpoint_dir
        _ensure_checkpoint_dir(df)
        return df.checkpoint(eager=True)

    @cached_property
    def universe(self) -> DataFrame:
        return self._keep(universe.build_universe(self.raw("listings"), self.raw("ticker_registry")))

    @cached_property
    def universe_symbols(self) -> DataFrame:
        return self._keep(self.universe.select("symbol").distinct())

    @cached_property
    def payloads(self) -> DataFrame:
        """Landed payloads parsed once (reason, sector, country, numeric quote fields)."""
        from hydrorank.functions.payloads import parse_payloads
        return self._keep(parse_payloads(self.raw("vendor_payloads")))

    @cached_property
    def profiles(self) -> DataFrame:
        return self._keep(ingest.build_profiles(self.raw("manual_features"), self.payloads))

    @cached_property
    def fundamentals(self) -> DataFrame:
        return self._keep(ingest.build_fundamentals(self.payloads, keep="last"))

    @cached_property
    def sites(self) -> DataFrame:
        return exposure.site_stress(self.raw("facilities"), self.raw("stress_lookup"))

    @cached_property
    def facility_stress(self) -> DataFrame:
        return exposure.facility_water_stress(self.sites)

    @cached_property
    def merged_closes(self) -> DataFrame:
        return prices.merge_closes(self.raw("daily_closes"))

    @cached_property
    def symbol_map(self) -> DataFrame:
        return self._keep(prices.resolve_vendor_symbols(self.universe_symbols,
                                                        prices.priced_symbols(self.raw("daily_closes"))))

    @cached_property
    def forward_returns(self) -> DataFrame:
        latest = prices.latest_return(prices.forward_returns(self.merged_closes))
        return self._keep(prices.returns_for_symbols(self.universe_symbols, self.symbol_map, latest))

    @cached_property
    def water_features(self) -> DataFrame:
        from hydrorank.operators.features import water_features
        return self._keep(water_features(self.universe_symbols, self.profiles, self.facility_stress,
                                         self.raw("sector_vulnerability")))

    @cached_property
    def label_fit(self):
        from hydrorank.operators import labels
        rows = labels.regression_rows(self.forward_returns, self.profiles, self.fundamentals)
        return labels.OlsFit(self._keep(rows))

    @cached_property
    def labels(self) -> DataFrame:
        """Residual labels with the sector the regression used."""
        return self._keep(self.label_fit.residuals().select("symbol", "sector", "target"))

    @cached_property
    def model_features(self) -> DataFrame:
        from hydrorank.operators.features import model_features
        return self._keep(model_features(self.water_features, self.labels, self.fundamentals))
