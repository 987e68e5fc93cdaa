"""The scheduled end-to-end refresh: ingest, rebuild, retrain, score, publish, report."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from hydrorank.plans import composite, ingest, labels, models, prices, proxy, universe, water


def daily_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run every stage in dependency order and report rows and seconds per stage.

    Landed payload and price files are ingested incrementally (``state`` keeps
    the stream checkpoints between runs); each stage publishes its table as a
    new snapshot, so readers switch to the refreshed tables only when the
    stage has finished.
    """
    steps = [
        ("profiles", lambda: ingest.profile_ingest(spark, root, state and f"{state}/profiles")),
        ("fundamentals", lambda: ingest.fundamentals_ingest(spark, root, state and f"{state}/fundamentals")),
        ("price_history", lambda: ingest.close_stream_merge(spark, root, state and f"{state}/closes")),
        ("payload_quarantine", lambda: ingest.payload_quarantine(spark, root)),
        ("universe", lambda: universe.universe_build(spark, root)),
        ("symbol_map", lambda: prices.vendor_symbol_resolution(spark, root)),
        ("forward_returns", lambda: prices.forward_returns_build(spark, root)),
        ("water_features", lambda: water.water_feature_build(spark, root)),
        ("labels", lambda: labels.residual_label_build(spark, root)),
        ("model_features", lambda: models.model_feature_build(spark, root)),
        ("cv_metrics", lambda: models.return_model_training(spark, root)),
        ("scores", lambda: models.score_prediction(spark, root)),
        ("leaderboard", lambda: models.leaderboard_publish(spark, root)),
        ("backtest_quintiles", lambda: models.quintile_backtest(spark, root)),
        ("composite_ranking", lambda: composite.composite_score_ranking(spark, root)),
        ("proxy_holdout_metrics", lambda: proxy.proxy_model_training(spark, root)),
        ("proxy_scores", lambda: proxy.proxy_score_prediction(spark, root)),
    ]
    report = []
    for name, run in steps:
        t = time.time()
        n = run().count()
        report.append((name, int(n), round(time.time() - t, 3)))
    return spark.createDataFrame(report, "step string, rows bigint, seconds double")
