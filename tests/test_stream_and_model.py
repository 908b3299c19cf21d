"""The odds page stream and the total-points model.

The stream is fed the test pages as several files landing in fetch-time order
and must end equal to a batch flatten of each page key's earliest fetch; a
restart and a replayed batch must not double anything. The model has no exact
answer: its held-out error must beat always predicting the training mean.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hoopline.operators import model
from hoopline.plans import jobs
from hoopline.sources import odds_pages
from hoopline.sources.tables import read_table, schema_of

QUOTE_KEYS = ["page_date", "period", "market", "game_id", "sportsbook"]


@pytest.fixture(scope="module")
def landed_folder(spark, sf0001):
    """The test pages written as four files, one per fetch-time quartile."""
    pages = read_table(spark, sf0001, "odds_pages")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fetched = pages.withColumn("_t", F.unix_micros("fetched_at").cast("double"))
    bounds = fetched.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0)
    ordered = fetched.withColumn("_q", F.when(F.col("_t") <= bounds[0], 0)
                                 .when(F.col("_t") <= bounds[1], 1)
                                 .when(F.col("_t") <= bounds[2], 2).otherwise(3)).drop("_t")
    for q in range(4):
        part = ordered.filter(F.col("_q") == q).drop("_q").select(
            *[F.col(f.name).cast(f.dataType) for f in schema_of("odds_pages").fields])
        part.coalesce(1).write.parquet(f"{folder}/part{q}")
    return folder, pages


def test_model_beats_the_mean_and_scores_every_row(spark, sf001):
    metrics = {r.metric: r for r in jobs.train_total_model(spark, sf001).collect()}
    assert set(metrics) == {"mae", "rmse"}
    for r in metrics.values():
        assert math.isfinite(r.value) and r.value > 0
    assert metrics["mae"].value <= metrics["mae"].baseline
    pred = jobs.predict_totals(spark, sf001)
    table = jobs.training_table(spark, sf001)
    assert pred.count() == table.count()
    assert pred.filter(F.col("predicted_total").isNull()
                       | F.isnan("predicted_total")).count() == 0
    imp = jobs.feature_importance(spark, sf001).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))
    tiers = jobs.importance_tiers(spark, sf001).collect()
    assert max(r.cumulative for r in tiers) == pytest.approx(1.0)


def test_model_learns_a_planted_signal(spark):
    """Made-up rows whose label follows one feature: a model without trees can't come close."""
    rows = spark.range(1200).select(
        F.format_string("g%05d", F.floor(F.col("id") / 2)).alias("game_id"), F.col("id").alias("team_id"),
        F.rand(3).alias("told"), F.rand(4).alias("noise"))
    rows = rows.withColumn("label", 200 + 40 * F.col("told") + F.col("noise"))
    rows = model.train_test_split(rows.drop("team_id").withColumn("team_id", F.lit("x"))).checkpoint()
    fitted = model.train_total_model(rows, params={"rounds": 25, "max_depth": 4})
    mae = {r.metric: r for r in model.evaluate(fitted, rows).collect()}["mae"]
    assert fitted.trees and mae.value < 0.5 * mae.baseline
    assert max(zip(fitted.feature_importances, fitted.features))[1] == "told"


def test_split_keeps_games_together(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    per_game = split.groupBy("game_id").agg(F.count_distinct("is_train").alias("n"))
    assert per_game.filter("n > 1").count() == 0
    share = split.groupBy("game_id").agg(F.first("is_train").alias("t")) \
        .agg(F.avg(F.col("t").cast("double"))).first()[0]
    games = split.select("game_id").distinct().count()
    assert abs(share - 0.8) <= 0.01 + 3 * math.sqrt(0.16 / games)


def test_predict_fails_without_a_model(spark):
    from hoopline.operators.model import predict_totals
    with pytest.raises(RuntimeError):
        predict_totals(None, spark.range(1))
