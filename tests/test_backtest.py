"""Season backtest: nothing later reaches a prediction, and the report counts games as worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hoopline.operators import backtest


def test_later_seasons_leave_earlier_predictions_alone(spark, tmp_path):
    """Made-up games whose total follows one feature; the last season is then changed."""
    rows = spark.range(600).select(
        F.format_string("002%02d%05d", 18 + F.floor(F.col("id") / 200), F.floor(F.col("id") / 2)).alias("game_id"),
        F.col("id").alias("team_id"), F.rand(3).alias("told")).withColumn("label", 200 + 40 * F.col("told"))
    rows = rows.withColumn("label", F.expr("first(label) over (partition by game_id order by team_id)")).checkpoint()
    totals = rows.groupBy("game_id").agg(F.lit(210.0).alias("book_total"))
    params = {"rounds": 8, "max_depth": 3, "learning_rate": 0.3}

    def predicted(table, name):
        got = backtest.season_predictions(table, totals, f"{tmp_path}/{name}", params).collect()
        return {(r.season, r.game_id): r for r in got}

    before = predicted(rows, "before")
    last = F.col("game_id").startswith("00220")
    after = predicted(rows.withColumn("label", F.when(last, 900.0).otherwise(F.col("label")))
                      .withColumn("told", F.when(last, 50.0).otherwise(F.col("told"))), "after")
    assert {s for s, _ in before} == {"2019-20", "2020-21"} and len(before) == 200
    assert all(after[k] == r for k, r in before.items() if k[0] == "2019-20")
    assert {r.n_train_games for k, r in before.items() if k[0] == "2020-21"} == {200}
    gain = [abs(r.baseline - r.label) - abs(r.prediction - r.label) for r in before.values()]
    assert sum(gain) > 0


def test_report_by_hand(spark):
    games = spark.createDataFrame([
        ("a", 200.0, 210.0, 205.0, 9, 190.0, "s"),   # other side of the book's total
        ("b", 220.0, 215.0, 205.0, 9, 190.0, "s"),   # same side
        ("c", 205.0, 215.0, 205.0, 9, 190.0, "s"),   # ended on the total
        ("d", 200.0, 200.0, None, 9, 190.0, "s"),    # no total
        ("e", 200.0, 201.0, None, 9, 190.0, "t")], backtest.PREDICTIONS)
    s, t = sorted(backtest.season_report(games).collect(), key=lambda r: r.season)
    assert (s.n_train_games, s.n_games, s.mae, s.baseline_mae) == (9, 4, 6.25, 16.25)
    assert s.book_mae == pytest.approx(20 / 3) and s.hit_rate == 0.5
    assert t.book_mae is None and t.hit_rate is None


def test_one_season_has_nothing_to_learn_from(spark, tmp_path):
    rows = spark.createDataFrame([("0021800001", 1, 0.5, 200.0)], "game_id string, team_id long, told double, label double")
    totals = rows.select("game_id", F.lit(1.0).alias("book_total"))
    assert backtest.season_report(backtest.season_predictions(rows, totals, f"{tmp_path}/p")).collect() == []
