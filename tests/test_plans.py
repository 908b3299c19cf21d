"""Plan checks: jobs stay on the JVM, and the player windows share one shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hoopline.plans import jobs

# Jobs that run Python inside tasks on purpose: co-moments with NumPy, and the
# model's tree fits driven from the driver.
PYTHON_ON_PURPOSE = {"feature_health", "train_total_model", "predict_totals", "regression_metrics",
                     "feature_importance", "importance_tiers", "ingest_odds_pages_stream"}

CHEAP = ["merge_player_box_feeds", "player_game_features", "team_game_features", "shotchart_features",
         "flatten_odds_quotes", "build_games_table", "link_odds_to_games", "global_rolling",
         "training_table", "betting_features", "advanced_game_features"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHEAP)
def test_no_row_at_a_time_python(spark, sf0001, name):
    assert name not in PYTHON_ON_PURPOSE
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_player_windows_share_one_shuffle(spark, sf0001):
    """Rest and every rolling frame run over one blocked partitioning (player, block)."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.player_game_features(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    blocked = [line for line in plan.splitlines()
               if "Exchange hashpartitioning(person_id" in line and "_blk" in line]
    assert len(blocked) == 1


def test_wide_odds_agree_with_daily_table(spark, sf0001):
    wide = jobs.wide_odds(spark, sf0001)
    daily = jobs.daily_odds_table(spark, sf0001)
    col = "full-game_northstar_total"
    j = daily.join(wide.select("game_id", "game_date", F.col(f"`{col}`").alias("w")),
                   ["game_id", "game_date"], "full")
    assert j.filter(~F.col("total").eqNullSafe(F.col("w"))).count() == 0
