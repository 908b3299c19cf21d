"""Starter and bench unit features from the lineup unit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.columns import div, nz

STARTERS, BENCH = "Starters", "Bench"
UNIT_METRICS = ("pts_per_tsa", "ts_pct", "ast_rate", "tov_rate", "plays_per_min", "oreb_share")


def unit_sums(units: DataFrame) -> DataFrame:
    """Per (game_id, team_id): starter and bench sums of points and minutes (missing is 0)."""
    def s(unit, c):
        return F.coalesce(F.sum(F.when(F.col("unit") == unit, F.col(c))), F.lit(0)).cast("double")

    return units.groupBy("game_id", "team_id").agg(
        s(STARTERS, "minutes").alias("starter_minutes"), s(BENCH, "minutes").alias("bench_minutes"),
        s(STARTERS, "points").alias("starter_points"), s(BENCH, "points").alias("bench_points"))


def lineup_ratios(units: DataFrame) -> DataFrame:
    sums = unit_sums(units)
    return sums.select(
        "game_id", "team_id",
        div("starter_minutes", nz("bench_minutes")).alias("starter_bench_minutes_ratio"),
        div("starter_points", nz("bench_points")).alias("starter_bench_points_ratio"))


def lineup_impact(units: DataFrame) -> DataFrame:
    """Per game mean over its teams of the starter/bench contrasts."""
    s = unit_sums(units)
    per_team = s.select(
        "game_id",
        (F.col("starter_points") - F.col("bench_points")).alias("starter_bench_points_diff"),
        div("starter_minutes", F.col("starter_minutes") + F.col("bench_minutes"))
        .alias("starter_minutes_share"),
        div("bench_points", F.col("starter_points") + F.col("bench_points")).alias("bench_points_share"),
        F.when(F.col("starter_points") > 0, F.col("bench_points") / F.col("starter_points"))
        .otherwise(F.lit(0.0)).alias("bench_to_starter"))
    return per_team.groupBy("game_id").agg(
        *[F.avg(c).alias(c) for c in ("starter_bench_points_diff", "starter_minutes_share",
                                      "bench_points_share", "bench_to_starter")])


def unit_efficiency(units: DataFrame) -> DataFrame:
    u = units.filter(F.col("unit").isin(STARTERS, BENCH))
    tsa = F.col("field_goals_attempted") + 0.44 * F.col("free_throws_attempted")
    plays = tsa + F.col("turnovers")
    return u.withColumns({
        "pts_per_tsa": div("points", tsa),
        "ts_pct": div("points", 2 * tsa),
        "ast_rate": div("assists", plays),
        "tov_rate": div("turnovers", plays),
        "plays_per_min": div(plays, "minutes"),
        "oreb_share": div("rebounds_offensive",
                          F.col("rebounds_offensive") + F.col("rebounds_defensive")),
    })


def between_team_diff(units: DataFrame) -> DataFrame:
    """Starter minus bench per team, then higher team id minus lower within a game."""
    eff = unit_efficiency(units)

    def unit_value(unit, m):
        return F.max(F.when(F.col("unit") == unit, F.col(m)))

    per_team = eff.groupBy("game_id", "team_id").agg(
        *[(unit_value(STARTERS, m) - unit_value(BENCH, m)).alias(f"d_{m}") for m in UNIT_METRICS])
    w = Window.partitionBy("game_id").orderBy("team_id")
    n = F.count("*").over(Window.partitionBy("game_id"))
    diffs = per_team.select(
        "game_id", F.row_number().over(w).alias("_rn"), n.alias("_n"),
        *[F.when(n == 2, F.col(f"d_{m}") - F.lag(f"d_{m}").over(w)).alias(f"{m}_diff")
          for m in UNIT_METRICS])
    keep = F.col("_rn") == F.when(F.col("_n") == 2, F.lit(2)).otherwise(F.lit(1))
    return diffs.filter(keep).drop("_rn", "_n")
