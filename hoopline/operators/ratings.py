"""Team strength from results, adjusted for the opponents met."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import season_from_game_id
from hoopline.operators.reconcile import team_game_rows

_RATINGS = ("season string, team_id long, games long, mean_margin double, rating double, schedule_strength double")


def decided_games(team_games: DataFrame) -> DataFrame:
    """(season, game_id, low, high): both sides, by team id, of league games with a result."""
    sides = F.struct("team_id", "pts")
    return (team_game_rows(team_games)
            .where("substring(game_id, 1, 3) not in ('001', '204')")
            .groupBy("game_id").agg(F.count("*").alias("n"), F.count("pts").alias("known"), F.min(sides).alias("low"),
                                    F.max(sides).alias("high"))
            .where("n = 2 and known = 2 and not (low.pts = 0 and high.pts = 0)")
            .select(season_from_game_id("game_id").alias("season"), "game_id", "low", "high"))


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one season from its pairs of teams.

    The normal equations leave every connected group of teams free to shift. Their shortest
    solution has a mean of 0 in each group.
    """
    teams = np.unique(pairs["team_id"])
    own, other = np.searchsorted(teams, pairs["team_id"]), np.searchsorted(teams, pairs["opponent_id"])
    games, margins = np.zeros(len(teams)), np.zeros(len(teams))
    np.add.at(games, own, pairs["games"])
    np.add.at(margins, own, pairs["margin"])
    met = np.zeros((len(teams), len(teams)))
    met[own, other] = pairs["games"]
    rating = np.linalg.lstsq(np.diag(games) - met, margins, rcond=1e-10)[0]
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": teams, "games": games.astype(np.int64),
                         "mean_margin": margins / games, "rating": rating, "schedule_strength": met @ rating / games})


def opponent_adjusted_ratings(team_games: DataFrame) -> DataFrame:
    """Season rating of each team in points: its mean margin plus the mean rating of its opponents.

    Games are first summed up by pair of teams. A season then has one row for each two
    teams that met, however many games they played, and is solved as a whole.
    """
    games = decided_games(team_games)
    view = lambda a, b: games.select("season", F.col(f"{a}.team_id").alias("team_id"), F.col(f"{b}.team_id").alias("opponent_id"),
                                     (F.col(f"{a}.pts") - F.col(f"{b}.pts")).alias("margin"))
    pairs = (view("low", "high").union(view("high", "low")).groupBy("season", "team_id", "opponent_id")
             .agg(F.count("*").alias("games"), F.sum("margin").alias("margin")))
    return pairs.groupBy("season").applyInPandas(_solve, _RATINGS)
