"""Team-game factors, ratings, form and records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.columns import div, flag, nz, season_from_game_id
from hoopline.operators.reconcile import TEAM_STATS, opponent_abbr, side_of, team_game_rows
from hoopline.operators.windows import OrderedBlocks, blocked_rolling


def _tsa() -> Column:
    return F.col("fga") + 0.44 * F.col("fta")


def _plays() -> Column:
    return _tsa() + F.col("tov")


def team_four_factors(team_games: DataFrame, rows_ready: bool = False) -> DataFrame:
    """The feature table's four factors and pace; inputs zero-filled first.

    Pace halves one team's possessions (``48*(plays - oreb)/(2*min/5)``) and OREB%
    uses the team's own defensive rebounds, as the feature table defines them;
    ``opponent_four_factors`` has the conventional forms.
    """
    rows = team_games if rows_ready else team_game_rows(team_games)
    return _four_factor_cols(rows)


def _four_factor_cols(rows: DataFrame) -> DataFrame:
    f = {c: F.coalesce(F.col(c), F.lit(0)) for c in TEAM_STATS}
    tsa = f["fga"] + 0.44 * f["fta"]
    plays = tsa + f["tov"]
    return rows.withColumns({
        "ts_pct": div(f["pts"], 2 * nz(tsa)),
        "efg_pct": div(f["fgm"] + 0.5 * f["fg3m"], nz(f["fga"])),
        "tov_pct": div(f["tov"], nz(plays)),
        "oreb_pct": div(f["oreb"], nz(f["oreb"] + f["dreb"])),
        "ft_rate": div(f["ftm"], nz(f["fga"])),
        "pace": div(48 * (plays - f["oreb"]), nz(2 * f["min"] / 5)),
    })


def team_ratings(team_games: DataFrame, opponent: bool = False, rows_ready: bool = False) -> DataFrame:
    """Offensive, defensive and net rating and assist, turnover and rebound rates.

    As the feature table defines it, defensive rating repeats offensive rating, so net is 0;
    ``opponent=True`` takes the other team's points in the same game instead.
    """
    rows = team_games if rows_ready else team_game_rows(team_games)
    f = {c: F.coalesce(F.col(c), F.lit(0)) for c in TEAM_STATS}
    poss = f["fga"] + 0.44 * f["fta"] + f["tov"] - f["oreb"]
    plays = f["fga"] + 0.44 * f["fta"] + f["tov"]
    off = div(100 * f["pts"], nz(poss))
    if opponent:
        game = Window.partitionBy("game_id")
        opp_pts = F.sum(f["pts"]).over(game) - f["pts"]
        n = F.count("*").over(game)
        defensive = F.when(n > 1, div(100 * opp_pts, nz(poss)))
    else:
        defensive = off
    out = rows.withColumns({"off_rating": off, "def_rating": defensive})
    return out.withColumns({
        "net_rating": F.col("off_rating") - F.col("def_rating"),
        "ast_rate": div(f["ast"], nz(plays)),
        "tov_rate": div(f["tov"], nz(plays)),
        "oreb_rate": div(f["oreb"], nz(f["oreb"] + f["dreb"])),
        "dreb_rate": div(f["dreb"], nz(f["oreb"] + f["dreb"])),
    })


def with_opponent(rows: DataFrame, cols: list[str], prefix: str = "opp_") -> DataFrame:
    """The other team's values of ``cols`` in the same game (null with one side).

    A game has at most two team rows: the first (by team id) reads the next row,
    the second the previous one.
    """
    ordered = Window.partitionBy("game_id").orderBy("team_id")
    n = F.count("*").over(Window.partitionBy("game_id"))
    first = F.row_number().over(ordered) == 1
    return rows.withColumns({
        f"{prefix}{c}": F.when(n == 2, F.when(first, F.lead(c).over(ordered))
                               .otherwise(F.lag(c).over(ordered)))
        for c in cols
    })


def opponent_four_factors(team_games: DataFrame) -> DataFrame:
    """Conventional four factors, OREB% against the opponent's defensive rebounds."""
    rows = with_opponent(team_game_rows(team_games), ["dreb"])
    tsa = _tsa()
    poss = tsa + F.col("tov") - F.col("oreb")
    return rows.withColumns({
        "efg_pct": div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"),
        "tov_pct": div("tov", tsa + F.col("tov")),
        "oreb_pct": div("oreb", F.col("oreb") + F.col("opp_dreb")),
        "fta_rate": div("fta", "fga"),
        "pace": div(poss, F.col("min") / 48.0),
        "ts_pct": div("pts", 2 * tsa),
    })


TEAM_ROLL_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "fg_pct", "fg3_pct", "ft_pct",
                   "ts_pct", "efg_pct", "pace")


def team_rate_columns(rows: DataFrame) -> DataFrame:
    """Shooting rates on team rows (zero divisors null); pace comes from the four factors."""
    return rows.withColumns({
        "fg_pct": div("fgm", "fga"),
        "fg3_pct": div("fg3m", "fg3a"),
        "ft_pct": div("ftm", "fta"),
    })


def team_rolling(rows: DataFrame, prior_only: bool = False, stats=TEAM_ROLL_STATS,
                 windows=(3, 5, 10), by_date: bool = False) -> DataFrame:
    """Rolling mean and deviation per team in game id order, or by date; nulls become 0.

    Teams are few, so the frames run over ordered blocks rather than one task per
    team. Buckets are dates, or game id prefixes (season and first digits), which
    follow the order.
    """
    keyed = rows.withColumn("_bucket", F.try_to_date("game_date") if by_date else F.substring("game_id", 1, 7))
    out = blocked_rolling(keyed, ["team_id"], ["_bucket", "game_id"], ["team_id", "_bucket"], stats, windows,
                          prior_only=prior_only, with_std=True, fill_zero=True)
    return out.drop("_bucket")


def team_game_dates(rows: DataFrame) -> DataFrame:
    return rows.withColumn("game_date", F.try_to_date("game_date"))


def team_form(rows: DataFrame, windows=(5, 10), prior_only: bool = False) -> DataFrame:
    """Rolling win rate, point difference, points and ratings per team (date order)."""
    r = rows.withColumn("_win", flag(F.col("wl") == "W").cast("double"))
    blocks = OrderedBlocks(r, ["team_id"], ["game_date", "game_id"], ["team_id", "game_date"],
                           max(windows))
    cols = {}
    for n in windows:
        w = blocks.window(*((-n, -1) if prior_only else (1 - n, 0)))
        cols[f"win_pct_{n}"] = F.avg("_win").over(w)
        cols[f"point_diff_{n}"] = F.avg("plus_minus").over(w)
        cols[f"pts_{n}"] = F.avg("pts").over(w)
        cols[f"off_rating_{n}"] = F.avg("off_rating").over(w)
        cols[f"def_rating_{n}"] = F.avg("def_rating").over(w)
    out = blocks.rows.withColumns(cols)
    out = out.withColumns({f"net_rating_{n}": F.col(f"off_rating_{n}") - F.col(f"def_rating_{n}")
                           for n in windows})
    return blocks.finish(out).drop("_win")


def team_opponent_rest(rows: DataFrame) -> DataFrame:
    """Rest days and back-to-back flag for the team and for its opponent."""
    blocks = OrderedBlocks(rows, ["team_id"], ["game_date", "game_id"], ["team_id", "game_date"], 1)
    prev = F.lag("game_date").over(blocks.window())
    rested = blocks.finish(blocks.rows.withColumn("rest_days", F.datediff("game_date", prev)
                                                  .cast("int")))
    rested = rested.withColumn("back_to_back", flag(F.col("rest_days") == 1))
    out = with_opponent(rested, ["rest_days", "back_to_back"])
    return out.withColumn("rest_advantage", (F.col("rest_days") - F.col("opp_rest_days")).cast("int"))


def head_to_head(rows: DataFrame) -> DataFrame:
    """Win rate and mean margin per team and opponent over all games (future ones too)."""
    r = rows.filter(F.col("plus_minus").isNotNull()).withColumn("opponent", opponent_abbr())
    return r.groupBy("team_id", "opponent").agg(
        F.count("*").alias("games"),
        F.avg(flag(F.col("wl") == "W")).alias("h2h_win_pct"),
        F.avg("plus_minus").alias("h2h_point_diff"))


def venue_win_pct(rows: DataFrame) -> DataFrame:
    """Win rate per team at home and away."""
    r = rows.filter(F.col("plus_minus").isNotNull() & F.col("wl").isNotNull())
    r = r.withColumn("is_home", F.when(side_of() == "home", 1).when(side_of() == "away", 0)
                     .cast("int"))
    return r.groupBy("team_id", "is_home").agg(
        F.count("*").alias("games"), F.avg(flag(F.col("wl") == "W")).alias("win_pct"))


GLOBAL_ROLL_STATS = ("pts", "fga", "fg3a", "fta", "reb", "ast", "tov")


def global_rolling(team_games: DataFrame, stats=GLOBAL_ROLL_STATS, windows=(3, 5)) -> DataFrame:
    """Rolling mean of team columns over the whole table in one order, teams mixed.

    Rows are one per (game_id, team_id), chosen as in ``team_game_rows``.

    The roll has no partition at all; the single order is cut
    into blocks with overlap so it still runs as many tasks.
    """
    rows = team_game_rows(team_games).withColumn("_date", F.try_to_date("game_date"))
    out = blocked_rolling(rows, [], ["_date", "game_id", "team_id"], ["_date"], stats, windows,
                          with_std=False)
    return out.drop("_date")


BOX_TOTALS = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf")
HUSTLE_TOTALS = ("deflections", "contested_shots", "charges_drawn", "loose_balls_recovered")


def team_season_totals(team_games: DataFrame, merged_box: DataFrame) -> DataFrame:
    """Season table per team: games, wins, box totals and rates, and its players' hustle totals.

    A player counts for the team of each game. A team found on one side only has nulls on the other.
    """
    keys = ["season", "team_id"]
    season = season_from_game_id("game_id").alias("season")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    games = (team_game_rows(team_games).select(season, "*").groupBy(*keys)
             .agg(F.count("pts").alias("gp"), F.count_if(F.col("wl") == "W").alias("w"), F.count_if(F.col("wl") == "L").alias("l"),
                  *[total(c) for c in BOX_TOTALS])
             .withColumns({"fg_pct": div("fgm", "fga"), "fg3_pct": div("fg3m", "fg3a"), "ft_pct": div("ftm", "fta")}))
    hustle = merged_box.select(season, "team_id", *HUSTLE_TOTALS).groupBy(*keys).agg(*[total(c) for c in HUSTLE_TOTALS])
    return games.join(hustle, keys, "full")
