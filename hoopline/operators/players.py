"""Player-game metrics, matchup totals, season totals, rest and rolling form."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.columns import div, nz, parse_minutes, season_from_game_id, z
from hoopline.operators.windows import OrderedBlocks, rolling_exprs

KEYS = ["game_id", "person_id", "team_id"]


def game_score(box: DataFrame) -> DataFrame:
    """Hollinger game score; a null input gives 0, as the feature table zero-fills after."""
    c = F.col
    score = (c("pts") + 0.4 * c("fgm") - 0.7 * c("fga") - 0.4 * (c("fta") - c("ftm"))
             + 0.7 * c("oreb") + 0.3 * c("dreb") + c("stl") + 0.7 * c("ast") + 0.7 * c("blk")
             - 0.4 * c("pf") - c("tov"))
    return box.withColumn("game_score", F.coalesce(score.cast("double"), F.lit(0.0)))


def tsa(fga: str = "fga", fta: str = "fta") -> Column:
    return F.col(fga) + 0.44 * F.col(fta)


def player_efficiency(box: DataFrame) -> DataFrame:
    """True shooting, effective field goal, usage, assist-turnover and points per possession."""
    plays = tsa() + F.col("tov")
    return box.withColumns({
        "ts_pct": div("pts", 2 * tsa()),
        "efg_pct": div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"),
        "usg": div(100 * plays, "possessions"),
        "ast_tov": div("ast", nz("tov")),
        "pts_per_poss": div("pts", "possessions"),
    })


def player_impact(box: DataFrame) -> DataFrame:
    """Efficiency and defensive activity per minute, usage share of team plays, impact."""
    plays = tsa() + F.col("tov")
    team = Window.partitionBy("game_id", "team_id")
    team_plays = F.sum(z("fga") + 0.44 * z("fta") + z("tov")).over(team)
    return box.withColumns({
        "team_possessions": team_plays,
        "efficiency": div(F.col("pts") + F.col("reb") + F.col("ast") + F.col("stl") + F.col("blk")
                          - F.col("tov"), "minutes"),
        "usage": div(plays, team_plays),
        "impact": F.col("plus_minus") * F.col("minutes") / 48.0,
        "ts_pct": div("pts", 2 * tsa()),
        "defensive": div(F.col("stl") + F.col("blk") + F.col("dreb"), "minutes"),
    })


MATCHUP_SUMS = ("partial_possessions", "switches_on", "player_points", "team_points",
                "matchup_assists", "matchup_potential_assists", "matchup_field_goals_made",
                "matchup_field_goals_attempted", "matchup_three_pointers_made",
                "matchup_three_pointers_attempted", "matchup_blocks", "help_blocks",
                "matchup_turnovers", "shooting_fouls")
MATCHUP_RATIOS = ("fg_pct", "fg3_pct", "ast_ratio", "points_per_possession",
                  "blocks_per_possession", "turnovers_per_possession", "fouls_per_possession")


def _ratio(n: str, d: str) -> Column:
    return F.when(F.col(d) > 0, F.col(n) / F.col(d)).otherwise(F.lit(0.0))


def matchup_totals(matchups: DataFrame) -> DataFrame:
    """Fifteen sums and seven ratios per (game_id, off_player_id); every row counts."""
    sums = [F.coalesce(F.sum(parse_minutes("matchup_min")), F.lit(0.0)).alias("matchup_minutes")]
    for c in MATCHUP_SUMS:
        zero = F.lit(0.0) if c == "partial_possessions" else F.lit(0).cast("bigint")
        sums.append(F.coalesce(F.sum(c), zero).alias(c))
    agg = matchups.groupBy("game_id", "off_player_id").agg(*sums)
    return agg.withColumns({
        "fg_pct": _ratio("matchup_field_goals_made", "matchup_field_goals_attempted"),
        "fg3_pct": _ratio("matchup_three_pointers_made", "matchup_three_pointers_attempted"),
        "ast_ratio": _ratio("matchup_assists", "matchup_potential_assists"),
        "points_per_possession": _ratio("player_points", "partial_possessions"),
        "blocks_per_possession": _ratio("matchup_blocks", "partial_possessions"),
        "turnovers_per_possession": _ratio("matchup_turnovers", "partial_possessions"),
        "fouls_per_possession": _ratio("shooting_fouls", "partial_possessions"),
    })


def attach_matchups(players: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join matchup totals onto player rows, zero-filling players without matchups."""
    t = totals.withColumnRenamed("off_player_id", "person_id")
    cols = [c for c in t.columns if c not in ("game_id", "person_id")]
    # A player on both sides of a trade in one game would repeat; matchups carry no
    # team, so they attach on game and player.
    joined = players.join(t, ["game_id", "person_id"], "left")
    fills = {}
    for c in cols:
        dtype = dict(t.dtypes)[c]
        fills[c] = F.coalesce(F.col(c), F.lit(0).cast(dtype))
    return joined.withColumns(fills)


SEASON_SUMS = ("pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta")


def season_totals(players: DataFrame) -> DataFrame:
    """Season totals per (season, team_id, person_id) of merged player-game rows."""
    return (
        players.withColumn("season", season_from_game_id("game_id"))
        .groupBy("season", "team_id", "person_id")
        .agg(F.count_if(F.col("minutes") > 0).alias("gp"),
             F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("min"),
             *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in SEASON_SUMS])
    )


def players_to_team(players: DataFrame) -> DataFrame:
    """Team box-score sums from player rows, shooting rates, mean player efficiency and usage."""
    impact = player_impact(players)
    played = F.col("minutes") > 0
    sums = [F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("min")]
    sums += [F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c)
             for c in ("pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a",
                       "ftm", "fta", "oreb")]
    agg = impact.groupBy("game_id", "team_id").agg(
        *sums,
        F.avg(F.when(played, F.col("efficiency"))).alias("player_eff"),
        F.avg(F.when(played, F.col("usage"))).alias("usg_pct"),
    )
    return agg.withColumns({
        "team_fg_pct": div("fgm", "fga"),
        "team_3p_pct": div("fg3m", "fg3a"),
        "team_ft_pct": div("ftm", "fta"),
        "team_ts_pct": div("pts", 2 * tsa()),
        "team_efg_pct": div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"),
        "team_ortg": div(100 * F.col("pts"), tsa() + F.col("tov") - F.col("oreb")),
    })


def rest_category(days: Column) -> Column:
    """The feature table's rest labels (one above the rest days: a back-to-back is '2')."""
    return (F.when(days < 0, F.lit("0")).when(days == 0, F.lit("1")).when(days == 1, F.lit("2"))
            .when(days == 2, F.lit("3")).when(days >= 3, F.lit("4+")))


def player_rest(rows: DataFrame, entity: str = "person_id") -> DataFrame:
    """Days since the previous game of the same player, back-to-back flag and category."""
    return player_form(rows, entity=entity, stats=(), windows=())


PLAYER_ROLL_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "minutes", "fg_pct", "fg3_pct",
                     "ft_pct", "ts_pct", "efg_pct")
ROLL_WINDOWS = (3, 5, 10)


def player_rate_columns(rows: DataFrame) -> DataFrame:
    """Shooting rates the rolling step reads, computed from the counts."""
    return rows.withColumns({
        "fg_pct": div("fgm", "fga"),
        "fg3_pct": div("fg3m", "fg3a"),
        "ft_pct": div("ftm", "fta"),
        "ts_pct": div("pts", 2 * tsa()),
        "efg_pct": div(F.col("fgm") + 0.5 * F.col("fg3m"), "fga"),
    })


def player_rolling(rows: DataFrame, prior_only: bool = False,
                   stats=PLAYER_ROLL_STATS, windows=ROLL_WINDOWS) -> DataFrame:
    """Rolling mean and sample deviation of each stat over the last N games of a player."""
    return player_form(rows, prior_only=prior_only, stats=stats, windows=windows, rest=False)


def player_form(rows: DataFrame, prior_only: bool = False, stats=PLAYER_ROLL_STATS,
                windows=ROLL_WINDOWS, rest: bool = True, entity: str = "person_id",
                block_rows: int = 100_000) -> DataFrame:
    """Rest days and rolling form per player, in date then game order.

    The windows run over ordered blocks of at most ``block_rows`` of one player's
    games, each carrying the previous block's last games, so a player holding a
    large share of the rows is split across tasks; results equal one window over
    the player's whole history. Rest and every rolling frame share one blocked
    partitioning, so the rows are shuffled once for all of them.
    """
    lookback = max([1, *windows])
    blocks = OrderedBlocks(rows, [entity], ["game_date", "game_id"], [entity, "game_date"],
                           lookback, block_rows, broadcast_offsets=False)
    cols = rolling_exprs(stats, windows, blocks.window, prior_only, True)
    out = blocks.rows.withColumns(cols) if cols else blocks.rows
    if rest:
        prev = F.lag("game_date").over(blocks.window())
        out = out.withColumn("days_rest", F.datediff("game_date", prev).cast("int"))
        out = out.withColumns({
            "is_back_to_back": F.when(F.col("days_rest") == 1, 1).otherwise(0).cast("int"),
            "rest_category": rest_category(F.col("days_rest"))})
    return blocks.finish(out)


def clutch_columns(clutch: DataFrame) -> DataFrame:
    """Clutch season totals renamed with a ``clutch_`` prefix before any join."""
    return clutch.select(
        "season", "team_id",
        *[F.col(c).alias(f"clutch_{c}") for c in ("gp", "w", "l", "w_pct", "pts", "plus_minus")]
    ).dropDuplicates(["season", "team_id"])


def attach_clutch(rows: DataFrame, clutch: DataFrame) -> DataFrame:
    """Left join the team's clutch totals by team and season (from the game id).

    The clutch table is a fixed 30-teams-per-season dimension, so it is broadcast.
    """
    keyed = rows.withColumn("_season", season_from_game_id("game_id"))
    c = F.broadcast(clutch_columns(clutch).withColumnRenamed("season", "_season"))
    return keyed.join(c, ["_season", "team_id"], "left").drop("_season")
