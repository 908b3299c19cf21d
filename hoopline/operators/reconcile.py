"""Reconciling the raw feeds into one row per natural key.

All collapses are ``groupBy`` aggregates with an explicit ordinal (``ord``) for
"first" and "last", never ``dropDuplicates``: the feeds' notion of first
depends on file order, which Spark does not keep, so the order is made a column.
Built-in aggregates such as ``min_by`` run a partial aggregate before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    date_as_written, eastern_time_of_day, normalize_game_id, parse_minutes, strip_all,
)

FAMILY_ORDER = ("traditional", "advanced", "hustle")
BOX_KEYS = ("game_id", "person_id", "team_id")
TEAM_STATS = ("min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
              "ast", "stl", "blk", "tov", "pf", "plus_minus")


def family_rank(c: str = "family") -> Column:
    rank = F.lit(len(FAMILY_ORDER))
    for i, fam in reversed(list(enumerate(FAMILY_ORDER))):
        rank = F.when(F.col(c) == fam, F.lit(i)).otherwise(rank)
    return rank


def first_non_null(c: str, order: Column) -> Column:
    """Value of ``c`` at the smallest ``order`` among rows where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(order, F.col(c)))).alias(c)


def merge_player_box_feeds(box: DataFrame) -> DataFrame:
    """One wide row per (game_id, person_id, team_id) from the three feed families.

    Rows are ordered by family (traditional, advanced, hustle) then file name, and
    every column takes its first non-null value in that order. Minutes are parsed
    from 'm:ss' or decimal text first; player names are trimmed.
    """
    prepared = (
        box.withColumn("game_id", normalize_game_id("game_id"))
        .withColumn("minutes", parse_minutes("min"))
        .withColumn("player_name", strip_all("player_name"))
        .dropna(subset=list(BOX_KEYS))
        .withColumn("_ord", F.struct(family_rank().alias("r"), F.col("file_name").alias("f")))
    )
    value_cols = [c for c in prepared.columns
                  if c not in (*BOX_KEYS, "_ord", "file_name", "family", "min")]
    return prepared.groupBy(*BOX_KEYS).agg(
        *[first_non_null(c, F.col("_ord")) for c in value_cols])


def repeated_keys_within_file(box: DataFrame) -> DataFrame:
    """Rows whose (family, game, player, team) key occurs more than once in one file."""
    keyed = box.withColumn("game_id", normalize_game_id("game_id"))
    keys = ["file_name", "family", *BOX_KEYS]
    return keyed.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1")


# Per-family merge policy for numbers and for text.
POLICIES = {
    "traditional": ("max", "first"),
    "advanced": ("mean", "mode"),
    "hustle": ("sum", "mode"),
}


DEFAULT_POLICY = ("max", "first")


def merge_by_policy(box: DataFrame, policies: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Collapse repeated rows of one (family, game_id, person_id) key by a per-family policy.

    Numbers: max, mean or sum; text: first non-null (by file name, then the row's
    place in the input) or the mode with ties to the lowest value. Families without a
    policy of their own take ``DEFAULT_POLICY``. Null key rows form their own group.
    """
    policies = policies or POLICIES
    prepared = (
        box.withColumn("game_id", normalize_game_id("game_id"))
        .withColumn("minutes", parse_minutes("min"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_ord", F.struct("file_name", "_pos"))
    )
    keys = ["family", "game_id", "person_id"]
    types = dict(prepared.dtypes)
    skip = {*keys, "_ord", "_pos", "file_name", "min", "team_id"}
    numeric = [c for c, t in types.items() if c not in skip and t in ("bigint", "int", "double")]
    text = [c for c, t in types.items() if c not in skip and t == "string"]
    parts = []
    listed = F.coalesce(F.col("family").isin(*policies), F.lit(False))
    groups = [(F.col("family") == family, rules) for family, rules in policies.items()]
    for members, (num_rule, text_rule) in [*groups, (~listed, DEFAULT_POLICY)]:
        aggs = [F.first("team_id", ignorenulls=True).alias("team_id")]
        for c in numeric:
            x = F.col(c).cast("double")
            agg = {"max": F.max(x), "mean": F.avg(x), "sum": F.sum(x),
                   "last": F.max_by(x, F.when(x.isNotNull(), F.col("_ord")))}[num_rule]
            aggs.append(agg.alias(c))
        for c in text:
            if text_rule == "mode":
                aggs.append(F.mode(F.col(c), deterministic=True).alias(c))
            else:
                aggs.append(first_non_null(c, F.col("_ord")))
        parts.append(prepared.filter(members).groupBy(*keys).agg(*aggs))
    return reduce(lambda a, b: a.unionByName(b), parts)


def latest_play_events(events: DataFrame) -> DataFrame:
    """One row per (game_id, event_num): the version with the latest ``ingested_at``.

    Exact repeats collapse to one row. Remaining ties on ``ingested_at`` keep the
    largest row by value so the result does not depend on input order.
    """
    cols = events.columns
    rest = [c for c in cols if c not in ("game_id", "event_num")]
    latest = events.groupBy("game_id", "event_num").agg(
        F.max_by(F.struct(*rest), F.struct("ingested_at", F.struct(*rest))).alias("_row"))
    return latest.select("game_id", "event_num", *[F.col("_row")[c].alias(c) for c in rest])


def team_game_rows(team_games: DataFrame) -> DataFrame:
    """One row per (game_id, team_id) of the team game list.

    Exact repeats count once; when rows of one key still differ, the one with the
    most non-null stats wins, then the larger ``pts``, then the largest row.
    """
    rest = [c for c in team_games.columns if c not in ("game_id", "team_id")]
    filled = reduce(lambda a, b: a + b,
                    [F.col(c).isNotNull().cast("int") for c in TEAM_STATS])
    ranked = team_games.withColumn("_rank", F.struct(filled.alias("n"), F.col("pts").alias("p"),
                                                     F.struct(*rest).alias("r")))
    best = ranked.groupBy("game_id", "team_id").agg(
        F.max_by(F.struct(*rest), F.col("_rank")).alias("_row"))
    return best.select("game_id", "team_id", *[F.col("_row")[c].alias(c) for c in rest])


def side_of(matchup: str = "matchup") -> Column:
    """'home' when the matchup reads 'A vs. B', 'away' for 'A @ B'."""
    m = F.col(matchup)
    return F.when(m.contains(" vs. "), F.lit("home")).when(m.contains(" @ "), F.lit("away"))


def opponent_abbr(matchup: str = "matchup") -> Column:
    m = F.col(matchup)
    return F.when(m.contains(" vs. "), F.substring_index(m, " vs. ", -1)).when(
        m.contains(" @ "), F.substring_index(m, " @ ", -1))


def pair_home_away(team_games: DataFrame) -> DataFrame:
    """Home and away rows of the team game list side by side, one row per combination.

    Exact repeats count once; games with one side are left out (inner join).
    """
    rows = team_games.distinct().withColumn("_side", side_of())
    home = rows.filter("_side = 'home'").select(
        "game_id", "game_date", F.col("team_id").alias("home_team_id"),
        F.col("team_abbreviation").alias("home_team_abbr"), F.col("pts").alias("home_pts"))
    away = rows.filter("_side = 'away'").select(
        "game_id", F.col("team_id").alias("away_team_id"),
        F.col("team_abbreviation").alias("away_team_abbr"), F.col("pts").alias("away_pts"))
    return home.join(away, "game_id", "inner").select(
        "game_id", "game_date", "home_team_id", "away_team_id", "home_team_abbr",
        "away_team_abbr", "home_pts", "away_pts",
        F.concat_ws(" vs. ", "home_team_abbr", "away_team_abbr").alias("matchup"))


def latest_schedule(schedule: DataFrame) -> DataFrame:
    """Of schedule rows sharing a game_id, the one with the latest ``updated_at``."""
    rest = [c for c in schedule.columns if c != "game_id"]
    latest = schedule.groupBy("game_id").agg(
        F.max_by(F.struct(*rest), F.struct("updated_at", F.struct(*rest))).alias("_row"))
    return latest.select("game_id", *[F.col("_row")[c].alias(c) for c in rest])


def build_games_table(team_games: DataFrame, schedule: DataFrame, franchises: DataFrame) -> DataFrame:
    """The validated games table: one row per (game_id, game_date).

    Paired home/away team rows are full-outer joined to the latest schedule row of
    each game on game id and the calendar date as written; a date disagreement
    gives two rows. Tip-off is converted to US Eastern time and team names come
    from the franchise table (a fixed 30-row dimension, broadcast).
    """
    pairs = (
        pair_home_away(team_game_rows(team_games))
        .groupBy("game_id", F.try_to_date("game_date").alias("game_date"))
        .agg(F.min_by(F.struct("home_team_id", "away_team_id", "home_team_abbr", "away_team_abbr",
                               "home_pts", "away_pts", "matchup"),
                      F.struct("home_team_id", "away_team_id")).alias("p"))
        .select("game_id", "game_date", "p.*")
    )
    sched = latest_schedule(schedule).select(
        "game_id", date_as_written("game_date_est").alias("game_date"),
        eastern_time_of_day("game_time_utc").alias("tipoff_et"), "season", "season_type_id",
        F.col("home_team_id").alias("s_home_id"), F.col("away_team_id").alias("s_away_id"),
        F.col("home_team_abbr").alias("s_home_abbr"), F.col("away_team_abbr").alias("s_away_abbr"),
        "home_score", "away_score")
    joined = pairs.join(sched, ["game_id", "game_date"], "full").filter(F.col("game_id").isNotNull())
    names = F.broadcast(franchises.select("team_id", "full_team_name"))
    home_names = names.withColumnsRenamed({"team_id": "h_id", "full_team_name": "home_team_name"})
    away_names = names.withColumnsRenamed({"team_id": "a_id", "full_team_name": "away_team_name"})
    out = joined.select(
        "game_id", "game_date", "tipoff_et", "season", "season_type_id",
        F.coalesce("home_team_id", "s_home_id").alias("home_team_id"),
        F.coalesce("away_team_id", "s_away_id").alias("away_team_id"),
        F.coalesce("home_team_abbr", "s_home_abbr").alias("home_team_abbr"),
        F.coalesce("away_team_abbr", "s_away_abbr").alias("away_team_abbr"),
        F.coalesce("home_score", "home_pts").alias("home_score"),
        F.coalesce("away_score", "away_pts").alias("away_score"),
        "matchup",
    )
    out = (out.join(home_names, out.home_team_id == home_names.h_id, "left").drop("h_id")
           .join(away_names, out.away_team_id == away_names.a_id, "left").drop("a_id"))
    return out.select(
        "game_id", "game_date", "tipoff_et", "season", "season_type_id", "home_team_id",
        "away_team_id", "home_team_abbr", "away_team_abbr", "home_team_name", "away_team_name",
        "home_score", "away_score", "matchup")


def game_dates(games: DataFrame) -> DataFrame:
    """Earliest date per game of the games table."""
    return games.groupBy("game_id").agg(F.min("game_date").alias("game_date"))


def pending_pairs(wanted: DataFrame, landed: DataFrame, keys: list[str]) -> DataFrame:
    """Wanted key combinations that have not landed (anti join)."""
    return wanted.join(landed.select(*keys).distinct(), keys, "left_anti")


def explode_values(df: DataFrame, name: str, values: list) -> DataFrame:
    """Each row once per listed value: a generator over a literal, not a join."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
