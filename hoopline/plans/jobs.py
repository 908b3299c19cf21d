"""Named jobs: each reads the feeds under a folder and returns one result DataFrame.

Every function here takes ``(spark, root)``, where ``root`` is a folder holding
one ``<feed>.parquet`` per raw feed, and returns a lazy DataFrame; nothing is
collected. They are the entry points a scheduler or notebook calls, and they
compose the operators of ``hoopline.operators`` and the builds of
``hoopline.plans.features``. Book, period and rule parameters keep the defaults
the feature tables are built with.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    date_as_written, eastern_time_of_day, normalize_game_id,
)
from hoopline.operators import (
    backtest, lineups, model, odds, players, plays, quality, ratings, reconcile, shaping, shots, teams,
)
from hoopline.plans import features, pregame
from hoopline.session import checkpoint_dir
from hoopline.sources import archive, odds_pages
from hoopline.sources.tables import Catalog, schema_of, table_path
from hoopline.streaming import odds_stream, scoreboard as live_scores

log = logging.getLogger(__name__)

BOOK = "northstar"
PERIOD = "full-game"


def _games(c: Catalog) -> DataFrame:
    return c.derived("games", lambda k: reconcile.build_games_table(
        k["team_games"], k["schedule"], k["franchises"]))


def _merged(c: Catalog) -> DataFrame:
    return c.derived("merged", lambda k: reconcile.merge_player_box_feeds(k["player_box"]))


def _pages(c: Catalog) -> DataFrame:
    return c["odds_pages"]


def _latest_quotes(c: Catalog) -> DataFrame:
    return c.derived("latest_quotes", lambda k: features.latest_quotes(_pages(k)))


# ---------------------------------------------------------------- matchups and shots

def matchup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per game and offensive player: fifteen matchup sums and seven ratios."""
    return players.matchup_totals(Catalog(spark, root)["matchups"])


def matchup_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Per game: mean points over twice the makes and mean points per attempt."""
    return features.matchup_advantage(Catalog(spark, root)["matchups"])


def zone_count_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and make rate per player-game and shot zone, one column pair per zone."""
    return shots.zone_count_accuracy(Catalog(spark, root)["shots"])


def zone_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each player-game's shots in each zone, on every shot."""
    out = shots.zone_shares(Catalog(spark, root)["shots"])
    return out.select("game_id", "game_event_id", "player_id",
                      *[c for c in out.columns if c.startswith("zone_share_")])


def distance_bin_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Field goal and effective field goal rate per player-game and distance bin."""
    return shots.distance_bin_efficiency(Catalog(spark, root)["shots"])


def shot_distance_features(spark: SparkSession, root: str) -> DataFrame:
    """Distance bin, log distance and capped distance for every shot."""
    out = shots.shot_distance_features(Catalog(spark, root)["shots"])
    return out.select("game_id", "game_event_id", "player_id", "shot_distance", "distance_bin",
                      "log_distance", "distance_capped")


def shot_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of shot distance per player-game, on every shot."""
    out = shots.shot_distance_stats(Catalog(spark, root)["shots"])
    return out.select("game_id", "game_event_id", "player_id", "distance_mean", "distance_std")


def shot_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per game: mean shot distance and mean distance-weighted make value."""
    c = Catalog(spark, root)
    return features.shot_quality(c["shots"], c["player_box"])


def game_zone_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per game: share of shots in the paint, mid-range and corner threes."""
    return shots.game_zone_mix(Catalog(spark, root)["shots"])


def shotchart_features(spark: SparkSession, root: str) -> DataFrame:
    """Shot-grain feature table."""
    return features.shotchart_features(Catalog(spark, root)["shots"])


# ---------------------------------------------------------------- lineup units

def lineup_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Starter-to-bench ratios of minutes and points per team-game."""
    return lineups.lineup_ratios(Catalog(spark, root)["lineup_units"])


def lineup_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per game: starter-minus-bench points, starter minute share and bench shares."""
    return lineups.lineup_impact(Catalog(spark, root)["lineup_units"])


def unit_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Starter and bench unit shooting, playmaking, turnover, tempo and rebound rates."""
    out = lineups.unit_efficiency(Catalog(spark, root)["lineup_units"])
    return out.select("game_id", "team_id", "unit", *lineups.UNIT_METRICS)


def between_team_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per game: starter-minus-bench unit metrics, higher team id minus lower."""
    return lineups.between_team_diff(Catalog(spark, root)["lineup_units"])


# ---------------------------------------------------------------- odds pages

def extract_page_json(spark: SparkSession, root: str) -> DataFrame:
    """The embedded game rows of each stored odds page, as JSON text."""
    return odds_pages.extract_page_json(_pages(Catalog(spark, root))).drop("fetched_at")


def flatten_odds_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One quote per page game and sportsbook, from the latest fetch of each page."""
    return odds_pages.flatten_odds_quotes(_pages(Catalog(spark, root)))


def resolve_team_alias(spark: SparkSession, root: str) -> DataFrame:
    """Team id for every team name the odds pages write."""
    c = Catalog(spark, root)
    names = odds.odds_team_names(odds_pages.flatten_odds_quotes(_pages(c)))
    return odds.resolve_team_alias(names, c["franchises"])


def link_odds_to_games(spark: SparkSession, root: str) -> DataFrame:
    """League game id for each odds game, by date and both teams."""
    c = Catalog(spark, root)
    out = features.linked_odds(_latest_quotes(c), c["franchises"], _games(c))
    return out.select("game_id", "game_date", "home_team_id", "away_team_id", "league_game_id")


def unmatched_odds(spark: SparkSession, root: str) -> DataFrame:
    """Odds games that link to no league game."""
    c = Catalog(spark, root)
    return odds.unmatched_odds(features.linked_odds(_latest_quotes(c), c["franchises"], _games(c)))


def price_skew(spark: SparkSession, root: str) -> DataFrame:
    """Price differences and sharp flags for the default book and period."""
    out = odds.price_skew(features.daily_odds(_latest_quotes(Catalog(spark, root)), BOOK, PERIOD))
    return out.select("game_id", "game_date", "spread_price_diff", "moneyline_diff",
                      "total_price_diff", "sharp_spread", "sharp_total")


def vig_fair_odds(spark: SparkSession, root: str) -> DataFrame:
    """Implied probabilities, vig and fair moneylines by the feature table's rule."""
    out = odds.vig_fair_odds(features.daily_odds(_latest_quotes(Catalog(spark, root)), BOOK, PERIOD))
    return out.select("game_id", "game_date", "p_home", "p_away", "vig", "fair_home", "fair_away")


def american_implied_prob(spark: SparkSession, root: str) -> DataFrame:
    """Implied win probability of every quoted moneyline side."""
    q = odds_pages.flatten_odds_quotes(_pages(Catalog(spark, root)))
    out = odds.american_implied_prob(q.filter(F.col("market") == "money-line"))
    return out.select("page_date", "period", "game_id", "sportsbook", "p_home", "p_away",
                      "overround")


def value_bets(spark: SparkSession, root: str) -> DataFrame:
    """Every quoted price beside what the other books' prices for the same bet imply."""
    return odds.value_bets(odds_pages.flatten_odds_quotes(_pages(Catalog(spark, root))))


def settle_period_bets(spark: SparkSession, root: str) -> DataFrame:
    """Every quoted half and quarter bet settled with the points of that part of the game."""
    c = Catalog(spark, root)
    linked = features.linked_odds(_latest_quotes(c), c["franchises"], _games(c))
    quotes = odds_pages.flatten_odds_quotes(_pages(c).where(F.col("period") != PERIOD))
    return odds.settle_period_bets(quotes, linked, plays.part_scores(c["play_events"]))


def closing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing home spread and total per game and book over every fetch."""
    return odds.closing_lines(features.all_fetch_quotes(_pages(Catalog(spark, root)),
                                                        PERIOD))


def market_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per game: the default book's line movement and the spread consensus across books."""
    return features.market_movement(_pages(Catalog(spark, root)), BOOK)


def distinct_odds_games(spark: SparkSession, root: str) -> DataFrame:
    """Distinct full-game provider games with their markets and number of books."""
    q = odds_pages.flatten_odds_quotes(_pages(Catalog(spark, root)))
    return odds.distinct_odds_games(q.filter(F.col("period") == PERIOD))


def compact_daily_odds(spark: SparkSession, root: str) -> DataFrame:
    """Master odds table: one row per game and shifted date, the first landed row kept."""
    return odds.compact_daily_odds(_latest_quotes(Catalog(spark, root)), BOOK)


def betting_features(spark: SparkSession, root: str) -> DataFrame:
    """Betting feature table for the default book and period."""
    return features.betting_features(_latest_quotes(Catalog(spark, root)), BOOK, PERIOD)


def daily_odds_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily odds table: one row per provider game and date, the default book's lines."""
    return features.daily_odds(_latest_quotes(Catalog(spark, root)), BOOK, PERIOD)


def wide_odds(spark: SparkSession, root: str) -> DataFrame:
    """Daily odds for export: one row per game and date, a column per period, book and field."""
    return odds_pages.wide_odds(_latest_quotes(Catalog(spark, root)))


def pending_odds_dates(spark: SparkSession, root: str) -> DataFrame:
    """Game dates, periods and markets whose odds page has not landed."""
    c = Catalog(spark, root)
    dates = (c["schedule"].select(date_as_written("game_date_est").alias("page_date"))
             .filter(F.col("page_date").isNotNull()).distinct())
    wanted = (dates.withColumn("period", F.explode(F.array(*[F.lit(p) for p in odds_pages.PERIODS])))
              .withColumn("market", F.explode(F.array(*[F.lit(m) for m in odds_pages.MARKETS]))))
    landed = (odds_pages.extract_page_json(_pages(c)).filter(F.col("n_game_rows") > 0)
              .select("page_date", "period", "market"))
    return reconcile.pending_pairs(wanted, landed, ["page_date", "period", "market"])


def ingest_odds_pages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the odds pages into an append-only quote table and return that table.

    Each call runs a fresh stream under the session's checkpoint folder.
    """
    run = f"{checkpoint_dir(spark)}/odds_stream/{uuid.uuid4().hex}"
    odds_stream.ingest_odds_pages(spark, table_path(root, "odds_pages"), f"{run}/table",
                                  f"{run}/checkpoint")
    return odds_stream.quote_table(spark, f"{run}/table").select(
        "page_date", "period", "market", "game_id", "sportsbook", "home_line", "away_line",
        "home_odds", "away_odds")


# ---------------------------------------------------------------- odds archive

def build_odds_archive(spark: SparkSession, root: str) -> DataFrame:
    """The historical odds table from stored archive season pages."""
    return archive.build_odds_archive(Catalog(spark, root)["odds_archive"])


def pair_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent archive rows (away, then home) paired into one game."""
    return archive.pair_archive_rows(Catalog(spark, root)["odds_archive"]).drop("sport", "season")


def split_spread_total(spark: SparkSession, root: str) -> DataFrame:
    """Spreads and totals of each archive pair, with the signed home spread."""
    out = archive.split_spread_total(archive.pair_archive_rows(Catalog(spark, root)["odds_archive"]))
    return out.select("page_id", "pair_no", "open_home_spread", "close_home_spread", "open_total",
                      "close_total", "second_half_home_spread", "second_half_total")


def clean_odds_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Archive odds cells as numbers, no-line tokens as 0."""
    return archive.clean_odds_tokens(Catalog(spark, root)["odds_archive"])


def season_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date and season label of every archive row."""
    return archive.season_dates(Catalog(spark, root)["odds_archive"])


def translate_team_name(spark: SparkSession, root: str) -> DataFrame:
    """Franchise id for each archive team spelling."""
    c = Catalog(spark, root)
    names = archive.body_rows(c["odds_archive"]).select(
        F.get(F.col("cells"), archive.NBA_LAYOUT["team"]).alias("raw_name"))
    return archive.translate_team_name(names.filter(F.col("raw_name").isNotNull()),
                                       c["franchises"])


# ---------------------------------------------------------------- games and schedule

def build_games_table(spark: SparkSession, root: str) -> DataFrame:
    """The validated games table from the team game list and the schedule feed."""
    return _games(Catalog(spark, root))


def pair_home_away(spark: SparkSession, root: str) -> DataFrame:
    """Home and away rows of the team game list paired into one row per game."""
    return reconcile.pair_home_away(Catalog(spark, root)["team_games"])


def composite_game_key(spark: SparkSession, root: str) -> DataFrame:
    """Key yyyyMMdd_away_home for each game."""
    g = _games(Catalog(spark, root))
    key = F.concat(F.date_format("game_date", "yyyyMMdd"), F.lit("_"), F.col("away_team_abbr"),
                   F.lit("_"), F.col("home_team_abbr"))
    return g.select("game_id", "game_date", key.alias("game_key"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date as written of the schedule's mixed date-time texts."""
    s = Catalog(spark, root)["schedule"]
    return s.select("game_id", "game_date_est", date_as_written("game_date_est").alias("game_date"))


def eastern_tipoff(spark: SparkSession, root: str) -> DataFrame:
    """Tip-off time of day in US Eastern time."""
    s = Catalog(spark, root)["schedule"]
    return s.select("game_id", "game_time_utc",
                    eastern_time_of_day("game_time_utc").alias("tipoff_et"))


def filter_competitive_games(spark: SparkSession, root: str,
                             prefixes=("001", "204")) -> DataFrame:
    """Schedule rows that are neither preseason nor development league."""
    s = Catalog(spark, root)["schedule"]
    keep = ~F.col("game_id").substr(1, 3).isin(*prefixes) & ~F.col("season_type_id").eqNullSafe(1)
    return s.filter(keep)


def filter_played_games(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows except those scored 0-0; rows with a null score stay."""
    s = Catalog(spark, root)["schedule"]
    return s.filter(~(F.col("home_score").eqNullSafe(0) & F.col("away_score").eqNullSafe(0)))


def team_perspective(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per game, one per team, with opponent, both scores and a home flag."""
    return features.team_perspective(_games(Catalog(spark, root))).drop("venue_team_id")


def score_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per team offensive, defensive and net rating from scores alone."""
    return features.score_ratings(features.team_perspective(_games(Catalog(spark, root))))


def game_context(spark: SparkSession, root: str) -> DataFrame:
    """Rest days, back-to-back, rest advantage and travel distance per team-game."""
    c = Catalog(spark, root)
    return features.game_context(features.team_perspective(_games(c)), c["franchises"], c["city_locations"])


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Month, weekday, weekend flag, season and season progress per game."""
    return features.calendar_features(_games(Catalog(spark, root)))


def game_features(spark: SparkSession, root: str) -> DataFrame:
    """Team-game rows with score ratings, game context and calendar columns."""
    c = Catalog(spark, root)
    return features.game_features(_games(c), c["franchises"], c["city_locations"])


# ---------------------------------------------------------------- player box

def merge_player_box_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per game and player from the three box-score families."""
    return _merged(Catalog(spark, root))


def merge_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Repeated box-score rows of one key collapsed by a per-family policy."""
    return reconcile.merge_by_policy(Catalog(spark, root)["player_box"])


def box_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Box-score keys (family, game, player, team) that occur more than once in one file."""
    return reconcile.repeated_keys_within_file(Catalog(spark, root)["player_box"])


def player_feed_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Net rating, points per matchup possession and pressure rate per player-game."""
    c = Catalog(spark, root)
    totals = players.matchup_totals(c["matchups"]).select(
        "game_id", F.col("off_player_id").alias("person_id"), "player_points",
        "partial_possessions")
    rows = _merged(c).join(totals, ["game_id", "person_id"], "left")
    out = shaping.feed_ratios(rows)
    return out.select(*players.KEYS, "net_rating", "matchup_points_per_poss", "pressure_rate")


def normalize_game_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ten-digit text form of every raw game id of the box scores."""
    raw = Catalog(spark, root)["player_box"].select(F.col("game_id").alias("raw_game_id")).distinct()
    return raw.select("raw_game_id", normalize_game_id("raw_game_id").alias("game_id"))


def game_id_from_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Game id taken from each box-score file name, compared with the row's id."""
    rows = (Catalog(spark, root)["player_box"]
            .select("file_name", F.col("game_id").alias("raw_game_id")).distinct())
    file_id = F.nullif(F.regexp_extract("file_name", r"(?<![0-9])([0-9]{10})(?![0-9])", 1),
                       F.lit(""))
    out = rows.withColumn("file_game_id", file_id)
    return out.withColumn("agrees", F.when(F.col("file_game_id").isNotNull(),
                                           F.coalesce(F.col("file_game_id")
                                                      == normalize_game_id("raw_game_id"),
                                                      F.lit(False))))


def filter_complete_keys(spark: SparkSession, root: str) -> DataFrame:
    """Box-score rows whose game, team and player ids are all present."""
    box = Catalog(spark, root)["player_box"].withColumn("game_id", normalize_game_id("game_id"))
    keep = (F.col("game_id").isNotNull() & F.col("team_id").isNotNull()
            & F.col("person_id").isNotNull()
            & (F.regexp_replace("game_id", r"^\s+|\s+$", "") != ""))
    return box.filter(keep)


def pending_box_files(spark: SparkSession, root: str) -> DataFrame:
    """Game and feed-family pairs whose box-score file has not landed."""
    c = Catalog(spark, root)
    latest = reconcile.latest_schedule(c["schedule"])
    games = latest.filter(~F.col("status").eqNullSafe("Postponed")).select("game_id").distinct()
    wanted = reconcile.explode_values(games, "family", list(reconcile.FAMILY_ORDER))
    landed = c["player_box"].select(normalize_game_id("game_id").alias("game_id"), "family")
    return reconcile.pending_pairs(wanted, landed, ["game_id", "family"])


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals per player and team from the merged player-game rows."""
    return players.season_totals(_merged(Catalog(spark, root)))


def game_score(spark: SparkSession, root: str) -> DataFrame:
    """Game score per player-game."""
    return players.game_score(_merged(Catalog(spark, root))).select(*players.KEYS, "game_score")


def player_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Shooting efficiency, usage, assist-turnover and points per possession per player-game."""
    out = players.player_efficiency(_merged(Catalog(spark, root)))
    return out.select(*players.KEYS, "ts_pct", "efg_pct", "usg", "ast_tov", "pts_per_poss")


def player_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per player-game efficiency, usage share, impact, true shooting and defence per minute."""
    out = players.player_impact(_merged(Catalog(spark, root)))
    return out.select(*players.KEYS, "efficiency", "usage", "impact", "ts_pct", "defensive")


def players_to_team(spark: SparkSession, root: str) -> DataFrame:
    """Team box-score sums, shooting rates and player means from player rows."""
    return players.players_to_team(_merged(Catalog(spark, root)))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row, game, player and key counts and column ranges of the merged player table."""
    return quality.table_census(_merged(Catalog(spark, root)))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and percentage of every column of the stored box scores."""
    return quality.null_profile(Catalog(spark, root)["player_box"], "player_box")


def player_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means and deviations of twelve player stats over 3, 5 and 10 games."""
    c = Catalog(spark, root)
    rows = players.player_rate_columns(features.players_with_dates(c["player_box"], _games(c)))
    out = players.player_rolling(rows)
    rolled = [x for x in out.columns if "_rolling_" in x]
    return out.select("game_id", "person_id", "team_id", "game_date", *rolled)


def player_rest(spark: SparkSession, root: str) -> DataFrame:
    """Rest days since the player's previous game, back-to-back flag and category."""
    c = Catalog(spark, root)
    out = players.player_rest(features.players_with_dates(c["player_box"], _games(c)))
    return out.select("game_id", "person_id", "team_id", "game_date", "days_rest",
                      "is_back_to_back", "rest_category")


def roster_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per team and date: impact metric means and maxima, minutes and roster shape."""
    c = Catalog(spark, root)
    return features.roster_rollup(c["player_box"], _games(c))


def game_team_context(spark: SparkSession, root: str) -> DataFrame:
    """Per game: pace relative to the league, the feed's ratings and clutch plus-minus."""
    c = Catalog(spark, root)
    return features.game_team_context(c["player_box"], c["clutch_totals"])


def player_game_features(spark: SparkSession, root: str) -> DataFrame:
    """Player feature table."""
    c = Catalog(spark, root)
    return features.player_game_features(c["player_box"], c["matchups"], c["clutch_totals"],
                                         _games(c))


# ---------------------------------------------------------------- team games

def _team_rows(c: Catalog) -> DataFrame:
    return reconcile.team_game_rows(c["team_games"])


def team_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """The four factors and pace per team-game, as the feature table defines them."""
    out = teams.team_four_factors(Catalog(spark, root)["team_games"])
    return out.select("game_id", "team_id", "ts_pct", "efg_pct", "tov_pct", "oreb_pct", "ft_rate",
                      "pace")


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Offensive, defensive and net rating and assist, turnover and rebound rates."""
    out = teams.team_ratings(Catalog(spark, root)["team_games"])
    return out.select("game_id", "team_id", "off_rating", "def_rating", "net_rating", "ast_rate",
                      "tov_rate", "oreb_rate", "dreb_rate")


def opponent_four_factors(spark: SparkSession, root: str) -> DataFrame:
    """Conventional four factors using the opponent's defensive rebounds."""
    out = teams.opponent_four_factors(Catalog(spark, root)["team_games"])
    return out.select("game_id", "team_id", "efg_pct", "tov_pct", "oreb_pct", "fta_rate", "pace",
                      "ts_pct")


def team_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means and deviations of twelve team stats, by team in game id order."""
    out = teams.team_rolling(features.team_rows(Catalog(spark, root)["team_games"]))
    return out.select("game_id", "team_id", *[x for x in out.columns if "_rolling_" in x])


def team_game_features(spark: SparkSession, root: str) -> DataFrame:
    """Team feature table."""
    c = Catalog(spark, root)
    return features.team_game_features(c["team_games"], c["lineup_units"])


def global_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean of team columns over the whole table in one order."""
    return teams.global_rolling(Catalog(spark, root)["team_games"])


def team_form(spark: SparkSession, root: str) -> DataFrame:
    """Rolling win rate, point difference, points and ratings over 5 and 10 games."""
    out = features.team_form(Catalog(spark, root)["team_games"])
    form = [f"{m}_{n}" for n in (5, 10) for m in ("win_pct", "point_diff", "pts", "off_rating",
                                                  "def_rating", "net_rating")]
    return out.select("game_id", "team_id", *form)


def team_opponent_rest(spark: SparkSession, root: str) -> DataFrame:
    """Rest days and back-to-back flags for each team and its opponent."""
    rows = teams.team_game_dates(_team_rows(Catalog(spark, root)))
    out = teams.team_opponent_rest(rows)
    return out.select("game_id", "team_id", "rest_days", "back_to_back",
                      F.col("opp_rest_days").cast("int").alias("opp_rest_days"),
                      F.col("opp_back_to_back").cast("int").alias("opp_back_to_back"),
                      "rest_advantage")


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Win rate and mean margin of each team against each opponent."""
    return teams.head_to_head(_team_rows(Catalog(spark, root)))


def venue_win_pct(spark: SparkSession, root: str) -> DataFrame:
    """Win rate per team at home and away."""
    return teams.venue_win_pct(_team_rows(Catalog(spark, root)))


def attach_clutch(spark: SparkSession, root: str) -> DataFrame:
    """Team-game rows with the team's clutch season totals."""
    c = Catalog(spark, root)
    out = players.attach_clutch(_team_rows(c), c["clutch_totals"])
    return out.select("game_id", "team_id", "pts", "plus_minus", "clutch_gp", "clutch_w",
                      "clutch_l", "clutch_w_pct", "clutch_pts", "clutch_plus_minus")


def prefix_side_columns(spark: SparkSession, root: str,
                        columns=("ts_pct", "efg_pct", "pace")) -> DataFrame:
    """One row per game with each side's columns prefixed home_ or away_."""
    rows = teams.team_four_factors(Catalog(spark, root)["team_games"])
    side = reconcile.side_of()
    return rows.groupBy("game_id").agg(
        *[F.max(F.when(side == s, F.col(c))).alias(f"{s}_{c}")
          for s in ("home", "away") for c in columns])


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Rating ratio and rate interactions of the team feature rows."""
    c = Catalog(spark, root)
    rows = model.interaction_features(features.team_game_features(c["team_games"],
                                                                  c["lineup_units"]))
    made = [x for x in model.INTERACTIONS if x in rows.columns]
    return rows.select("game_id", "team_id", *made)


def composite_scores(spark: SparkSession, root: str) -> DataFrame:
    """Team strength, momentum, matchup advantage and market confidence per team-game."""
    c = Catalog(spark, root)
    return features.composite_scores(c["team_games"], _pages(c), _latest_quotes(c), c["franchises"],
                                     _games(c))


# ---------------------------------------------------------------- play-by-play

def latest_play_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per game and event number: the latest ingested version."""
    return reconcile.latest_play_events(Catalog(spark, root)["play_events"])


def possession_log(spark: SparkSession, root: str) -> DataFrame:
    """Play-by-play split into possessions with their shots, turnovers and points."""
    return plays.possession_log(Catalog(spark, root)["play_events"])


def lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per game, events whose leading side differs from the previous event's."""
    return plays.lead_changes(reconcile.latest_play_events(Catalog(spark, root)["play_events"]))


def margin_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per game largest and smallest lead and deviation of the score margin."""
    return plays.margin_stats(reconcile.latest_play_events(Catalog(spark, root)["play_events"]))


def advanced_game_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-game shot, lineup, flow and matchup features, mean-imputed."""
    c = Catalog(spark, root)
    return features.advanced_game_features(c["player_box"], c["shots"], c["lineup_units"],
                                           c["play_events"], c["matchups"])


# ---------------------------------------------------------------- targets and settlement

def targets(spark: SparkSession, root: str) -> DataFrame:
    """Game outcome targets against the default book's total."""
    c = Catalog(spark, root)
    return features.targets(_games(c), _latest_quotes(c), c["franchises"], BOOK)


def settle_home_view(spark: SparkSession, root: str) -> DataFrame:
    """Each played game settled from the home side."""
    c = Catalog(spark, root)
    return features.settled_home(_games(c), _latest_quotes(c), c["franchises"], BOOK)


def settle_away_view(spark: SparkSession, root: str) -> DataFrame:
    """Each played game settled from the away side against the closing lines."""
    c = Catalog(spark, root)
    return features.settled_away(_games(c), _latest_quotes(c), _pages(c), c["franchises"], BOOK)


def check_betting(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the settlement tables' invariants."""
    c = Catalog(spark, root)
    games = _games(c)
    home = features.settled_home(games, _latest_quotes(c), c["franchises"], BOOK)
    away = features.settled_away(games, _latest_quotes(c), _pages(c), c["franchises"],
                                   BOOK).select(
        "game_id", "game_date", "p_away")
    scores = games.select("game_id", "game_date", "home_score", "away_score")
    bets = (home.join(away, ["game_id", "game_date"], "left")
            .join(scores, ["game_id", "game_date"], "left"))
    return quality.check_betting(bets)


# ---------------------------------------------------------------- quality reports

# Box-score, schedule, team, play and shot tables whose delivered schema is checked.
SCHEMA_CHECKED = ("team_games", "schedule", "player_box", "play_events", "shots")


def check_schema(spark: SparkSession, root: str, tables=SCHEMA_CHECKED) -> DataFrame:
    """Each listed table is not empty, has its declared columns with the declared types."""
    parts = [quality.check_schema(spark.read.parquet(table_path(root, t)), t, schema_of(t))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_dates(spark: SparkSession, root: str) -> DataFrame:
    """Game dates in the future or before the season bound."""
    return quality.check_dates(_games(Catalog(spark, root)))


def check_teams(spark: SparkSession, root: str) -> DataFrame:
    """Home team ids on more than one row and games without a home team name."""
    return quality.check_teams(_games(Catalog(spark, root)))


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """The team game list checked against its rule set."""
    return quality.check_rules(spark.read.parquet(table_path(root, "team_games")))


# Natural key of each raw feed.
NATURAL_KEYS = {
    "team_games": ["game_id", "team_id"],
    "schedule": ["game_id"],
    "play_events": ["game_id", "event_num"],
    "matchups": ["game_id", "off_player_id", "def_player_id"],
    "player_box": ["family", "game_id", "person_id"],
}


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose natural key repeats, per raw feed."""
    c = Catalog(spark, root)
    tables = {}
    for name, keys in NATURAL_KEYS.items():
        df = c[name]
        if name == "player_box":
            df = df.withColumn("game_id", normalize_game_id("game_id"))
        tables[name] = (df, keys)
    return quality.check_unique_keys(tables)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Key presence, known team ids and abbreviations and non-negative scores."""
    c = Catalog(spark, root)
    return quality.check_references(c["team_games"], c["franchises"])


# Declared schema of the games table, checked in the validation report.
GAMES_SCHEMA = ("game_id STRING, game_date DATE, tipoff_et STRING, season STRING, "
                "season_type_id INT, home_team_id BIGINT, away_team_id BIGINT, "
                "home_team_abbr STRING, away_team_abbr STRING, home_team_name STRING, "
                "away_team_name STRING, home_score BIGINT, away_score BIGINT, matchup STRING")


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Null profile, schema, date and team checks of the games table, with a findings flag."""
    from pyspark.sql.types import StructType
    return quality.validation_report(_games(Catalog(spark, root)), StructType.fromDDL(GAMES_SCHEMA))


def feature_health(spark: SparkSession, root: str) -> DataFrame:
    """Team feature columns with missing, infinite, outlying, constant or twin values."""
    c = Catalog(spark, root)
    return quality.feature_health(features.team_game_features(c["team_games"], c["lineup_units"]))


def stream_live_scores(spark: SparkSession, root: str) -> DataFrame:
    """Read play-by-play as a stream and return the scoreboard after all of it.

    Each call runs a fresh stream under the session's checkpoint folder.
    """
    run = f"{checkpoint_dir(spark)}/scoreboard/{uuid.uuid4().hex}"
    live_scores.keep_scores(spark, table_path(root, "play_events"), f"{run}/board", f"{run}/checkpoint")
    return live_scores.scoreboard(spark, f"{run}/board")


# ---------------------------------------------------------------- seasons and pre-game tables

def roster_rollup_prior(spark: SparkSession, root: str) -> DataFrame:
    """Roster strength of each team before a game, from its earlier games of the season."""
    c = Catalog(spark, root)
    return pregame.roster_rollup_prior(c["team_games"], _merged(c))


def combined_team_features(spark: SparkSession, root: str) -> DataFrame:
    """One wide pre-game row per team-game: form, roster, rest, records and market columns."""
    c = Catalog(spark, root)
    return pregame.combined_team_features(c["team_games"], _merged(c), _pages(c), _latest_quotes(c), c["franchises"],
                                          _games(c), BOOK)


def opponent_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Season rating of every team in points, adjusted for the strength of its opponents."""
    return ratings.opponent_adjusted_ratings(Catalog(spark, root)["team_games"])


def player_shooting_over_league(spark: SparkSession, root: str) -> DataFrame:
    """Points each player scored per season above what the league makes from the same spots."""
    return shots.shooting_over_league(Catalog(spark, root)["shots"])


def team_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season table per team: games, wins, box-score totals and hustle totals."""
    c = Catalog(spark, root)
    return teams.team_season_totals(c["team_games"], _merged(c))


def closing_line_history(spark: SparkSession, root: str) -> DataFrame:
    """One closing home spread and total per played game, with the source of each."""
    c = Catalog(spark, root)
    return features.closing_line_history(_games(c), _latest_quotes(c), _pages(c), archive.build_odds_archive(c["odds_archive"]),
                                         c["franchises"], BOOK)


# ---------------------------------------------------------------- model

def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Model rows: pre-game team features, betting columns and the game total."""
    c = Catalog(spark, root)
    return features.training_table(c["team_games"], c["lineup_units"], _games(c),
                                   _latest_quotes(c), c["franchises"], BOOK)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the model rows by game."""
    return model.train_test_split(training_table(spark, root)).select("game_id", "team_id",
                                                                      "is_train")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Model rows mean-filled and z-scored with training-row statistics."""
    return model.standardize_features(model.train_test_split(training_table(spark, root)))


# Models trained in this process, by Spark application and a digest of the model rows, so
# scoring and reporting reuse one fit and new data never meets an old model.
_TRAINED: dict[tuple, tuple[model.TotalModel, DataFrame]] = {}


def trained_model(spark: SparkSession, root: str, anew: bool = False) -> tuple[model.TotalModel, DataFrame]:
    """The total model for ``root`` and its split model rows, trained once for the same rows.

    The model and its scaling statistics are saved under the session's
    checkpoint folder.
    """
    models = f"{checkpoint_dir(spark)}/models"
    # The split rows feed the fit, the evaluation and scoring: cut their lineage once in
    # the shared checkpoint folder.
    rows = model.train_test_split(training_table(spark, root)).checkpoint()
    digest = rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first()
    key = (spark.sparkContext.applicationId, *digest)
    if anew or key not in _TRAINED:
        fitted = model.train_total_model(rows, model_dir=models)
        _TRAINED[key] = (fitted, rows)
    return _TRAINED[key]


def train_total_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the game-total model and report held-out error beside the mean baseline."""
    fitted, rows = trained_model(spark, root, anew=True)
    report = model.evaluate(fitted, rows).persist()
    for r in report.collect():
        log.info("total model %s: %.4f (mean baseline %.4f, %d test rows)", r.metric, r.value,
                 r.baseline, r.n_test)
    return report


def backtest_total_model(spark: SparkSession, root: str) -> DataFrame:
    """Error of the total model in each season, trained on earlier seasons only, beside the book's total."""
    c = Catalog(spark, root)
    rows = features.training_table(c["team_games"], c["lineup_units"], _games(c), _latest_quotes(c), c["franchises"], BOOK)
    totals = features.latest_totals(_latest_quotes(c), c["franchises"], _games(c), BOOK)
    return backtest.season_report(backtest.season_predictions(
        rows, totals, f"{checkpoint_dir(spark)}/backtest/{uuid.uuid4().hex}"))


def predict_totals(spark: SparkSession, root: str) -> DataFrame:
    """Score the model rows with the trained total model."""
    fitted, rows = trained_model(spark, root)
    return model.predict_totals(fitted, rows)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error, root mean squared error and count on the test rows."""
    fitted, rows = trained_model(spark, root)
    return model.regression_metrics(fitted.transform(rows.filter(~F.col("is_train"))))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the trained total model, ranked."""
    fitted, _ = trained_model(spark, root)
    return model.feature_importance(fitted)


def importance_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances with cumulative share and tier."""
    return model.importance_tiers(feature_importance(spark, root))
