"""Feature-table builds: the player, team, shot, betting, per-game and model tables.

Each build is one lazy plan over the raw feeds. They take DataFrames and
parameters; reading the feeds and writing results stay in ``hoopline.plans.jobs``
and ``hoopline.sources.sinks``. Whole-table means (for imputation or ratios) are
one-row aggregates joined back by broadcast, so no value passes through the
Spark driver and each build stays a single plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import flag, haversine_km, normalize_game_id
from hoopline.operators import lineups, model, odds, players, plays, reconcile, shots, teams
from hoopline.operators.windows import OrderedBlocks, blocked_rolling
from hoopline.sources import archive, odds_pages


def fill_with_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls of ``columns`` become the column's mean over ``df`` (a broadcast one-row aggregate)."""
    if not columns:
        return df
    types = dict(df.dtypes)
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(means))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(types[c]))
                            for c in columns}).drop(*[f"_mean_{c}" for c in columns])


# ---------------------------------------------------------------- players

def players_with_dates(box: DataFrame, games: DataFrame) -> DataFrame:
    """Merged player-game rows with the game's (earliest) date from the games table."""
    merged = reconcile.merge_player_box_feeds(box)
    return merged.join(reconcile.game_dates(games), "game_id", "left")


# Matchup ratio names that would clash with the player's own shooting rates.
MATCHUP_RENAMES = {"fg_pct": "matchup_fg_pct", "fg3_pct": "matchup_fg3_pct"}


def player_game_features(box: DataFrame, matchups: DataFrame, clutch: DataFrame,
                         games: DataFrame, prior_only: bool = False) -> DataFrame:
    """Box score, game score, efficiency, matchup totals, rest, rolling form and clutch.

    Matchup columns are zero-filled for players without matchup rows. Rest and
    rolling share one window partitioning (player, date order), so the player
    rows are shuffled once for all of them.
    """
    rows = players_with_dates(box, games)
    rows = players.game_score(rows)
    rows = players.player_efficiency(rows)
    totals = players.matchup_totals(matchups).withColumnsRenamed(MATCHUP_RENAMES)
    rows = players.attach_matchups(rows, totals)
    rows = players.player_rate_columns(rows)
    rows = players.player_form(rows, prior_only=prior_only)
    return players.attach_clutch(rows, clutch)


def roster_measures(impact: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and max of player impact metrics, minutes and roster shape per ``keys``."""
    metrics = ("efficiency", "usage", "impact", "ts_pct", "defensive")
    agg = impact.groupBy(*keys).agg(
        *[F.avg(m).alias(f"{m}_mean") for m in metrics],
        *[F.max(m).alias(f"{m}_max") for m in metrics],
        F.sum("minutes").alias("min_sum"), F.max("minutes").alias("min_max"))
    return agg.withColumns({
        "team_depth": F.col("min_sum") / 240.0,
        "star_power": F.col("impact_max") * F.col("usage_max"),
        "team_balance": F.try_divide(F.col("efficiency_mean"), F.col("efficiency_max")),
        "team_consistency": F.col("defensive_mean") * F.col("ts_pct_mean"),
    })


def roster_rollup(box: DataFrame, games: DataFrame) -> DataFrame:
    """Per team and date: mean and max of player impact metrics, minutes and roster shape."""
    return roster_measures(players.player_impact(players_with_dates(box, games)), ["team_id", "game_date"])


# ---------------------------------------------------------------- teams

# Team rolling stats under the feature table's names (the team feed's long names).
TEAM_FEATURE_NAMES = {"pts": "points", "reb": "rebounds", "ast": "assists", "stl": "steals",
                      "blk": "blocks", "tov": "turnovers"}


def team_rows(team_games: DataFrame) -> DataFrame:
    """Distinct team-game rows with four factors, ratings and shooting rates."""
    rows = reconcile.team_game_rows(team_games)
    rows = teams.team_four_factors(rows, rows_ready=True)
    rows = teams.team_ratings(rows, rows_ready=True)
    return teams.team_rate_columns(rows)


def team_game_features(team_games: DataFrame, units: DataFrame, prior_only: bool = False,
                       feature_names: bool = True, by_date: bool = False) -> DataFrame:
    """Four factors, ratings, lineup ratios and rolling form per team-game."""
    rows = team_rows(team_games).withColumn("total_game_minutes", F.col("min"))
    rows = rows.join(lineups.lineup_ratios(units), ["game_id", "team_id"], "left")
    rolled = teams.team_rolling(rows, prior_only=prior_only, by_date=by_date)
    if feature_names:
        renames = {}
        for short, long in TEAM_FEATURE_NAMES.items():
            for n in (3, 5, 10):
                for sfx in ("", "_std"):
                    renames[f"{short}_rolling_{n}{sfx}"] = f"{long}_rolling_{n}{sfx}"
        rolled = rolled.withColumnsRenamed(renames)
    return rolled


def team_form(team_games: DataFrame, windows=(5, 10), prior_only: bool = False) -> DataFrame:
    rows = teams.team_ratings(reconcile.team_game_rows(team_games), rows_ready=True)
    return teams.team_form(teams.team_game_dates(rows), windows, prior_only)


# ---------------------------------------------------------------- shots

def shotchart_features(shot_rows: DataFrame, three_label: str = "3PT Field Goal") -> DataFrame:
    """Distance bins, zone shares, distance stats and bin efficiency on every shot.

    All per player-game columns are window aggregates over one partitioning, so
    the shot table is shuffled once.
    """
    out = shots.shot_distance_features(shot_rows)
    out = shots.zone_shares(out)
    out = shots.shot_distance_stats(out)
    return shots.attach_bin_efficiency(out, three_label)


def distinct_box_games(box: DataFrame) -> DataFrame:
    """Distinct normalised game ids of the merged player rows (rows with full keys)."""
    return (box.select(normalize_game_id("game_id").alias("game_id"), "person_id", "team_id")
            .dropna().select("game_id").distinct())


def shot_quality(shot_rows: DataFrame, box: DataFrame) -> DataFrame:
    """Per game of the player rows; games without shots get the mean of the game values."""
    per_game = shots.shot_quality_per_game(shot_rows)
    means = per_game.agg(F.avg("avg_shot_distance").alias("_d"), F.avg("shot_quality").alias("_q"))
    spine = distinct_box_games(box).join(per_game, "game_id", "left")
    return spine.crossJoin(F.broadcast(means)).select(
        "game_id",
        F.coalesce("avg_shot_distance", "_d").alias("avg_shot_distance"),
        F.coalesce("shot_quality", "_q").alias("shot_quality"))


def matchup_advantage(matchups: DataFrame) -> DataFrame:
    return matchups.groupBy("game_id").agg(
        F.avg(F.col("player_points") - 2 * F.col("matchup_field_goals_made"))
        .alias("points_over_expected"),
        F.avg(F.col("player_points") / (F.col("matchup_field_goals_attempted") + 0.1))
        .alias("points_per_attempt"))


GAME_FLOW = {"max_lead": 0, "min_lead": 0, "lead_volatility": 0.0, "lead_changes": 0}


def advanced_game_features(box: DataFrame, shot_rows: DataFrame, units: DataFrame,
                           events: DataFrame, matchups: DataFrame) -> DataFrame:
    """One row per game of the player rows with the per-game blocks, mean-imputed.

    Every block is an aggregate keyed by game, so the joins are between tables of
    one row per game. Game-flow gaps are 0; other gaps take the column mean.
    """
    spine = distinct_box_games(box)
    latest = reconcile.latest_play_events(events)
    parts = [shots.shot_quality_per_game(shot_rows), shots.game_zone_mix(shot_rows),
             lineups.lineup_impact(units).select("game_id", "starter_bench_points_diff"),
             plays.margin_stats(latest), plays.lead_changes(latest), matchup_advantage(matchups)]
    out = spine
    for p in parts:
        out = out.join(p, "game_id", "left")
    types = dict(out.dtypes)
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c]))
                           for c, v in GAME_FLOW.items()})
    numeric = [c for c, t in out.dtypes if c not in GAME_FLOW and c != "game_id"
               and t in ("double", "bigint", "int")]
    return fill_with_means(out, numeric)


def game_team_context(box: DataFrame, clutch: DataFrame) -> DataFrame:
    """Pace over the league mean, the feed's ratings and clutch plus-minus per game."""
    merged = reconcile.merge_player_box_feeds(box)
    per_team = merged.groupBy("game_id", "team_id").agg(
        F.avg("pace").alias("pace"), F.avg("off_rating").alias("off"),
        F.avg("def_rating").alias("def"))
    per_team = players.attach_clutch(per_team, clutch)
    per_game = per_team.groupBy("game_id").agg(
        F.avg("pace").alias("pace"), F.avg("off").alias("feed_off_rating"),
        F.avg("def").alias("feed_def_rating"),
        F.avg("clutch_plus_minus").alias("clutch_plus_minus"))
    league = per_game.agg(F.avg("pace").alias("_league_pace"))
    return per_game.crossJoin(F.broadcast(league)).select(
        "game_id", F.try_divide(F.col("pace"), F.col("_league_pace")).alias("pace_factor"),
        "feed_off_rating", "feed_def_rating",
        (F.col("feed_off_rating") - F.col("feed_def_rating")).alias("feed_net_rating"),
        "clutch_plus_minus")


# ---------------------------------------------------------------- odds

def latest_quotes(pages: DataFrame) -> DataFrame:
    """Quotes of the latest fetch of each (page_date, period, market), with fetch columns."""
    return odds_pages.latest_quotes_with_fetch(pages)


def daily_odds(quotes: DataFrame, book: str = "northstar", period: str = "full-game") -> DataFrame:
    """The daily odds table for one book and period, from ``latest_quotes``."""
    return odds_pages.daily_odds_table(quotes, book, period)


def odds_with_team_ids(quotes: DataFrame, franchises: DataFrame) -> DataFrame:
    games = daily_odds(quotes).select("game_id", "game_date", "home_team", "away_team")
    return odds.with_team_ids(games, franchises)


def linked_odds(quotes: DataFrame, franchises: DataFrame, games: DataFrame) -> DataFrame:
    """Each odds game of ``latest_quotes`` with the league game it links to."""
    return odds.link_odds_to_games(odds_with_team_ids(quotes, franchises), games)


def betting_features(quotes: DataFrame, book: str = "northstar",
                     period: str = "full-game") -> DataFrame:
    """Odds plus line, price-skew and vig columns for one book and period."""
    rows = daily_odds(quotes, book, period)
    rows = odds.line_features(rows)
    rows = odds.price_skew(rows)
    return odds.vig_fair_odds(rows)


def per_league_game(linked: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Odds columns keyed by league game id.

    Several odds games may link to one league game; the earliest-dated one, then
    the smallest provider id, is kept.
    """
    joined = (linked.filter(F.col("league_game_id").isNotNull())
              .select("game_id", "game_date", "league_game_id")
              .join(lines, ["game_id", "game_date"], "inner"))
    return joined.groupBy(F.col("league_game_id").alias("game_id")).agg(
        F.min_by(F.struct(*columns), F.struct("game_date", "game_id")).alias("_l")
    ).select("game_id", *[F.col(f"_l.{c}").alias(c) for c in columns])


def league_lines(quotes: DataFrame, franchises: DataFrame, games: DataFrame,
                 book: str = "northstar", period: str = "full-game") -> DataFrame:
    """The book's spread, total and moneylines keyed by league game id."""
    return per_league_game(linked_odds(quotes, franchises, games),
                           daily_odds(quotes, book, period),
                           ["spread_home", "total", "moneyline_home", "moneyline_away"])


def latest_totals(quotes: DataFrame, franchises: DataFrame, games: DataFrame, book: str = "northstar") -> DataFrame:
    """The book's total per league game; of several, that of the largest provider id."""
    linked = linked_odds(quotes, franchises, games).where("league_game_id is not null")
    lines = daily_odds(quotes, book).where("total is not null").select("game_id", "game_date", "total")
    return (linked.select("game_id", "game_date", "league_game_id").join(lines, ["game_id", "game_date"])
            .groupBy(F.col("league_game_id").alias("game_id"))
            .agg(F.max_by("total", F.struct("game_id", "game_date")).alias("book_total")))


def played_games(games: DataFrame) -> DataFrame:
    """Games with both scores present and not both 0."""
    g = games.filter(~(F.col("home_score").eqNullSafe(0) & F.col("away_score").eqNullSafe(0)))
    return g.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def targets(games: DataFrame, quotes: DataFrame, franchises: DataFrame,
            book: str = "northstar", linked: DataFrame | None = None) -> DataFrame:
    """Game outcome targets; ``linked`` are the odds games with their league game, if at hand."""
    linked = linked_odds(quotes, franchises, games) if linked is None else linked
    lines = per_league_game(linked, daily_odds(quotes, book), ["total"])
    return odds.targets(played_games(games).join(lines, "game_id", "left"))


def settled_home(games: DataFrame, quotes: DataFrame, franchises: DataFrame,
                 book: str = "northstar", rule: str = "margin_vs_spread") -> DataFrame:
    lines = league_lines(quotes, franchises, games, book).select(
        "game_id", F.col("spread_home").alias("spread"), "total")
    return odds.settle_home_view(played_games(games).join(lines, "game_id", "left"), rule)


def all_fetch_quotes(pages: DataFrame, period: str | None = None,
                     line: str = "current") -> DataFrame:
    """Quotes of every fetch (not only the latest), optionally for one period."""
    p = pages if period is None else pages.filter(F.col("period") == period)
    return odds_pages.quotes(p, line)


def settled_away(games: DataFrame, quotes: DataFrame, pages: DataFrame, franchises: DataFrame,
                 book: str = "northstar") -> DataFrame:
    """Away-side settlement; ``quotes`` are ``latest_quotes``, ``pages`` every stored fetch."""
    linked = linked_odds(quotes, franchises, games)
    closing = (odds.closing_lines(all_fetch_quotes(pages, "full-game"))
               .filter(F.col("sportsbook") == book))
    odds_dates = daily_odds(quotes, book).select("game_id", "game_date", "moneyline_away")
    lines = odds_dates.join(closing.select("game_id", "closing_spread", "closing_total"),
                            "game_id", "left")
    close = per_league_game(linked, lines, ["closing_spread", "closing_total", "moneyline_away"])
    return odds.settle_away_view(played_games(games).join(close, "game_id", "left"))


def market_movement(pages: DataFrame, book: str = "northstar") -> DataFrame:
    spreads = pages.filter((F.col("period") == "full-game") & (F.col("market") == "pointspread"))
    current = odds_pages.flatten_odds_quotes(spreads, "current")
    opening = odds_pages.flatten_odds_quotes(spreads, "opening")
    return odds.market_movement(current, opening, book)


def closing_line_history(games: DataFrame, quotes: DataFrame, pages: DataFrame, archived: DataFrame,
                         franchises: DataFrame, book: str = "northstar") -> DataFrame:
    """One closing home spread and total per played game: the daily pages' values, gaps filled from the archive.

    Each value is filled on its own and carries its source. ``archived`` is the historical odds table.
    """
    sides = ["game_date", "home_team_id", "away_team_id"]
    played = (played_games(games).groupBy("game_id")
              .agg(F.min_by(F.struct(*sides), F.struct("game_date", "home_team_id", "away_team_id")).alias("g"))
              .select("game_id", "g.*"))
    closing = odds.closing_lines(all_fetch_quotes(pages, "full-game")).where(F.col("sportsbook") == book)
    linked = linked_odds(quotes, franchises, games).where("league_game_id is not null").select("game_id", "league_game_id").distinct()
    daily = (linked.join(closing, "game_id", "left").groupBy(F.col("league_game_id").alias("game_id"))
             .agg(F.max_by(F.struct("closing_spread", "closing_total"), "game_id").alias("daily")))
    names = archive.archive_name_table(franchises).select("name", "team_id")
    side = lambda s: F.broadcast(names.select(F.col("name").alias(f"{s}_team"), F.col("team_id").alias(f"{s}_team_id")))
    stored = (archived.join(side("home"), "home_team").join(side("away"), "away_team").groupBy(*sides)
              .agg(F.min_by(F.struct("close_home_spread", F.expr("nullif(close_total, 0)").alias("close_total")),
                            F.struct("page_id", "pair_no")).alias("stored")))
    rows = played.join(daily, "game_id", "left").join(stored, sides, "left")
    told = lambda d, a: F.when(d.isNotNull(), "daily").when(a.isNotNull(), "archive")
    spread, total = ((F.col(f"daily.closing_{c}"), F.col(f"stored.{a}")) for c, a in (("spread", "close_home_spread"), ("total", "close_total")))
    return rows.select("game_id", *sides, F.coalesce(*spread).alias("spread"), told(*spread).alias("spread_source"),
                       F.coalesce(*total).alias("total"), told(*total).alias("total_source"))


# ---------------------------------------------------------------- schedule views

def team_perspective(games: DataFrame) -> DataFrame:
    """Two rows per game, one per side, with opponent, both scores and a home flag."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"),
                 F.lit(1).alias("is_home"), F.col("home_score").alias("team_score"),
                 F.col("away_score").alias("opponent_score"),
                 F.col("home_team_id").alias("venue_team_id")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"),
                 F.lit(0).alias("is_home"), F.col("away_score").alias("team_score"),
                 F.col("home_score").alias("opponent_score"),
                 F.col("home_team_id").alias("venue_team_id")))
    return games.select("game_id", "game_date", F.inline(sides))


def score_ratings(perspective: DataFrame) -> DataFrame:
    scored = perspective.filter(F.col("team_score").isNotNull()
                                & F.col("opponent_score").isNotNull())
    out = scored.groupBy("team_id").agg(
        F.count("*").alias("games"), F.avg("team_score").alias("off_rating"),
        F.avg("opponent_score").alias("def_rating"))
    return out.withColumn("net_rating", F.col("off_rating") - F.col("def_rating"))


def game_context(perspective: DataFrame, franchises: DataFrame,
                 cities: DataFrame | None = None, block_rows: int = 100_000) -> DataFrame:
    """Rest days, back-to-back, rest advantage and travel distance per team-game.

    One row per game and team: of a game with several dates only the earliest counts. The
    venue is the home team's city and state; ``cities`` (``city``, ``state``, ``latitude``,
    ``longitude``) says where it lies. Without it, or for an unknown city, travel distance
    is null. Teams are few, so each team's games are ordered in blocks.
    """
    rest = [F.col("game_date").isNull().alias("_undated"), "game_date", "opponent_id", "venue_team_id"]
    rows = (perspective.filter(F.col("team_id").isNotNull()).groupBy("game_id", "team_id")
            .agg(F.min(F.struct(*rest)).alias("_g")).select("game_id", "team_id", "_g.*"))
    venues = franchises.select(F.col("team_id").alias("venue_team_id"), F.col("team_city").alias("city"), "state")
    if cities is None:
        venues = venues.withColumns({c: F.lit(None).cast("double") for c in ("latitude", "longitude")})
    else:
        venues = venues.join(cities.dropDuplicates(["city", "state"]), ["city", "state"], "left")
    rows = rows.join(F.broadcast(venues), "venue_team_id", "left")
    blocks = OrderedBlocks(rows, ["team_id"], ["game_date", "game_id"], ["team_id", "game_date"], 1, block_rows)
    w = blocks.window()
    rested = blocks.finish(blocks.rows.withColumns({
        "rest_days": F.datediff("game_date", F.lag("game_date").over(w)).cast("int"),
        "travel_distance": haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"),
                                        F.col("longitude"))})).select(
        "game_id", "team_id", "opponent_id", "rest_days", "travel_distance")
    opp = rested.select("game_id", F.col("team_id").alias("opponent_id"),
                        F.col("rest_days").alias("_opp_rest"))
    return rested.join(opp, ["game_id", "opponent_id"], "left").select(
        "game_id", "team_id", "rest_days", flag(F.col("rest_days") == 1).alias("back_to_back"),
        (F.col("rest_days") - F.col("_opp_rest")).cast("int").alias("rest_advantage"),
        "travel_distance")


def calendar_features(games: DataFrame) -> DataFrame:
    """Month, weekday, weekend flag, season start year and progress through the season.

    Season bounds are a grouped aggregate (one row per season) joined back, not
    a window over a whole season.
    """
    d = F.col("game_date")
    rows = games.select("game_id", "game_date").withColumn(
        "season", F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1).cast("int"))
    bounds = rows.groupBy("season").agg(F.min("game_date").alias("_first"),
                                        F.max("game_date").alias("_last"))
    out = rows.join(F.broadcast(bounds), "season", "left")
    span = F.datediff("_last", "_first")
    days = F.datediff(d, "_first")
    return out.select(
        "game_id", "game_date", F.month(d).cast("int").alias("month"),
        F.weekday(d).cast("int").alias("day_of_week"),
        flag(F.weekday(d) >= 5).alias("is_weekend"), "season",
        days.cast("int").alias("days_into_season"),
        F.when(span > 0, days / span).when(d.isNotNull(), F.lit(0.0)).alias("season_progress"))


def game_features(games: DataFrame, franchises: DataFrame,
                  cities: DataFrame | None = None) -> DataFrame:
    persp = team_perspective(games)
    ratings = score_ratings(persp).drop("games")
    ctx = game_context(persp, franchises, cities)
    cal = calendar_features(games)
    return (persp.drop("venue_team_id")
            .join(F.broadcast(ratings), "team_id", "left")
            .join(ctx, ["game_id", "team_id"], "left")
            .join(cal, ["game_id", "game_date"], "left"))


# ---------------------------------------------------------------- composites

def composite_scores(team_games: DataFrame, pages: DataFrame, quotes: DataFrame,
                     franchises: DataFrame, games: DataFrame,
                     book: str = "northstar") -> DataFrame:
    """Team strength, momentum, matchup advantage and market confidence per team-game."""
    form = team_form(team_games).withColumn("opponent", reconcile.opponent_abbr())
    h2h = teams.head_to_head(reconcile.team_game_rows(team_games))
    movement = market_movement(pages, book)
    link = linked_odds(quotes, franchises, games).filter(F.col("league_game_id").isNotNull())
    market = (link.join(movement, "game_id", "inner")
              .groupBy(F.col("league_game_id").alias("game_id"))
              .agg(F.min_by(F.struct("market_consensus", "line_movement"),
                            F.struct("game_date", "game_id")).alias("_m"))
              .select("game_id", "_m.*"))
    out = (form.join(h2h.select("team_id", "opponent", "h2h_win_pct", "h2h_point_diff"),
                     ["team_id", "opponent"], "left")
           .join(market, "game_id", "left"))
    return out.select("game_id", "team_id", *[value.alias(name) for name, value in composites().items()])


def composites() -> dict[str, Column]:
    """Strength, momentum, advantage and confidence of a row of form, head-to-head and market columns."""
    return {"strength": F.col("net_rating_10") * F.col("win_pct_10") * F.col("point_diff_10"),
            "momentum": F.col("win_pct_5") - F.col("win_pct_10"),
            "advantage": F.col("h2h_win_pct") * F.col("h2h_point_diff"),
            "confidence": F.col("market_consensus") * (1 - F.abs(F.col("line_movement")))}


# ---------------------------------------------------------------- model rows

PRIOR_RATES = ("off_rating", "def_rating", "pace", "efg_pct", "tov_pct", "ts_pct")

# Same-game columns of the team feature table: each carries the game's own
# score, so none may reach the model.
SAME_GAME = (
    "min", "pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl",
    "blk", "tov", "pf", "plus_minus", "ts_pct", "efg_pct", "tov_pct", "oreb_pct", "ft_rate",
    "pace", "off_rating", "def_rating", "net_rating", "ast_rate", "tov_rate", "oreb_rate",
    "dreb_rate", "fg_pct", "fg3_pct", "ft_pct", "total_game_minutes",
    "starter_bench_minutes_ratio", "starter_bench_points_ratio")

BET_COLUMNS = ["spread", "total", "spread_pct", "total_pct", "spread_price_diff",
               "moneyline_diff", "total_price_diff", "sharp_spread", "sharp_total", "p_home",
               "p_away", "vig", "fair_home", "fair_away", "moneyline_home", "moneyline_away"]


def training_table(team_games: DataFrame, units: DataFrame, games: DataFrame,
                   quotes: DataFrame, franchises: DataFrame, book: str = "northstar") -> DataFrame:
    """Two rows per game: pre-game team features, betting columns and the game total.

    Rolling frames end at the team's previous game by date. The interaction terms are built from
    the team's previous-game rates, since the same game's rates carry its score.
    Ids, dates, scores, targets and text are removed from the features.
    """
    feats = team_game_features(team_games, units, prior_only=True, by_date=True)
    feats = blocked_rolling(feats.withColumn("_bucket", F.try_to_date("game_date")),
                            ["team_id"], ["_bucket", "game_id"], ["team_id", "_bucket"], PRIOR_RATES, (1,),
                            prior_only=True, with_std=False).drop("_bucket")
    feats = feats.withColumnsRenamed({f"{c}_rolling_1": f"{c}_prev" for c in PRIOR_RATES})
    feats = model.interaction_features(feats, suffix="_prev")
    drop = set(SAME_GAME) | {f"{c}_prev" for c in PRIOR_RATES}
    numeric = [c for c, t in feats.dtypes
               if t in ("double", "bigint", "int") and c not in drop and c != "team_id"]
    feats = feats.select("game_id", "team_id", *numeric)
    label = played_games(games).groupBy("game_id").agg(
        F.min_by(F.col("home_score") + F.col("away_score"), "game_date").cast("double")
        .alias("label"))
    bet = per_league_game(linked_odds(quotes, franchises, games), betting_features(quotes, book),
                          BET_COLUMNS)
    rows = feats.join(label, "game_id", "inner").join(bet, "game_id", "inner")
    return rows.filter(F.col("label").isNotNull())
