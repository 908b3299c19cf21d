"""Team-name resolution, odds-to-game linking and betting-market features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    american_prob, cmp, div, flag, fold_name, reciprocal_prob,
)

# Names the odds pages write that match no franchise field, folded to lower case,
# with the franchise each means. The shared city 'Port Calder' alone means the
# Mariners. One table serves every feed.
DEFAULT_ALIASES = {
    "kestrel pt. kites": "Kestrel Point Kites",
    "riverside hts rapids": "Riverside Heights Rapids",
    "port calder": "Port Calder Mariners",
}


def alias_table(franchises: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """(alias, team_id, full_team_name): one row per folded alias, best priority first.

    Priority: full name, city (only when one team has it), nickname, abbreviation,
    then the alias list. The result has at most five rows per team plus the
    aliases, so it is small by construction and safe to broadcast.
    """
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    f = franchises.select("team_id", "full_team_name", "team_city", "team_name", "team_abbrev")
    city_teams = f.groupBy(fold_name("team_city").alias("alias")).agg(
        F.count("*").alias("_n"))
    unique_city = (f.withColumn("alias", fold_name("team_city"))
                   .join(city_teams.filter("_n = 1").select("alias"), "alias", "left_semi"))
    candidates = [
        f.select(fold_name("full_team_name").alias("alias"), F.lit(0).alias("prio"), "team_id",
                 "full_team_name"),
        unique_city.select("alias", F.lit(1).alias("prio"), "team_id", "full_team_name"),
        f.select(fold_name("team_name").alias("alias"), F.lit(2).alias("prio"), "team_id",
                 "full_team_name"),
        f.select(fold_name("team_abbrev").alias("alias"), F.lit(3).alias("prio"), "team_id",
                 "full_team_name"),
    ]
    if aliases:
        spark = franchises.sparkSession
        listed = spark.createDataFrame([(k.strip().lower(), v.strip().lower())
                                        for k, v in aliases.items()],
                                       "alias STRING, _target STRING")
        by_name = f.select(fold_name("full_team_name").alias("_target"), "team_id",
                           "full_team_name")
        candidates.append(listed.join(by_name, "_target", "inner")
                          .select("alias", F.lit(4).alias("prio"), "team_id", "full_team_name"))
    allc = candidates[0]
    for c in candidates[1:]:
        allc = allc.unionByName(c)
    best = allc.groupBy("alias").agg(
        F.min_by(F.struct("team_id", "full_team_name"), F.struct("prio", "team_id")).alias("_b"))
    return best.select("alias", "_b.team_id", "_b.full_team_name")


def resolve_names(df: DataFrame, name_col: str, aliases: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>team_id`` for a name column through the alias table (broadcast)."""
    a = F.broadcast(aliases.select(F.col("alias").alias(f"_{prefix}alias"),
                                   F.col("team_id").alias(f"{prefix}team_id")))
    return (df.join(a, fold_name(name_col) == F.col(f"_{prefix}alias"), "left")
            .drop(f"_{prefix}alias"))


def resolve_team_alias(raw_names: DataFrame, franchises: DataFrame,
                       aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct raw name with the team it resolves to (null if none)."""
    table = F.broadcast(alias_table(franchises, aliases).withColumnRenamed("alias", "_alias"))
    names = raw_names.select("raw_name").distinct()
    return names.join(table, fold_name("raw_name") == F.col("_alias"), "left").select(
        "raw_name", "team_id", "full_team_name")


def odds_team_names(games: DataFrame) -> DataFrame:
    return (games.select(F.col("home_team").alias("raw_name"))
            .unionByName(games.select(F.col("away_team").alias("raw_name")))
            .filter(F.col("raw_name").isNotNull()))


def with_team_ids(odds: DataFrame, franchises: DataFrame,
                  aliases: dict[str, str] | None = None) -> DataFrame:
    table = alias_table(franchises, aliases)
    out = resolve_names(odds, "home_team", table, "home_")
    return resolve_names(out, "away_team", table, "away_")


def link_odds_to_games(odds_games: DataFrame, games: DataFrame) -> DataFrame:
    """League game id for each odds game by date and both team ids (largest id wins)."""
    keyed = games.filter(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    last = keyed.groupBy("game_date", "home_team_id", "away_team_id").agg(
        F.max("game_id").alias("league_game_id"))
    return odds_games.join(last, ["game_date", "home_team_id", "away_team_id"], "left")


def unmatched_odds(linked: DataFrame) -> DataFrame:
    """Odds games that link to no league game, each carrying the total count.

    The count is a one-row aggregate joined back by broadcast, so the plan stays
    lazy and nothing passes through the driver.
    """
    missing = linked.filter(F.col("league_game_id").isNull())
    total = missing.agg(F.count("*").alias("unmatched_total"))
    return missing.crossJoin(F.broadcast(total)).select(
        "game_id", "game_date", "home_team", "away_team", "unmatched_total")


def price_skew(odds: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Home minus away prices, over minus under, and two sharp flags (price above a threshold)."""
    def sharp(a, b):
        return (F.when(F.col(a) > threshold, F.lit(1)).when(F.col(b) > threshold, F.lit(-1))
                .otherwise(F.lit(0)).cast("int"))

    return odds.withColumns({
        "spread_price_diff": (F.col("spread_home_odds") - F.col("spread_away_odds")).cast("double"),
        "moneyline_diff": (F.col("moneyline_home") - F.col("moneyline_away")).cast("double"),
        "total_price_diff": (F.col("total_over_odds") - F.col("total_under_odds")).cast("double"),
        "sharp_spread": sharp("spread_home_odds", "spread_away_odds"),
        "sharp_total": sharp("total_over_odds", "total_under_odds"),
    })


def vig_fair_odds(odds: DataFrame, odds_format: str = "reciprocal") -> DataFrame:
    """Implied probabilities, vig and fair moneylines.

    The feature table reads ``1/(1 + ml)``; ``odds_format='american'`` uses the
    American-odds rule of ``american_prob``.
    """
    prob = reciprocal_prob if odds_format == "reciprocal" else american_prob
    out = odds.withColumns({"p_home": prob("moneyline_home"), "p_away": prob("moneyline_away")})
    out = out.withColumn("vig", F.col("p_home") + F.col("p_away") - 1)
    return out.withColumns({
        "fair_home": F.col("moneyline_home") * (1 - F.col("vig") / 2),
        "fair_away": F.col("moneyline_away") * (1 - F.col("vig") / 2),
    })


def american_implied_prob(moneyline_quotes: DataFrame) -> DataFrame:
    out = moneyline_quotes.withColumns({"p_home": american_prob("home_odds"),
                                        "p_away": american_prob("away_odds")})
    return out.withColumn("overround", F.col("p_home") + F.col("p_away"))


def line_features(odds: DataFrame) -> DataFrame:
    """Spread sign, and the total over the mean total of the whole table.

    The whole-table mean is a one-row aggregate broadcast back to every row.
    """
    mean_total = odds.agg(F.avg("total").alias("_mean_total"))
    return odds.crossJoin(F.broadcast(mean_total)).withColumns({
        "spread": F.col("spread_home"),
        "spread_pct": div("spread_home", F.abs("spread_home")),
        "total_pct": div("total", "_mean_total"),
    }).drop("_mean_total")


def closing_lines(all_quotes: DataFrame) -> DataFrame:
    """Opening and closing home spread and total per game and book over every fetch.

    Opening values come from the earliest fetch that has one, closing values from
    the latest; equal fetch times go to the larger page id either way.
    """
    first = F.struct("fetched_at", (-F.col("page_id")).alias("p"))
    last = F.struct("fetched_at", "page_id")
    spread = F.when(F.col("market") == "pointspread", F.col("home_line"))
    total = F.when(F.col("market") == "totals", F.col("home_line"))
    out = all_quotes.groupBy("game_id", "sportsbook").agg(
        F.min_by(spread, F.when(spread.isNotNull(), first)).alias("opening_spread"),
        F.max_by(spread, F.when(spread.isNotNull(), last)).alias("closing_spread"),
        F.min_by(total, F.when(total.isNotNull(), first)).alias("opening_total"),
        F.max_by(total, F.when(total.isNotNull(), last)).alias("closing_total"))
    return out.withColumn("line_movement", F.col("closing_spread") - F.col("opening_spread"))


def market_movement(current: DataFrame, opening: DataFrame, book: str = "northstar") -> DataFrame:
    """Per game: the book's move from opening to current spread, spread spread across books."""
    cur = current.groupBy("game_id").agg(
        F.max(F.when(F.col("sportsbook") == book, F.col("home_line"))).alias("_cur"),
        F.stddev_samp("home_line").alias("market_consensus"),
        F.count_distinct("sportsbook").alias("n_books"))
    opn = opening.filter(F.col("sportsbook") == book).groupBy("game_id").agg(
        F.max("home_line").alias("_open"))
    return cur.join(opn, "game_id", "left").select(
        "game_id", (F.col("_cur") - F.col("_open")).alias("line_movement"),
        "market_consensus", "n_books")


def distinct_odds_games(quotes_df: DataFrame) -> DataFrame:
    return quotes_df.groupBy("page_date", "game_id").agg(
        F.array_sort(F.collect_set("market")).alias("markets"),
        F.count_distinct("sportsbook").alias("n_books"))


def compact_daily_odds(quotes_df: DataFrame, book: str = "northstar") -> DataFrame:
    """Master table: one row per (game_id, shifted date), the first landed page's row kept.

    The master table dates a game one day after its page; that shift is applied here
    once. Sorted by date and game id, as the master file is written.
    """
    q = (quotes_df.filter((F.col("sportsbook") == book) & (F.col("period") == "full-game"))
         .withColumn("game_date", F.date_add("page_date", 1)))
    order = F.struct("fetched_at", "page_id")
    spread = F.when(F.col("market") == "pointspread", F.col("home_line"))
    total = F.when(F.col("market") == "totals", F.col("home_line"))
    first = q.groupBy("game_id", "game_date").agg(
        F.min_by(F.struct("home_team", "away_team"), order).alias("_r"),
        F.min_by(spread, F.when(spread.isNotNull(), order)).alias("spread_home"),
        F.min_by(total, F.when(total.isNotNull(), order)).alias("total"))
    return (first.select("game_id", "game_date", "_r.*", "spread_home", "total")
            .orderBy("game_date", "game_id"))


def targets(games: DataFrame) -> DataFrame:
    """Outcome targets; a ``total`` column, when present, is the linked book's total."""
    g = games if "total" in games.columns else games.withColumn("total", F.lit(None).cast("double"))
    total = F.col("home_score") + F.col("away_score")
    return g.select(
        "game_id", "game_date",
        flag(F.col("home_score") > F.col("away_score")).alias("target_win"),
        (F.col("home_score") - F.col("away_score")).alias("target_spread"),
        total.alias("target_total"),
        flag(total > F.col("total")).alias("target_over"))


def settle_home_view(games: DataFrame, rule: str = "margin_vs_spread") -> DataFrame:
    """Home-side settlement. ``rule='usual'`` settles ATS as cmp(margin + spread, 0)."""
    d = F.col("home_score") - F.col("away_score")
    points = F.col("home_score") + F.col("away_score")
    ats = cmp(d, F.col("spread")) if rule == "margin_vs_spread" else cmp(d + F.col("spread"), F.lit(0))
    return games.select(
        "game_id", "game_date", flag(d > 0).alias("home_win"), d.alias("margin"),
        points.alias("points"), ats.alias("ats"), cmp(points, F.col("total")).alias("over_under"),
        flag(d > 0).alias("ml_result"))


def settle_away_view(games: DataFrame) -> DataFrame:
    """Away-side settlement against the closing spread and total."""
    d = F.col("away_score") - F.col("home_score")
    s = F.abs(F.col("closing_spread"))
    ats = F.when(d > s, F.lit(1)).when(d < -s, F.lit(-1)).otherwise(F.lit(0)).cast("int")
    p_away = american_prob("moneyline_away")
    return games.select(
        "game_id", "game_date", ats.alias("ats"),
        cmp(F.col("home_score") + F.col("away_score"), F.col("closing_total")).alias("over_under"),
        p_away.alias("p_away"),
        (p_away - flag(d > 0)).alias("prediction_error"))


def settle_period_bets(quotes: DataFrame, linked: DataFrame, scores: DataFrame) -> DataFrame:
    """Half and quarter bets settled by the points of that part: 1, 0 or -1 for the home side or the over.

    ``linked`` gives the league game of each odds game and date, ``scores`` the points per part.
    """
    games = linked.where("league_game_id is not null").select("game_id", F.col("game_date").alias("page_date"), "league_game_id")
    rows = (quotes.join(games, ["game_id", "page_date"])
            .join(scores.withColumnRenamed("game_id", "league_game_id"), ["league_game_id", "period"]))
    home, away, line = F.col("home_points"), F.col("away_points"), F.col("home_line")
    margin = (F.when(F.col("market") == "pointspread", home + line - away)
              .when(F.col("market") == "totals", home + away - line).otherwise(home - away))
    return rows.select("page_date", "period", "market", "game_id", "sportsbook", "league_game_id", line.alias("line"),
                       "home_points", "away_points", F.signum(margin).cast("int").alias("result"))


def value_bets(quotes: DataFrame) -> DataFrame:
    """Each quoted side against what the other books' prices for the same bet imply.

    ``fair_prob`` averages the other books' chances of the side, freed of their margin, and
    ``edge`` is the expected gain on a stake of 1 at this book's price. The other books are the
    rows before and after in the bet's order by book, so a book's own price never enters.
    """
    home, away = american_prob("home_odds"), american_prob("away_odds")
    total = F.col("market") == "totals"
    side = lambda name, over, price, chance: F.struct(
        F.when(total, over).otherwise(name).alias("side"), F.col(price).alias("odds"), (chance / (home + away)).alias("fair"))
    rows = quotes.where("home_odds <> 0 and away_odds <> 0").select(
        "page_date", "period", "market", "game_id", "sportsbook", F.col("home_line").alias("line"),
        F.inline(F.array(side("home", "over", "home_odds", home), side("away", "under", "away_odds", away))))
    odds = F.col("odds")
    rows = rows.withColumn("payout", F.when(odds > 0, 1 + odds / 100).otherwise(1 - 100 / odds))
    bet = Window.partitionBy("page_date", "period", "market", "game_id", "line", "side").orderBy("sportsbook")
    others = (bet.rowsBetween(Window.unboundedPreceding, -1), bet.rowsBetween(1, Window.unboundedFollowing))
    count, fair = (sum(F.coalesce(f.over(w), F.lit(0)) for w in others) for f in (F.count("*"), F.sum("fair")))
    most = F.greatest(*[F.max("payout").over(w) for w in others])
    rows = rows.withColumns({"n_peers": count.cast("bigint"), "_fair": fair, "_most": most})
    rows = rows.withColumn("fair_prob", F.when(F.col("n_peers") > 0, F.try_divide("_fair", "n_peers")))
    return rows.select("page_date", "period", "market", "game_id", "sportsbook", "side", "line", "odds", "n_peers", "fair_prob",
                       "payout", (F.col("fair_prob") * F.col("payout") - 1).alias("edge"),
                       F.coalesce(F.col("payout") >= F.col("_most"), F.lit(True)).alias("best_price"))
