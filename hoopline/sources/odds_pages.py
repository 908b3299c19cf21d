"""Stored sportsbook odds pages: embedded page data to one row per quote.

A page is either the full HTML with the data in a ``__NEXT_DATA__`` script, or a
bare JSON response starting at ``pageProps``. Parsing is done with Spark's JSON
functions on the executors: ``get_json_object`` to cut out the game rows and
``from_json`` with a declared schema to read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType,
)


PERIODS = ("full-game", "1st-half", "2nd-half", "1st-quarter", "2nd-quarter", "3rd-quarter",
           "4th-quarter")
MARKETS = ("pointspread", "money-line", "totals")

_GAME_ROWS_PATH = "pageProps.oddsTables[0].oddsTableModel.gameRows"

LINE = StructType([StructField(n, DoubleType()) for n in (
    "homeSpread", "awaySpread", "homeOdds", "awayOdds", "total", "overOdds", "underOdds")])
TEAM = StructType([StructField("name", StringType()), StructField("fullName", StringType())])
GAME_ROWS = ArrayType(StructType([
    StructField("gameView", StructType([
        StructField("gameId", LongType()), StructField("startDate", StringType()),
        StructField("venueName", StringType()), StructField("city", StringType()),
        StructField("state", StringType()), StructField("status", StringType()),
        StructField("homeTeamScore", LongType()), StructField("awayTeamScore", LongType()),
        StructField("homeTeam", TEAM), StructField("awayTeam", TEAM),
    ])),
    StructField("oddsViews", ArrayType(StructType([
        StructField("sportsbook", StringType()),
        StructField("currentLine", LINE), StructField("openingLine", LINE),
    ]))),
]))


_MARKER = 'id="__NEXT_DATA__"'


def page_json(body: Column, fmt: Column) -> Column:
    """The embedded JSON document of a page (HTML script content, or the body itself).

    The script is cut out with plain substring searches (marker, end of the
    opening tag, closing tag) rather than a regular expression over the page.
    """
    after = F.substring_index(body, _MARKER, -1)
    content = F.substring_index(F.substr(after, F.instr(after, ">") + 1), "</script>", 1)
    script = F.when((F.instr(body, _MARKER) > 0) & (F.instr(after, "</script>") > 0), content)
    return F.when(F.lower(fmt) == "html", script).otherwise(body)


def game_rows_json(body: Column, fmt: Column) -> Column:
    """The ``gameRows`` array as JSON text; null when missing or not parseable."""
    doc = page_json(body, fmt)
    rows = F.when(F.lower(fmt) == "html", F.get_json_object(doc, "$.props." + _GAME_ROWS_PATH)) \
        .otherwise(F.get_json_object(doc, "$." + _GAME_ROWS_PATH))
    # The whole document must parse, not only the prefix that holds the rows.
    valid = F.get_json_object(doc, "$").isNotNull()
    return F.when(valid & F.coalesce(F.json_array_length(rows) >= 0, F.lit(False)), rows)


PAGE_PROPS = StructType([StructField("oddsTables", ArrayType(StructType([
    StructField("oddsTableModel", StructType([StructField("gameRows", GAME_ROWS)]))])))])
# Both page shapes in one schema: HTML data nests under props, JSON starts at pageProps.
PAGE_DOC = StructType([StructField("props", StructType([StructField("pageProps", PAGE_PROPS)])),
                       StructField("pageProps", PAGE_PROPS)])


def parsed_game_rows(body: Column, fmt: Column) -> Column:
    """The page's game rows parsed once with the declared schema; null if the page does not parse."""
    doc = F.from_json(page_json(body, fmt), PAGE_DOC)
    props = F.when(F.lower(fmt) == "html", doc["props"]["pageProps"]).otherwise(doc["pageProps"])
    return F.get(props["oddsTables"], 0)["oddsTableModel"]["gameRows"]


def extract_page_json(pages: DataFrame) -> DataFrame:
    """Page keys with the page's game rows as JSON text and their count."""
    rows = game_rows_json(F.col("body"), F.col("format"))
    return pages.select(
        "page_id", "page_date", "period", "market", "fetched_at",
        rows.alias("game_rows_json"),
    ).withColumn("n_game_rows", F.coalesce(F.json_array_length("game_rows_json"), F.lit(0))
                 .cast("int"))


PAGE = ["page_id", "page_date", "period", "market", "fetched_at"]


def page_quotes(pages: DataFrame, line: str = "current") -> DataFrame:
    """Each page with its ``quotes``, one for each game and sportsbook.

    A page is one row, and everything about it is settled within that row: team names are
    those of the game's first row on the page, and a book listed twice for one game keeps its
    last listing. So the page text is parsed where it is read and goes no further. Null views,
    books and empty lines are skipped: spreads need ``homeSpread``, moneylines ``homeOdds``
    and totals ``total``.
    """
    if line not in ("current", "opening"):
        raise ValueError("line must be 'current' or 'opening'")
    spread, total = F.col("market") == "pointspread", F.col("market") == "totals"

    def wanted(view: Column) -> Column:
        prices = view[f"{line}Line"]
        needed = (F.when(spread, prices["homeSpread"]).when(total, prices["total"])
                  .when(F.col("market") == "money-line", prices["homeOdds"]))
        return view["sportsbook"].isNotNull() & needed.isNotNull()

    def quote(game_id: Column, view: Column) -> Column:
        prices = view[f"{line}Line"]
        first = F.get(F.col("_games"), (F.array_position("_ids", game_id) - 1).cast("int"))["gameView"]
        return F.struct(
            game_id.alias("game_id"), view["sportsbook"].alias("sportsbook"),
            first["homeTeam"]["fullName"].alias("home_team"),
            first["awayTeam"]["fullName"].alias("away_team"),
            F.when(spread, prices["homeSpread"]).when(total, prices["total"]).alias("home_line"),
            F.when(spread, prices["awaySpread"]).when(total, prices["total"]).alias("away_line"),
            F.when(total, prices["overOdds"]).otherwise(prices["homeOdds"]).cast("bigint").alias("home_odds"),
            F.when(total, prices["underOdds"]).otherwise(prices["awayOdds"]).cast("bigint").alias("away_odds"))

    listed = F.flatten(F.transform(
        F.filter("_games", lambda g: g["oddsViews"].isNotNull()),
        lambda g: F.transform(F.filter(g["oddsViews"], wanted), lambda v: quote(g["gameView"]["gameId"], v))))
    same = lambda a, b: (a["game_id"] == b["game_id"]) & (a["sportsbook"] == b["sportsbook"])
    last = F.filter("_listed", lambda q, i: ~F.exists(F.slice("_listed", i + 2, F.size("_listed")),
                                                      lambda later: same(later, q)))
    games = F.filter(parsed_game_rows(F.col("body"), F.col("format")),
                     lambda g: g["gameView"]["gameId"].isNotNull())
    return (pages.select(*PAGE, games.alias("_games"))
            .select(*PAGE, "_games", F.transform("_games", lambda g: g["gameView"]["gameId"]).alias("_ids"))
            .select(*PAGE, listed.alias("_listed"))
            .select(*PAGE, last.alias("quotes")))


def quotes(pages: DataFrame, line: str = "current", latest: bool = False) -> DataFrame:
    """One row per page, game and sportsbook; a page stored twice counts once.

    With ``latest`` only the latest fetch of each (page_date, period, market) counts, ties
    going to the larger page id.
    """
    rows = page_quotes(pages, line)
    if latest:
        keys = ["page_date", "period", "market"]
        last = F.max_by(F.struct("page_id", "fetched_at", "quotes"), F.struct("fetched_at", "page_id"))
        rows = rows.groupBy(*keys).agg(last.alias("_page")).select(*keys, "_page.*")
    else:
        rows = rows.groupBy(*PAGE).agg(F.first("quotes").alias("quotes"))
    return rows.select(*PAGE, F.inline("quotes"))


QUOTE_COLUMNS = ["page_date", "period", "market", "game_id", "sportsbook", "home_team",
                 "away_team", "home_line", "away_line", "home_odds", "away_odds"]


def flatten_odds_quotes(pages: DataFrame, line: str = "current") -> DataFrame:
    """Quotes of the latest fetch of each (page_date, period, market)."""
    return quotes(pages, line, latest=True).select(*QUOTE_COLUMNS)


def daily_odds_table(quotes_with_fetch: DataFrame, book: str = "northstar",
                     period: str = "full-game") -> DataFrame:
    """The daily odds table: one row per provider game and date.

    Every game quoted on any page of a date gets a row; the chosen book's and
    period's markets are folded into columns with conditional aggregates (spread
    lines and prices, moneylines, total and its prices), null where that book did
    not quote. ``game_date`` is the page date. Team names are those of the
    earliest page quoting the game that day. The quotes must come from one fetch
    per (page_date, period, market), so each column has at most one value.
    """
    q = quotes_with_fetch.withColumnRenamed("page_date", "game_date")
    m = F.col("market")
    mine = (F.col("sportsbook") == book) & (F.col("period") == period)

    def pick(market, c):
        return F.max(F.when(mine & (m == market), F.col(c)))

    order = F.struct("fetched_at", "page_id")
    return q.groupBy("game_id", "game_date").agg(
        F.min_by(F.struct("home_team", "away_team"), order).alias("_t"),
        pick("pointspread", "home_line").alias("spread_home"),
        pick("pointspread", "away_line").alias("spread_away"),
        pick("pointspread", "home_odds").alias("spread_home_odds"),
        pick("pointspread", "away_odds").alias("spread_away_odds"),
        pick("money-line", "home_odds").alias("moneyline_home"),
        pick("money-line", "away_odds").alias("moneyline_away"),
        pick("totals", "home_line").alias("total"),
        pick("totals", "home_odds").alias("total_over_odds"),
        pick("totals", "away_odds").alias("total_under_odds"),
    ).select("game_id", "game_date", "_t.home_team", "_t.away_team", *DAILY_FIELDS)


DAILY_FIELDS = ["spread_home", "spread_away", "spread_home_odds", "spread_away_odds",
                "moneyline_home", "moneyline_away", "total", "total_over_odds",
                "total_under_odds"]


def latest_quotes_with_fetch(pages: DataFrame, line: str = "current") -> DataFrame:
    return quotes(pages, line, latest=True)


def wide_odds(quotes_with_fetch: DataFrame) -> DataFrame:
    """Export shape: one row per game and date, a column per period, book and field.

    The long quote table is folded with a pivot over ``period_book_field`` names.
    The books are read from the data in a first small pass over the distinct
    (period, book) pairs, which are few and bounded.
    """
    q = quotes_with_fetch.withColumnRenamed("page_date", "game_date")
    m = F.col("market")
    fields = {
        "spread_home": F.when(m == "pointspread", F.col("home_line")),
        "spread_away": F.when(m == "pointspread", F.col("away_line")),
        "spread_home_odds": F.when(m == "pointspread", F.col("home_odds").cast("double")),
        "spread_away_odds": F.when(m == "pointspread", F.col("away_odds").cast("double")),
        "moneyline_home": F.when(m == "money-line", F.col("home_odds").cast("double")),
        "moneyline_away": F.when(m == "money-line", F.col("away_odds").cast("double")),
        "total": F.when(m == "totals", F.col("home_line")),
        "total_over_odds": F.when(m == "totals", F.col("home_odds").cast("double")),
        "total_under_odds": F.when(m == "totals", F.col("away_odds").cast("double")),
    }
    long = q.select("game_id", "game_date", "period", "sportsbook",
                    F.explode(F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value"))
                                        for k, v in fields.items()])).alias("_f"))
    long = long.filter(F.col("_f.value").isNotNull()).select(
        "game_id", "game_date",
        F.concat_ws("_", "period", "sportsbook", "_f.field").alias("_name"), "_f.value")
    return long.groupBy("game_id", "game_date").pivot("_name").agg(F.max("value"))
