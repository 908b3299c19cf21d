"""Odds pages settled within their row, and orders over few keys cut into blocks."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopline.operators import teams
from hoopline.plans import jobs
from hoopline.sources import archive, odds_pages

DAY, NOON = datetime.date(2024, 1, 5), datetime.datetime(2024, 1, 5, 12)


def _game(game_id, home, views):
    return {"gameView": {"gameId": game_id, "homeTeam": {"fullName": home}, "awayTeam": {"fullName": "Away"}},
            "oddsViews": views}


def _view(book, spread):
    return {"sportsbook": book, "currentLine": {"homeSpread": spread, "awaySpread": 1.0, "homeOdds": -110, "awayOdds": -105}}


def _pages(spark, *pages):
    """Made-up pages for the test: (page id, fetched at, game rows)."""
    body = lambda rows: json.dumps({"pageProps": {"oddsTables": [{"oddsTableModel": {"gameRows": rows}}]}})
    return spark.createDataFrame(
        [(k, DAY, "full-game", "pointspread", at, "json", rows if isinstance(rows, str) else body(rows)) for k, at, rows in pages],
        "page_id long, page_date date, period string, market string, fetched_at timestamp, format string, body string")


def _spreads(df):
    return sorted((r.page_id, r.game_id, r.sportsbook, r.home_team, r.home_line) for r in df.collect())


def test_repeated_games_books_and_null_views(spark):
    rows = [_game(1, "First", [_view("a", -3.5), None, _view("a", -4.5), _view(None, 1.0), _view("b", None)]),
            _game(2, "Other", None), None, _game(None, "No id", [_view("a", 9.0)]),
            _game(1, "Second", [_view("c", 2.0), _view("a", -5.5)])]
    pages = _pages(spark, (7, NOON, rows), (7, NOON, rows), (8, NOON, "no page"), (9, None, []))
    assert _spreads(odds_pages.quotes(pages)) == [(7, 1, "a", "First", -5.5), (7, 1, "c", "First", 2.0)]


def test_latest_fetch_wins_and_ties_go_to_the_larger_id(spark):
    one = lambda x: [_game(1, "H", [_view("a", x)])]
    later = NOON + datetime.timedelta(hours=1)
    pages = _pages(spark, (3, later, one(1.0)), (4, later, one(2.0)), (5, NOON, one(3.0)))
    assert _spreads(odds_pages.quotes(pages, latest=True)) == [(4, 1, "a", "H", 2.0)]


def test_page_text_is_parsed_once_and_never_shuffled(spark, sf0001):
    plan = jobs.flatten_odds_quotes(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [k for k, line in enumerate(plan) if "Exchange" in line]
    assert len(shuffles) == 1
    assert not any("body" in line for line in plan[:shuffles[0] + 1])
    assert sum("from_json" in line for line in plan) == 1


def test_archive_pairs_do_not_depend_on_the_stretch(spark):
    cells = F.transform(F.sequence(F.lit(0), F.lit(12)), lambda k: F.concat_ws("-", "page_id", "row_no", k))
    rows = (spark.range(2).withColumnRenamed("id", "page_id")
            .join(spark.range(0, 60).where("id % 7 != 3").withColumnRenamed("id", "row_no"))
            .select("page_id", F.lit("nba").alias("sport"), F.lit(2020).cast("long").alias("season"), "row_no", cells.alias("cells")))
    plain = rows.where("row_no > 0").withColumn("n", F.row_number().over(Window.partitionBy("page_id").orderBy("row_no")))
    want = {(r.page_id, (r.n + 1) // 2, r.cells[3]) for r in plain.collect() if r.n % 2}
    for stretch in (3, 1000):
        got = {(r.page_id, r.pair_no, r.away_team) for r in archive.pair_archive_rows(rows, stretch=stretch).collect()}
        assert got <= want and len(got) == sum(plain.where(f"page_id = {p}").count() // 2 for p in (0, 1))


def test_rolling_by_date_never_sees_later_games(spark):
    """Game ids run against the dates, and every later game is changed."""
    def form(later):
        rows = spark.createDataFrame([(1, f"00{90 - k}", f"2024-01-{k + 10}", float(k if k < 5 else later)) for k in range(10)],
                                     "team_id long, game_id string, game_date string, pts double")
        out = teams.team_rolling(rows, prior_only=True, stats=("pts",), by_date=True)
        return {r.game_date: r.pts_rolling_3 for r in out.collect()}
    one, other = form(100), form(-7)
    early = [f"2024-01-{k + 10}" for k in range(6)]
    assert [one[d] for d in early] == [other[d] for d in early] == [0.0, 0.0, 0.5, 1.0, 2.0, 3.0]
