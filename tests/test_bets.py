"""Bets on parts of a game and prices against other books, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime

import pytest

from hoopline.operators import odds, plays

DAY = datetime.date(2024, 1, 5)
QUOTES = ("page_date date, period string, market string, game_id long, sportsbook string, home_line double, "
          "home_odds long, away_odds long")


def test_parts_are_settled_with_their_own_points(spark):
    old, new = datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 6)
    events = spark.createDataFrame([
        ("g", 1, 1, "10 - 12", old), ("g", 1, 1, "11 - 12", new),   # amended: 11 away, 12 home
        ("g", 2, 2, "20 - 30", old), ("g", 3, 2, None, old), ("g", 4, 2, "20-31", old),
        ("g", 5, 3, "40 - 35", old), ("g", 6, 5, "60 - 61", old)],
        "game_id string, event_num long, period int, score string, ingested_at timestamp")
    scores = plays.part_scores(events)
    assert {(r.period, r.home_points, r.away_points) for r in scores.collect()} == {
        ("1st-half", 30, 20), ("2nd-half", 31, 40), ("1st-quarter", 12, 11), ("2nd-quarter", 18, 9), ("3rd-quarter", 5, 20)}
    quotes = spark.createDataFrame([
        (DAY, "1st-half", "pointspread", 7, "a", -10.0, -110, -110), (DAY, "1st-half", "totals", 7, "a", 50.5, -110, -110),
        (DAY, "2nd-half", "money-line", 7, "a", None, -110, -110), (DAY, "1st-quarter", "pointspread", 7, "b", 0.5, 1, 1),
        (DAY, "4th-quarter", "money-line", 7, "a", None, 1, 1), (DAY, "1st-half", "money-line", 8, "a", None, 1, 1)], QUOTES)
    linked = spark.createDataFrame([(7, DAY, "g"), (8, DAY, None)], "game_id long, game_date date, league_game_id string")
    got = {(r.period, r.market): r.result for r in odds.settle_period_bets(quotes, linked, scores).collect()}
    assert got == {("1st-half", "pointspread"): 0, ("1st-half", "totals"): -1, ("2nd-half", "money-line"): -1,
                   ("1st-quarter", "pointspread"): 1}


def test_prices_are_held_against_other_books_only(spark):
    def bets(own):
        rows = [(DAY, "full-game", "totals", 1, "a", 200.0, own, -110), (DAY, "full-game", "totals", 1, "b", 200.0, 100, -100),
                (DAY, "full-game", "totals", 1, "c", 200.0, -300, 100), (DAY, "full-game", "totals", 1, "d", 201.0, 150, -150),
                (DAY, "full-game", "money-line", 1, "a", None, 0, 100)]
        return {(r.sportsbook, r.side): r for r in odds.value_bets(spark.createDataFrame(rows, QUOTES)).collect()}

    got = bets(120)
    assert set(got) == {(b, s) for b in "abcd" for s in ("over", "under")}
    over = got["a", "over"]
    assert (over.n_peers, over.payout, over.best_price) == (2, 2.2, True)
    assert over.fair_prob == pytest.approx((0.5 + 0.75 / 1.25) / 2) and over.edge == pytest.approx(0.55 * 2.2 - 1)
    assert not got["b", "over"].best_price
    assert (got["d", "over"].n_peers, got["d", "over"].fair_prob, got["d", "over"].best_price) == (0, None, True)
    assert bets(-500)["a", "over"].fair_prob == over.fair_prob
