"""Operators on small hand-built rows, including odd ones (nulls, repeats, ties).

Each case states its expected values directly or checks against a brute-force
computation in plain Python.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    american_prob, date_as_written, eastern_time_of_day, normalize_game_id, parse_minutes,
)
from hoopline.operators import odds, players, plays, reconcile, teams
from hoopline.operators.windows import blocked_rolling, rolling_columns
from hoopline.sources import archive


def test_rolling_example_from_the_definition(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), f"g{d}", float(p)) for d, p in
         [(1, 100), (2, 110), (3, 105), (4, 115), (5, 120)]],
        "person_id INT, game_date DATE, game_id STRING, pts DOUBLE")
    out = rolling_columns(rows, ["person_id"], ["game_date", "game_id"], ["pts"], [3]) \
        .orderBy("game_date").collect()
    means = [r.pts_rolling_3 for r in out]
    sds = [r.pts_rolling_3_std for r in out]
    assert means == pytest.approx([100, 105, 105, 110, 113.333333], abs=1e-4)
    assert sds[0] is None
    assert sds[1:] == pytest.approx([7.0711, 5, 5, 7.6376], abs=1e-4)


def test_prior_only_frame_ends_at_previous_game(spark):
    rows = spark.createDataFrame([(1, i, float(i)) for i in range(1, 5)],
                                 "team_id INT, game INT, pts DOUBLE")
    out = rolling_columns(rows, ["team_id"], ["game"], ["pts"], [2], prior_only=True,
                          with_std=False).orderBy("game").collect()
    assert [r.pts_rolling_2 for r in out] == [None, 1.0, 1.5, 2.5]


def test_blocked_rolling_equals_one_window(spark):
    """Rolling over overlapping blocks gives the unpartitioned window's values exactly."""
    random.seed(7)
    data = [(random.choice([1, 2, 3]), dt.date(2024, 1, 1) + dt.timedelta(days=random.randint(0, 40)),
             f"g{i:04d}", random.choice([None, float(random.randint(0, 40))])) for i in range(500)]
    rows = spark.createDataFrame(data, "team_id INT, d DATE, game_id STRING, x DOUBLE")
    blocked = blocked_rolling(rows, [], ["d", "game_id", "team_id"], ["d"], ["x"], [3, 5],
                              block_rows=37).orderBy("d", "game_id", "team_id").collect()
    ordered = sorted(data, key=lambda t: (t[1], t[2], t[0]))
    for n in (3, 5):
        want = []
        for i in range(len(ordered)):
            vals = [t[3] for t in ordered[max(0, i - n + 1):i + 1] if t[3] is not None]
            want.append(sum(vals) / len(vals) if vals else None)
        got = [r[f"x_rolling_{n}"] for r in blocked]
        assert got == pytest.approx(want)
    per_team = blocked_rolling(rows, ["team_id"], ["d", "game_id"], ["team_id", "d"], ["x"], [3],
                               block_rows=11)
    plain = rolling_columns(rows, ["team_id"], ["d", "game_id"], ["x"], [3], with_std=False)
    a = sorted((r.game_id, r.x_rolling_3) for r in per_team.collect())
    b = sorted((r.game_id, r.x_rolling_3) for r in plain.collect())
    assert a == b


def test_rest_categories_example(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 1, 1), "b"), (1, dt.date(2024, 1, 2), "c"),
         (1, dt.date(2024, 1, 4), "d"), (1, dt.date(2024, 1, 7), "e")],
        "person_id INT, game_date DATE, game_id STRING")
    out = players.player_rest(rows).orderBy("game_date", "game_id").collect()
    assert [r.days_rest for r in out] == [None, 0, 1, 2, 3]
    assert [r.rest_category for r in out] == [None, "1", "2", "3", "4+"]
    assert [r.is_back_to_back for r in out] == [0, 0, 1, 0, 0]


def test_lead_changes_example(spark):
    ev = spark.createDataFrame([("g", i, t) for i, t in enumerate(["A", "A", None, None, "B"])] +
                               [("one", 1, "A")], "game_id STRING, event_num INT, team_leading STRING")
    got = {r.game_id: r.lead_changes for r in plays.lead_changes(ev).collect()}
    assert got == {"g": 4, "one": 0}


def test_margin_stats_ignores_text(spark):
    ev = spark.createDataFrame([("g", "5"), ("g", "TIE"), ("g", "-3"), ("g", "N/A"), ("h", None)],
                               "game_id STRING, score_margin STRING")
    got = {r.game_id: r for r in plays.margin_stats(ev).collect()}
    assert (got["g"].max_lead, got["g"].min_lead) == (5, -3)
    assert got["g"].lead_volatility == pytest.approx(math.sqrt(49 / 3))
    assert got["h"].max_lead is None


def test_latest_play_event_wins_and_copies_collapse(spark):
    t = dt.datetime(2024, 1, 1)
    ev = spark.createDataFrame(
        [("g", 1, "old", t), ("g", 1, "new", t + dt.timedelta(days=1)), ("g", 1, "new", t + dt.timedelta(days=1)),
         ("g", 2, "x", t), ("g", 2, "x", t)],
        "game_id STRING, event_num INT, action_text STRING, ingested_at TIMESTAMP")
    got = sorted((r.event_num, r.action_text) for r in reconcile.latest_play_events(ev).collect())
    assert got == [(1, "new"), (2, "x")]


def test_text_parsers(spark):
    df = spark.createDataFrame(
        [("22400001.0", "34:29", " 2025-01-14T22:00:00-05:00 ", "2024-10-22T23:30:00Z"),
         ("20230101_ATL_BOS", "12.5", "1/5/2025 19:00:00", "2025-01-15T00:30:00+00:00"),
         ("0022400001", "DNP", "2025-01-14 19:30:00", "not a time"),
         (None, None, "yesterday", None)],
        "gid STRING, m STRING, d STRING, t STRING")
    out = df.select(normalize_game_id("gid").alias("g"),
                    normalize_game_id(normalize_game_id("gid")).alias("gg"),
                    parse_minutes("m").alias("m"), date_as_written("d").alias("d"),
                    eastern_time_of_day("t").alias("t")).collect()
    assert [r.g for r in out] == ["0022400001", "20230101_ATL_BOS", "0022400001", None]
    assert [r.g for r in out] == [r.gg for r in out]
    assert out[0].m == pytest.approx(34 + 29 / 60) and out[1].m == 12.5 and out[2].m is None
    assert [r.d for r in out] == [dt.date(2025, 1, 14), dt.date(2025, 1, 5), dt.date(2025, 1, 14), None]
    assert [r.t for r in out] == ["19:30", "19:30", None, None]


def test_american_probability_examples(spark):
    df = spark.createDataFrame([(-150,), (130,), (None,)], "ml INT")
    got = [r.p for r in df.select(american_prob("ml").alias("p")).collect()]
    assert got[0] == pytest.approx(0.6) and got[1] == pytest.approx(0.434783, abs=1e-6)
    assert got[2] is None


def test_settlement_rules_example(spark):
    g = spark.createDataFrame([("g", dt.date(2024, 1, 1), 103, 100, -5.5, 200.0, 4.5, 210.0, 150)],
                              "game_id STRING, game_date DATE, home_score INT, away_score INT, "
                              "spread DOUBLE, total DOUBLE, closing_spread DOUBLE, "
                              "closing_total DOUBLE, moneyline_away INT")
    assert odds.settle_home_view(g).first().ats == 1
    assert odds.settle_home_view(g, rule="usual").first().ats == -1
    away = odds.settle_away_view(g).first()
    assert away.ats == 0 and away.over_under == -1
    assert away.prediction_error == pytest.approx(0.4)


def test_team_game_rows_pick_one_row_per_key(spark):
    cols = ("season_id STRING, team_id BIGINT, team_abbreviation STRING, team_name STRING, "
            "game_id STRING, game_date STRING, matchup STRING, wl STRING, " +
            ", ".join(f"{c} BIGINT" for c in reconcile.TEAM_STATS))
    base = ["22024", 1, "A", "Aa", "g", "2024-01-01", "A vs. B", "W"]
    full = base + [240, 100] + [10] * 15
    other = base + [240, 100] + [11] * 15
    partial = base + [240, 100] + [None] * 15
    df = spark.createDataFrame([tuple(full), tuple(full), tuple(other), tuple(partial)], cols)
    out = reconcile.team_game_rows(df).collect()
    assert len(out) == 1 and out[0].fgm == 11


def test_archive_pairs_and_spreads(spark):
    header = ["Date", "Rot", "VH", "Team", "1st", "2nd", "3rd", "4th", "Final", "Open", "Close",
              "ML", "2H"]
    rows = [(0, "nba", 2017, 0, header),
            (0, "nba", 2017, 1, ["1130", "501", "V", "Away", "1", "2", "3", "4", "128", "220.5", "222", "230", "110.5"]),
            (0, "nba", 2017, 2, ["1130", "502", "H", "Home", "1", "2", "3", "4", "103", "5.5", "pk", "-265", "3"]),
            (0, "nba", 2017, 3, ["229", "503", "V", "Odd", "x", None, None, None, "99"])]
    df = spark.createDataFrame(rows, "page_id BIGINT, sport STRING, season BIGINT, row_no BIGINT, "
                                     "cells ARRAY<STRING>")
    out = archive.build_odds_archive(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.game_date == dt.date(2017, 11, 30) and r.season == "2017-18"
    assert (r.open_home_spread, r.close_home_spread, r.open_total) == (-5.5, -0.0, 220.5)
    assert r.home_moneyline == -265 and r.away_final == 128


def test_zone_shares_sum_to_one(spark):
    from hoopline.operators.shots import ZONES, zone_shares
    random.seed(1)
    data = [("g", random.randint(1, 3), i, random.choice(ZONES)) for i in range(60)]
    df = spark.createDataFrame(data, "game_id STRING, player_id INT, game_event_id INT, "
                                     "shot_zone_basic STRING")
    out = zone_shares(df)
    share_cols = [c for c in out.columns if c.startswith("zone_share_")]
    for r in out.collect():
        assert math.isclose(sum(r[c] for c in share_cols), 1.0)


def test_results_survive_repartitioning(spark, sf0001):
    from hoopline.plans import jobs
    a = jobs.merge_player_box_feeds(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.merge_player_box_feeds(spark, sf0001)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_head_to_head_and_venue(spark):
    rows = [("g1", 1, "A vs. B", "W", 5), ("g2", 1, "A @ B", "L", -2), ("g3", 1, "A @ C", "W", 1),
            ("g4", 1, "A vs. B", None, None)]
    df = spark.createDataFrame(rows, "game_id STRING, team_id INT, matchup STRING, wl STRING, "
                                     "plus_minus INT")
    h = {(r.team_id, r.opponent): (r.games, r.h2h_win_pct) for r in teams.head_to_head(df).collect()}
    assert h == {(1, "B"): (2, 0.5), (1, "C"): (1, 1.0)}
    v = {r.is_home: (r.games, r.win_pct) for r in teams.venue_win_pct(df).collect()}
    assert v == {1: (1, 1.0), 0: (2, 0.5)}


def test_player_form_in_small_blocks_equals_plain_windows(spark):
    """A hot player split into many blocks gets the same rest and rolling values."""
    random.seed(11)
    data = [(1 if i % 3 else random.randint(2, 4), dt.date(2024, 1, 1) + dt.timedelta(days=i // 2),
             f"g{i:04d}", random.choice([None, float(random.randint(0, 30))])) for i in range(120)]
    data.append((1, None, "g9999", 5.0))
    rows = spark.createDataFrame(data, "person_id INT, game_date DATE, game_id STRING, pts DOUBLE")
    blocked = players.player_form(rows, stats=["pts"], windows=[3], block_rows=4)
    plain = rolling_columns(rows, ["person_id"], ["game_date", "game_id"], ["pts"], [3])
    from pyspark.sql import Window
    w = Window.partitionBy("person_id").orderBy("game_date", "game_id")
    plain = plain.withColumn("days_rest", F.datediff("game_date", F.lag("game_date").over(w)))
    cols = ["game_id", "pts_rolling_3", "pts_rolling_3_std", "days_rest"]

    def key(r):
        return tuple(-1e9 if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r)
    a = sorted((tuple(r) for r in blocked.select(*cols).collect()), key=key)
    b = sorted((tuple(r) for r in plain.select(*cols).collect()), key=key)
    assert len(a) == len(data)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[3] == y[3]
        assert x[1] == pytest.approx(y[1]) and x[2] == pytest.approx(y[2])


def test_travel_distance_needs_both_cities(spark):
    from hoopline.functions.columns import haversine_km
    df = spark.createDataFrame([(40.7128, -74.0060, 34.0522, -118.2437), (None, None, 34.0522, -118.2437)],
                               "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r.km for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
                                   .alias("km")).collect()]
    assert got[0] == pytest.approx(3936, abs=5) and got[1] is None


def test_odds_cells_that_only_begin_like_numbers_are_null(spark):
    from hoopline.sources.archive import clean_token
    cells = ["5d", "NaN", "+110", "-7.5", "pk", None, ".5", "x", "1f"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(clean_token(F.col("c")).alias("n")).collect()
    assert [r.n for r in rows] == [None, None, 110.0, -7.5, 0.0, 0.0, 0.5, None, None]


def test_policy_merge_keeps_families_without_a_policy(spark):
    from hoopline.operators.reconcile import merge_by_policy
    schema = "file_name string, family string, game_id string, person_id long, team_id long, min string, pts long, comment string"
    rows = [("a.csv", "hustle", "0022400001", 1, 9, "10", 2, "x"), ("b.csv", "hustle", "0022400001", 1, 9, "10", 3, "x"),
            ("c.csv", "tracking", "0022400001", 1, 9, None, 5, None), ("d.csv", "tracking", "0022400001", 1, 9, None, 4, "late")]
    got = {r.family: r for r in merge_by_policy(spark.createDataFrame(rows, schema)).collect()}
    assert got["hustle"].pts == 5 and got["tracking"].pts == 5 and got["tracking"].comment == "late"
