"""Season and pre-game tables against plain Python, and the rule that nothing later reaches a row."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.operators.ratings import opponent_adjusted_ratings
from hoopline.operators.reconcile import team_game_rows
from hoopline.operators.windows import prior_totals
from hoopline.plans import features, jobs
from hoopline.sources.tables import Catalog


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def close(got, want):
    return got == want if got is None or want is None else got == pytest.approx(want, abs=1e-6)


def test_prior_totals_equal_a_running_sum(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 2, None]), draw.choice([None, 1, 2, 3, 4, 5]), k, draw.choice([None, 1, 2, 7])) for k in range(400)]
    df = spark.createDataFrame(rows, "team int, day int, game int, pts int")
    got = {r.game: r.s for r in prior_totals(df, ["team"], "day", ["game"], {"s": F.col("pts")}).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    assert got == {r[2]: sum(o[3] or 0 for o in rows if o[0] == r[0] and order(o) < order(r)) for r in rows}


def test_ratings_equal_a_dense_solver(spark):
    draw = random.Random(9)
    schema = ("season_id string, team_id long, team_abbreviation string, team_name string, game_id string, game_date string, matchup string, "
              "wl string, min long, pts long, fgm long, fga long, fg3m long, fg3a long, ftm long, fta long, oreb long, dreb long, reb long, "
              "ast long, stl long, blk long, tov long, pf long, plus_minus long")
    rows, games = [], []

    def add(game, a, b, x, y):
        rows.extend((None, t, "", "", game, "2024-01-01", "", None, None, p, *[None] * 15) for t, p in ((a, x), (b, y)))
    for k in range(60):
        group = [1, 2, 3, 4, 5] if k % 3 else [11, 12, 13]
        a, b = draw.sample(group, 2)
        x, y = draw.randint(80, 130), draw.randint(80, 130)
        add(f"00223{k:05d}", a, b, x, y)
        games.append((a, b, x - y))
    # Made-up rows that don't count: no result, a missing score, other leagues.
    add("0022390000", 1, 11, 0, 0)
    add("0022390001", 1, 11, None, 90)
    add("0012390002", 1, 11, 90, 10)
    add("2042390003", 1, 11, 90, 10)
    rows.append(rows[0])
    teams = sorted({t for g in games for t in g[:2]})
    design = np.array([[(t == a) - (t == b) for t in teams] for a, b, _ in games]
                      + [[t < 10 for t in teams], [t > 10 for t in teams]], dtype=float)
    want = np.linalg.lstsq(design, [*[m for *_, m in games], 0, 0], rcond=None)[0]
    got = {r.team_id: r for r in opponent_adjusted_ratings(spark.createDataFrame(rows, schema)).collect()}
    assert [got[t].rating for t in teams] == pytest.approx(list(want), abs=1e-6)
    for r in got.values():
        assert r.season == "2023-24" and r.rating == pytest.approx(r.mean_margin + r.schedule_strength, abs=1e-6)
        assert r.games == sum(r.team_id in g[:2] for g in games)


def test_points_over_league_sum_to_nothing(spark, sf001):
    sums = jobs.player_shooting_over_league(spark, sf001).groupBy("season").agg(F.sum("points_over_league").alias("s")).collect()
    assert len(sums) > 1 and all(abs(r.s) < 1e-6 for r in sums)


def test_team_season_totals_add_up(spark, sf0001):
    c = Catalog(spark, sf0001)
    want = defaultdict(lambda: [0, 0, 0])
    for r in team_game_rows(c["team_games"]).collect():
        row = want[r.game_id[3:5], r.team_id]
        row[0] += r.pts is not None
        row[1] += r.pts or 0
    for r in jobs._merged(c).collect():
        want[r.game_id[3:5], r.team_id][2] += r.deflections or 0
    got = {(r.season[2:4], r.team_id): [r.gp or 0, r.pts or 0, r.deflections or 0] for r in jobs.team_season_totals(spark, sf0001).collect()}
    assert got == dict(want)


def test_archive_fills_gaps_and_changes_no_daily_value(spark, sf001):
    c = Catalog(spark, sf001)
    rows = {r.game_id: r for r in jobs.closing_line_history(spark, sf001).collect()}
    none = features.archive.build_odds_archive(c["odds_archive"].where("false"))
    alone = features.closing_line_history(jobs._games(c), jobs._latest_quotes(c), jobs._pages(c), none, c["franchises"])
    filled = 0
    for r in alone.collect():
        both = rows.pop(r.game_id)
        for c in ("spread", "total"):
            assert (r[c] is None) == (r[f"{c}_source"] is None) and r[f"{c}_source"] in (None, "daily")
            if r[c] is not None:
                assert (both[c], both[f"{c}_source"]) == (r[c], "daily")
            else:
                filled += both[f"{c}_source"] == "archive"
    assert not rows and filled > 0
