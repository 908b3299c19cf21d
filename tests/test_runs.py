"""The scoreboard stream and the published feature tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hoopline.operators.reconcile import latest_play_events
from hoopline.plans import jobs, runs
from hoopline.sources.tables import Catalog


def whole_table_board(events) -> list[tuple]:
    """The board in plain Python from the latest version of every event."""
    games = {}
    for e in latest_play_events(events).collect():
        games.setdefault(e.game_id, []).append(e)
    out = []
    for game, rows in games.items():
        rows.sort(key=lambda e: e.event_num)
        scores = [tuple(map(int, e.score.split(" - "))) for e in rows if e.score]
        away, home = scores[-1] if scores else (0, 0)
        out.append((game, len(rows), rows[-1].event_num, rows[-1].period, rows[-1].clock, away, home,
                    "Home" if home > away else "Away" if away > home else "Tie"))
    return sorted(out)


def test_board_job_reads_the_whole_feed(spark, sf0001):
    assert sorted(map(tuple, jobs.stream_live_scores(spark, sf0001).collect())) == \
        whole_table_board(Catalog(spark, sf0001)["play_events"])


def test_feature_set_holds_games_with_odds_and_is_published_whole(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.feature_table: (r.row_count, r.game_count) for r in runs.write_odds_feature_set(spark, sf0001, out).collect()}
    valid = {r[0] for r in jobs.link_odds_to_games(spark, sf0001).select("league_game_id").distinct().collect()} - {None}
    assert len(report) == 7 and valid
    for name, (n_rows, n_games) in report.items():
        table = runs.published(spark, out, name)
        assert table.count() == n_rows and {r[0] for r in table.select("game_id").distinct().collect()} <= valid
        assert n_games <= len(valid)
    full = jobs.team_game_features(spark, sf0001)
    want = full.where(F.col("game_id").isin(list(valid)))
    assert sorted(map(str, runs.published(spark, out, "team_game").select(want.columns).collect())) == sorted(map(str, want.collect()))

    # A run that stops half-way leaves the published tables as they are.
    with pytest.raises(Exception):
        runs.publish(spark, out, {"team_game": want.limit(0), "target": want.select(F.raise_error(F.lit("stopped")).alias("x"))})
    assert runs.published(spark, out, "team_game").count() == report["team_game"][0]
    again = {r.feature_table: (r.row_count, r.game_count) for r in runs.write_odds_feature_set(spark, sf0001, out).collect()}
    assert again == report


def test_combined_table_is_checked_before_it_is_written(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    nulls = runs.write_combined_team_features(spark, sf0001, f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    assert nulls["win_pct_5"] == written.where("win_pct_5 is null").count() > 0 and "game_id" not in nulls


def test_feature_set_reads_the_odds_pages_once(spark, sf0001, monkeypatch):
    from_pages = []
    write = runs.sinks.write_table

    def noted(table, path, *args, **kwargs):
        from_pages.extend(path.rsplit("/", 1)[-1] for f in table.inputFiles() if "odds_pages" in f)
        return write(table, path, *args, **kwargs)

    monkeypatch.setattr(runs.sinks, "write_table", noted)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert runs.write_odds_feature_set(spark, sf0001, out).count() == 7
    assert from_pages == ["quotes"]
