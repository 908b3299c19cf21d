"""Writers: the feature-set run and idempotent appends."""

from __future__ import annotations

import os
import tempfile

from hoopline.plans.runs import write_feature_set
from hoopline.sources import sinks


def test_feature_set_run_and_rerun(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = write_feature_set(spark, sf0001, out)
    games = spark.read.parquet(written["games"])
    assert games.count() > 0 and "season" in games.columns
    before = spark.read.parquet(written["odds_archive"]).count()
    write_feature_set(spark, sf0001, out)
    assert spark.read.parquet(written["odds_archive"]).count() == before
    master = spark.read.parquet(written["odds_master"]).collect()
    keys = [(r.game_date, r.game_id) for r in master]
    assert keys == sorted(keys)


def test_append_keeps_existing_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "master")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    sinks.append_new_rows(spark, path, first, ["k"])
    second = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c")], "k INT, v STRING")
    sinks.append_new_rows(spark, path, second, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_append_matches_null_key_parts(spark, tmp_path):
    path = str(tmp_path / "master")
    rows = spark.createDataFrame([(1, None, "x"), (1, 2, "y")], "a int, b int, v string")
    for _ in range(3):
        sinks.append_new_rows(spark, path, rows, ["a", "b"])
    assert spark.read.parquet(path).count() == 2


def test_quoted_csv_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([("s1", 'say "x", then\ny', 1), ("s2", " é ", 2)], "season string, note string, n int")
    sinks.write_csv_quoted(rows, f"{tmp_path}/out", ["season"])
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{tmp_path}/out")
    assert sorted((r.season, r.note, r.n) for r in back.collect()) == [("s1", 'say "x", then\ny', "1"), ("s2", " é ", "2")]
