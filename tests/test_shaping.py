"""General shaping operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from hoopline.operators import shaping


def test_names_and_schema(spark):
    df = spark.createDataFrame([(1, "2", "x")], "PERSON_ID INT, Pts STRING, junk STRING")
    std = shaping.standardize_columns(df, {"person_id": "player_id"})
    assert std.columns == ["player_id", "pts", "junk"]
    conf = shaping.conform_schema(std, "player_id BIGINT, pts BIGINT, ast BIGINT")
    assert conf.first() == (1, 2, None)
    assert shaping.rename_by_position(df, ["a", "b"]).columns == ["a", "b", "junk"]
    assert shaping.arrange_columns(std, ["junk"], drop=["pts"]).columns == ["junk", "player_id"]


def test_duplicate_columns(spark):
    df = spark.createDataFrame([(1, None, 3), (4, 5, None)], "a INT, b INT, c INT").toDF("x", "x", "y")
    got = [tuple(r) for r in shaping.merge_duplicate_columns(df).collect()]
    assert got == [(1, 3), (5, None)]


def test_outer_joins(spark):
    a = spark.createDataFrame([(1, "a1", None), (2, "a2", 20)], "k INT, v STRING, w INT")
    b = spark.createDataFrame([(1, "b1", 10), (3, "b3", 30)], "k INT, v STRING, w INT")
    many = sorted(tuple(r) for r in shaping.outer_join_many([a, b], ["k"]).collect())
    assert many == [(1, "a1", None), (2, "a2", 20), (3, None, None)]
    co = sorted(tuple(r) for r in shaping.outer_join_coalesce(a, b, ["k"]).collect())
    assert co == [(1, "a1", 10), (2, "a2", 20), (3, "b3", 30)]
    suff = shaping.outer_join_suffixed({"x": a, "y": b}, ["k"])
    assert set(suff.columns) == {"k", "v", "w", "v_y", "w_y"}


def test_dedup_union_and_spine(spark):
    df = spark.createDataFrame([(1, 2, "late"), (1, 1, "early"), (2, 1, "only")],
                               "k INT, ord INT, v STRING")
    got = sorted(tuple(r) for r in shaping.dedup_keep_first(df, ["k"], ["ord"]).collect())
    assert got == [(1, 1, "early"), (2, 1, "only")]
    u = shaping.union_distinct([df, df.select("k", "v")])
    assert u.count() == 6
    d = spark.createDataFrame([(dt.date(2024, 1, 30), dt.date(2024, 2, 2))], "s DATE, e DATE")
    assert shaping.date_spine(d, "s", "e").count() == 4
    empty = spark.createDataFrame([(dt.date(2024, 2, 2), dt.date(2024, 1, 30))], "s DATE, e DATE")
    assert shaping.date_spine(empty, "s", "e").count() == 0


def test_json_text_columns(spark):
    # Line-score and record texts in the feed's list-of-dicts spelling, made up for the test.
    df = spark.createDataFrame(
        [("[{'value': '30'}, {'value': '25'}\n,, {'value': '20'}] ", "[{'type': 'home', 'summary': '10-2'} {'type': 'total', 'summary': '20-5'}]"),
         ("not json", None)], "ls STRING, rec STRING")
    out = shaping.overall_record(shaping.period_scores(df, "ls", "q"), "rec", "record").collect()
    assert (out[0].q1, out[0].q2, out[0].q3, out[0].q4) == (30, 25, 20, None)
    assert out[0].record == "20-5"
    assert out[1].q1 is None and out[1].record is None
    parsed = shaping.parse_json_column(spark.createDataFrame([("{'a': None, 'b': True}",)], "t STRING"),
                                       "t", "a INT, b BOOLEAN", raw="t_raw").first()
    assert parsed.t_parsed.b is True and parsed.t_parsed.a is None
