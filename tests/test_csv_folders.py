"""CSV folders land once, by header name, with text and nulls as written."""

from __future__ import annotations

from pyspark.sql.types import StructType

from hoopline.sources.csv_folders import files_read, land_csv_folder

SCHEMA = "file_name STRING, game_id STRING, pts BIGINT, ast BIGINT, pace DOUBLE, note STRING"


def land(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    rows = land_csv_folder(spark, f"{tmp_path}/feed", schema, f"{tmp_path}/landed")
    assert rows.schema.simpleString() == schema.simpleString()
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_headers_differ_and_text_stays(spark, tmp_path):
    """Made-up files: columns in any order, absent ones, repeats, quotes, line breaks and empty text."""
    (tmp_path / "feed/a b").mkdir(parents=True)
    (tmp_path / "feed/one.csv").write_text("game_id,pts,ast\n0022400001,100,20\n0022400001,100,20\n")
    (tmp_path / "feed/a b/é.csv").write_bytes(
        'note,pace,extra,game_id\n" x, ""y""\r\nz ",0.1,7,"0022400002"\n"",,8,\n'.encode())
    assert land(spark, tmp_path) == sorted([
        ("one.csv", "0022400001", 100, 20, None, None), ("one.csv", "0022400001", 100, 20, None, None),
        ("a b/é.csv", "0022400002", None, None, 0.1, ' x, "y"\r\nz '), ("a b/é.csv", None, None, None, None, "")], key=str)


def test_later_runs_read_only_new_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/one.csv").write_text("game_id,pts\n1,5\n")
    first = land(spark, tmp_path)
    assert land(spark, tmp_path) == first == [("one.csv", "1", 5, None, None, None)]
    # A file that was read may change or go; its rows stay as landed.
    (tmp_path / "feed/one.csv").unlink()
    (tmp_path / "feed/two.csv").write_text("pts,game_id\n6,2\n")
    assert land(spark, tmp_path) == first + [("two.csv", "2", 6, None, None, None)]
    assert sorted((r.file_name, r.n_rows) for r in files_read(spark, f"{tmp_path}/landed").collect()) == [
        ("one.csv", 1), ("two.csv", 1)]


def test_unreadable_files_are_reported(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/bad.csv").write_text("game_id,pts\n1,many\n")
    (tmp_path / "feed/empty.csv").write_text("")
    (tmp_path / "feed/good.csv").write_text("game_id,pts\n1,5\n")
    assert land(spark, tmp_path) == [("good.csv", "1", 5, None, None, None)]
    bad = files_read(spark, f"{tmp_path}/landed").where("error is not null")
    assert {r.file_name for r in bad.collect()} == {"bad.csv"}


def test_missing_folder_gives_an_empty_table(spark, tmp_path):
    assert land(spark, tmp_path) == []


def test_many_files_are_looked_up_by_few_tasks(spark, tmp_path):
    """What tasks report to the driver grows with their number, so that must not be the number of files."""
    (tmp_path / "feed").mkdir()
    n = 40 * spark.sparkContext.defaultParallelism
    for k in range(n):
        (tmp_path / f"feed/{k}.csv").write_text(f"game_id,pts\n{k},5\n")
    first = next_stage(spark)
    assert len(land(spark, tmp_path)) == n
    stages = [spark.sparkContext.statusTracker().getStageInfo(k) for k in range(first, next_stage(spark))]
    assert 0 < max(s.numTasks for s in stages if s) < n // 2


def next_stage(spark) -> int:
    """The number of a stage that runs now."""
    context = spark.sparkContext
    before = set(context.statusTracker().getJobIdsForGroup())
    context.parallelize([0], 1).count()
    job = max(set(context.statusTracker().getJobIdsForGroup()) - before)
    return max(context.statusTracker().getJobInfo(job).stageIds)
