"""Writers for the result tables.

Writes are whole-table overwrites of deterministic results, so a rerun over the
same inputs leaves the same table; appends keep rows already there.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, optionally partitioned; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Columns the games table must have, and the score columns that may not be negative.
GAMES_REQUIRED = ("game_id", "game_date", "home_team_id", "away_team_id", "season")
GAMES_SCORES = ("home_score", "away_score")


def validate_games(games: DataFrame) -> dict[str, int]:
    """Missing required columns and negative scores of the games table, in one pass."""
    missing = [c for c in GAMES_REQUIRED if c not in games.columns]
    scores = [c for c in GAMES_SCORES if c in games.columns]
    counts = games.agg(*[F.count_if(F.col(c) < 0).alias(c) for c in scores]).first() \
        if scores else None
    out = {f"missing:{c}": 1 for c in missing}
    if counts is not None:
        out.update({f"negative:{c}": int(counts[c]) for c in scores if counts[c]})
    return out


def write_games_table(games: DataFrame, path: str) -> str:
    """Validate the games table, then write it partitioned by season."""
    problems = validate_games(games)
    if problems:
        raise ValueError(f"games table failed validation: {problems}")
    return write_table(games, path, ["season"])


def write_sorted(df: DataFrame, path: str, order: list[str]) -> str:
    """Write a table range-partitioned and sorted by ``order`` (the odds master's layout)."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return path


def write_csv_quoted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """CSV with every field quoted, a header, LF line ends and UTF-8, for exports; text keeps its white space."""
    writer = (df.write.mode("overwrite").option("header", True).option("quoteAll", True)
              .option("escape", '"').option("lineSep", "\n").option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def export_json_records(df: DataFrame, path: str) -> str:
    """JSON Lines export, one record per row."""
    df.write.mode("overwrite").json(path)
    return path


def append_new_rows(spark: SparkSession, master_path: str, new: DataFrame,
                    keys: list[str]) -> DataFrame:
    """Append rows of ``new`` whose key is not yet in the master table; existing rows win.

    A null key part equals another null. Repeats of one key within ``new`` keep one row (the smallest by value). The
    returned frame is the rows appended.
    """
    rest = [c for c in new.columns if c not in keys]
    once = new.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
    try:
        existing = spark.read.parquet(master_path).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = reduce(and_, [once[k].eqNullSafe(existing[f"_{k}"]) for k in keys])
        fresh = once.join(existing, same, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = once
    fresh = fresh.select(*new.columns).persist()
    fresh.write.mode("append").parquet(master_path)
    return fresh
