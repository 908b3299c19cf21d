"""End-to-end runs: build the reconciled and feature tables from a feed folder and write them.

``write_feature_set`` is the batch a data team schedules: it builds each table
with the jobs of ``hoopline.plans.jobs`` and writes it under ``out`` with the
writers of ``hoopline.sources.sinks``. Each table is one lazy plan written
once; reruns over the same feeds overwrite with the same result.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import normalize_game_id
from hoopline.operators import odds, reconcile
from hoopline.operators.shots import league_spot_rates
from hoopline.plans import features, jobs, pregame
from hoopline.session import checkpoint_dir
from hoopline.sources import sinks
from hoopline.sources.archive import ARCHIVE_KEYS
from hoopline.sources.tables import Catalog

log = logging.getLogger(__name__)

VERSIONS = "version string, published_at timestamp"


def publish(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as one version under ``out`` and make it the current one.

    The version is named in the list of published ones only when all its tables are written.
    Readers therefore see the tables of one run, never a mixture: a stopped run leaves the
    previous version in place, a repeated one replaces it. Returns the version's folder.
    """
    version = uuid.uuid4().hex
    for name, table in tables.items():
        sinks.write_table(table, f"{out}/versions/{version}/{name}")
        log.info("wrote %s of version %s", name, version)
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{out}/published")
    return f"{out}/versions/{version}"


def published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The table ``name`` of the current version under ``out``."""
    version = spark.read.schema(VERSIONS).parquet(f"{out}/published").agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(f"{out}/versions/{version}/{name}")


def odds_feature_tables(spark: SparkSession, root: str, quotes: DataFrame, games: DataFrame,
                        linked: DataFrame) -> dict[str, DataFrame]:
    """The feature tables, each cut to games with odds after all its columns are computed.

    ``quotes`` are the latest of each odds page, ``games`` the games table, ``linked`` the odds games with their league game.
    """
    c = Catalog(spark, root)
    linked = linked.where("league_game_id is not null")
    valid = linked.select(normalize_game_id("league_game_id").alias("game_id")).distinct()
    betting = (features.betting_features(quotes, jobs.BOOK, jobs.PERIOD)
               .join(linked.select("game_id", "game_date", "league_game_id"), ["game_id", "game_date"])
               .withColumn("game_id", F.col("league_game_id")).drop("league_game_id"))
    players = features.player_game_features(c["player_box"], c["matchups"], c["clutch_totals"], games)
    full = {"player_game": players, "team_game": jobs.team_game_features(spark, root),
            "betting": betting, "target": features.targets(games, quotes, c["franchises"], jobs.BOOK, linked),
            "shotchart": jobs.shotchart_features(spark, root),
            "advanced": jobs.advanced_game_features(spark, root), "team_specific": jobs.prefix_side_columns(spark, root)}
    return {name: table.withColumn("game_id", normalize_game_id("game_id")).join(valid, "game_id", "left_semi")
            for name, table in full.items()}


def write_odds_feature_set(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the feature tables of all games with odds and report rows and games of each.

    Odds games that link to no league game are written beside them as ``unmatched_odds``. The odds pages
    are parsed once, and their games linked once, for all tables.
    """
    c = Catalog(spark, root)
    shared = f"{checkpoint_dir(spark)}/shared/{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(sinks.write_table(table, f"{shared}/{name}"))

    quotes = stored(features.latest_quotes(c["odds_pages"]), "quotes")
    games = stored(reconcile.build_games_table(c["team_games"], c["schedule"], c["franchises"]), "games")
    linked = stored(features.linked_odds(quotes, c["franchises"], games), "linked")
    tables = odds_feature_tables(spark, root, quotes, games, linked)
    folder = publish(spark, out, tables | {"unmatched_odds": odds.unmatched_odds(linked)})
    counts = [spark.read.parquet(f"{folder}/{name}")
              .agg(F.count("*").alias("row_count"), F.count_distinct("game_id").alias("game_count"))
              .select(F.lit(name).alias("feature_table"), "row_count", "game_count") for name in tables]
    return reduce(DataFrame.union, counts)


def odds_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """Publish the feature tables of games with odds under the session's checkpoint folder and report them."""
    return write_odds_feature_set(spark, root, f"{checkpoint_dir(spark)}/feature_set/{uuid.uuid4().hex}")


def write_combined_team_features(spark: SparkSession, root: str, path: str) -> dict[str, int]:
    """Write the pre-game team table; returns how many rows lack a value, by column.

    An empty table or a missing column raises an error before anything is written.
    """
    rows = jobs.combined_team_features(spark, root)
    missing = [c for c in pregame.TEAM_COLUMNS if c not in rows.columns]
    if missing or rows.isEmpty():
        raise ValueError(f"the combined team table is empty or lacks columns: {missing}")
    sinks.write_table(rows, path)
    nulls = spark.read.parquet(path).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]).first()
    return {c: n for c, n in nulls.asDict().items() if n}


def write_feature_set(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Build and write the games table, merged players, season totals, odds tables and features."""
    out = out.rstrip("/")
    written = {}
    written["games"] = sinks.write_games_table(jobs.build_games_table(spark, root), f"{out}/games")
    box = Catalog(spark, root)["player_box"]
    repeats = reconcile.repeated_keys_within_file(box)
    written["box_key_repeats"] = sinks.write_table(repeats, f"{out}/quality/box_key_repeats")
    written["player_games"] = sinks.write_table(jobs.merge_player_box_feeds(spark, root),
                                                f"{out}/player_games")
    written["season_totals"] = sinks.write_table(jobs.season_totals(spark, root),
                                                 f"{out}/season_totals", ["season"])
    written["odds_master"] = sinks.write_sorted(jobs.compact_daily_odds(spark, root),
                                                f"{out}/odds_master", ["game_date", "game_id"])
    archive = jobs.build_odds_archive(spark, root)
    written["odds_archive_json"] = sinks.export_json_records(archive, f"{out}/odds_archive_json")
    sinks.append_new_rows(spark, f"{out}/odds_archive", archive, ARCHIVE_KEYS).unpersist()
    written["odds_archive"] = f"{out}/odds_archive"
    written["team_season_totals"] = sinks.write_table(jobs.team_season_totals(spark, root),
                                                      f"{out}/team_season_totals", ["season"])
    written["possessions"] = sinks.write_table(jobs.possession_log(spark, root), f"{out}/possessions")
    written["closing_lines"] = sinks.write_table(jobs.closing_line_history(spark, root), f"{out}/closing_lines")
    written["league_spot_rates"] = sinks.write_table(league_spot_rates(Catalog(spark, root)["shots"]),
                                                     f"{out}/league_spot_rates", ["season"])
    write_combined_team_features(spark, root, f"{out}/combined_team_features")
    written["combined_team_features"] = f"{out}/combined_team_features"
    write_odds_feature_set(spark, root, f"{out}/features")
    written["features"] = f"{out}/features"
    return written
