"""Declared schemas of the raw feeds and a reader for a folder of them.

Each feed is read with its declared schema rather than an inferred one, so a
file whose types drifted fails loudly instead of silently changing a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

_COUNTS_BOX = ("fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk tov pf pts plus_minus "
               "blka pfd deflections contested_shots charges_drawn loose_balls_recovered "
               "screen_assists")

SCHEMAS: dict[str, str] = {
    "franchises": "team_id BIGINT, full_team_name STRING, team_city STRING, team_name STRING, "
                  "team_abbrev STRING, team_slug STRING, state STRING, conference STRING, "
                  "year_founded BIGINT",
    "clutch_totals": "season STRING, team_id BIGINT, team_name STRING, gp BIGINT, w BIGINT, "
                     "l BIGINT, w_pct DOUBLE, pts DOUBLE, plus_minus DOUBLE",
    "team_games": "season_id STRING, team_id BIGINT, team_abbreviation STRING, team_name STRING, "
                  "game_id STRING, game_date STRING, matchup STRING, wl STRING, min BIGINT, "
                  "pts BIGINT, fgm BIGINT, fga BIGINT, fg3m BIGINT, fg3a BIGINT, ftm BIGINT, "
                  "fta BIGINT, oreb BIGINT, dreb BIGINT, reb BIGINT, ast BIGINT, stl BIGINT, "
                  "blk BIGINT, tov BIGINT, pf BIGINT, plus_minus BIGINT",
    "schedule": "game_id STRING, game_date_est STRING, game_time_utc STRING, season STRING, "
                "season_type_id INT, home_team_id BIGINT, away_team_id BIGINT, "
                "home_team_abbr STRING, away_team_abbr STRING, home_team_city STRING, "
                "home_team_slug STRING, away_team_city STRING, away_team_slug STRING, "
                "home_score BIGINT, away_score BIGINT, home_wins BIGINT, home_losses BIGINT, "
                "away_wins BIGINT, away_losses BIGINT, venue_name STRING, venue_city STRING, "
                "venue_state STRING, status STRING, updated_at TIMESTAMP_NTZ",
    "player_box": "file_name STRING, family STRING, game_id STRING, person_id BIGINT, "
                  "team_id BIGINT, player_name STRING, position STRING, start_position STRING, "
                  "comment STRING, min STRING, "
                  + ", ".join(f"{c} BIGINT" for c in _COUNTS_BOX.split())
                  + ", possessions DOUBLE, off_rating DOUBLE, def_rating DOUBLE, usg_pct DOUBLE, "
                    "ts_pct DOUBLE, pace DOUBLE",
    "lineup_units": "game_id STRING, team_id BIGINT, team_abbreviation STRING, unit STRING, "
                    "minutes DOUBLE, points BIGINT, field_goals_made BIGINT, "
                    "field_goals_attempted BIGINT, three_pointers_made BIGINT, "
                    "free_throws_made BIGINT, free_throws_attempted BIGINT, assists BIGINT, "
                    "turnovers BIGINT, rebounds_offensive BIGINT, rebounds_defensive BIGINT",
    "play_events": "game_id STRING, event_num BIGINT, period INT, clock STRING, event_type STRING, "
                   "action_text STRING, team_id BIGINT, player1_id BIGINT, player2_id BIGINT, "
                   "player3_id BIGINT, score STRING, score_margin STRING, team_leading STRING, "
                   "ingested_at TIMESTAMP_NTZ",
    "shots": "game_id STRING, game_event_id BIGINT, player_id BIGINT, team_id BIGINT, "
             "game_date DATE, period INT, minutes_remaining INT, seconds_remaining INT, "
             "event_type STRING, action_type STRING, shot_type STRING, shot_zone_basic STRING, "
             "shot_zone_area STRING, shot_distance BIGINT, loc_x BIGINT, loc_y BIGINT, "
             "shot_made_flag INT",
    "matchups": "game_id STRING, off_player_id BIGINT, off_team_id BIGINT, def_player_id BIGINT, "
                "def_team_id BIGINT, matchup_min STRING, partial_possessions DOUBLE, "
                "switches_on BIGINT, player_points BIGINT, team_points BIGINT, "
                "matchup_assists BIGINT, matchup_potential_assists BIGINT, "
                "matchup_field_goals_made BIGINT, matchup_field_goals_attempted BIGINT, "
                "matchup_three_pointers_made BIGINT, matchup_three_pointers_attempted BIGINT, "
                "matchup_blocks BIGINT, help_blocks BIGINT, matchup_turnovers BIGINT, "
                "shooting_fouls BIGINT",
    "odds_pages": "page_id BIGINT, league STRING, page_date DATE, period STRING, market STRING, "
                  "fetched_at TIMESTAMP_NTZ, format STRING, body STRING",
    "odds_archive": "page_id BIGINT, sport STRING, season BIGINT, row_no BIGINT, "
                    "cells ARRAY<STRING>",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed from ``root`` (a folder holding ``<name>.parquet``).

    Feeds are read with their declared (delivered) schema. Their timestamps are
    delivered without a zone and mean UTC; they are turned into instants once
    here, which with the session zone set to UTC keeps every wall-clock value.
    """
    reader = spark.read
    if name not in SCHEMAS:
        return reader.parquet(table_path(root, name))
    schema = schema_of(name)
    df = reader.schema(schema).parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name)
                       if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
                       for f in schema.fields])


class Catalog:
    """Lazy, memoised reads of the feeds in one folder, and of tables derived from them.

    A job that needs the same derived table twice (the games table, say) gets
    the same DataFrame object, so it is built once and Spark can reuse its
    shuffles within the plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def derived(self, name: str, build) -> DataFrame:
        """The table ``build(self)`` under ``name``, built on first use."""
        key = f"derived:{name}"
        if key not in self._cache:
            self._cache[key] = build(self)
        return self._cache[key]
