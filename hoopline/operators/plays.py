"""Game-flow features from the de-duplicated play-by-play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lead_changes(events: DataFrame) -> DataFrame:
    """Events whose leading side differs from the previous event's, per game.

    The first event counts, and a comparison with null counts as a difference; a
    game with a single event gives 0. The window is partitioned by game, so one
    team holding many games does not concentrate work.
    """
    w = Window.partitionBy("game_id").orderBy("event_num")
    prev = F.lag("team_leading").over(w)
    changed = F.coalesce(F.col("team_leading") != prev, F.lit(True))
    marked = events.select("game_id", changed.cast("int").alias("_chg"))
    return marked.groupBy("game_id").agg(
        F.when(F.count("*") > 1, F.sum("_chg")).otherwise(F.lit(0)).cast("bigint")
        .alias("lead_changes"))


def numeric_margin(c: str = "score_margin"):
    m = F.trim(F.col(c))
    return F.when(m == "TIE", F.lit(0).cast("bigint")).when(
        m.rlike(r"^[+-]?[0-9]+$"), m.try_cast("bigint"))


def margin_stats(events: DataFrame) -> DataFrame:
    """Largest lead, smallest lead and sample deviation of the numeric margin per game."""
    m = numeric_margin()
    return events.groupBy("game_id").agg(
        F.max(m).alias("max_lead"), F.min(m).alias("min_lead"),
        F.stddev_samp(m).alias("lead_volatility"))


def latest_values(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per game and event number, each column with its largest value of the latest ingest.

    Rows are dealt by game alone, so what follows per game needs no further shuffle.
    """
    best = [F.max(F.struct("ingested_at", F.col(c).alias("value")))["value"].alias(c) for c in columns]
    return events.repartition("game_id").groupBy("game_id", "event_num").agg(*best)


# Points of each event type with which a team shows that it has the ball.
BALL_EVENTS = {"made_2": 2, "made_3": 3, "miss": 0, "ft_made": 1, "ft_miss": 0, "turnover": 0}


def possession_log(events: DataFrame) -> DataFrame:
    """Possessions with their shots, turnovers and points.

    A possession starts where the team or the period differs from those of the ball event before;
    an offensive rebound therefore continues it. Events without a team belong to none.
    """
    kind = F.col("event_type")
    ball = latest_values(events, ["team_id", "period", "event_type"]).where(
        F.col("team_id").isNotNull() & kind.isin(list(BALL_EVENTS)))
    w = Window.partitionBy("game_id").orderBy("event_num")
    now = F.struct("team_id", "period")
    ball = ball.withColumn("_starts", (~now.eqNullSafe(F.lag(now).over(w))).cast("bigint"))
    ball = ball.withColumn("possession_no", F.sum("_starts").over(w))
    points = F.create_map(*[F.lit(v) for pair in BALL_EVENTS.items() for v in pair])[kind]
    return ball.groupBy("game_id", "possession_no").agg(
        F.first("period").alias("period"), F.first("team_id").alias("team_id"),
        F.min("event_num").alias("first_event"), F.max("event_num").alias("last_event"),
        F.count_if(kind.isin("made_2", "made_3", "miss")).alias("shots"),
        F.count_if(kind == "turnover").alias("turnovers"), F.sum(points).alias("points"))


# First and last period of the parts of a game that can be bet on; overtime belongs to the second half.
PARTS = {"1st-half": (1, 2), "2nd-half": (3, None), "1st-quarter": (1, 1), "2nd-quarter": (2, 2),
         "3rd-quarter": (3, 3), "4th-quarter": (4, 4)}


def part_scores(events: DataFrame) -> DataFrame:
    """Points of both sides in each part of a game that has events."""
    rows = latest_values(events, ["period", "score"])
    written = F.col("score").rlike(r"^[0-9]+ - [0-9]+\z")
    side = lambda k: F.when(written, F.split("score", " - ")[k]).try_cast("bigint")
    rows = rows.select("game_id", "period", F.when(written, F.struct("event_num", side(0).alias("away"), side(1).alias("home")))
                       .alias("score"))
    within = lambda first, last: (F.col("period") >= first) & (F.lit(True) if last is None else F.col("period") <= last)
    ends = {last for _, last in PARTS.values()}
    game = rows.groupBy("game_id").agg(
        *[F.max(F.when(within(0, last), F.col("score"))).alias(f"to_{last}") for last in ends],
        *[F.bool_or(within(*part)).alias(name) for name, part in PARTS.items()])

    def points(side: str, first: int, last: int | None):
        before = F.lit(0) if first == 1 else F.coalesce(F.col(f"to_{first - 1}")[side], F.lit(0))
        return (F.coalesce(F.col(f"to_{last}")[side], F.lit(0)) - before).cast("bigint").alias(f"{side}_points")

    parts = [F.struct(F.lit(name).alias("period"), F.col(name).alias("played"), points("home", *part), points("away", *part))
             for name, part in PARTS.items()]
    return game.select("game_id", F.inline(F.array(*parts))).where("played").drop("played")
