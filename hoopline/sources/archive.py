"""Stored odds-archive season pages to the historical odds table.

Archive rows arrive as positional cells, away row then home row for each game.
Rows are paired within a page by their rank in ``row_no`` order, cells are named by
the sport's layout, and the spread/total column mix is untangled per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.windows import OrderedBlocks

# 0-based cell positions of the basketball archive layout.
NBA_LAYOUT = {"date": 0, "rot": 1, "vh": 2, "team": 3, "q1": 4, "q2": 5, "q3": 6, "q4": 7,
              "final": 8, "open": 9, "close": 10, "ml": 11, "2h": 12}

# Cell texts that mean "no line"; they read as 0.
NO_LINE_TOKENS = ("pk", "PK", "NL", "nl", "a100", "a105", "a110", ".5+03", ".5ev", "-")


def clean_token(c: Column) -> Column:
    """Number from an odds cell: no-line tokens and null are 0, other non-numbers null."""
    text = F.regexp_replace(c, r"^\+", "")
    return (F.when(c.isNull() | c.isin(*NO_LINE_TOKENS), F.lit(0.0))
            .when(text.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double")))


def body_rows(archive: DataFrame) -> DataFrame:
    """Non-header rows, one per (page_id, row_no) (copies of a row collapse)."""
    return (archive.filter(F.col("row_no") != 0)
            .groupBy("page_id", "row_no")
            .agg(F.first("sport").alias("sport"), F.first("season").alias("season"),
                 F.first("cells").alias("cells")))


def clean_odds_tokens(archive: DataFrame, positions=(9, 10, 11, 12)) -> DataFrame:
    rows = body_rows(archive)
    out = rows.select("page_id", "row_no", F.explode(F.array(*[F.lit(p) for p in positions]))
                      .alias("position"), "cells")
    raw = F.get(F.col("cells"), F.col("position"))
    return out.select("page_id", "row_no", F.col("position").cast("int"), raw.alias("raw"),
                      clean_token(raw).alias("value"))


def season_label(season: Column) -> Column:
    return F.format_string("%d-%02d", season, (season + 1) % 100)


def date_from_month_day(text: Column, season: Column, start: int = 8, end: int = 12) -> Column:
    """Calendar date from 'MDD'/'MMDD' text: year ``season`` for months in [start, end]."""
    t = F.trim(text)
    ok = t.rlike(r"^[0-9]{3,4}$")
    month_n = F.regexp_extract(t, r"^([0-9]{1,2})([0-9]{2})$", 1).try_cast("int")
    day_n = F.regexp_extract(t, r"^([0-9]{1,2})([0-9]{2})$", 2).try_cast("int")
    year = F.when((month_n >= start) & (month_n <= end), season).otherwise(season + 1)
    iso = F.format_string("%04d-%02d-%02d", year, month_n, day_n)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def season_dates(archive: DataFrame, start: int = 8, end: int = 12) -> DataFrame:
    rows = body_rows(archive)
    return rows.select("page_id", "row_no",
                       date_from_month_day(F.get(F.col("cells"), NBA_LAYOUT["date"]),
                                           F.col("season"), start, end).alias("game_date"),
                       season_label(F.col("season")).alias("season_label"))


def pair_archive_rows(archive: DataFrame, layout: dict[str, int] = NBA_LAYOUT, stretch: int = 1000) -> DataFrame:
    """Rows 1 and 2, 3 and 4, ... of each page become one game (away, then home).

    Pages are few and may be long, so rows are counted in stretches of ``stretch`` row numbers.
    """
    rows = body_rows(archive).withColumn("_stretch", F.floor(F.col("row_no") / stretch))
    ranked = OrderedBlocks(rows, ["page_id"], ["row_no"], ["page_id", "_stretch"], 0, broadcast_offsets=False).rows
    ranked = ranked.withColumn("pair_no", F.floor(F.col("_pos") / 2).cast("bigint") + 1)
    pairs = ranked.groupBy("page_id", "pair_no").agg(
        F.count("*").alias("_n"), F.first("sport").alias("sport"),
        F.first("season").alias("season"),
        F.min_by("cells", "_pos").alias("_away"), F.max_by("cells", "_pos").alias("_home"))
    pairs = pairs.filter(F.col("_n") == 2)

    def cell(side, name):
        return F.get(F.col(side), layout[name])

    def score(side, name):
        return F.trim(cell(side, name)).try_cast("bigint")

    return pairs.select(
        "page_id", "pair_no", "sport", "season",
        cell("_away", "date").alias("date_text"),
        cell("_away", "team").alias("away_team"), cell("_home", "team").alias("home_team"),
        *[score(s, q).alias(f"{p}_{q}") for q in ("q1", "q2", "q3", "q4") for s, p in
          (("_away", "away"), ("_home", "home"))],
        score("_away", "final").alias("away_final"), score("_home", "final").alias("home_final"),
        cell("_away", "open").alias("away_open"), cell("_home", "open").alias("home_open"),
        cell("_away", "close").alias("away_close"), cell("_home", "close").alias("home_close"),
        cell("_away", "ml").alias("away_ml"), cell("_home", "ml").alias("home_ml"),
        cell("_away", "2h").alias("away_2h"), cell("_home", "2h").alias("home_2h"))


def split_spread_total(pairs: DataFrame) -> DataFrame:
    """Which row of a pair holds spreads (smaller opening number, home on a tie), signed home."""
    n = {f"{s}_{k}": clean_token(F.col(f"{s}_{k}")) for s in ("away", "home")
         for k in ("open", "close", "ml", "2h")}
    away_spreads = n["away_open"] < n["home_open"]

    def spread_and_total(k):
        spread = F.when(away_spreads, n[f"away_{k}"]).otherwise(n[f"home_{k}"])
        total = F.when(away_spreads, n[f"home_{k}"]).otherwise(n[f"away_{k}"])
        return spread, total

    home_fav = n["home_ml"] < n["away_ml"]
    cols = {}
    for k, name in (("open", "open"), ("close", "close"), ("2h", "second_half")):
        spread, total = spread_and_total(k)
        cols[f"{name}_home_spread"] = F.when(home_fav, -spread).otherwise(spread)
        cols[f"{name}_total"] = total
    return pairs.withColumns({
        **cols,
        "home_moneyline": n["home_ml"].cast("bigint"),
        "away_moneyline": n["away_ml"].cast("bigint"),
    })


def archive_name_table(franchises: DataFrame) -> DataFrame:
    """Archive spellings: city without spaces, plus the nickname's initial for a shared city."""
    f = franchises.select("team_id", "full_team_name", "team_city", "team_name",
                          F.regexp_replace("team_city", r"\s", "").alias("_city"))
    counts = f.groupBy("_city").agg(F.count("*").alias("_n"))
    unique = f.join(counts.filter("_n = 1"), "_city", "left_semi").select(
        F.col("_city").alias("name"), "team_id", "full_team_name")
    with_initial = f.select(F.concat("_city", F.substring("team_name", 1, 1)).alias("name"),
                            "team_id", "full_team_name")
    both = unique.unionByName(with_initial)
    return both.groupBy("name").agg(F.min_by(F.struct("team_id", "full_team_name"), "team_id")
                                    .alias("_t")).select("name", "_t.*")


def translate_team_name(raw_names: DataFrame, franchises: DataFrame) -> DataFrame:
    """Franchise id and standard name per archive spelling; unknown names pass through."""
    table = F.broadcast(archive_name_table(franchises))
    names = raw_names.select("raw_name").distinct()
    joined = names.join(table, names.raw_name == table.name, "left")
    return joined.select("raw_name", "team_id",
                         F.coalesce("full_team_name", "raw_name").alias("standard_name"))


def build_odds_archive(archive: DataFrame, start: int = 8, end: int = 12) -> DataFrame:
    """The historical odds table, one row per archived game.

    Team names stay as the archive writes them; ``translate_team_name`` maps
    them to franchises where a caller wants ids.
    """
    pairs = split_spread_total(pair_archive_rows(archive))
    return pairs.select(
        season_label(F.col("season")).alias("season"),
        date_from_month_day(F.col("date_text"), F.col("season"), start, end).alias("game_date"),
        "away_team", "home_team", "away_final", "home_final", "away_moneyline", "home_moneyline",
        "open_home_spread", "close_home_spread", "open_total", "close_total",
        "second_half_home_spread", "second_half_total", "page_id", "pair_no")


ARCHIVE_KEYS = ["season", "game_date", "home_team", "away_team"]
