"""Shot-chart features: distance bins, zone shares and per-game shot mix.

Per player-game values attached to every shot use a window over
(game_id, player_id), so the table is shuffled once and each group is a single
player's shots in one game.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopline.functions.columns import flag, snake, season_from_game_id

# The seven shot_zone_basic labels of the shot chart, in the feed's spelling.
ZONES = ("Restricted Area", "In The Paint (Non-RA)", "Mid-Range", "Left Corner 3",
         "Right Corner 3", "Above the Break 3", "Backcourt")

# Right-closed distance bins (feet) and their labels; above the last edge is '30+'.
BIN_EDGES = (0, 5, 10, 15, 20, 25, 30)


def bin_labels() -> list[str]:
    labels = [f"{lo}-{hi}" for lo, hi in zip(BIN_EDGES, BIN_EDGES[1:])]
    return labels + [f"{BIN_EDGES[-1]}+"]


def bin_suffix(label: str) -> str:
    return label.replace("-", "_").replace("+", "_plus")


def distance_bin(d: Column, include_lowest: bool = False) -> Column:
    """Right-closed bin label; 0 has no bin unless ``include_lowest``."""
    expr = None
    for lo, hi in zip(BIN_EDGES, BIN_EDGES[1:]):
        cond = ((d >= lo) if (include_lowest and lo == 0) else (d > lo)) & (d <= hi)
        expr = F.when(cond, F.lit(f"{lo}-{hi}")) if expr is None else expr.when(cond, F.lit(f"{lo}-{hi}"))
    return expr.when(d > BIN_EDGES[-1], F.lit(f"{BIN_EDGES[-1]}+"))


def shot_distance_features(shots: DataFrame, cap: int = 35, include_lowest: bool = False) -> DataFrame:
    d = F.col("shot_distance")
    return shots.withColumns({
        "distance_bin": distance_bin(d, include_lowest),
        "log_distance": F.log1p(d.cast("double")),
        # ``least`` would turn a null distance into the cap, so the cap is a ``when``.
        "distance_capped": F.when(d > cap, F.lit(cap)).otherwise(d).cast("bigint"),
    })


def _player_game() -> Window:
    return Window.partitionBy("game_id", "player_id")


def zone_shares(shots: DataFrame, zones=ZONES) -> DataFrame:
    """Share of the player-game's shots in each zone, on every shot (0 when none)."""
    w = _player_game()
    total = F.count("shot_zone_basic").over(w)
    cols = {}
    for zone in zones:
        n = F.count_if(F.col("shot_zone_basic") == zone).over(w)
        cols[f"zone_share_{snake(zone)}"] = F.coalesce(F.try_divide(n.cast("double"), total),
                                                       F.lit(0.0))
    return shots.withColumns(cols)


def shot_distance_stats(shots: DataFrame) -> DataFrame:
    w = _player_game()
    return shots.withColumns({"distance_mean": F.avg("shot_distance").over(w),
                              "distance_std": F.stddev_samp("shot_distance").over(w)})


def effective_make(three_label: str) -> Column:
    return F.col("shot_made_flag") * (1 + 0.5 * flag(F.col("shot_type") == three_label))


def _bin_rate_exprs(three_label: str, over=None) -> dict[str, Column]:
    """fg_pct_<bin> and efg_pct_<bin>: means over the bin's shots, null when none."""
    b = distance_bin(F.col("shot_distance"))
    eff = effective_make(three_label)
    cols = {}
    for label in bin_labels():
        sfx = bin_suffix(label)
        fg = F.avg(F.when(b == label, F.col("shot_made_flag").cast("double")))
        efg = F.avg(F.when(b == label, eff.cast("double")))
        cols[f"fg_pct_{sfx}"] = fg.over(over) if over is not None else fg
        cols[f"efg_pct_{sfx}"] = efg.over(over) if over is not None else efg
    return cols


def distance_bin_efficiency(shots: DataFrame, three_label: str = "3PT Field Goal") -> DataFrame:
    """Per (game_id, player_id) with a binned shot, make rates per distance bin."""
    binned = shots.filter(distance_bin(F.col("shot_distance")).isNotNull())
    exprs = _bin_rate_exprs(three_label)
    return binned.groupBy("game_id", "player_id").agg(*[e.alias(k) for k, e in exprs.items()])


def attach_bin_efficiency(shots: DataFrame, three_label: str = "3PT Field Goal") -> DataFrame:
    """The same bin rates on every shot of the player-game, by window."""
    return shots.withColumns(_bin_rate_exprs(three_label, over=_player_game()))


def zone_count_accuracy(shots: DataFrame, zones=ZONES) -> DataFrame:
    """Attempts and make rate per zone as columns, one row per player-game; empty is 0.

    Conditional aggregates with the zone list fixed up front: the same plan a
    pivot with explicit values gives, without a pass to discover the values.
    """
    aggs = []
    for zone in zones:
        hit = F.col("shot_zone_basic") == zone
        name = snake(zone)
        aggs.append(F.count_if(hit).alias(f"attempts_{name}"))
        aggs.append(F.coalesce(F.avg(F.when(hit, F.col("shot_made_flag").cast("double"))),
                               F.lit(0.0)).alias(f"make_rate_{name}"))
    return shots.groupBy("game_id", "player_id").agg(*aggs)


def shot_quality_per_game(shots: DataFrame) -> DataFrame:
    """Mean distance and mean of make * (1 + 0.5 beyond 23.75 ft) per game with shots."""
    beyond = flag(F.col("shot_distance") > 23.75)
    return shots.groupBy("game_id").agg(
        F.avg("shot_distance").alias("avg_shot_distance"),
        F.avg(F.col("shot_made_flag") * (1 + 0.5 * beyond)).alias("shot_quality"))


CORNER_LABELS = ("Left Corner 3", "Right Corner 3")


def game_zone_mix(shots: DataFrame, paint: str = "In The Paint (Non-RA)", mid: str = "Mid-Range",
                  corner=CORNER_LABELS) -> DataFrame:
    """Share of the game's shots in the paint, mid-range and corner threes; no shots is null."""
    z = F.col("shot_zone_basic")
    total = F.count("*")

    def share(cond):
        return F.try_divide(F.nullif(F.count_if(cond), F.lit(0)).cast("double"), total)

    return shots.groupBy("game_id").agg(
        share(z == paint).alias("paint_share"),
        share(z == mid).alias("mid_range_share"),
        share(z.isin(*corner)).alias("corner_3_share"))


SPOT = ["season", "shot_zone_basic", "shot_zone_area", "shot_type"]


def _player_spots(shots: DataFrame) -> DataFrame:
    """Attempts and makes per season, player and spot; hot spots shrink to one row a player."""
    made = F.count_if(F.col("shot_made_flag") == 1)
    return (shots.withColumn("season", season_from_game_id("game_id")).groupBy("player_id", *SPOT)
            .agg(F.count("*").alias("attempts"), made.alias("makes")))


def spot_rates(player_spots: DataFrame) -> DataFrame:
    """League averages: attempts, makes and share made per season and spot, all players together."""
    return (player_spots.groupBy(*SPOT).agg(F.sum("attempts").alias("attempts"), F.sum("makes").alias("makes"))
            .withColumn("rate", F.col("makes") / F.col("attempts")))


def league_spot_rates(shots: DataFrame) -> DataFrame:
    return spot_rates(_player_spots(shots))


def shooting_over_league(shots: DataFrame) -> DataFrame:
    """Points per season and player beside what the league makes from the same spots.

    The differences of a season's players sum to 0.
    """
    mine = _player_spots(shots)
    league = spot_rates(mine).select(*[F.col(c).alias(f"_{c}") for c in SPOT], "rate")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SPOT])
    worth = F.when(F.col("shot_type") == "3PT Field Goal", 3).otherwise(2)
    return (mine.join(league, same).groupBy("season", "player_id")
            .agg(F.sum("attempts").alias("attempts"), F.sum(worth * F.col("makes")).alias("points"),
                 F.sum(worth * F.col("attempts") * F.col("rate")).alias("expected_points"))
            .withColumn("points_over_league", F.col("points") - F.col("expected_points")))
