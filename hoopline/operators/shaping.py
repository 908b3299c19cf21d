"""General table shaping: renames, schema conforming, outer-join folds, unions and text columns.

These are the building blocks the feed merges are made of. Each is a single
projection, join or aggregate, so Spark plans them like any other step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hoopline.functions.columns import div


# ---------------------------------------------------------------- names and types

def standardize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Lower-case every name, then apply a rename dictionary (keys compared lower-case)."""
    folded = {k.lower(): v for k, v in mapping.items()}
    return df.select(*[F.col(f"`{c}`").alias(folded.get(c.lower(), c.lower())) for c in df.columns])


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Give column N the Nth name; extra columns keep theirs."""
    new = list(names[:len(df.columns)]) + df.columns[len(names):]
    return df.toDF(*new)


def conform_schema(df: DataFrame, expected: StructType | str, fill=None,
                   keep_only: bool = True) -> DataFrame:
    """Add absent expected columns (null, or ``fill``), cast present ones, optionally drop others."""
    schema = StructType.fromDDL(expected) if isinstance(expected, str) else expected
    have = set(df.columns)
    cols = [(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in have
             else F.lit(fill).cast(f.dataType)).alias(f.name) for f in schema.fields]
    if not keep_only:
        wanted = {f.name for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c not in wanted]
    return df.select(*cols)


def coerce_types(df: DataFrame, types: dict[str, DataType | str]) -> DataFrame:
    """Cast the listed columns; text that does not convert becomes null."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()
                           if c in df.columns})


def merge_duplicate_columns(df: DataFrame, keep: str = "rightmost_non_null") -> DataFrame:
    """Collapse same-named columns: the rightmost non-null value, or the leftmost copy."""
    names = df.columns
    unique = [f"{n}__{i}" for i, n in enumerate(names)]
    renamed = df.toDF(*unique)
    groups: dict[str, list[str]] = {}
    for n, u in zip(names, unique):
        groups.setdefault(n, []).append(u)
    cols = []
    for n, us in groups.items():
        if keep == "rightmost_non_null":
            cols.append(F.coalesce(*[F.col(u) for u in reversed(us)]).alias(n))
        else:
            cols.append(F.col(us[0]).alias(n))
    return renamed.select(*cols)


def arrange_columns(df: DataFrame, first: list[str], drop: list[str] = ()) -> DataFrame:
    """Drop listed columns where present and put the key columns first."""
    kept = [c for c in df.columns if c not in set(drop)]
    lead = [c for c in first if c in kept]
    return df.select(*lead, *[c for c in kept if c not in lead])


def fill_constants(df: DataFrame, numeric: float | None = 0, by_suffix: dict[str, float] = None,
                   by_column: dict[str, float] = None) -> DataFrame:
    """Numeric nulls become a constant; columns by suffix or by name may take their own."""
    numeric_cols = [c for c, t in df.dtypes if t in ("int", "bigint", "double", "float")]
    fills = {c: numeric for c in numeric_cols} if numeric is not None else {}
    for sfx, v in (by_suffix or {}).items():
        fills.update({c: v for c in numeric_cols if c.endswith(sfx)})
    fills.update(by_column or {})
    return df.fillna(fills)


def filter_current_team(df: DataFrame, team: str = "team_id",
                        last_team: str = "player_last_team_id") -> DataFrame:
    """Rows of the player's current team only; the last-team column is dropped."""
    return df.filter(F.col(team) == F.col(last_team)).drop(last_team)


# ---------------------------------------------------------------- joins and unions

def outer_join_many(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Fold tables by full outer join on ``keys``; for a shared column the leftmost table wins.

    Right-hand copies of columns already present are dropped before each join,
    so names stay unique.
    """
    def fold(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*keys, *[c for c in right.columns if c not in left.columns])
        return left.join(right, keys, "full")
    return reduce(fold, frames)


def outer_join_coalesce(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join; the existing value wins and the new one fills its nulls."""
    shared = [c for c in old.columns if c in new.columns and c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") if c in shared else F.col(c)
                            for c in old.columns if c not in keys])
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") if c in shared else F.col(c)
                            for c in new.columns if c not in keys])
    j = o.join(n, keys, "full")
    return j.select(*[F.coalesce(f"_o_{c}", f"_n_{c}").alias(c) if c in shared else F.col(c)
                      for c in dict.fromkeys(old.columns + new.columns)])


def outer_join_suffixed(frames: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Full outer joins where clashing columns keep a per-source suffix."""
    items = list(frames.items())
    seen: set[str] = set()
    out = None
    for suffix, df in items:
        cols = [F.col(c).alias(f"{c}_{suffix}") if (c in seen and c not in keys) else F.col(c)
                for c in df.columns]
        part = df.select(*cols)
        seen |= set(df.columns)
        out = part if out is None else out.join(part, keys, "full")
    return out


def keep_with(df: DataFrame, ids: DataFrame, key: str = "game_id") -> DataFrame:
    """Rows whose key appears in ``ids`` (a semi join; ``df`` keeps its columns)."""
    return df.join(ids.select(key).distinct(), key, "left_semi")


def left_enrich(spine: DataFrame, blocks: list[DataFrame], keys: list[str],
                suffixes: list[str] | None = None) -> DataFrame:
    """Left-join blocks onto a spine; a clashing right-hand column takes the block's suffix."""
    out = spine
    for i, b in enumerate(blocks):
        sfx = suffixes[i] if suffixes else f"b{i}"
        b = b.select(*keys, *[F.col(c).alias(f"{c}_{sfx}" if c in out.columns else c)
                              for c in b.columns if c not in keys])
        out = out.join(b, keys, "left")
    return out


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """The first whole row per key in an explicit order (ties broken by the row's values)."""
    rest = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c) for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a table are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Union by name, then drop exact repeats."""
    return union_by_name(frames).distinct()


# ---------------------------------------------------------------- dates

def date_spine(df: DataFrame, start: str, end: str, name: str = "date") -> DataFrame:
    """Every date from the smallest ``start`` to the largest ``end`` of ``df``, inclusive.

    The bounds are one aggregate row; the dates are generated from it by
    ``sequence``, so an empty range (start after end) gives no rows.
    """
    bounds = df.agg(F.min(start).alias("_s"), F.max(end).alias("_e"))
    return bounds.select(F.explode(F.when(F.col("_s") <= F.col("_e"),
                                          F.sequence("_s", "_e"))).alias(name))


def shift_dates(df: DataFrame, column: str, days: int = 1) -> DataFrame:
    return df.withColumn(column, F.date_add(column, days))


# ---------------------------------------------------------------- text columns holding JSON

def _literal_json(c: Column) -> Column:
    """Python-literal text made JSON: None, True and False outside quotes rewritten."""
    c = F.regexp_replace(c, r"\bNone\b", "null")
    c = F.regexp_replace(c, r"\bTrue\b", "true")
    return F.regexp_replace(c, r"\bFalse\b", "false")


def parse_json_column(df: DataFrame, column: str, schema: DataType | str,
                      raw: str | None = None) -> DataFrame:
    """Parse a text column as JSON (Python-literal spellings allowed) with a given schema.

    Text that does not parse leaves the parsed column null; ``raw`` keeps the
    original text beside it.
    """
    parsed = F.from_json(_literal_json(F.col(column)), schema, {"allowSingleQuotes": "true"})
    out = df.withColumn(f"{column}_parsed", parsed)
    return out.withColumn(raw, F.col(column)) if raw else out


def _repair_list_text(c: Column) -> Column:
    c = F.regexp_replace(c, r"[\r\n]+", " ")
    c = F.regexp_replace(c, r",\s*,", ",")
    return F.regexp_replace(c, r"\}\s*\{", "},{")


def period_scores(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """The ``value`` of the first four items of a list-of-dicts text, as four columns."""
    schema = "ARRAY<STRUCT<value: STRING>>"
    items = F.from_json(_literal_json(_repair_list_text(F.col(column))), schema,
                        {"allowSingleQuotes": "true"})
    return df.withColumns({f"{prefix}{i + 1}": F.get(items, i)["value"].try_cast("bigint")
                           for i in range(4)})


def overall_record(df: DataFrame, column: str, name: str) -> DataFrame:
    """``summary`` of the first item whose ``type`` is ``total`` in a list-of-dicts text."""
    schema = "ARRAY<STRUCT<type: STRING, summary: STRING>>"
    items = F.from_json(_literal_json(_repair_list_text(F.col(column))), schema,
                        {"allowSingleQuotes": "true"})
    totals = F.filter(items, lambda x: x["type"] == "total")
    return df.withColumn(name, F.get(totals, 0)["summary"])


# ---------------------------------------------------------------- feed ratios

def feed_ratios(df: DataFrame) -> DataFrame:
    """Ratios of the player tracking and defence feeds, where their inputs exist."""
    cols = set(df.columns)
    out = {}
    if {"off_rating", "def_rating"} <= cols:
        out["net_rating"] = F.col("off_rating") - F.col("def_rating")
    if {"player_points", "partial_possessions"} <= cols:
        out["matchup_points_per_poss"] = div("player_points", "partial_possessions")
    if {"opponent_points", "possessions"} <= cols:
        out["defensive_points_per_poss"] = div("opponent_points", "possessions")
    if {"distance_miles", "minutes"} <= cols:
        out["speed"] = div("distance_miles", "minutes")
    if {"deflections", "charges_drawn", "contested_shots", "possessions"} <= cols:
        out["pressure_rate"] = div(F.col("deflections") + F.col("charges_drawn")
                                   + F.col("contested_shots"), "possessions")
    return df.withColumns(out) if out else df


def top_k(df: DataFrame, value: str, k: int, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``tie`` ascending."""
    return df.orderBy(F.desc(value), F.asc(tie)).limit(k)
