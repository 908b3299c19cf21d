"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and are safe under ANSI mode
(division goes through ``try_divide``; text to number through ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` that gives null for a zero or null divisor instead of failing."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def nz(x: ColumnOrName) -> Column:
    """1 when ``x`` is 0, else ``x``: the feature tables' guard against dividing by zero."""
    x = col(x)
    return F.when(x == 0, F.lit(1)).otherwise(x)


def z(x: ColumnOrName) -> Column:
    """Null as 0."""
    return F.coalesce(col(x), F.lit(0))


def flag(p: Column) -> Column:
    """1 if the predicate is true, 0 if false or null."""
    return F.when(p, F.lit(1)).otherwise(F.lit(0)).cast("int")


def cmp(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 if a > b, -1 if a < b, otherwise 0 (nulls included)."""
    a, b = col(a), col(b)
    return F.when(a > b, F.lit(1)).when(a < b, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def strip_all(c: ColumnOrName) -> Column:
    """Trim every kind of white space (tabs included), which ``trim`` does not."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def fold_name(c: ColumnOrName) -> Column:
    """Lower case and white-space trimmed, the form names are compared in."""
    return F.lower(strip_all(c))


def snake(label: str) -> str:
    """'In The Paint (Non-RA)' -> 'in_the_paint_non_ra'."""
    out = []
    for ch in label.lower():
        out.append(ch if ch.isalnum() else "_")
    s = "".join(out)
    while "__" in s:
        s = s.replace("__", "_")
    return s.strip("_")


def normalize_game_id(c: ColumnOrName) -> Column:
    """Ten-digit text form of a game id.

    A trailing ``.0`` (an id that went through a float) is removed and an
    all-digit id shorter than ten characters is left-padded with zeros. Other
    text is left alone, so the function is idempotent.
    """
    stripped = F.regexp_replace(col(c), r"\.0$", "")
    return (
        F.when(stripped.rlike(r"^[0-9]{1,9}$"), F.lpad(stripped, 10, "0"))
        .otherwise(stripped)
    )


def season_from_game_id(c: ColumnOrName) -> Column:
    """Season label '20yy-yy+1' from characters 4-5 of a ten-digit game id."""
    yy = F.substring(col(c), 4, 2).try_cast("int")
    return F.format_string("20%02d-%02d", yy, (yy + 1) % 100)


def parse_minutes(c: ColumnOrName) -> Column:
    """Minutes as a double from 'm:ss' or decimal text; anything else is null."""
    s = strip_all(c)
    mm = F.regexp_extract(s, r"^([0-9]+):([0-9]{1,2})$", 1)
    ss = F.regexp_extract(s, r"^([0-9]+):([0-9]{1,2})$", 2)
    clock = mm.try_cast("double") + ss.try_cast("double") / 60.0
    decimal = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double"))
    return F.when(s.contains(":"), clock).otherwise(decimal)


def date_as_written(c: ColumnOrName) -> Column:
    """Calendar date at the start of a date-time text, with no zone shift.

    Accepts ISO text with or without an offset, 'yyyy-MM-dd HH:mm:ss' and
    'M/d/yyyy HH:mm:ss'. Parsing the offset would move evening games to the next
    day, so only the written date part is read. Other text gives null.
    """
    s = strip_all(c)
    iso = F.regexp_extract(s, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ][0-9:.]+.*)?$", 1)
    us = F.regexp_extract(s, r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( [0-9:.]+)?$", 1)
    return F.coalesce(
        F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
        F.try_to_date(F.nullif(us, F.lit("")), "M/d/yyyy"),
    )


def eastern_time_of_day(c: ColumnOrName, zone: str = "America/New_York") -> Column:
    """'HH:mm' in US Eastern time of a UTC instant text ('...Z' or '...+00:00')."""
    ts = F.try_to_timestamp(strip_all(c))
    return F.date_format(F.from_utc_timestamp(ts, zone), "HH:mm")


def american_prob(ml: ColumnOrName) -> Column:
    """Implied probability of an American moneyline; null stays null."""
    ml = col(ml).cast("double")
    return F.when(ml > 0, F.try_divide(F.lit(100.0), ml + 100.0)).when(
        ml.isNotNull(), F.try_divide(-ml, 100.0 - ml)
    )


def reciprocal_prob(ml: ColumnOrName) -> Column:
    """``1 / (1 + ml)``, the feature table's implied probability (fractional-odds form)."""
    ml = col(ml).cast("double")
    return F.try_divide(F.lit(1.0), F.lit(1.0) + ml)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = 6371.0) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # ``least`` skips nulls, so a missing coordinate is kept null explicitly.
    return F.when(a.isNotNull(), F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
