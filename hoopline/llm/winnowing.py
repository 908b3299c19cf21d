"""Document fingerprints by winnowing, in Spark's own functions.

Every run of five words is hashed, and of each window of neighbouring hashes the smallest is
kept, the rightmost among equals. Two texts that share a passage of ``WINDOW`` + 4 words
therefore share a kept hash, and the positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 4

#: Ideographs stand as words of their own, since their scripts put no spaces between words.
_IDEOGRAPH = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def _words(text: Column) -> Column:
    """Lower-case words hashed to 64 bits; null and blank texts have none."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _IDEOGRAPH, " $1 "))
    return F.filter(F.split(spaced, r"\s+"), lambda w: w != "")


def with_fingerprint(docs: DataFrame, text_col: str = "text", to: str = "marks") -> DataFrame:
    """``docs`` with a column of kept hashes: an array of (hash, position), by position.

    A position counts words from 0. A text with fewer than five words has one hash, over all
    of them; a text without words has none. A column named like ``to`` is replaced.
    """
    kept = [c for c in docs.columns if c != to]
    hashed = docs.select("*", F.transform(_words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("_w"))
    at = lambda array, i: F.get(array, i)
    grams = F.when(F.size("_w") > 0, F.transform(
        F.slice("_w", 1, F.greatest(F.size("_w") - (GRAM - 1), F.lit(1))),
        lambda w, i: F.xxhash64(w, *[at(F.col("_w"), i + k) for k in range(1, GRAM)]))).otherwise(F.array().cast("array<bigint>"))
    hashed = hashed.select(*kept, grams.alias("_g"))
    # The upper 32 bits hold the hash, the lower ones count down with the position: the smallest is then the rightmost.
    last = F.lit((1 << 32) - 1)
    ranked = hashed.select(*kept, F.transform("_g", lambda g, i: F.shiftleft(F.shiftright(g, 32), 32).bitwiseOR(
        last - i.cast("long"))).alias("_r"))
    windows = F.transform(F.slice("_r", 1, F.greatest(F.size("_r") - (WINDOW - 1), F.least(F.size("_r"), F.lit(1)))),
                          lambda r, i: F.least(r, *[at(F.col("_r"), i + k) for k in range(1, WINDOW)]))
    mark = lambda r: F.struct(F.shiftright(r, 32).cast("int").alias("hash"),
                              (last - r.bitwiseAND(last)).cast("int").alias("position"))
    return ranked.select(*kept, F.transform(F.array_distinct(windows), mark).alias(to))


def hashes(marks: str | Column) -> Column:
    """The distinct hashes of a fingerprint, in order."""
    marks = F.col(marks) if isinstance(marks, str) else marks
    return F.array_sort(F.array_distinct(F.transform(marks, lambda m: m["hash"])))


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two arrays of distinct hashes, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)
