"""Looking keys up in large tables: a compact test for "maybe", and joins on uneven keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the bit table in which keys are marked, whatever their number.
TABLE_BITS = 1 << 27
#: A key on more than this share of all rows is joined by broadcast.
HOT_SHARE = 0.001

#: Tells for each 64-bit hash whether it may be in a set.
Membership = Callable[[np.ndarray], np.ndarray]


def among(keys: DataFrame) -> Membership:
    """A test that holds for every ``key`` in ``keys`` and for few others.

    The more keys there are, the more others pass. Callers use it to save work and check
    exactly afterwards.
    """
    rows = (keys.select(F.pmod("key", F.lit(TABLE_BITS)).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow())
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    def member(hashes: np.ndarray) -> np.ndarray:
        bits = hashes % np.uint64(TABLE_BITS)
        return (shared.value[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0
    return member


def may_be_in(table: DataFrame, on: str) -> Column:
    """A condition that holds for every row whose ``on`` is in ``table``, and for few others.

    It spares the others a shuffle; the join that follows decides.
    """
    member = among(table.select(F.xxhash64(on).alias("key")))

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(member(keys.to_numpy(zero_copy_only=False).view(np.uint64)))
    return F.arrow_udf(test, "boolean")(F.xxhash64(on))


def join_uneven(rows: DataFrame, table: DataFrame, on: list[str], uses: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row a key, where a few keys may hold most rows.

    ``uses`` in ``table`` tells how many rows carry the key, or more. At most a thousand keys
    have more than a thousandth of the sum each; these go to the rows by broadcast. The
    others meet by shuffle. Both tables are read twice.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    is_hot = F.col(uses) > F.lit(total * HOT_SHARE)
    hot = F.broadcast(table.where(is_hot))
    rest = rows.join(hot.select(*on), on, "left_anti").join(table.where(~is_hot), on, how)
    return rows.join(hot, on).unionByName(rest)
