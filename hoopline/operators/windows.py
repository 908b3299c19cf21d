"""Rolling windows that count games, not days, and running totals.

Three forms:

* ``rolling_columns``: a plain ``Window.partitionBy(entity)`` frame. Right for keys
  with many values (players), where each task holds one entity's history.
* ``OrderedBlocks``: for orders with few or no partition keys (30 teams, or the
  whole table). Rows get an exact position in the order from per-bucket counts,
  are cut into fixed-size blocks, and the last ``lookback`` rows of each block are
  copied into the next block. Each block then rolls independently and the copies
  are dropped, so no single task ever holds a whole team's, or the whole table's,
  history, and the result equals the unpartitioned frame exactly.
* ``prior_totals``: sums over everything before a row, however long ago. Each
  bucket's sum is carried to all later buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def roll_name(c: str, n: int, std: bool = False) -> str:
    return f"{c}_rolling_{n}" + ("_std" if std else "")


def frame_bounds(n: int, prior_only: bool) -> tuple[int, int]:
    return (-n, -1) if prior_only else (1 - n, 0)


def rolling_exprs(stats: Sequence[str], windows: Sequence[int], window_for, prior_only: bool,
                  with_std: bool, fill_zero: bool = False) -> dict[str, Column]:
    out: dict[str, Column] = {}
    frames = {n: window_for(*frame_bounds(n, prior_only)) for n in windows}
    for c in stats:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if fill_zero else F.col(c)
        for n in windows:
            w = frames[n]
            mean = F.avg(x).over(w)
            out[roll_name(c, n)] = F.coalesce(mean, F.lit(0.0)) if fill_zero else mean
            if with_std:
                sd = F.stddev_samp(x).over(w)
                out[roll_name(c, n, True)] = F.coalesce(sd, F.lit(0.0)) if fill_zero else sd
    return out


def rolling_columns(rows: DataFrame, partition: Sequence[str], order: Sequence[str],
                    stats: Sequence[str], windows: Sequence[int], prior_only: bool = False,
                    with_std: bool = True, fill_zero: bool = False) -> DataFrame:
    """Rolling mean (and sample deviation) columns over ``partition`` in ``order``.

    All frames share one partitioning and ordering, so Spark plans a single
    exchange, sort and window node for every column.
    """
    base = Window.partitionBy(*partition).orderBy(*order)

    def window_for(lo, hi):
        return base.rowsBetween(lo, hi)

    return rows.withColumns(rolling_exprs(stats, windows, window_for, prior_only, with_std,
                                          fill_zero))


class OrderedBlocks:
    """Exact row positions in an order, cut into overlapping blocks.

    ``bucket`` columns must extend ``partition`` and group rows coarsely along the
    order (a date, say): they bound the size of the count table that is
    broadcast to turn per-bucket row numbers into positions. ``lookback`` is the
    longest frame reach backwards.
    """

    def __init__(self, rows: DataFrame, partition: Sequence[str], order: Sequence[str],
                 bucket: Sequence[str], lookback: int, block_rows: int = 100_000,
                 broadcast_offsets: bool = True):
        assert 0 <= lookback < block_rows
        self.partition = list(partition)
        self.order = list(order)
        self.block_rows = block_rows
        bucket = list(bucket)
        counts = rows.groupBy(*bucket).agg(F.count("*").alias("_n"))
        before = Window.partitionBy(*self.partition).orderBy(*bucket).rowsBetween(
            Window.unboundedPreceding, -1)
        # One row per bucket. For teams or the whole table (buckets of a date) the
        # offset table is bounded by the calendar and is broadcast; for players it
        # grows with the data, so callers pass ``broadcast_offsets=False`` and it
        # joins by shuffle on the fine-grained bucket key.
        offsets = counts.select(*[F.col(b).alias(f"_b_{b}") for b in bucket],
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        if broadcast_offsets:
            offsets = F.broadcast(offsets)
        # Null-safe: rows whose bucket (a date, say) is null keep their place.
        on = [F.col(b).eqNullSafe(F.col(f"_b_{b}")) for b in bucket]
        in_bucket = Window.partitionBy(*bucket).orderBy(*self.order)
        positioned = (rows.join(offsets, on, "inner").drop(*[f"_b_{b}" for b in bucket])
                      .withColumn("_pos", F.col("_off") + F.row_number().over(in_bucket) - 1)
                      .drop("_off"))
        tail = (F.col("_pos") % block_rows) >= (block_rows - lookback)
        shifts = F.when(F.lit(lookback > 0) & tail, F.array(F.lit(0), F.lit(1))).otherwise(
            F.array(F.lit(0)))
        self.rows = (positioned.withColumn("_shift", F.explode(shifts))
                     .withColumn("_blk", F.floor(F.col("_pos") / block_rows) + F.col("_shift")))

    def window(self, lo: int | None = None, hi: int | None = None) -> Window:
        w = Window.partitionBy(*self.partition, "_blk").orderBy("_pos")
        if lo is None:
            return w
        return w.rowsBetween(lo, hi)

    def finish(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("_shift") == 0).drop("_shift", "_blk", "_pos")


def blocked_rolling(rows: DataFrame, partition: Sequence[str], order: Sequence[str],
                    bucket: Sequence[str], stats: Sequence[str], windows: Sequence[int],
                    prior_only: bool = False, with_std: bool = False,
                    fill_zero: bool = False, block_rows: int = 100_000,
                    broadcast_offsets: bool = True) -> DataFrame:
    """``rolling_columns`` for partition keys that are few, empty or may be hot."""
    lookback = max(windows)
    blocks = OrderedBlocks(rows, partition, order, bucket, lookback, block_rows,
                           broadcast_offsets)
    cols = rolling_exprs(stats, windows, blocks.window, prior_only, with_std, fill_zero)
    return blocks.finish(blocks.rows.withColumns(cols))


def prior_totals(rows: DataFrame, partition: Sequence[str], bucket: str, order: Sequence[str],
                 sums: dict[str, Column]) -> DataFrame:
    """``rows`` with the sum of each expression over all earlier rows of the partition; 0 before the first.

    Rows go by ``bucket`` (a date), then ``order``. Only one row a bucket, the sum of its
    rows, is ordered along a partition's whole history, so a team with most of the rows
    is spread over as many tasks as it has dates.
    """
    keys = [*partition, bucket]
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = before(Window.partitionBy(*keys).orderBy(*order))
    earlier = before(Window.partitionBy(*[f"_{k}" for k in partition]).orderBy(f"_{bucket}"))
    valued = rows.withColumns(sums)
    carried = (valued.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
               .withColumns({f"_{c}": F.sum(f"_{c}").over(earlier) for c in sums}))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    zero = F.lit(0)
    return (valued.withColumns({c: F.coalesce(F.sum(c).over(within), zero) for c in sums}).join(carried, same)
            .withColumns({c: F.col(c) + F.coalesce(f"_{c}", zero) for c in sums})
            .drop(*carried.columns))
