"""Shards of near equal size that keep similar documents together, by a k-d tree over metadata.

All documents start in one leaf. A leaf that still holds several shards is split along the
metadata dimension on which its documents spread widest, at the weighted median of their
sizes, until every leaf is one shard. Each level of the tree takes two aggregations over a
narrow table; the driver sees the splits only, never documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Every dimension is an integer below this many.
BINS = 64
#: Within the bin of a median, documents are ordered by a hash and cut at one of so many places.
PLACES = 1 << 12
#: Slots within a shard are numbered in so many groups, each by a task of its own.
GROUPS = 1 << 10
_HASH_BITS = 31


def size_bin(size: Column) -> Column:
    """Four bins for each doubling of the size."""
    return F.least(F.floor(4 * F.log2(size + F.lit(1.0))), F.lit(BINS - 1)).cast("int")


def name_bin(name: Column) -> Column:
    """A bin for each name by its hash; null has one of its own."""
    return F.coalesce(F.pmod(F.xxhash64(name), F.lit(BINS - 1)).cast("int") + 1, F.lit(0))


def _widest(histogram: list, leaves: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """(leaf, dimension, bin of the median, bytes wanted from that bin) for every leaf to split."""
    by_leaf: dict[int, dict[int, list]] = {}
    for row in histogram:
        by_leaf.setdefault(row.leaf, {}).setdefault(row.dimension, []).append((row.bin, row.bytes))
    found = []
    for leaf, dimensions in sorted(by_leaf.items()):
        spread = {d: max(bins)[0] - min(bins)[0] for d, bins in dimensions.items()}
        dimension = min(spread, key=lambda d: (-spread[d], d))
        bins = sorted(dimensions[dimension])
        wanted = sum(b for _, b in bins) * (leaves[leaf] // 2) // leaves[leaf]
        for cut, size in bins:
            if size >= wanted:
                break
            wanted -= size
        found.append((leaf, dimension, cut, wanted))
    return found


def _table(spark: SparkSession, rows: list[tuple], columns: dict[str, str]) -> DataFrame:
    """A few rows as literals of the plan, so that no Python runs on the executors."""
    values = [F.struct(*[F.lit(v).cast(t).alias(c) for v, (c, t) in zip(row, columns.items())]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def kd_shards(docs: DataFrame, dimensions: list[Column], size: Column, key: list[Column], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps within the shard).

    ``dimensions`` are integer columns from 0 to ``BINS`` - 1. The number of shards is given or
    follows from ``target_bytes``. ``key`` tells rows apart; rows equal in it and in size are
    interchangeable and may get each other's slots. Pass narrow rows: they are written once to
    the checkpoint folder. An empty table gives no rows. Columns named ``shard`` and ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    order = F.pmod(F.xxhash64(*key), F.lit(1 << _HASH_BITS))
    # The caller's columns stay packed, so none of them meets a name used here.
    rows = docs.select(F.struct(*kept).alias("_row"), F.struct(*key).alias("_key"), F.array(*dimensions).alias("_bins"),
                       size.cast("long").alias("_bytes"), order.alias("_order")).checkpoint()
    if shards is None:
        shards = max(1, math.ceil((rows.agg(F.sum("_bytes")).first()[0] or 0) / target_bytes))
    rows = rows.withColumn("_leaf", F.lit(0))
    leaves = {0: shards}  # a leaf is named by its first shard
    while any(n > 1 for n in leaves.values()):
        split = [k for k, n in leaves.items() if n > 1]
        now = rows.withColumnRenamed("_leaf", "leaf").where(F.col("leaf").isin(split))
        histogram = (now.select("leaf", "_bytes", F.posexplode("_bins").alias("dimension", "bin"))
                     .groupBy("leaf", "dimension", "bin").agg(F.sum("_bytes").alias("bytes")).collect())
        cuts = _widest(histogram, leaves)
        if not cuts:
            break
        medians = _table(docs.sparkSession, cuts, {"leaf": "int", "dimension": "int", "cut": "int", "wanted": "long"})
        place = F.shiftright("_order", _HASH_BITS - int(math.log2(PLACES)))
        upto = Window.partitionBy("leaf").orderBy("place")
        places = (now.join(F.broadcast(medians), "leaf").where(F.get("_bins", F.col("dimension")) == F.col("cut"))
                  .groupBy("leaf", "wanted", place.alias("place")).agg(F.sum("_bytes").alias("bytes"))
                  .withColumn("sum", F.sum("bytes").over(upto)))
        # The cut comes before or after the place where the sum passes the median, whichever is nearer.
        off = F.least(F.struct(F.abs(F.col("sum") - F.col("wanted")).alias("off"), (F.col("place") + 1).alias("place")),
                      F.struct(F.abs(F.col("sum") - F.col("bytes") - F.col("wanted")).alias("off"), F.col("place").alias("place")))
        ends = {row.leaf: row.best.place for row in places.groupBy("leaf").agg(F.min(off).alias("best")).collect()}
        halves = [(leaf, dimension, cut, ends[leaf], leaves[leaf] // 2) for leaf, dimension, cut, _ in cuts]
        splits = _table(docs.sparkSession, halves,
                        {"_leaf": "int", "dimension": "int", "cut": "int", "end": "long", "half": "int"})
        own = F.get("_bins", F.col("dimension"))
        above = (own > F.col("cut")) | ((own == F.col("cut")) & (place >= F.col("end")))
        rows = (rows.join(F.broadcast(splits), "_leaf", "left")
                .withColumn("_leaf", F.col("_leaf") + F.when(above, F.col("half")).otherwise(0))
                .drop("dimension", "cut", "end", "half"))
        for leaf, _, _, _, half in halves:
            leaves[leaf], leaves[leaf + half] = half, leaves[leaf] - half
    return _with_slots(rows.withColumnRenamed("_leaf", "shard"))


def _with_slots(rows: DataFrame) -> DataFrame:
    group = F.shiftright("_order", _HASH_BITS - int(math.log2(GROUPS))).cast("int")
    rows = rows.withColumn("_group", group)
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x GROUPS rows, whatever the number of documents.
    starts = (rows.groupBy("shard", "_group").agg(F.count("*").alias("n"))
              .select("shard", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_order", "_key", "_bytes"))
    return (rows.withColumn("_within", within).join(F.broadcast(starts), ["shard", "_group"])
            .select("_row.*", "shard", (F.col("start") + F.col("_within") - 1).alias("slot")))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, in shards of near equal size by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), name_bin(F.col("lang")).alias("_lang"),
        name_bin(F.col("source")).alias("_source"))
    found = kd_shards(docs, [F.col("_lang"), F.col("_source"), size_bin(F.col("size"))], F.col("size"),
                      [F.col("text_crc32"), F.col("doc_id")], shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
