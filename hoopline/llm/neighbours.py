"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few random directions, shifted and ordered along a Hilbert
curve, several times over. Each ordering is cut into blocks of neighbouring keys; a key that
many vectors share spreads over several. A query looks into all blocks of its own key and
those within reach, and the candidates of all blocks and orderings are merged and ranked by
their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CURVES = 16
DIRECTIONS = 8
BITS = 4
#: Rows in a block, up to twice as many where keys repeat, which bounds what a task holds of the vectors at once.
BLOCK_ROWS = 2048
#: Vectors with equal keys go by so many bits of their id's hash. With the 32 bits of a key they
#: fit a double, in which Spark works out percentiles.
TIE_BITS = 20
#: Share of an ordering that a query sees on either side of its own block. Vectors that fill
#: many dimensions evenly need a wide one: measured recall falls from 0.97 to 0.89 at half of it.
REACH = 0.04
#: Directions are scaled on at most so many vectors, chosen by hash.
FIT_ROWS = 2000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell (rows of small integers) along the Hilbert curve.

    Works down from the highest bit: each quadrant's turn and mirror is undone in place, and
    a Gray code over the axes then gives the order within it.
    """
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, low = one << np.uint64(level), (one << np.uint64(level)) - one
        for axis in range(len(x)):
            mirrored = (x[axis] & bit) != 0
            swap = np.where(mirrored, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        turn ^= np.where((x[-1] & bit) != 0, bit - one, np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << one | (axis >> np.uint64(level) & one)
    return keys.astype(np.int64)


@dataclass(frozen=True)
class Curves:
    """Projections and shifts of each ordering, and once known the first places of its blocks.

    A place is a key followed by the bits that order equal keys.
    """
    directions: np.ndarray  # curve, dimension, direction
    offset: np.ndarray
    scale: np.ndarray
    edges: tuple[np.ndarray, ...] = ()

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """(row, curve) keys."""
        grid = 1 << BITS
        cells = [np.clip(((vectors @ d - o) * s + 0.5) * grid, 0, grid - 1).astype(np.int64)
                 for d, o, s in zip(self.directions, self.offset, self.scale)]
        return np.stack([hilbert_keys(c, BITS) for c in cells], axis=1)

    def places(self, vectors: np.ndarray, ties: np.ndarray) -> np.ndarray:
        return self.keys(vectors) << TIE_BITS | ties[:, None]

    def blocks(self, vectors: np.ndarray, ties: np.ndarray) -> np.ndarray:
        places = self.places(vectors, ties)
        return np.stack([np.searchsorted(e, places[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def reached(self, vectors: np.ndarray) -> np.ndarray:
        """(row, curve, 2): the first and last block a query looks into. No key is reached in part."""
        keys, spans = self.keys(vectors), []
        for k, edges in enumerate(self.edges):
            reach = math.ceil(REACH * (len(edges) + 1))
            first, last = _blocks_of(edges, keys[:, k])
            first, last = np.maximum(first - reach, 0), np.minimum(last + reach, len(edges))
            # Only a key that goes on over the edge has an edge beyond its first place.
            cut = np.append(edges, 0)
            before, after = cut[first - 1], cut[last]
            first = np.where(before & _TIES, _blocks_of(edges, before >> TIE_BITS)[0], first)
            last = np.where(after & _TIES, _blocks_of(edges, after >> TIE_BITS)[1], last)
            spans.append(np.stack([first, last], axis=1))
        return np.stack(spans, axis=1)


_TIES = (1 << TIE_BITS) - 1


def _blocks_of(edges: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last block of each key."""
    return (np.searchsorted(edges, keys << TIE_BITS, side="right"),
            np.searchsorted(edges, keys << TIE_BITS | _TIES, side="right"))


def _block_edges(places: np.ndarray) -> np.ndarray:
    """Edges from evenly spaced places: the first one within a key moves to the key's start, so only long runs are cut."""
    keys = places >> TIE_BITS
    return np.where(np.diff(keys, prepend=-1) != 0, keys << TIE_BITS, places)


def _fit_curves(sample: np.ndarray) -> Curves:
    draw = np.random.default_rng(7)
    dims = sample.shape[1]
    width = min(DIRECTIONS, dims)
    turns = np.stack([np.linalg.qr(draw.normal(size=(dims, dims)))[0][:, :width] for _ in range(CURVES)])
    seen = np.einsum("nd,cdk->cnk", sample, turns)
    spread = np.maximum(seen.std(axis=1), 1e-12)
    return Curves(turns, seen.mean(axis=1) + spread * draw.uniform(-0.5, 0.5, (CURVES, width)), 1 / (6 * spread))


def _matrix(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)


def _per_curve(curves: Broadcast, method: str) -> Callable[[Iterator[tuple[pa.Array, pa.Array]]], Iterator[pa.Array]]:
    def run(rows: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, ties in rows:
            out = getattr(curves.value, method)(_matrix(vectors), ties.to_numpy()) if len(vectors) else np.empty((0, CURVES))
            yield pa.array(list(out.astype(np.int64)), pa.list_(pa.int64()))
    return run


def _reached(curves: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in vectors:
            spans = curves.value.reached(_matrix(batch)).tolist() if len(batch) else []
            yield pa.array(spans, pa.list_(pa.list_(pa.int64())))
    return run


def _nearest(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids, x = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
            norms = (x * x).sum(axis=1)
            # Among so many rows are k with ids of their own.
            enough = min(k + len(ids) - len(np.unique(ids)), len(ids))
            for query, vector in zip(queries["query_id"], queries["vector"]):
                q = np.asarray(vector, dtype=np.float64)
                rough = norms - 2 * (x @ q)
                rough[ids == query] = np.inf
                last = np.partition(rough, enough - 1)[enough - 1]
                near = np.flatnonzero((rough <= last + 1e-9 * (1 + abs(last))) & np.isfinite(rough))
                score = np.sqrt(((x[near] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))
                best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller id; a query's own
    id is no candidate. Vectors that are null, zero, of another length than the most common one or
    hold null, infinite or undefined components take no part, as rows without an id. Rows that repeat an id
    count once, with the nearest of their vectors. Of equal vectors only the ``k + 1`` smallest ids can be among anyone's nearest, so
    only those are searched. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = lambda df: (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                         .where(F.col("id").isNotNull() & (F.size("vector") > 0)
                                & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                                & F.exists("vector", lambda v: v != 0)))
    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == common.dims) for df in (rows, asked))
    equal = Window.partitionBy("vector").orderBy("id")
    rows = (rows.withColumns({"place": F.dense_rank().over(equal), "before": F.lag("id").over(equal)})
            .where((F.col("place") <= k + 1) & ~F.col("id").eqNullSafe(F.col("before"))).drop("place", "before"))

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow()["vector"]
    curves = _fit_curves(_matrix(sample.combine_chunks()))
    n_blocks = max(1, math.ceil(common["count"] / BLOCK_ROWS))
    tie = F.xxhash64("id").bitwiseAND(F.lit(_TIES))
    if n_blocks > 1:
        places = F.arrow_udf(_per_curve(spark.sparkContext.broadcast(curves), "places"), "array<bigint>")("vector", tie)
        cuts = [i / n_blocks for i in range(1, n_blocks)]
        edges = (rows.select(F.posexplode(places).alias("curve", "place")).groupBy("curve")
                 .agg(F.percentile_approx("place", cuts, 20 * n_blocks).alias("edges")).orderBy("curve").collect())
        edges = tuple(_block_edges(np.array(row.edges)) for row in edges)
    else:
        edges = (np.empty(0, np.int64),)  # all rows are one block, so one ordering will do
    curves = Curves(curves.directions, curves.offset, curves.scale, edges)
    fitted = spark.sparkContext.broadcast(curves)
    blocks = F.arrow_udf(_per_curve(fitted, "blocks"), "array<bigint>")("vector", tie)
    dealt = rows.select("id", "vector", blocks.alias("b")).select("id", "vector", F.posexplode("b").alias("curve", "block"))
    spans = F.arrow_udf(_reached(fitted), "array<array<bigint>>")("vector")
    sought = (asked.select(F.col("id").alias("query_id"), "vector", spans.alias("s"))
              .select("query_id", "vector", F.posexplode("s").alias("curve", "span"))
              .select("query_id", "vector", "curve", F.explode(F.sequence(F.col("span")[0], F.col("span")[1])).alias("block")))
    found = (dealt.groupBy("curve", "block").cogroup(sought.groupBy("curve", "block"))
             .applyInPandas(_nearest(k), "query_id long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors for every hundredth one, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
