"""Periodic runs of words: stretches of a text that repeat one phrase over and over.

The runs of a word sequence all show at the longest Lyndon words that start at its
positions, in the order of words or in the reverse order. Each such word proposes a
period, and the run around it follows from two longest common extensions, one to the
right and one to the left. Suffix trees of the sequence and of its reversal answer
those at once: the extension of two positions is the depth at which their leaves part.

A run repeats its words, so all but its first period consists of word triples that the
text held before. The trees are built only around stretches of such triples, which
contain every run whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.worker import slices

#: A run holds its period at least so many times, and at least so many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _suffix_tree(s: list[int]) -> tuple[dict[int, int], int, list[int]]:
    """Ukkonen's tree of a sequence that ends with a value of its own.

    Returns the edges by ``node * width + value``, ``width``, and each node's depth in
    values. Leaves have a depth of -1 and are numbered in the order of their suffixes.
    """
    n, width = len(s), max(s) + 1
    edges: dict[int, int] = {}
    starts, ends, links, depths = [0], [0], [0], [0]
    node = at = length = pending = 0
    for i, value in enumerate(s):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                at = i
            key = node * width + s[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(i)
                ends.append(n)
                links.append(0)
                depths.append(-1)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                span = min(ends[child], i + 1) - starts[child]
                if length >= span:
                    at += span
                    length -= span
                    node = child
                    continue
                middle = starts[child] + length
                if s[middle] == value:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                fork = len(starts)
                starts += (starts[child], i)
                ends += (middle, n)
                links += (0, 0)
                depths += (pending - 1, -1)
                edges[key] = fork
                edges[fork * width + value] = fork + 1
                edges[fork * width + s[middle]] = child
                starts[child] = middle
                if unlinked:
                    links[unlinked] = fork
                unlinked = fork
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                at = i - pending + 1
    return edges, width, depths


class Extensions:
    """Longest common extensions to the right of any two positions, each in constant time.

    Of the Euler tour only the turns between neighbouring leaves are kept: the least
    depth between two leaves is that of their lowest common ancestor.
    """

    def __init__(self, ids: np.ndarray):
        s = [*(ids + 1).tolist(), 0]
        n = len(s)
        edges, width, depths = _suffix_tree(s)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)[::-1]
        parents = keys[order] // width
        children = np.fromiter(edges.values(), np.int64, len(edges))[order]
        del edges, keys, order
        depth = np.array(depths)
        # All but a node's first child start a turn at that node.
        turn = np.full(len(depth), -1)
        later = parents[:-1] == parents[1:]
        turn[children[:-1][later]] = depth[parents[:-1][later]]
        bounds = np.searchsorted(-parents, -np.arange(len(depth)), side="left").tolist()
        limits = np.searchsorted(-parents, -np.arange(len(depth)), side="right").tolist()
        down, tour, stack = children.tolist(), [], [0]
        while stack:
            node = stack.pop()
            tour.append(node)
            if depths[node] >= 0:
                stack += down[bounds[node]:limits[node]]
        visited = np.array(tour)
        turned = np.maximum.accumulate(np.where(turn[visited] >= 0, np.arange(len(visited)), 0))
        leaf = depth[visited] < 0
        suffix = np.cumsum(depth < 0) - 1
        self.rank = np.empty(n, np.int64)
        self.rank[suffix[visited[leaf]]] = np.arange(n)
        self.least = [turn[visited[turned[leaf]]].astype(np.int32)]
        step = 1
        while 2 * step <= n:
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many values from ``i`` and from ``j`` on agree; none from the end on."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(i), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each position the next one of smaller rank; the end if there is none."""
    out = np.full(len(rank), len(rank), np.int64)
    open_: list[int] = []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return out


def _runs_of(ids: np.ndarray) -> np.ndarray:
    """(start, length, period) of the runs of a whole sequence."""
    n = len(ids)
    ids = np.unique(ids, return_inverse=True)[1]
    right = Extensions(ids)
    rank = right.rank[:n]
    # The longest Lyndon word at a position ends where the next smaller suffix starts.
    i = np.tile(np.arange(n), 2)
    j = np.concatenate((_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())))
    # No run ends before it has held its period twice.
    i, j = i[2 * j - i <= n], j[2 * j - i <= n]
    ends = j + right(i, j)
    del right
    starts = i - Extensions(ids[::-1])(n - i, n - j)
    found = np.unique(np.stack((starts, ends - starts, j - i), axis=1), axis=0)
    found = found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def _regions(ids: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold every run whole.

    All but a run's first period and last two words start a triple seen at most one period
    before. In a stretch of ``m`` such words the period is at most ``(m + 2) / 3``.
    """
    if len(ids) < LEAST_WORDS:
        return []
    u = ids.astype(np.uint64)
    triples = (u[:-2] * np.uint64(0x9E3779B97F4A7C15) + u[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + u[2:]
    order = np.argsort(triples, kind="stable")
    again = triples[order[1:]] == triples[order[:-1]]
    if not again.any():
        return []
    back = np.full(len(triples), len(ids))
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    inside = back < len(ids)
    while True:
        a, b = _stretches(inside)
        period = np.where(b - a >= LEAST_WORDS - 3, (b - a + 2) // (LEAST_PERIODS - 1), 0)
        near = np.zeros(len(inside), dtype=bool)
        near[inside] = back[inside] <= np.repeat(period, b - a)
        if near.sum() == inside.sum():
            break
        inside = near
    starts, ends = np.maximum(a - period, 0), b + 2
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = np.append(starts[1:] > reach[:-1], True)
    return list(zip(starts[np.append(0, np.flatnonzero(apart)[:-1] + 1)].tolist(), reach[apart].tolist())) if len(a) else []


def word_runs(words: list[bytes]) -> np.ndarray:
    """(start, length, period) of every run among the words, by start, then period."""
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found = [_runs_of(ids[a:b]) + (a, 0, 0) for a, b in _regions(ids)]
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _collapse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(texts):
        sizes, runs, kept = [], [], []
        for text in batch:
            words = (text.as_py() or "").encode().split()
            found = word_runs(words)
            sizes.append(len(words))
            runs.append(found)
            if len(found):
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, found[:, 0] + found[:, 2], 1)
                np.add.at(steps, found[:, 0] + found[:, 1], -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            kept.append(b" ".join(words))
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
        flat = np.concatenate([np.empty((0, 3), np.int64), *runs])
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                 [pa.array(flat[:, k].copy()) for k in range(3)], fields=list(_RUN))),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated phrases in every text, and the texts with each run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch with smallest period ``p``
    (words ``p`` apart are identical) of at least six words and four periods that can't be
    extended. Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (start, length
    and period in words, by start, then period) and ``collapsed``, the kept words joined by
    one space. Null and empty texts have no words, no runs and an empty ``collapsed``; null
    ids and repeated rows come back as they are; other columns are not read. A repetitive
    stretch takes about 0.5 KB of its task's memory per word, other text next to none.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(_collapse, _RESULT)(F.col(text_col)).alias("r"))
            .select("doc_id", "r.n_words", "r.runs", "r.collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its runs in figures: their number, the one repeated most often, and digests of all."""
    rows = periodic_runs(docs)
    # Exact comparison of length / period: crossed products, ties to the smaller start, then period.
    most = F.expr("""aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (best, r) ->
        if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (rows.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
