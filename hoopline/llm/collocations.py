"""Phrase collocations by prefix-free parsing.

Every text is cut where a short window of words has a chosen hash, so equal passages are
cut alike wherever they stand. A chunk runs from one such window to the end of the next:
neighbours overlap by a whole window. The distinct chunks with their frequencies are the
dictionary, and phrases are counted inside it, each chunk weighted by its frequency.
A phrase belongs to the chunk in which it starts before the closing window, which assigns
those in overlaps once. Copied passages are thereby read once.

Hashes of phrases are counted first, length by length. A phrase can't be more frequent than
its parts, so longer ones are only formed where both parts may be frequent. Bit tables of
fixed size answer that. What passes them is then counted by name, so that equal hashes and
a full table cost work, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopline.llm.lookup import Membership, among
from hoopline.llm.words import word_hashes
from hoopline.llm.worker import slices

#: One window of words in so many closes a chunk.
CHUNK_WORDS = 32
#: Rows ranked together before the best of each part are ranked as a whole.
RANK_PARTS = 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_edges(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of normalised bytes start and end."""
    edges = np.flatnonzero(np.diff((codes == 32) | (codes == 10), prepend=True, append=True))
    return edges[0::2], edges[1::2]


def parse_chunks(text: str | None, window: int = 2, every: int = CHUNK_WORDS) -> list[bytes]:
    """The chunks of one text, lower-cased, with line feeds for the breaks between pieces.

    The last chunk ends with a line feed, all others with a word. A text without words has none.
    """
    data = (text or "").encode().lower().translate(_PLAIN)
    starts, ends = _word_edges(np.frombuffer(data, dtype=np.uint8))
    if not len(starts):
        return []
    words = word_hashes(data.decode())
    n = max(len(words) - window + 1, 0)
    mark = reduce(lambda h, k: (h ^ (h >> np.uint64(29))) * _STEP + words[k:k + n], range(window), np.zeros(n, np.uint64))
    cuts = np.flatnonzero((mark >> np.uint64(17)) % np.uint64(every) == 0)
    cuts = cuts[cuts > 0]
    firsts = [0, *starts[cuts].tolist()]
    lasts = ends[cuts + window - 1].tolist()
    return [data[a:b] for a, b in zip(firsts, lasts)] + [data[firsts[-1]:ends[-1]] + b"\n"]


def _chunks(window: int) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def parse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(texts):
            yield pa.array([parse_chunks(t.as_py(), window) for t in batch], pa.list_(pa.binary()))
    return parse


class _Phrases:
    """The phrases of a batch of (lang, chunk, n) that belong to its chunks, by hash and by name."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.langs = batch["lang"].dictionary_encode()
        chunks = batch["chunk"].to_pylist()
        codes = np.frombuffer(b"\n".join(chunks) + b"\n", dtype=np.uint8)
        starts, ends = _word_edges(codes)
        chunk = np.searchsorted(np.cumsum([len(c) + 1 for c in chunks]), starts, side="right")
        # Phrases that start in the closing window belong to the next chunk.
        after = np.searchsorted(chunk, np.arange(len(chunks)), side="right")
        closing = np.where([c.endswith(b"\n") for c in chunks], 0, window)
        self.own = np.arange(len(starts)) < (after - closing)[chunk]
        self.piece = np.cumsum(codes == 10, dtype=np.int32)[starts]
        self.weight = batch["n"].to_numpy()[chunk]

        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        letters = pa.py_buffer(codes[(codes != 32) & (codes != 10)])
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.names, self.ids = words.dictionary, words.indices.to_numpy()
        self.lang = self.langs.indices.to_numpy()[chunk]
        hashes = lambda values: pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)
        self.hashed, self.salt = hashes(self.names)[self.ids], hashes(self.langs.dictionary)[self.lang]

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        return reduce(lambda h, k: (h ^ (h >> np.uint64(29))) * _STEP + self.hashed[at + k], range(size), self.salt[at])

    def starts(self, size: int, frequent: list[Membership]) -> np.ndarray:
        """Where phrases of ``size`` words start whose parts, as far as they are told, may be frequent."""
        n = max(len(self.own) - size + 1, 0)
        at = np.flatnonzero(self.own[:n] & (self.piece[:n] == self.piece[len(self.own) - n:]))
        if size > 1:
            at = at[frequent[size - 2](self.keys(at, size - 1))]
            at = at[frequent[size - 2](self.keys(at + 1, size - 1))]
        return at if len(frequent) < size else at[frequent[size - 1](self.keys(at, size))]

    def named(self, at: np.ndarray, size: int) -> pa.RecordBatch:
        """Exact counts of the phrases that start at ``at``."""
        group, first = self.lang[at].astype(np.int64), np.empty(0, np.int64)
        for k in range(size):
            _, first, group = np.unique(group * (len(self.names) + 1) + self.ids[at + k], return_index=True, return_inverse=True)
        heads = at[first]
        phrase = pc.binary_join_element_wise(*[self.names.take(pa.array(self.ids[heads + k])) for k in range(size)], b" ")
        return self._counts(self.lang[heads], phrase.cast(pa.string()), size, np.bincount(group, self.weight[at], len(first)))

    def totals(self) -> pa.RecordBatch:
        """All word occurrences of each language, under the empty phrase."""
        n = len(self.langs.dictionary)
        return self._counts(np.arange(n), pa.array([""] * n), 0, np.bincount(self.lang[self.own], self.weight[self.own], n))

    def _counts(self, lang: np.ndarray, phrase: pa.Array, size: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [self.langs.dictionary.take(pa.array(lang)), phrase, pa.array(np.full(len(n), size)), pa.array(n.astype(np.int64))],
            names=["lang", "phrase", "n_words", "n"])


def _hashed_counts(size: int, window: int, frequent: list[Membership]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Phrases(batch, window)
            at = phrases.starts(size, frequent)
            keys, group = np.unique(phrases.keys(at, size), return_inverse=True)
            n = np.bincount(group, phrases.weight[at], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
    return count


def _named_counts(window: int, frequent: list[Membership]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = _Phrases(batch, window)
            yield phrases.totals()
            for size in range(1, len(frequent) + 1):
                yield phrases.named(phrases.starts(size, frequent), size)
    return count


def _phrase_counts(docs: DataFrame, max_words: int, least: int) -> DataFrame:
    """(lang, phrase, n_words, n) of frequent phrases; the empty phrase counts all word occurrences."""
    window = max_words - 1
    chunks = (docs.select("lang", F.explode(F.arrow_udf(_chunks(window), "array<binary>")("text")).alias("chunk"))
              .groupBy("lang", "chunk").agg(F.count("*").alias("n")).persist(StorageLevel.DISK_ONLY))
    frequent: list[Membership] = []
    for size in range(1, max_words + 1):
        keys = (chunks.mapInArrow(_hashed_counts(size, window, frequent), "key long, n long")
                .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        frequent.append(among(keys))
    counts = (chunks.mapInArrow(_named_counts(window, frequent), "lang string, phrase string, n_words long, n long")
              .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
              .where((F.col("n") >= least) | (F.col("n_words") == 0)).checkpoint())
    chunks.unpersist()
    return counts


def _part(first: int | str, words: int | str) -> str:
    return f"array_join(slice(words, {first}, {words}), ' ')"


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3,
                 least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The strongest collocations of 2 to ``max_words`` words of each language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends into pieces, those at
    spaces and tabs into words. A phrase that occurs ``a`` times (``least`` or more) is
    cut in two wherever possible, with ``l`` and ``r`` occurrences of its parts; the lowest
    ``score = floor(1000000 * a * a / (l * r))`` counts, of equal ones the earliest cut. Phrases
    inside a longer one with at least ``absorbed`` percent of their occurrences are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, the first ``top`` of each language by
    score, occurrences and phrase; ``n`` is the language's number of words. A null language
    is ``und``; null and empty texts hold no phrases; repeated rows count each time; other
    columns are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = _phrase_counts(texts, max_words, least)
    totals = counts.where("n_words = 0").select("lang", "n")
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    inner = (phrases.where("n_words > 2")
             .select("lang", "a", "words", "n_words", F.explode(F.expr("sequence(2, n_words - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, n_words - size + 1)")).alias("start"))
             .groupBy("lang", F.expr(_part("start", "size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (phrases.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed)))
    part = lambda name: counts.where("n_words > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (kept.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
              .select("lang", "phrase", "a", "cut", F.expr(_part(1, "cut")).alias("l_part"),
                      F.expr(_part("cut + 1", "size(words)")).alias("r_part"))
              .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
              .withColumns({"square": exact("a") * exact("a") * F.lit(1000000), "product": exact("l") * exact("r")})
              .withColumn("score", F.expr("square div product"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("m"))
              .select("lang", "phrase", "a", "m.l", "m.r", "m.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = (scored.withColumn("part", dealt)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of two and three words in all documents, language by language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
