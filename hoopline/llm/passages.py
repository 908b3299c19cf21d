"""Repeated passages by relative Lempel-Ziv parsing against content-addressed references.

A document is parsed into factors, each a stretch that a reference holds as well. Comparing
every document with every reference text would take the square of the corpus, so content
decides where to look. Each window of ``words`` words names a seed, the phrase in it with the
smallest hash. Neighbouring windows mostly name the same seed and form a strip. The strips of
all documents are the reference, indexed by seed and content; only equal ones can meet.

* Strips found twice continue a factor as a whole. This covers the inner part of every
  repeated passage.
* At the ends of factors the passage goes on for part of a strip only. Where a seed has
  several different strips, their windows are compared one by one.

Seeds that occur once, most of a clean corpus, are dropped before anything is shuffled with
its place. Each join spreads frequent keys, and copies of a text are one entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.lookup import Membership, among, join_uneven, may_be_in
from hoopline.llm.words import mix, word_hashes
from hoopline.llm.worker import slices

SEED_WORDS = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_STRIP = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("seed", pa.int64()), ("strip", pa.int64())])
_STRIPS = "array<struct<at:int,n:int,seed:long,strip:long>>"
_WINDOW = pa.struct([("at", pa.int32()), ("seed", pa.int64()), ("window", pa.int64()), ("times", pa.int64())])
_WINDOWS = "array<struct<at:int,seed:long,window:long,times:long>>"


def _over(values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every stretch of ``width`` values, from stretches of doubled length."""
    step = 1
    while 2 * step <= width:
        values = join(values[:-step], values[step:])
        step *= 2
    return values if step == width else join(values[:len(values) - width + step], values[width - step:])


def _hashed(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each stretch of ``width`` words."""
    return _over(words, width, lambda a, b: mix(a * _BASE + b))


def _strips(words: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, seed and content of each strip."""
    grams = _hashed(words, SEED_WORDS)
    # The smallest hash of each window; the later one of equal hashes.
    ranked = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))
    place = (_LOW - (_over(ranked, width - SEED_WORDS + 1, np.minimum) & _LOW)).astype(np.int64)
    at = np.flatnonzero(np.diff(place, prepend=-1))
    n = np.diff(at, append=len(place))
    windows = _hashed(words, width)
    content = mix(mix(windows[at] * _BASE + windows[at + n - 1]) + (place[at] - at).astype(np.uint64))
    return at, n, grams[place[at]], mix(content + n.astype(np.uint64))


def _seed_counts(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices([batch.column(0)]):
                hashes = [word_hashes(t.as_py(), fold=False) for t in texts]
                seeds = [_strips(h, width)[2] for h in hashes if len(h) >= width]
                keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *seeds]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
    return count


def _lists(rows: list[tuple[np.ndarray, ...]], item: pa.StructType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r[0]) for r in rows]))).astype(np.int32)
    columns = [np.concatenate([r[k] for r in rows]) if rows else [] for k in range(len(item))]
    columns = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(f.type) for c, f in zip(columns, item)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(item)))


def _strips_of(width: int, repeated: Membership) -> Callable:
    def parse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        none = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        for batch in slices(texts):
            rows = []
            for text in batch:
                words = word_hashes(text.as_py(), fold=False)
                found = _strips(words, width) if len(words) >= width else none
                keep = repeated(found[2])
                rows.append(tuple(column[keep] for column in found))
            yield _lists(rows, _STRIP)
    return parse


def _windows_of(width: int) -> Callable:
    """The single windows of the given strips of each text."""
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, strips in slices(batches):
            rows = []
            for text, wanted in zip(texts, strips):
                wanted = wanted.values
                at, n, seed, times = (wanted.field(k).to_numpy(zero_copy_only=False) for k in ("at", "n", "seed", "times"))
                places = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                windows = _hashed(word_hashes(text.as_py(), fold=False), width)[places]
                rows.append((places, np.repeat(seed, n), windows, np.repeat(times, n)))
            yield _lists(rows, _WINDOW)
    return compare


def _kept(width: int) -> Callable:
    """Each text without the words that the given windows cover."""
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in slices(batches):
            sizes, removed, kept = [], [], []
            for text, span in zip(texts, spans):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if span.is_valid:
                    at, n = (span.values.field(k).to_numpy(zero_copy_only=False) for k in ("at", "n"))
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + n + width - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "kept"])
    return cut


def _repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """(node, uses, spans) of texts with repeated windows; a span is its first window and their number."""
    seeds = (texts.select("text").mapInArrow(_seed_counts(width), "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    strips = (texts.select("node", F.explode(F.arrow_udf(_strips_of(width, among(seeds)), _STRIPS)("text")).alias("s"))
              .groupBy("node", "s.at", "s.n", "s.seed", "s.strip").agg(F.count("*").alias("copies"))
              .persist(StorageLevel.DISK_ONLY))
    known = (strips.groupBy("seed", "strip")
             .agg(F.sum("copies").alias("times"), F.min(F.struct("node", "at", "n")).alias("first")).checkpoint())
    whole = join_uneven(strips, known.where("times > 1").select("seed", "strip", "times"), ["seed", "strip"], "times")

    # Seeds with different strips: one of each strip is opened.
    varied = known.groupBy("seed").agg(F.count("*").alias("variants")).where("variants > 1")
    opened = (join_uneven(known, varied, ["seed"], "variants")
              .groupBy("first.node").agg(F.collect_list(F.struct("first.at", "first.n", "seed", "times")).alias("strips"))
              .checkpoint())
    once = texts.where(may_be_in(opened, "node")).groupBy("node").agg(F.first("text").alias("text"))
    windows = (once.join(opened, "node")
               .select("node", F.explode(F.arrow_udf(_windows_of(width), _WINDOWS)("text", "strips")).alias("w"))
               .select("node", "w.*").persist(StorageLevel.DISK_ONLY))
    again = windows.groupBy("seed", "window").agg(F.sum("times").alias("uses")).where("uses > 1").checkpoint()
    single = join_uneven(windows.where("times = 1"), again, ["seed", "window"], "uses")

    spans = whole.select("node", "at", "n", "copies").union(single.select("node", "at", F.lit(1), F.lit(1)))
    found = (spans.groupBy("node").agg(F.max("copies").alias("uses"), F.collect_list(F.struct("at", "n")).alias("spans"))
             .checkpoint())
    strips.unpersist()
    windows.unpersist()
    return found


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 35) -> DataFrame:
    """Texts without the passages of ``words`` or more words that also stand elsewhere.

    Words are separated by ASCII white space and compared exactly. Every word is removed that
    lies in a window of ``words`` words whose sequence starts at another place too, in the
    same or another document. All places of a passage are removed, none is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    other words joined by one space. Null and empty texts have no words; shorter texts than a
    window stay whole; repeated rows are copies of each other and so lose all their windows;
    null ids are returned as they are; other columns are not read.
    """
    assert words >= 2 * SEED_WORDS
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.unhex(F.md5(F.coalesce(text_col, F.lit("")).cast("binary"))).alias("node"))
    found = _repeated_windows(texts, words)
    cut = F.arrow_udf(_kept(words), "struct<n_words:long,n_removed:long,kept:string>")
    texts = texts.withColumn("concerned", may_be_in(found, "node"))
    concerned = join_uneven(texts.where("concerned"), found, ["node"], "uses", "left").select("doc_id", "text", "spans")
    clean = texts.where("not concerned").select("doc_id", "text", F.lit(None).cast(found.schema["spans"].dataType).alias("spans"))
    return (concerned.union(clean).select("doc_id", cut("text", "spans").alias("k"))
            .select("doc_id", "k.n_words", "k.n_removed", "k.kept"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left of it."""
    rows = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
