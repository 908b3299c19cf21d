"""Mix documents to target shares of domains that are only known softly.

A classifier fitted on a table of labelled texts gives every document posteriors over the
domains. A document's rate is how often it enters the mixture. Rates are fitted by
projected gradient steps on a least-squares misfit between the expected tokens of each
domain and their targets: Spark sums the domain totals of each step, the driver sees one
number a domain.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.byte_bpe import PIECES, parse_ranks
from hoopline.llm.worker import kept, slices

log = logging.getLogger(__name__)

#: The classifier is fitted on at most so many labelled documents of each domain, chosen by
#: hash, and of those on the texts up to this length.
FIT_DOCS = 1000
FIT_CHARS = 20_000
FEATURES = 1024
#: Posteriors are rounded to this many parts, so equal ones share one row while rates are fitted.
PARTS = 50
STEPS = 60
CLOSE = 1e-4
#: Shares further than this from their targets count as missed.
MISSED = 0.01


def letter_pairs(text: str | None) -> np.ndarray:
    """Root frequencies of hashed neighbouring bytes, with unit length; zeros for short texts."""
    codes = np.frombuffer((text or "").encode().lower(), dtype=np.uint8).astype(np.uint32)
    if len(codes) < 2:
        return np.zeros(FEATURES, dtype=np.float32)
    pairs = ((codes[:-1] << np.uint32(8) | codes[1:]) * np.uint32(2654435761)) >> np.uint32(22)
    return np.sqrt(np.bincount(pairs, minlength=FEATURES) / len(pairs)).astype(np.float32)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression over letter pairs."""
    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        z = np.exp(z - z.max(axis=-1, keepdims=True))
        return z / z.sum(axis=-1, keepdims=True)


def fit_domains(labelled: DataFrame) -> DomainModel:
    """Fit on rows of (text, domain), a bounded number a domain; null texts and domains are left out."""
    usable = (labelled.where(F.col("domain").isNotNull() & (F.length("text") <= FIT_CHARS))
              .select("domain", "text", F.xxhash64("text").alias("order")))
    domains = sorted(row.domain for row in usable.select("domain").distinct().collect())
    if not domains:
        raise ValueError("no labelled texts to learn domains from")
    pairs = F.arrow_udf(_pairs, "array<float>")("text")
    # A bounded top by hash per domain: each task keeps at most FIT_DOCS rows before the shuffle.
    some = [usable.where(F.col("domain") == d).orderBy("order").limit(FIT_DOCS) for d in domains]
    sample = some[0]
    for more in some[1:]:
        sample = sample.union(more)
    rows = sample.select("domain", pairs.alias("x")).toArrow()
    x = rows["x"].combine_chunks().values.to_numpy().reshape(-1, FEATURES)
    y = np.equal.outer(np.array(rows["domain"].to_pylist()), np.array(domains)).astype(np.float32)
    weights, bias = np.zeros((FEATURES, len(domains)), np.float32), np.log(y.mean(axis=0))
    model, speed = DomainModel(tuple(domains), weights, bias), np.zeros_like(weights)
    for _ in range(300):
        miss = model.posteriors(x) - y
        speed = 0.9 * speed - 2.0 * (x.T @ miss / len(x) + 1e-5 * weights)
        weights += speed
        bias -= 0.5 * miss.mean(axis=0)
    return model


def _pairs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(texts):
        rows = [letter_pairs(text.as_py()) for text in batch]
        yield pa.array(rows, pa.list_(pa.float32()))


def _classifier(model: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(texts):
            yield pa.array([model.value.posteriors(letter_pairs(text.as_py())) for text in batch],
                           pa.list_(pa.float64()))
    return run


def domain_posteriors(spark: SparkSession, model: DomainModel, text: str | Column = "text") -> Column:
    """Array of posteriors in the order of ``model.domains``; null and empty texts get the model's prior."""
    return F.arrow_udf(_classifier(spark.sparkContext.broadcast(model)), "array<double>")(text)


def _rate(shares: Column, steps: np.ndarray, least: float, most: float) -> Column:
    """The rate after the given steps: each moves it along the document's posteriors, then back into bounds."""
    if not len(steps):
        return F.lit(1.0)
    moves = F.lit([list(map(float, step)) for step in steps])
    along = lambda step: F.aggregate(F.zip_with(shares, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(moves, F.lit(1.0),
                       lambda rate, step: F.greatest(F.lit(least), F.least(F.lit(most), rate + along(step))))


def fit_rates(posteriors: DataFrame, targets: np.ndarray, least: float = 0.0, most: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps that bring the domain shares of (tokens, posteriors) rows to ``targets``, and the shares reached.

    Each step lowers the squared misfit of the expected domain totals, every domain weighed by
    its size. Rates stay between ``least`` and ``most``. With ``least`` above 0 the whole
    mixture grows as far as the scarcest domain asks, since nothing may shrink below it. With
    ``least`` at 0 it shrinks until the scarcest domain suffices at ``most``, unless no size
    would meet the targets.
    """
    cells = (posteriors.select("tokens", F.transform("posteriors", lambda p: F.round(p * PARTS) / PARTS).alias("p"))
             .groupBy("p").agg(F.sum("tokens").cast("double").alias("tokens")).checkpoint())
    n = len(targets)
    total = lambda rate: np.array([v or 0.0 for v in cells.select("p", (F.col("tokens") * rate).alias("t")).agg(
        *[F.sum(F.col("t") * F.col("p")[k]) for k in range(n)]).first()])
    size = total(F.lit(1.0))
    if not size.sum():
        return np.zeros((0, n)), np.zeros(n)
    wanted = targets * size.sum()
    if least > 0:
        wanted = wanted * min(most, max(1.0, float(np.max(np.where(targets > 0, least * size / np.maximum(wanted, 1e-9), 0)))))
    steps: list[np.ndarray] = []
    present = (targets > 0) & (size > 0)
    before, whole = np.inf, None
    for _ in range(STEPS):
        now = total(_rate(F.col("p"), np.array(steps), least, most))
        if np.abs(now - wanted).max() <= CLOSE * wanted.sum():
            break
        lacking = 1 - np.min(now[present] / wanted[present], initial=1.0)
        if least == 0 and lacking > CLOSE and lacking > 0.9 * before:  # the scarcest domain grows no more
            whole = whole or (len(steps), now)
            wanted, lacking = wanted * (1 - lacking), np.inf
        before = lacking
        steps.append(np.where(size > 0, (wanted - now) / np.maximum(size, 1e-9), 0.0))
    else:
        now = total(_rate(F.col("p"), np.array(steps), least, most))
    if whole and np.abs(now / max(now.sum(), 1e-9) - targets).max() > MISSED:
        steps, now = steps[:whole[0]], whole[1]
    return np.array(steps).reshape(-1, n), now / max(now.sum(), 1e-9)


@dataclass(frozen=True)
class Mixture:
    """What was fitted: the domains, the steps of the rates and their bounds, the shares aimed at and reached."""
    model: DomainModel
    steps: np.ndarray
    least: float
    most: float
    targets: np.ndarray
    reached: np.ndarray

    def rate(self, posteriors: np.ndarray) -> float:
        rate = 1.0
        for move in self.steps @ posteriors:
            rate = min(self.most, max(self.least, rate + move))
        return rate


_RATES = {"tokens": "bigint", "posteriors": "array<double>", "domain": "string", "target": "double", "reached": "double",
          "rate": "double", "copies": "int"}


def _rater(mixture: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = mixture.value
        for batch in slices(texts):
            yield pa.array([fitted.rate(fitted.model.posteriors(letter_pairs(text.as_py()))) for text in batch], pa.float64())
    return run


def copies(rate: Column, key: Column) -> Column:
    """The rate rounded up or down by a hash of the key, so that copies add up to rates over many documents."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    return F.floor(rate + draw).cast("int")


def _measured(docs: DataFrame, model: DomainModel, id_col: str, text_col: str, tokens: Column | None) -> DataFrame:
    if tokens is None:
        tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("doc_id"), tokens.alias("tokens"),
                       domain_posteriors(docs.sparkSession, model, text_col).alias("posteriors")).checkpoint()


def _fit(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str, text_col: str,
         least: float, most: float, tokens: Column | None) -> tuple[Mixture, DataFrame]:
    model = fit_domains(labelled)
    aim = np.array([max(0.0, targets.get(d, 0.0)) for d in model.domains])
    if not aim.sum():
        raise ValueError("no labelled domain has a target")
    rows = _measured(docs, model, id_col, text_col, tokens)
    aim = aim / aim.sum()
    steps, reached = fit_rates(rows, aim, least, most)
    missed = np.abs(reached - aim).max() > MISSED
    log.log(logging.WARNING if missed else logging.INFO, "mixture shares reached (and aimed at): %s",
            ", ".join(f"{d} {r:.3f} ({a:.3f})" for d, r, a in zip(model.domains, reached, aim)))
    return Mixture(model, steps, least, most, aim, reached), rows


def mixture_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.0, most: float = 8.0,
                  tokens: Column | None = None) -> DataFrame:
    """Rate at which each document enters a mixture with the target token shares.

    Returns one row per input row: ``doc_id``, ``tokens``, ``posteriors``,
    ``domain`` (the likeliest), that domain's ``target`` and the share ``reached``, ``rate`` and ``copies``. The column ``tokens`` says how long
    each document of ``docs`` is; without one, words are counted. Domains without a target get none;
    targets are scaled to add up to 1. A null or empty text has no tokens; its rate follows
    from the prior. Repeated rows have equal rates. Other columns are not read. An empty
    table gives an empty result.
    """
    if docs.isEmpty():
        return docs.select(F.col(id_col).alias("doc_id"), *[F.lit(None).cast(kind).alias(name) for name, kind in _RATES.items()])
    mixture, rows = _fit(docs, labelled, targets, id_col, text_col, least, most, tokens)
    likeliest = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    return (rows.withColumn("domain", F.element_at(F.lit(list(mixture.model.domains)), likeliest))
            .withColumn("target", F.element_at(F.lit(mixture.targets.tolist()), likeliest))
            .withColumn("reached", F.element_at(F.lit(mixture.reached.tolist()), likeliest))
            .withColumn("rate", _rate(F.col("posteriors"), mixture.steps, least, most))
            .withColumn("copies", copies(F.col("rate"), F.col("doc_id"))))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = 8.0,
                  tokens: Column | None = None) -> DataFrame:
    """``docs`` with documents of scarce domains repeated until token shares meet the targets.

    Every document stays at least once, so nothing is lost; the columns are those of
    ``docs``. ``tokens`` is as in ``mixture_rates``. Rates follow from the text alone, so texts are weighed where they are read.
    """
    if docs.isEmpty():
        return docs
    mixture, _ = _fit(docs, labelled, targets, "doc_id", "text", 1.0, most, tokens)
    rate = F.arrow_udf(_rater(docs.sparkSession.sparkContext.broadcast(mixture)), "double")("text")
    times = copies(rate, docs.doc_id)
    return docs.select("*", F.explode(F.sequence(F.lit(1), F.greatest(times, F.lit(1)))).alias("_copy")).drop("_copy")


#: Shares of tokens for a corpus of prose in four languages with little low-quality text.
LANGUAGE_TARGETS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.14, "low quality": 0.01}


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain): rated texts by language, those rated as poor in a domain of their own.

    At most ``FIT_DOCS`` ratings a domain could be used, so a bounded number of ratings is
    chosen first and broadcast to the texts.
    """
    some = [labels.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(4 * FIT_DOCS)
            for k in (0, 1)]
    rated = some[0].union(some[1]).select(F.col("doc_id").alias("id"), "quality")
    return (docs.select("doc_id", "text", "lang").join(F.broadcast(rated), F.col("doc_id") == F.col("id"))
            .select("text", F.when(F.col("quality") == 0, "low quality").otherwise(F.col("lang")).alias("domain")))


def token_lengths(spark: SparkSession, text: str | Column = "text") -> Column:
    """Tokens of each whole text under the multilingual byte-level vocabulary; 0 for a null text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = kept(("token lengths", hash(ranks.value)), lambda: tiktoken.Encoding(
            "lengths", pat_str=PIECES, mergeable_ranks=parse_ranks(ranks.value), special_tokens={}))
        for batch in texts:
            yield pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in batch], pa.int64())
    return F.arrow_udf(count, "bigint")(text)


def language_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring all documents to the language shares of ``LANGUAGE_TARGETS``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return mixture_rates(docs, labelled_domains(docs, labels).checkpoint(), LANGUAGE_TARGETS,
                         tokens=token_lengths(spark))
