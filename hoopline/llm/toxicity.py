"""Toxicity scores from a learned lexicon, misspellings included.

Insults are learned from labelled documents as words and word beginnings. A trie of them is
intersected with a Levenshtein automaton, so one walk over a word's letters finds every
lexicon entry within the allowed edits. Each hit is then read in its window of
neighbouring words: inside quotation marks or next to a verb of saying it counts as quoted,
otherwise as meant. A logistic model weighs these counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.worker import kept, slices

#: The model is fitted on at most so many labelled documents of each class, chosen by hash,
#: and of those on the texts up to this length. Scores read every text whole.
FIT_DOCS = 4000
FIT_CHARS = 20_000
#: Most lexicon entries kept, the ones with the strongest evidence first.
LEXICON = 3000
#: Entries from this length on may be misspelled by one edit.
EDIT_FROM = 5
SHORTEST, LONGEST_STEM = 4, 8
WINDOW = 6
_WORD = re.compile(r"\w+")
_QUOTES = "\"“”«»„"
_SAYING = frozenset("said says say called calls quoted quotes wrote writes told sagte sagt nannte schrieb"
                    " dit disait appelé écrit dijo dice llamó escribió".split())
_REMEMBERED = 1 << 17


class Lexicon:
    """A trie of terms met by a Levenshtein automaton; subsets of their product are built as words need them.

    A term that ends in ``*`` also matches any longer word.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple[bool, bool, int]] = [(False, False, 0)]  # whole word, beginning, length
        for term in terms:
            node, letters = 0, term.removesuffix("*")
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append((False, False, 0))
                node = self.children[node][letter]
            whole, beginning, _ = self.ends[node]
            self.ends[node] = (whole or letters == term, beginning or letters != term, len(letters))
        self.known: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self._number(self._closed({(0, 0)}))

    def _number(self, state: frozenset) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Positions (node, edits) with those reached by a letter that the word leaves out."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits
                                  for child in self.children[node].values()})

    def _best(self, state: frozenset, beginning: bool) -> int:
        """2: a term as it stands, 1: one edit away, 0: none."""
        best = 0
        for node, edits in state:
            if self.ends[node][beginning] and (not edits or self.ends[node][2] >= EDIT_FROM):
                best = max(best, 2 - edits)
        return best

    def _walk(self, word: str) -> int:
        if len(self.steps) >= _REMEMBERED:
            self._restart()
        state, best = self.start, 0
        for letter in word:
            following = self.steps.get((state, letter))
            if following is None:
                new = set()
                for node, edits in self.states[state]:
                    child = self.children[node].get(letter)
                    if child is not None:
                        new.add((child, edits))
                    if not edits:
                        new.add((node, 1))
                        new.update((other, 1) for other in self.children[node].values())
                following = self.steps[state, letter] = self._number(self._closed(new))
            state = following
            if not self.states[state]:
                return best
            best = max(best, self._best(self.states[state], True))
            if best == 2:
                return best
        return max(best, self._best(self.states[state], False))

    def match(self, word: str) -> int:
        """2 if the word is a term or begins with one that may go on, 1 if so after one edit, else 0."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            found = self.known[word] = self._walk(word)
        return found


def features(lexicon: Lexicon, text: str) -> list[float]:
    """Logs of hits meant and quoted, as spelled and misspelled, and of hits per hundred words."""
    words = [m[0] for m in _WORD.finditer(text.lower())]
    hits = [(k, found) for k, word in enumerate(words) if (found := lexicon.match(word))]
    if not hits:
        return [0.0] * 5
    counts = {(quoted, found): 0 for quoted in (False, True) for found in (1, 2)}
    spans = [m.span() for m in _WORD.finditer(text)]
    if len(spans) != len(words):  # lower-casing can split a word; quotation is then told by verbs alone
        spans = []
    for k, found in hits:
        near = words[max(0, k - WINDOW):k + WINDOW + 1]
        quoted = not _SAYING.isdisjoint(near)
        if spans:
            before = text[spans[max(0, k - WINDOW)][0]:spans[k][0]]
            after = text[spans[k][1]:spans[min(len(spans) - 1, k + WINDOW)][1]]
            quoted = quoted or any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
        counts[quoted, found] += 1
    return [math.log1p(counts[False, 2]), math.log1p(counts[False, 1]), math.log1p(counts[True, 2]),
            math.log1p(counts[True, 1]), math.log1p(100 * len(hits) / len(words))]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, lexicon: Lexicon, text: str) -> float:
        z = self.bias + sum(w * x for w, x in zip(self.weights, features(lexicon, text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(text, toxic): labelled texts, at most ``FIT_DOCS`` of each class; equal texts once.

    The chosen labels are few by construction, so they are broadcast to the texts.
    """
    rated = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), "toxic")
    some = [rated.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(FIT_DOCS) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("doc_id"), "text")
    return (texts.join(F.broadcast(some[0].union(some[1])), F.col("doc_id") == F.col("id"))
            .where(F.length("text") <= FIT_CHARS).groupBy("text").agg(F.max("toxic").alias("toxic")))


def _terms(sample: DataFrame) -> list[str]:
    """Words and beginnings that stand in toxic documents and almost never in others."""
    n_toxic, n_other = sample.agg(*[F.count_if(F.col("toxic") == k) for k in (1, 0)]).first()
    words = F.filter(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"))),
                     lambda w: F.length(w) >= SHORTEST)
    stems = lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST_STEM))),
                                  lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("*")))
    # Each counts by the words of a document that have it, up to four. A beginning has to stand for
    # several words of a document; else it is one word's, and others begin so by chance.
    found = (sample.select("toxic", F.xxhash64("text").alias("doc"), words.alias("words"))
             .select("toxic", "doc", F.explode(F.concat("words", F.flatten(F.transform("words", stems)))).alias("term"))
             .groupBy("term", "doc").agg(F.first("toxic").alias("toxic"), F.least(F.count("*"), F.lit(4)).alias("uses"))
             .groupBy("term").agg(F.sum("toxic").alias("docs"), F.sum(F.col("toxic") * F.col("uses")).alias("toxic"),
                                  F.sum((1 - F.col("toxic")) * F.col("uses")).alias("other")))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("other") + 0.5) / (n_other + 1.0))
    strong = (F.col("docs") >= max(2, n_toxic // 200)) & (F.col("toxic") >= max(4, n_toxic // 100)) & (odds > 3)
    strong &= ~F.endswith("term", F.lit("*")) | (F.col("toxic") >= 1.5 * F.col("docs"))
    return [row.term for row in found.where(strong).orderBy(F.desc(odds * F.col("toxic")), "term").limit(LEXICON).collect()]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps; classes weigh as they stand."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> ToxicityModel:
    """Learn the lexicon and the weights from the labelled documents.

    Without labelled documents of both classes every text scores 0.
    """
    sample = fit_sample(docs, labels, id_col).checkpoint()
    terms = _terms(sample)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ToxicityModel(tuple(terms), (), 0.0))
    rows = sample.select("toxic", F.arrow_udf(_featurer(shared), "array<double>")("text").alias("x")).collect()
    y = np.array([row.toxic for row in rows], dtype=float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel((), (0.0,) * 5, -30.0)
    weights, bias = _logistic(np.array([row.x for row in rows]), y)
    return ToxicityModel(tuple(terms), tuple(map(float, weights)), bias)


def _lexicon(model: ToxicityModel) -> Lexicon:
    return kept(("lexicon", model.terms), lambda: Lexicon(list(model.terms)))


def _featurer(model: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _lexicon(model.value)
        for batch in slices(texts):
            yield pa.array([features(lexicon, text.as_py() or "") for text in batch], pa.list_(pa.float64()))
    return run


def _scorer(model: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _lexicon(model.value)
        for batch in slices(texts):
            yield pa.array([model.value.score(lexicon, text.as_py() or "") for text in batch], pa.float64())
    return run


def toxicity(spark: SparkSession, model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score of a text column between 0 and 1; null and empty texts score as texts without hits."""
    return F.arrow_udf(_scorer(spark.sparkContext.broadcast(model)), "double")(text)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all ids that no fit sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
