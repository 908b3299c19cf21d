"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character. Going
left to right, a count-only Viterbi keeps the best score up to each character and the
number of pieces on that path. Ties fall as in the tokenizer itself: the path whose last
piece starts first, that is the longest piece, wins.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.worker import kept, slices

SPACE = "▁"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
_REMEMBERED = 1 << 18
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def read_pieces(model: bytes) -> list[tuple[str, float, int]]:
    """(piece, score, type) of a SentencePiece model file, in id order."""
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_proto=model)
    kind = lambda k: 2 if p.is_unknown(k) else 3 if p.is_control(k) else 6 if p.is_byte(k) else 1
    return [(p.id_to_piece(k), p.get_score(k), kind(k)) for k in range(p.get_piece_size())]


class UnigramCounter:
    """Counts the pieces of texts; spaces become part of the word after them.

    ``pieces`` holds (piece, score). No piece may have a space after another character, so
    words are counted one by one and frequent words are remembered. An unknown character
    counts as its UTF-8 bytes with ``byte_fallback``, else a run of them counts as one.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"a piece spans words: {piece!r}")
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        # Per end of path: best score, pieces on it, whether its last piece is an unknown run.
        best: list[tuple[float, int, bool] | None] = [(0.0, 0, False)] + [None] * len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            ending[end].append(match)
        for end, matches in enumerate(ending, 1):
            found, single = None, False
            for length, score in sorted(matches, reverse=True):
                before = best[end - length]
                single = single or length == 1
                if found is None or before[0] + score > found[0]:
                    found = (before[0] + score, before[1] + 1, False)
            if not single:
                score, count, unknown = best[end - 1]
                if found is None or score + self.unknown > found[0]:
                    more = len(word[end - 1].encode()) if self.byte_fallback else not unknown
                    found = (score + self.unknown, count + more, True)
            best[end] = found
        return best[-1][1]

    def count(self, text: str) -> int:
        """Pieces of the text with one space put before it; 0 for an empty text."""
        if not text:
            return 0
        total, known = 0, self.known
        for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                found = known[word] = self._count_word(word)
            total += found
        return total


def build_counter(model: bytes) -> UnigramCounter:
    """Counter for the ordinary pieces of a SentencePiece model file."""
    pieces = read_pieces(model)
    return UnigramCounter([(piece, score) for piece, score, kind in pieces if kind == 1],
                          byte_fallback=any(kind == 6 for _, _, kind in pieces))


def _count(model: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(("unigram", hash(model.value)), lambda: build_counter(model.value))
        for batch in slices(texts):
            yield pa.array([counter.count(text.as_py() or "") for text in batch], pa.int64())
    return run


def token_count(spark: SparkSession, model_path: str, text: str | Column) -> Column:
    """Number of unigram pieces of a text column, 0 for null and empty texts.

    The model file is read once here and broadcast; its size is that of the vocabulary.
    """
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    return F.arrow_udf(_count(model), "bigint")(text)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the scores of the 32k piece vocabulary."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", token_count(spark, path, "text").alias("n_tokens"))
