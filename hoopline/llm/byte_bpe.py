"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes exactly if every two neighbours stay
two tokens when their joined bytes are encoded alone. So encoding needs no merge queue: a
nondeterministic machine reads bytes, remembers the last finished token and the bytes
since, and may finish a token wherever the vocabulary and that rule allow it. Its subsets
are determinised as texts need them. Tokens on which all live readings agree are emitted
at once, which happens within the length of the longest token.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.worker import give_back, kept, slices

#: Words with a leading space, numbers, other signs and white space, each encoded alone.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What a worker remembers: transitions, neighbours, and half of its pieces.
_STEPS, _KNOWN, _PIECES = 1 << 17, 1 << 18, 1 << 17
#: In place of the last token at the start of a piece.
_NONE = (1 << 32) - 1
#: Tokens whose bytes are decoded at once.
_CHUNK = 4096


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


_BYTES = [bytes((b,)) for b in range(256)]


#: The live readings: each has the bytes since its last token, that token's id, and ids not yet sure.
Readings = tuple[tuple[bytes, int, tuple[int, ...]], ...]


class Transducer:
    """Encodes texts piece by piece. Its table of transitions grows up to a bound; beyond, it reads on without one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.begun = {token[:k] for token in ranks for k in range(1, len(token))}
        self.tokens = {rank: token for token, rank in ranks.items()} | {_NONE: b""}
        self.start = ((b"", _NONE, ()),)
        self.split = regex.compile(PIECES).findall
        self.forget()

    def forget(self) -> None:
        """Drop all that was learned from texts; the vocabulary stays."""
        self.fits: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.states = [self.start]
        self.numbers = {self.start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """The tokens of a few bytes, by merging the leftmost pair of lowest rank again and again."""
        rank, none = self.ranks.get, 1 << 32
        parts = [data[k:k + 1] for k in range(len(data))]
        pairs = [rank(data[k:k + 2], none) for k in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def _fit(self, last: int, token: bytes, key: int) -> bool:
        """Whether ``token`` can stand after the token ``last`` (none, at the start of a piece)."""
        if len(self.fits) >= _KNOWN:
            self.fits.clear()
        before = self.tokens[last]
        known = self.fits[key] = self._merged(before + token) == ([before, token] if before else [token])
        return known

    def _read(self, readings: Readings, byte: int) -> tuple[Readings, tuple[int, ...]]:
        """The readings after one more byte, and the ids on which all of them agree."""
        after, ended, fits, letter, ranks, live = [], None, self.fits, _BYTES[byte], self.ranks, self.begun
        for begun, last, held in readings:
            token = begun + letter
            if token in live:
                after.append((token, last, held))
            if ended is None and (rank := ranks.get(token)) is not None:
                key = last << 32 | rank
                fit = fits.get(key)
                if self._fit(last, token, key) if fit is None else fit:
                    ended = (b"", rank, (*held, rank))
        if ended is None:
            raise ValueError("the vocabulary lacks single bytes")
        if not after:
            return ((b"", ended[1], ()),), ended[2]
        after.append(ended)
        sure = 0
        for ids in zip(*[held for _, _, held in after]):
            if ids.count(ids[0]) < len(ids):
                break
            sure += 1
        if sure:
            return tuple([(begun, last, held[sure:]) for begun, last, held in after]), ended[2][:sure]
        return tuple(after), ()

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece: known transitions first; at the first new one the table grows by
        it, and the rest of the piece is read without being remembered."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        state, ids, steps = 0, [], self.steps
        for at, byte in enumerate(data):
            found = steps.get(state << 8 | byte)
            if found is None:
                break
            state, sure = found
            ids += sure
        else:
            return (*ids, *self.states[state][-1][2])
        readings, sure = self._read(self.states[state], byte)
        ids += sure
        if len(steps) < _STEPS:
            number = self.numbers.setdefault(readings, len(self.states))
            if number == len(self.states):
                self.states.append(readings)
            steps[state << 8 | byte] = (number, sure)
        for byte in data[at + 1:]:
            readings, sure = self._read(readings, byte)
            ids += sure
        return (*ids, *readings[-1][2])

    def encode(self, text: str) -> list[int]:
        pieces, ids = self.pieces, []
        for piece in self.split(text):
            found = pieces.get(piece)
            if found is None:
                if len(pieces) >= _PIECES:  # frequent pieces soon come over from the older half
                    self.older, self.pieces = pieces, {}
                    pieces = self.pieces
                found = pieces[piece] = self.older.get(piece) or self.encode_piece(piece)
            ids += found
        return ids


def decoded(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text of a stream of token bytes, as soon as its characters are whole.

    The UTF-8 state carries over from chunk to chunk, so a character may span tokens.
    Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", final=True)


def _machine(ranks: Broadcast) -> Transducer:
    return kept(("byte bpe", hash(ranks.value)), lambda: Transducer(parse_ranks(ranks.value)))


def _encoder(ranks: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = _machine(ranks)
        for batch in slices(texts):
            rows = [np.array(machine.encode(text.as_py() or ""), dtype=np.int32) for text in batch]
            offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
    return encode


def _forgetting(ranks: Broadcast, run: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]
                ) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``run``, after which the worker's machine forgets what it learned from the task's texts."""
    def task(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = _machine(ranks)
        try:
            yield from run(texts)
        finally:
            machine.forget()
            give_back()
    return task


def _text(tokens: dict[int, bytes], ids: np.ndarray) -> str:
    chunks = (b"".join([tokens[k] for k in ids[at:at + _CHUNK].tolist()]) for at in range(0, len(ids), _CHUNK))
    return "".join(decoded(chunks))


def _decoder(ranks: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def decode(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _machine(ranks).tokens
        for batch in rows:
            yield pa.array([_text(tokens, ids.values.to_numpy()) if ids.is_valid else None for ids in batch], pa.string())
    return decode


def _both(ranks: Broadcast) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    encode, decode = _encoder(ranks), _decoder(ranks)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(texts):
            ids = next(encode(iter([batch])))
            yield pa.StructArray.from_arrays([ids, next(decode(iter([ids])))], names=["ids", "text"])
    return run


class ByteBpe:
    """Column functions that encode texts and decode token ids, for one file of ranks.

    The file is read once here and sent to the executors as a broadcast: its size is that
    of the vocabulary.

    Workers learn from the texts they encode, up to some 150 MB each. By default they keep that
    for their next task, which is fastest. After stages that run several Python functions at once,
    Spark has many workers wait on each executor and gives them tasks in turn, so all of them would
    fill up. There, ``keep_learned=False`` lets only the running tasks hold that memory.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, keep_learned: bool = True):
        with open(ranks_path, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())
        self._keep_learned = keep_learned

    def _task(self, run: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
        return run if self._keep_learned else _forgetting(self._ranks, run)

    def encode(self, text: str | Column) -> Column:
        """Token ids of the whole text, without special tokens; none for a null or empty text."""
        return F.arrow_udf(self._task(_encoder(self._ranks)), "array<int>")(text)

    def decode(self, ids: str | Column) -> Column:
        """Text of an array of token ids; null for null."""
        return F.arrow_udf(_decoder(self._ranks), "string")(ids)

    def round_trip(self, text: str | Column) -> Column:
        """(ids, text): the token ids and the text decoded from them, by one worker."""
        return F.arrow_udf(self._task(_both(self._ranks)), "struct<ids:array<int>,text:string>")(text)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every document."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    both = docs.select("doc_id", bpe.round_trip("text").alias("t")).select("doc_id", "t.ids", "t.text")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
