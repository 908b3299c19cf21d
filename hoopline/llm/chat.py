"""Chat records of any known layout as canonical turns, and as marked training text.

A record's nested field paths are hashed to a fingerprint, which picks the declared mapping
for records of that shape. Turns are written between markers. Marker-like strings inside
texts are escaped, so the text can always be read back, and a loss mask says where the
assistant speaks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """One turn: its role, and the fields whose non-empty texts make it up."""
    role: str
    fields: tuple[str, ...]


@dataclass(frozen=True)
class Each:
    """A turn for every item of a list, or for the record itself where ``items`` is empty."""
    items: str
    role: str
    text: str


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields; items of a list share one."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in (f"{at}.{k}".lstrip("."), *field_paths(v, f"{at}.{k}".lstrip(".")))}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


#: Field paths of a layout and how its turns are read.
LAYOUTS = {fingerprint(set(paths)): rules for paths, rules in (
    (("role", "text"), (Each("", "role", "text"),)),
    (("messages", "messages[].role", "messages[].content"), (Each("messages", "role", "content"),)),
    (("conversations", "conversations[].from", "conversations[].value"), (Each("conversations", "from", "value"),)),
    (("prompt", "completion"), (Turn("user", ("prompt",)), Turn("assistant", ("completion",)))),
    (("prompt", "response"), (Turn("user", ("prompt",)), Turn("assistant", ("response",)))),
    (("question", "answer"), (Turn("user", ("question",)), Turn("assistant", ("answer",)))),
    (("instruction", "output"), (Turn("user", ("instruction",)), Turn("assistant", ("output",)))),
    (("instruction", "input", "output"), (Turn("user", ("instruction", "input")), Turn("assistant", ("output",)))),
    (("system", "instruction", "output"), (Turn("system", ("system",)), Turn("user", ("instruction",)),
                                           Turn("assistant", ("output",)))),
)}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def turns_of(record: str | None) -> list[dict] | None:
    """Canonical turns of a JSON record; None if it is no object of a known layout. Null texts are empty."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    rules = LAYOUTS.get(fingerprint(field_paths(value)))
    if rules is None:
        return None
    turns = []
    for rule in rules:
        if isinstance(rule, Turn):
            turns.append((rule.role, "\n\n".join(str(value[f]) for f in rule.fields if value[f])))
        else:
            for item in value[rule.items] if rule.items else [value]:
                role = item[rule.role]
                turns.append((ROLE_NAMES.get(role, role) or "", item[rule.text]))
    return [{"role": str(role), "text": "" if text is None else str(text)} for role, text in turns]


OPEN, BODY, CLOSE = "<|turn|>", "<|says|>", "<|end|>"
_FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    r"""No marker can stand in the result: ``\`` becomes ``\\`` and ``<|`` becomes ``\|``."""
    return text.replace("\\", "\\\\").replace("<|", "\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "<|" if m[1] == "|" else m[1], text)


def read_back(formatted: str) -> list[dict]:
    """The turns of a formatted text."""
    return [{"role": unescape(role), "text": unescape(text)} for role, text in _FORMATTED.findall(formatted)]


_PIECE = pa.struct([("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_PIECE_TYPE = "struct<formatted:string,loss:array<struct<start:bigint,end:bigint>>>"


def _read(records: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in records:
        yield pa.array([turns_of(record.as_py()) for record in batch], _TURNS)


def format_turns(turns: list[dict] | None) -> dict | None:
    """Marked text, and the spans in it (code points) on which the loss counts."""
    if turns is None:
        return None
    parts, loss, at = [], [], 0
    for turn in turns:
        head, text = f"{OPEN}{escape(turn['role'])}{BODY}", escape(turn["text"])
        if turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        parts += (head, text, CLOSE)
        at += len(head) + len(text) + len(CLOSE)
    return {"formatted": "".join(parts), "loss": loss}


def join_pieces(pieces: list[dict]) -> dict:
    """Formatted pieces one after the other, with their loss spans moved along."""
    loss, at = [], 0
    for piece in pieces:
        loss += ({"start": at + s["start"], "end": at + s["end"]} for s in piece["loss"])
        at += len(piece["formatted"])
    return {"formatted": "".join(piece["formatted"] for piece in pieces), "loss": loss}


def _format(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in rows:
        yield pa.array([format_turns(turns) for turns in batch.to_pylist()], _PIECE)


def _join(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in rows:
        yield pa.array([join_pieces(pieces.as_py()) for pieces in batch], _PIECE)


def canonical_turns(record: str | Column) -> Column:
    """Turns (role, text) of a column of JSON records; null where the layout is unknown."""
    return F.arrow_udf(_read, "array<struct<role:string,text:string>>")(record)


BLOCK_TURNS = 256


def format_records(records: DataFrame) -> DataFrame:
    """One training text for each conversation.

    ``records`` has ``conv_id``, ``turn`` (the record's place) and ``record`` (JSON of any
    known layout). Returns ``conv_id``, ``formatted``, ``loss`` (spans of assistant texts in
    code points) and ``unknown`` (records of no known layout, which add no text). Records with equal
    places follow each other by content; those without a place come last. Repeated
    records stay. Records without a ``conv_id`` form one conversation. A long conversation is joined in
    blocks first, so that one task gets few large pieces instead of all its rows.
    """
    pieces = records.select("conv_id", "turn", "record", F.arrow_udf(_format, _PIECE_TYPE)(canonical_turns("record")).alias("piece"))
    joined = lambda column: F.arrow_udf(_join, _PIECE_TYPE)(F.transform(F.array_sort(column), lambda p: p["piece"]))
    # Nulls sort first in a struct: a flag puts missing places last.
    item = F.when(F.col("piece").isNotNull(), F.struct(F.col("turn").isNull().alias("last"), "turn", "record", "piece"))
    blocks = (pieces.groupBy("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
              .agg(F.collect_list(item).alias("items"), F.count_if(F.col("piece").isNull()).alias("unknown"))
              .select("conv_id", "block", "unknown", joined("items").alias("piece")))
    whole = blocks.groupBy("conv_id").agg(
        F.collect_list(F.struct(F.col("block").isNull().alias("last"), "block", "piece")).alias("items"),
        F.sum("unknown").alias("unknown"))
    return whole.select("conv_id", joined("items").alias("piece"), "unknown").select("conv_id", "piece.*", "unknown")


def _turns_read(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in rows:
        yield pa.array([read_back(text.as_py()) for text in batch], _TURNS)


def _loss_read(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in rows:
        yield pa.array(["".join(unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss"]) for r in batch.to_pylist()],
                       pa.string())


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) and describe what can be read back from the result."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    texts = format_records(conversations.select("conv_id", "turn", record.alias("record")))
    turns = F.arrow_udf(_turns_read, "array<struct<role:string,text:string>>")("formatted")
    loss = F.arrow_udf(_loss_read, "string")(F.struct("formatted", "loss"))
    told = texts.select("conv_id", turns.alias("turns"), loss.alias("loss_text"), F.length("formatted").alias("chars"))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
