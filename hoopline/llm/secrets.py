"""Credentials in texts, judged by who else owns the same value.

A scan of each text finds assignments to secret-like names, access key ids, long hex runs
and other runs shaped like a key. The corpus then tells examples from leaks: a value that
several owners publish is a widely copied example, one that a single owner holds looks
live. Only hashes of the values are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.worker import slices

#: Kind, pattern, group with the value, least length of the value.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: A run of key characters; it counts with digits and letters of both cases, outside the spans above.
_RUN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")
_MIXED = (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]"))
#: From this many owners on, a value is an example that people copy.
COPIED_BY = 3

SPAN = "kind string, start int, end int, value string"


def find_candidates(text: str) -> list[dict]:
    """Spans in code points, end exclusive, by start and then kind; kind ``run`` is the loosest."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(KINDS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind, m[group]))
    taken = [(start, end) for start, _, end, _, _ in found]
    for m in _RUN.finditer(text):
        if all(p.search(m[0]) for p in _MIXED) and not any(a < m.end() and m.start() < b for a, b in taken):
            found.append((m.start(), len(KINDS), m.end(), "run", m[0]))
    return [{"kind": kind, "start": start, "end": end, "value": value}
            for start, _, end, kind, value in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def _scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(texts):
        yield pa.array([find_candidates(text.as_py() or "") for text in batch], _SPANS)


def candidates(text: str | Column) -> Column:
    """Candidate spans of a text column as an array of (kind, start, end, value)."""
    return F.arrow_udf(_scan, f"array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")(text)


def ownership(found: DataFrame) -> DataFrame:
    """(value_hash, repositories, owners) over rows of (value_hash, repository, owner), each counted distinct.

    Repeats fold before every shuffle, so a value on a third of all rows is a few rows a
    task. Null repositories and owners count as one more each.
    """
    by_owner = (found.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories")))
    return by_owner.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"),
                                              F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """One row per document with candidates judged over the whole table.

    Returns ``doc_id``, ``text_hash`` and ``spans``: an array of (start, kind_order, kind, end, live,
    owners, repositories), in that order. ``live`` is true for values with fewer than
    ``COPIED_BY`` owners. Null and empty texts and texts without candidates give an empty
    array. Repeated rows come back as often as they stand in the table. A repository owned by
    several counts once for each. Other columns are not read.
    """
    scan = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                        candidates(text_col).alias("found"))
            .withColumn("found", F.transform("found", lambda c: F.struct(
                c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
                F.xxhash64(c["value"]).alias("value_hash")))).checkpoint())
    has_any = F.size("found") > 0
    each = scan.where(has_any).select("doc_id", "text_hash", "repository", "owner", F.explode("found").alias("c"))
    owned = ownership(each.select("c.value_hash", "repository", "owner"))
    order = F.array_position(F.lit([k[0] for k in KINDS] + ["run"]), F.col("c.kind")).cast("int")
    judged = (each.select("doc_id", "text_hash", "c").distinct()
              .withColumn("value_hash", F.col("c.value_hash")).join(owned, "value_hash")
              .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct(
                  F.col("c.start").alias("start"), order.alias("kind_order"), F.col("c.kind").alias("kind"),
                  F.col("c.end").alias("end"), (F.col("owners") < COPIED_BY).alias("live"),
                  "owners", "repositories"))).alias("spans")))
    keys = scan.where(has_any).select("doc_id", "text_hash")
    same = keys.doc_id.eqNullSafe(judged.doc_id) & (keys.text_hash == judged.text_hash)
    with_any = keys.join(judged, same).select(keys.doc_id, keys.text_hash, "spans")
    without = scan.where(~has_any).select("doc_id", "text_hash", F.array().cast(judged.schema["spans"].dataType).alias("spans"))
    return with_any.union(without)


def redact_live(docs: DataFrame) -> DataFrame:
    """``docs`` with every live-looking credential in ``text`` replaced by ``[SECRET]``.

    Examples that many owners share stay. All rows and columns stay; ``n_chars`` is counted
    anew where a text changes.
    """
    live = (scan_secrets(docs).select(F.col("text_hash").alias("_hash"), F.col("doc_id").alias("_id"),
                                      F.filter("spans", lambda s: s["live"]).alias("_cuts"))
            .where(F.size("_cuts") > 0).distinct())
    joined = docs.join(live, docs.doc_id.eqNullSafe(live["_id"]) & (F.xxhash64(docs.text) == live["_hash"]), "left")
    # Spans are cut out from left to right; ``at`` is where the text still to copy starts.
    before = lambda acc, s: F.substring(docs.text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
    cut = F.aggregate("_cuts", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
                      lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
                          F.concat(acc["done"], before(acc, s), F.lit("[SECRET]")).alias("done"), s["end"].alias("at"))),
                      lambda acc: F.concat(acc["done"], F.substring(docs.text, acc["at"] + 1, F.length(docs.text))))
    same = F.col("_cuts").isNull()
    text = F.when(same, docs.text).otherwise(cut)
    out = {"text": text, "n_chars": F.when(same, docs.n_chars).otherwise(F.length(text).cast("long"))}
    return joined.select(*[out.get(c, docs[c]).alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind and digests of their spans.

    ``spans`` has every span found, ``live_spans`` those of them whose value looks live.
    """
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    stated = F.filter("spans", lambda s: s["kind_order"] <= len(KINDS))
    live = F.filter("spans", lambda s: s["live"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k[0]).alias(f"n_{k[0]}") for k in KINDS],
                        F.sha2(line(stated), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
                        line(live).alias("live_spans"), F.size(live).cast("long").alias("n_live"))
