"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function ranks every shingle. A document keeps its smallest hashes, inverted
lists of the kept values bring documents together, an estimate over the sketch of the
union discards most candidates, and the full shingle sets decide.

How large groups stay affordable without losing a link:

* Documents with equal shingle sets are one node from the start.
* Every inverted list first compares its members with one leader only, the member whose
  kept values are the most common ones. Links found so are merged into components, and
  afterwards only pairs that would join two components are looked at.
* A value that very many documents keep (a licence line, say) makes no pairs of its own
  for documents that also keep enough rare values, because any true partner shares some
  of those. Documents made mostly of common values get a deeper sketch, and only those
  common throughout are compared in blocks, by matrix products over their full sets,
  from which only a spanning tree of the links comes out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm.components import connected_components, join_components
from hoopline.llm.lookup import may_be_in
from hoopline.llm.words import shingle_set
from hoopline.llm.worker import slices

SKETCH = 64
SHALLOW = 16
#: A kept value on more documents than this is common; shorter lists are paired in full.
COMMON = 48
#: Least estimate kept, in shared values of the union's 64: true pairs reach it but for
#: about one in ten million, as 64 draws at 0.75 average 48 with a deviation of 3.5.
LEAST_SHARED = 30
BLOCK_ROWS = 1000
BLOCK_VALUES = 8
FIRST_VALUES = 2

_SKETCH_TYPE = "struct<size:bigint,node:binary,sketch:array<bigint>>"
_SET_TYPE = "struct<node:binary,shingles:array<bigint>>"


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Hashes as signed numbers in the same order: with the top bit flipped, Spark sorts them as NumPy did."""
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *arrays]) ^ np.uint64(1 << 63)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _node(shingles: np.ndarray) -> bytes | None:
    """Equal shingle sets are one node; the empty set is none."""
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(texts):
        sizes, nodes, kept = [], [], []
        for text in batch:
            s = shingle_set(text.as_py())
            sizes.append(len(s))
            nodes.append(_node(s))
            kept.append(s[:SHALLOW].copy())
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), _lists(kept)],
            names=["size", "node", "sketch"])


def _full_set(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in slices(texts):
        sets = [shingle_set(text.as_py()) for text in batch]
        yield pa.StructArray.from_arrays([pa.array(map(_node, sets), pa.binary()), _lists(sets)],
                                         names=["node", "shingles"])


def _sizes_fit(a: Column, b: Column) -> Column:
    """Sets whose sizes differ more can't reach a similarity of 0.75."""
    return (a * 4 >= b * 3) & (b * 4 >= a * 3)


def _kept_values(nodes: DataFrame, depth: int) -> DataFrame:
    """(value, node, size, lists): values that at least two nodes keep, and on how many."""
    rows = nodes.select("node", "size", F.explode(F.slice("sketch", 1, depth)).alias("value"))
    counts = rows.groupBy("value").agg(F.count("*").alias("lists")).where("lists > 1")
    return rows.join(counts, "value").checkpoint()


def _leaders(values: DataFrame) -> DataFrame:
    """Each node with the leader of each of its lists."""
    weight = values.groupBy("node").agg(F.sum("lists").alias("weight"))
    members = values.join(weight, "node")
    leader = members.groupBy("value").agg(F.max(F.struct("weight", "node", "size")).alias("lead"))
    return (members.join(leader, "value")
            .where((F.col("node") != F.col("lead.node")) & _sizes_fit(F.col("size"), F.col("lead.size")))
            .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")))


def _open_pairs(values: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs along the given lists whose nodes aren't in one component yet."""
    rows = (values.join(groups, "node", "left")
            .select("value", "node", "size", F.coalesce("component", "node").alias("component")))
    a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.node") < F.col("b.node"))
                   & (F.col("a.component") != F.col("b.component"))
                   & _sizes_fit(F.col("a.size"), F.col("b.size")))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Distinct pairs whose sketches leave a similarity of 0.75 possible."""
    side = lambda x: sketches.select(F.col("node").alias(x), F.col("sketch").alias(f"{x}_sketch"))
    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("a_sketch", "b_sketch")))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(shared * SKETCH >= LEAST_SHARED * F.size(union)).select("a", "b"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets have a Jaccard similarity of at least 0.75."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared * 100 >= (F.size("a_set") + F.size("b_set") - shared) * 75)
            .select("a", "b"))


def _links_in_blocks(values: DataFrame, groups: DataFrame, sets: DataFrame, first: int, n: int) -> DataFrame:
    """Links along long lists of nodes whose values are common throughout, compared block by block.

    A node takes part in the lists of its ``n`` smallest values from the ``first`` on. In all
    these are ``BLOCK_VALUES``: two sets with a similarity of 0.75 share none of those with a
    probability of 0.25 ** BLOCK_VALUES. Most
    of a list is one component by now. Only the others of the list are compared, among
    themselves and with that component, so a family that hangs together costs nothing more.
    """
    common = F.col("lists") > COMMON
    firsts = (values.groupBy("node")
              .agg(F.count_if(common).alias("common"), F.first("size").alias("size"),
                   F.slice(F.array_sort(F.collect_list(F.when(common, F.col("value")))), first, n).alias("v"))
              .where(F.col("common") > F.least(F.lit(SKETCH), "size") * 0.6)
              .join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.explode("v").alias("value")))
    main = (firsts.groupBy("value", "component").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
            .where("most < all")
            .select("value", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK_ROWS).cast("int").alias("open"),
                    F.ceil(F.col("most") / BLOCK_ROWS).cast("int").alias("settled")))
    # Every two blocks of open nodes meet, and every open block with every settled one.
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    with_each = lambda n, place: F.transform(F.sequence(F.lit(0), F.col(n) - 1), lambda k: F.struct(*[
        block.alias(name) for name, block in zip("ij", place(k))]))
    places = F.when(F.col("component") == F.col("main"), with_each("open", lambda k: (k, F.col("open") + own("settled")))).otherwise(
        F.concat(with_each("open", lambda k: (F.least(k, own("open")), F.greatest(k, own("open")))),
                 with_each("settled", lambda k: (own("open"), F.col("open") + k))))
    dealt = firsts.join(main, "value").select("node", "value", F.explode(places).alias("b")).select("node", "value", "b.i", "b.j")
    return dealt.join(sets, "node").groupBy("value", "i", "j").applyInPandas(_block_links, "a binary, b binary")


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Each node of a block with the first node of its component over links within the block."""
    sets = list(rows["shingles"])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    linked = common * 100 >= (sizes[:, None] + sizes[None, :] - common) * 75
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        if root[first] < 0:
            new = np.array([first])
            while len(new):
                root[new] = first
                new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
    node = rows["node"].to_numpy()
    far = root != np.arange(len(sets))
    return pd.DataFrame({"a": node[root[far]], "b": node[far]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether the row's id is that one). A null
    or empty text has no shingles, links with nothing and is kept. Repeated rows each
    come back, in the same component. Rows with a null id take part as any other; if a
    component has no id at all, its ``component_id`` is null and ``kept`` is false.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    scan = (texts.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.arrow_udf(_sketch, _SKETCH_TYPE)("text").alias("s"))
            .select("doc_id", "row", "s.size", "s.node", "s.sketch").checkpoint())
    groups = _components(texts, scan)
    labels = (scan.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    rows = scan.select("doc_id", F.col("size").alias("n_shingles"), "node")
    linked = (rows.where("node is not null")
              .join(labels.join(smallest, "component").select("node", "component_id"), "node"))
    alone = rows.where("node is null").withColumn("component_id", F.col("doc_id"))
    return (linked.unionByName(alone)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))


def _components(texts: DataFrame, scan: DataFrame) -> DataFrame:
    """(node, component) over the confirmed links between different shingle sets."""
    nodes = (scan.where("node is not null").groupBy("node")
             .agg(F.min("row").alias("row"), F.first("size").alias("size"), F.first("sketch").alias("sketch")).checkpoint())
    values = _kept_values(nodes, SHALLOW)
    # Texts are read again only where a kept value is shared, one for each node. The few others that
    # pass share no value with any.
    members = nodes.join(values.select("node").distinct(), "node", "left_semi").select("row")
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept by node, so that the joins below move pairs only. Repeated rows count once.
    sets = (texts.select("text", F.xxhash64("doc_id", "text").alias("row")).where(may_be_in(members, "row"))
            .select(F.arrow_udf(_full_set, _SET_TYPE)("text").alias("s")).select("s.node", "s.shingles")
            .where("node is not null").repartition(partitions, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY))
    sketches = sets.select("node", F.slice("shingles", 1, SKETCH).alias("sketch"))

    # Likely pairs are written out before full sets confirm them. One plan for both would be several times
    # as large, and the driver plans it anew after each of its stages.
    groups = connected_components(_confirmed(_likely(_leaders(values), sketches).checkpoint(), sets))

    pairs = _open_pairs(values.where(F.col("lists") <= COMMON), groups)
    crowded = _mostly_common(values, SHALLOW, 0.25)
    deep = _kept_values(sets.join(crowded, "node", "left_semi")
                        .select("node", F.size("shingles").cast("long").alias("size"),
                                F.slice("shingles", 1, SKETCH).alias("sketch")), SKETCH)
    pairs = pairs.union(_open_pairs(deep.where(F.col("lists") <= COMMON), groups))
    groups = join_components(groups, _confirmed(_likely(pairs, sketches).checkpoint(), sets))
    # Families mostly hang together after the first lists; the other lists then have little left open.
    for first, n in ((1, FIRST_VALUES), (1 + FIRST_VALUES, BLOCK_VALUES - FIRST_VALUES)):
        groups = join_components(groups, _links_in_blocks(deep, groups, sets, first, n))
    sets.unpersist()
    return groups


def _mostly_common(values: DataFrame, depth: int, share: float) -> DataFrame:
    """Nodes of whose ``depth`` smallest values more than this share are common."""
    return (values.groupBy("node").agg(F.count_if(F.col("lists") > COMMON).alias("common"), F.first("size").alias("size"))
            .where(F.col("common") > F.least(F.lit(depth), "size") * share).select("node"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
