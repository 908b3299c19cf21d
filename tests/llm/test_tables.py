"""Operators over whole tables against brute force on small rows, odd ones included."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline.llm import mixing, near_duplicates, neighbours, sharding, winnowing
from hoopline.llm.components import connected_components, join_components


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts: list[str | None]) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("common", [48, 3])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, common):
    """With a low bound for common values the small groups also go through the paths for large ones."""
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    shared = " ".join(word() for _ in range(30))
    texts: list[str | None] = [None, "", "  \t", "one", "one", "two words", "One"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([3, 8, 40, 120]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [f"{shared} {' '.join(word() for _ in range(25))}" for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("x"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert [got[k].component_id for k in range(len(texts))] == components([t and t.lower() for t in texts])
    assert [got[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_texts_contained_in_longer_ones_are_linked(spark):
    """Pairs just at the bound, of sizes at which the sketches hold different parts of the sets."""
    draw = random.Random(6)
    texts = []
    for k in range(400):
        size = 92 + 4 * (k % 15)
        words = [f"w{draw.randrange(10**9)}" for _ in range(size + 4)]
        texts += [" ".join(words), " ".join(words[:size * 3 // 4 + 4])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert [got[k] for k in range(len(texts))] == components(texts)


def test_near_duplicates_take_few_jobs(spark):
    texts = [" ".join(f"w{k // 2 if word else k}x{word}" for word in range(60)) for k in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.sparkContext.setJobGroup("near duplicates", "")
    try:
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {k: k // 2 * 2 for k in range(40)}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("near duplicates")) < 110


def test_components_join_along_more_links(spark):
    table = lambda links: spark.createDataFrame(links, "a long, b long")
    found = lambda groups: sorted(map(tuple, groups.collect()))
    first, more = [(1, 2), (3, 2), (5, 6), (8, 9), (2, 1)], [(6, 3), (10, 11), (7, 7)]
    groups = connected_components(table(first))
    assert found(groups) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (8, 8), (9, 8)]
    assert found(join_components(groups, table(more))) == found(connected_components(table(first + more)))
    assert found(join_components(table([]).toDF("node", "component"), table(more))) == found(connected_components(table(more)))
    assert join_components(groups, table([])) is groups


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hilbert_neighbours_are_grid_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    walk = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert sorted(neighbours.hilbert_keys(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    x = np.random.default_rng(3).normal(size=(2000, 16)).astype(np.float32)
    x[500:560] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for q in range(0, 2000, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        d[q] = np.inf
        want = np.lexsort((np.arange(2000), d))[:10]
        mine = got[got.query_id == q].sort_values("rank")
        hits += len(set(want) & set(mine.vec_id))
        assert np.allclose(mine.score, d[mine.vec_id]) and list(mine["rank"]) == list(range(1, 11))
        if q in (0, 500):
            assert list(mine.vec_id) == list(want)
    assert hits >= 0.9 * 200 and got.query_id.nunique() == 20


def test_a_tight_cluster_is_searched_in_blocks(spark, monkeypatch):
    """A third of the vectors have equal keys; no task may hold them all, and none is missed."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    nearest = neighbours._nearest

    def bounded(k):
        search = nearest(k)

        def run(rows, queries):
            assert len(rows) <= 250
            return search(rows, queries)
        return run

    monkeypatch.setattr(neighbours, "_nearest", bounded)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 16))
    x[1000:2000] = x[0] + 1e-4 * draw.normal(size=(1000, 16))
    x[2000:2010] = x[0] + 0.3 * draw.normal(size=(10, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = [0, *range(1000, 2000, 100), *range(2000, 2010)]
    got = neighbours.nearest_neighbours(table, table.where(F.col("vec_id").isin(asked))).toPandas()
    for q in asked:
        d = ((x - x[q]) ** 2).sum(axis=1)
        d[q] = np.inf
        assert list(got[got.query_id == q].sort_values("rank").vec_id) == list(np.argsort(d)[:10])


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(2)
    rows = [(k, draw.randint(1, 900), "hot" if k % 3 else None) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string").withColumn("shard", F.lit("old"))
    out = sharding.kd_shards(docs, [sharding.name_bin(F.col("source")), sharding.size_bin(F.col("size"))], F.col("size"),
                             [F.col("doc_id")], 7).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert sharding.kd_shards(docs.where("false"), [F.lit(0)], F.col("size"), [F.col("doc_id")], 7).count() == 0


def test_shared_passages_share_a_mark(spark):
    draw = random.Random(9)
    words = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    passage = words(winnowing.WINDOW + winnowing.GRAM - 1)
    texts = [" ".join(words(draw.randint(0, 30)) + passage + words(draw.randint(0, 30))) for _ in range(40)]
    rows = spark.createDataFrame([(t,) for t in [*texts, "", None, "one two", "ONE  two"]], "text string")
    marks = [r.marks for r in winnowing.with_fingerprint(rows, to="marks").collect()]
    common = set.intersection(*[{m.hash for m in ms} for ms in marks[:40]])
    assert common
    assert marks[40] == marks[41] == [] and marks[42] == marks[43] and len(marks[42]) == 1
    for text, ms in zip(texts, marks):
        at = text.split().index(passage[0])
        assert any(m.hash in common and at <= m.position < at + winnowing.WINDOW for m in ms)


def test_mixture_meets_targets_and_keeps_documents(spark):
    draw = random.Random(1)
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(k, text("abcde") if k % 4 else text("vwxyz"), "a" if k % 4 else "b") for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, domain string")
    labelled = docs.select("text", "domain")
    out = mixing.mixture_rates(docs, labelled, {"a": 1, "b": 1}).toPandas()
    share = sum(out.rate * out.tokens * np.stack(out.posteriors)[:, 0]) / sum(out.rate * out.tokens)
    assert len(out) == 402 and abs(share - 0.5) < 0.02
    assert (out.domain[:400] == [r[2] for r in rows]).mean() > 0.98
    mixed = mixing.mix_documents(docs, labelled, {"a": 1, "b": 1})
    counts = mixed.groupBy("doc_id").count().toPandas()
    assert mixed.columns == docs.columns and len(counts) == 402
    assert abs(mixed.where("domain = 'b'").count() / mixed.where("domain = 'a'").count() - 1) < 0.1


def test_mixture_shrinks_to_what_a_scarce_domain_allows(spark):
    """At 2 % of the documents and a limit of 8 copies, half of the mixture needs all others to shrink."""
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(40))
    labelled = spark.createDataFrame([(text(x), d) for _ in range(60) for x, d in (("abcde", "a"), ("vwxyz", "b"))], "text string, domain string")
    docs = spark.createDataFrame([(k, text("abcde" if k % 50 else "vwxyz")) for k in range(400)], "doc_id long, text string")
    out = mixing.mixture_rates(docs, labelled, {"a": 1, "b": 1}).toPandas()
    share = sum(out.rate * out.tokens * np.stack(out.posteriors)[:, 1]) / sum(out.rate * out.tokens)
    assert abs(share - 0.5) < 0.02 and out.rate.max() <= 8
    assert set(out.target) == {0.5} and np.allclose(out.reached, 0.5, atol=0.01)
