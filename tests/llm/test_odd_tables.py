"""Every operator on an empty table, on null, repeated and very long rows, and beside columns with clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoopline.llm import collocations, mixing, near_duplicates, neighbours, passages, repetitions, sharding

# Invented texts; the credential is made up for the test.
TEXTS = ["a quiet house by the sea with a garden", "una casa tranquila cerca del mar", "you are a stupid horrible idiot",
         'password = "k9Xq2mLr7Tz"', "", None, " \n\t ", "word " * 40_000]
CLASHING = ("id", "toxic", "quality", "end", "node", "text_", "row", "rate", "size", "lists", "component", "domain", "n", "key")


def odd_documents(spark):
    rows = [(k, t, "en" if k % 2 else None, "s", 0) for k, t in enumerate(TEXTS)]
    rows += [rows[0]] * 3 + [(None, TEXTS[0], None, None, 0), (None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({c: F.lit(c) for c in CLASHING})


def ratings(spark):
    return spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, 0, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "near duplicates": lambda spark, docs, root: near_duplicates.near_duplicates(docs),
    "mixture": lambda spark, docs, root: mixing.mixture_rates(
        docs, mixing.labelled_domains(docs, ratings(spark)), {"en": 1.0, "low quality": 1.0}, tokens=mixing.token_lengths(spark)),
    "passages": lambda spark, docs, root: passages.without_repeats(docs),
    "runs": lambda spark, docs, root: repetitions.periodic_runs(docs),
    **{f"stage {name}": stage for name, stage in corpus_pipeline.STAGES},
}


@pytest.mark.parametrize("name", list(OPERATORS))
def test_odd_rows(spark, tmp_path, name):
    ratings(spark).write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_documents(spark)
    run = OPERATORS[name]
    got = run(spark, docs, str(tmp_path)).collect()
    if name in ("stage toxicity", "stage near duplicates"):
        assert 0 < len(got) <= docs.count()
    else:
        assert len(got) >= docs.count()
    assert run(spark, docs.where("false"), str(tmp_path)).collect() == []


def test_collocations_beside_clashing_names(spark):
    assert [r.phrase for r in collocations.collocations(odd_documents(spark)).collect()] == ["word word word"]


def test_shards_beside_clashing_names(spark):
    docs = odd_documents(spark).withColumns({c: F.lit(c) for c in ("leaf", "dimension", "cut", "half", "wanted", "place")})
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    run = lambda rows: sharding.kd_shards(rows, [sharding.name_bin(F.col("lang")), sharding.size_bin(size)], size,
                                          [F.col("text"), F.col("doc_id")], 3)
    got = run(docs)
    assert got.columns == docs.columns + ["shard", "slot"] and got.drop("shard", "slot").exceptAll(docs).isEmpty()
    assert got.count() == docs.count() and {r.end for r in got.collect()} == {"end"}
    assert run(docs.where("false")).collect() == []


def test_repeated_ids_leave_room_for_other_neighbours(spark):
    """One id stands many times near the query, with one vector and with several."""
    rows = [(k, [1.0 + k, 0.0]) for k in range(15)] + [(1, [2.0, 0.0])] * 12 + [(2, [3.0, k / 100]) for k in range(12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit(c) for c in CLASHING})
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(k, float(k)) for k in range(1, 11)]
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors, 10).collect() == []
