"""Phrases, repeated passages and periodic runs against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from hoopline.llm import passages
from hoopline.llm.collocations import collocations, parse_chunks
from hoopline.llm.passages import without_repeats
from hoopline.llm.repetitions import periodic_runs, run_digests, word_runs

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"


def made_up_texts(n: int, seed: int, words: int = 9, longest: int = 120) -> list[str | None]:
    """Few words, so that phrases repeat, with every kind of break and odd spacing."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(words)] + ["Größe", "THE", "the", "x\u00a0y"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "; \r\n", "?!", "\x0b", "\x0c"]
    texts = ["".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(draw.randint(0, longest))) for _ in range(n)]
    return texts + [texts[0], texts[0], None, "", "  ", ". , ;", "one", "w1 " * 3000]


def brute_collocations(rows: list[tuple], least: int, absorbed: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^ \t]+", piece)]
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * b >= absorbed * a and b >= least and len(p) == 3 and phrase in (p[:2], p[1:])
                                        for p, b in f.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_counting_every_phrase(spark, top):
    rows = [(k, t, ["en", "de", None][k % 3], "a", "b") for k, t in enumerate(made_up_texts(150, 3))]
    got = collocations(spark.createDataFrame(rows, SCHEMA), top=top)
    want = brute_collocations(rows, 10, 50, top)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 12


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equal_passages_are_cut_alike():
    draw = random.Random(8)
    passage = " ".join(f"p{draw.randint(0, 900)}" for _ in range(400))
    one, two = (set(parse_chunks(f"{head} {passage} {tail}")) for head, tail in (("a b c", "d"), ("other start", "of the end x")))
    assert len(one & two) >= len(one) - 2 > 5


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and (start, end) not in found:
                found[start, end] = q
            start = max(start + 1, end - q + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_runs(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    out = []
    for k in range(n):
        words = [draw.choice("ab" if k % 3 else "abcdefgh") for _ in range(draw.randint(0, 40))]
        for _ in range(draw.randint(0, 3)):
            phrase = [draw.choice("abcxyz") for _ in range(draw.randint(1, 7))]
            at = draw.randint(0, len(words))
            words[at:at] = (phrase * 9)[:draw.randint(1, 9 * len(phrase))]
        out.append(" ".join(words))
    return out


def test_runs_equal_brute_force():
    for text in [*made_up_runs(3000, 11), *map(" ".join, zip(*[iter(made_up_runs(2000, 12))] * 5))]:
        assert [tuple(r) for r in word_runs(text.encode().split())] == brute_runs(text.split()), text


def test_collapsed_texts_keep_first_periods(spark):
    texts = ["so so so so so so what", "a b\ta b\na b  a b a end", None, "", " \r\n ", "one", "x " * 70_000, "x\u00a0x " * 5]
    rows = spark.createDataFrame([(k or None, t, "n", "p") for k, t in enumerate(texts + texts[:1])],
                                 "doc_id long, text string, runs string, words string")
    got = periodic_runs(rows).collect()
    assert [r.collapsed for r in got] == ["so what", "a b end", "", "", "", "one", "x", "x\u00a0x x\u00a0x x\u00a0x x\u00a0x x\u00a0x", "so what"]
    assert [tuple(r.runs[0]) for r in got if r.runs] == [(0, 6, 1), (0, 9, 2), (0, 70_000, 1), (0, 6, 1)]
    most = run_digests(rows).where("doc_id = 1").first()
    assert (most.n_runs, most.start, most.length, most.period, most.exponent_milli) == (1, 0, 9, 2, 4500)
    assert periodic_runs(rows.where("false")).collect() == []


def brute_kept(texts: list[str | None], size: int) -> list[tuple[int, str]]:
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + size]) for w in words for k in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        out.append((len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_passages(n: int, seed: int) -> list[str | None]:
    """Texts that share stretches around the length that counts, some within one text, some periodic."""
    draw = random.Random(seed)
    fresh = lambda k: [f"{draw.randint(0, 10**6)}" for _ in range(k)]
    source = fresh(600)
    texts = []
    for k in range(n):
        words = fresh(draw.randint(0, 60))
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, 560)
            words += source[at:at + draw.randint(20, 90)] + fresh(draw.randint(0, 12))
        if k % 9 == 0:
            words += (fresh(draw.randint(1, 9)) * 80)[:draw.randint(30, 80)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts + [texts[1], texts[1], None, "", " \r\n", "short text", " ".join(source[:35]), " ".join(source[:35]).upper() + " A"]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_windows_are_removed_everywhere(spark, seed):
    texts = made_up_passages(70, seed)
    rows = spark.createDataFrame([(k, t, "s", "n") for k, t in enumerate(texts)], "doc_id long, text string, strips string, node string")
    got = {r.doc_id: (r.n_removed, r.kept) for r in without_repeats(rows).collect()}
    assert [got[k] for k in range(len(texts))] == brute_kept(texts, 35)
    assert sum(n for n, _ in got.values()) > 1000


def test_passages_of_an_empty_table_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "w " * 36), (None, None), (3, "a b")], "doc_id long, text string")
    assert without_repeats(rows.where("false")).collect() == []
    assert sorted((r.n_words, r.n_removed, r.kept) for r in without_repeats(rows).collect()) == [(0, 0, ""), (2, 0, "a b"), (36, 36, "")]


def test_kept_texts_come_in_small_batches():
    """A worker holds the results of a few hundred texts at once, not those of all it was given."""
    texts, spans = pa.array(["a b c"] * 1200), pa.nulls(1200, pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())])))
    sizes = [len(batch) for batch in passages._kept(35)(iter([(texts, spans)]))]
    assert sum(sizes) == 1200 and max(sizes) <= 500
