"""Curve shards, source divergence and hard negatives against brute force on made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from folhacheck.llm import curves, divergence, negatives

DOCS = "doc_id long, lang string, source string, text string, row string, range long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two languages; the last two columns are named like ones the operators use themselves."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeÉF", k=rng.randint(1, 4))) for _ in range(80)]
    rows = [(i, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), " ".join(rng.choices(words, k=rng.choice([5, 60, 300]))), "x", i)
            for i in range(200)]
    rows += [(None, "en", "a", "same text", None, None)] * 150 + [(907, "fr", "z", None, "", 0), (900, "fr", "y", "", "", 0), (901, "en", "a", "long " * 20_000, "", 0)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, dims, bits):
    cells = spark.createDataFrame(list(product(range(2**bits), repeat=dims)), ", ".join(f"c{i} int" for i in range(dims)))
    path = cells.select(curves.curve_place([F.col(c) for c in cells.columns], bits).alias("place"), "*").orderBy("place").collect()
    assert [r.place for r in path] == list(range(2 ** (bits * dims)))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in zip(path, path[1:]))


def test_shards_hold_equally_many_rows(docs):
    rows = curves.shards(docs, n=7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect()) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.doc_id: r.size for r in rows}[901] == 100_016 and {r.doc_id: r.size for r in rows}[907] == 16
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, curves.shards(docs, n=7).collect()), key=str)


def test_shards_of_equal_bytes(docs):
    sizes = Counter()
    for r in curves.shards(docs.filter("doc_id is null or doc_id <> 901"), n=5, balance="bytes").collect():
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 1600


def test_no_documents(spark, docs):
    none = docs.limit(0)
    assert curves.shards(none).collect() == [] and divergence.source_divergence(none).collect() == []


def test_written_shards_can_be_skipped(spark, tmp_path):
    rows = [(i, f"l{i % 8}", f"s{i // 8 % 16}", "x" * (i * 37 % 5000)) for i in range(4096)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    curves.write_shards(docs, f"{tmp_path}/out", n=64)
    held = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(tuple, held.collect())) == rows
    files = held.groupBy(F.input_file_name().alias("f")).agg(*[f(c).alias(f"{n}_{c}") for c in ("lang", "source") for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(files) > 40
    assert sum(f.lo_lang <= "l3" <= f.hi_lang and f.lo_source <= "s5" <= f.hi_source for f in files) < 0.5 * len(files)


def brute_divergence(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in uses}:
        kept, groups = [t for t, n in docs[lang].items() if n >= min_docs], [g for g in uses if g[0] == lang]
        whole = sum((uses[g] for g in groups), Counter())
        share = {g: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for g, c in [(lang, whole), *((g, uses[g]) for g in groups)]}
        for g in groups:
            apart = [(-sum(abs(share[g][t] - share[h][t]) for t in kept), h[1].encode()) for h in groups if h != g]
            more = [(share[lang][t] - share[g][t], t.encode()) for t in kept if uses[g][t] and share[g][t] > share[lang][t]]
            out += [(*g, part, item.decode(), -v, i + 1) for part, found in (("pair", sorted(apart)), ("term", sorted(more)[:top])) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_brute_force(docs):
    got = divergence.source_divergence(docs, min_docs=10, top=12)
    assert sorted(map(tuple, got.collect())) == brute_divergence(docs.select("lang", "source", "text").collect(), 10, 12)


@pytest.mark.parametrize("block", [1, 500, 10**6])
def test_index_does_not_depend_on_its_blocks(docs, block):
    index = {(r.lang, r.term): (r.uses, r.postings) for r in divergence.term_index(docs, 10, block=block).collect()}
    assert index == {(r.lang, r.term): (r.uses, r.postings) for r in divergence.term_index(docs, 10).collect()} and index


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(rng.normal(size=20), rng.integers(3))]) for i in range(300)]
    rows += [(300 + i, 1, rows[5][2]) for i in range(30)]  # ties
    odd = [(None, 1, [1.0] * 20), (1000, None, [1.0] * 20), (1010, 1, None), (1020, 1, [math.nan] * 20), (1030, 1, [math.inf] * 20), (1040, 1, [None] * 20)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, _, v in rows}
    want = []
    for i, label, _ in rows[::10]:
        best = sorted((-int(whole[i] @ whole[j]), j, other) for j, other, _ in rows if j != i)
        for p, j, _ in [b for b in best if b[2] == label][:5]:
            fits = [b for b in best if b[2] != label and 50 * -p <= 100 * -b[0] <= 95 * -p][:3]
            want += [(i, j, rank + 1, k, -p, -n) for rank, (n, k, _) in enumerate(fits)]
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).collect() == []
    assert negatives.hard_negatives(vectors.filter("vec_id = 3"), F.lit(True)).collect() == []


def test_anchors_in_portions_give_the_same_rows(spark, monkeypatch):
    rng = np.random.default_rng(9)
    vectors = spark.createDataFrame([(i, i % 4, rng.normal(size=6).tolist()) for i in range(200)], "vec_id long, label int, embedding array<float>")
    whole = negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()
    monkeypatch.setattr(negatives, "PORTION", 20)
    assert sorted(negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()) == sorted(whole)
