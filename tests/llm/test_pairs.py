"""Searches and joins between rows, against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import similar_sets, topk


def shingle_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(400)}" for _ in range(90)] for _ in range(6)]
    rows = [(1000, None), (1001, ""), (1002, "two words"), (1003, "Two  words"), (1004, "one")]
    for i in range(150):  # near copies of a few texts, with none to eight words changed
        words = list(draw.choice(base[:2] if i % 2 else base))
        for _ in range(draw.randrange(9)):
            words[draw.randrange(90)] = f"x{draw.randrange(9999)}"
        rows.append((i, " ".join(words)))
    for size, percent in ((3, 90), (5, 80)):
        found = {r["key"]: r for r in similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string"),
                                                                      size=size, percent=percent).collect()}
        sets, component = {i: shingle_set(t, size) for i, t in rows}, {i: i for i, _ in rows}
        for _ in rows:
            before = dict(component)
            for i, a in sets.items():
                for j, b in sets.items():
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        component[i] = min(component[i], component[j])
            if component == before:
                break
        assert {i: r["component_id"] for i, r in found.items()} == component
        assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_of_an_empty_table(spark):
    assert similar_sets.similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_k_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(40)]  # ties
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", topk.quantise(F.col("v")).alias("vector"))
    known = {r["vec_id"]: r["vector"] for r in vectors.collect() if r["vector"] is not None}
    assert len(known) == 740
    found = {}
    for r in topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 7, shard_rows=300, chunk_rows=8).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["id"], r["score"])
    assert sorted(found) == [i for i in known if i % 50 == 0]
    for query, best in found.items():
        scores = sorted((-sum(x * y for x, y in zip(known[query], v, strict=True)), i) for i, v in known.items() if i != query)[:7]
        assert [best[rank] for rank in range(1, 8)] == [(i, -s) for s, i in scores]


def test_packed_tokens_come_back():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 8, 9, 255, 256, 257, 5000):
        tokens = np.sort(draw.integers(0, 2**64, n, dtype=np.uint64))
        tokens[:1], tokens[1:][-1:] = 0, 2**64 - 1
        assert np.array_equal(similar_sets.unpack_tokens(similar_sets.pack_tokens(tokens)), tokens >> np.uint64(24))


def test_vectors_with_very_large_components(spark):
    rows = [(i, [sign * 2**29 + i, 7 * i]) for i, sign in enumerate((1, -1, 1, 1, -1, 0))]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = {}
    for r in topk.top_k(vectors, vectors, 4).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    for i, a in rows:
        scores = [(j, sum(x * y for x, y in zip(a, b, strict=True))) for j, b in rows if j != i]
        assert found[i] == sorted(scores, key=lambda s: (-s[1], s[0]))[:4]
