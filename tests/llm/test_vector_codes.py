"""Vector codes against a version that compares every part with every entry in whole numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from farebox.llm import jobs, vector_codes
from farebox.sources import read_table


def brute_force(rows, parts=16, entries=64, rounds=2):
    """vec_id -> (code, error), and the codebooks, from (vec_id, vector) in plain Python numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    size = len(kept[0][1]) // parts
    cut = [(i, [tuple(v[p * size : (p + 1) * size]) for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, v in cut:
                members[nearest(p, v[p])[1]].append(v[p])
            for k, own in members.items():
                books[p][k] = tuple(sum(c) // len(own) for c in zip(*own))
    found = [(i, [nearest(p, x) for p, x in enumerate(v)]) for i, v in cut]
    return [(i, bytes(k for _, k in f).hex(), sum(d for d, _ in f)) for i, f in found], books


def test_codes_of_the_embeddings_equal_brute_force(spark, odd_root):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in read_table(spark, odd_root, "embeddings").collect()]
    expected, books = brute_force([r[:2] for r in rows])
    labels, totals = {i: label for i, _, label in rows}, defaultdict(int)
    for i, _, error in expected:
        totals[labels[i]] += error
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    got = sorted(map(tuple, jobs.compress_embeddings(spark, odd_root).collect()))
    assert got == sorted((i, code, error, totals[labels[i]], digest) for i, code, error in expected)


@pytest.mark.parametrize("entries, rounds", [(3, 6), (40, 5), (64, 0)])
def test_bounds_never_change_a_code(spark, entries, rounds):
    rng = np.random.default_rng(entries)
    # Few distinct values, so that many distances tie; repeated, null, zero and infinite rows.
    rows = [(i % 230, [float(x) for x in rng.integers(-3, 4, 8) / 256 * rng.choice([1, 40])]) for i in range(250)]
    rows += [(900, None), (901, [None] * 8), (902, [float("inf")] * 8), (903, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, "-") for i, v in rows], "vec_id long, embedding array<double>, code string")
    coded, codebooks = vector_codes.compress_vectors(table.repartition(3), 4, entries, rounds)
    expected, books = brute_force(rows, 4, entries, rounds)
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    assert sorted(map(tuple, coded.collect())) == sorted(expected)


def test_few_huge_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, -1e30, 2.0]), (2, [])], "vec_id long, embedding array<double>")
    coded, _ = vector_codes.compress_vectors(table, parts=2)
    assert [r["error"] for r in coded.collect()] == [0, 0]
    one, _ = vector_codes.compress_vectors(table.limit(1), parts=2)
    assert one.first()["code"] == "0000"
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
