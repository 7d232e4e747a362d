"""Whitening, exact vector search and importance resampling against plain NumPy and Python versions."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from matchlab.llm import importance, vector_search, whitening
from matchlab.llm.eigenpairs import largest_eigenpairs


def vector_rows(n=300, size=9, seed=3):
    """Random vectors with copies, a very common one and unusable rows, made up for the tests."""
    random = np.random.default_rng(seed)
    values = np.round(random.standard_normal((n, size)) * np.linspace(1, 3, size), 2)
    values[n // 2:n // 2 + n // 3] = values[0]
    rows = [(i, [float(v) for v in row], "kept") for i, row in enumerate(values)]
    bad = [None, [], [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1.0, 2.0]]
    return rows + [(1000 + i, v, "bad") for i, v in enumerate(bad)], values


@pytest.mark.parametrize("size", [1, 2, 7, 90])
def test_largest_eigenpairs_match_a_dense_solver(size):
    a = np.random.default_rng(size).standard_normal((size, 2 * size))
    a = a @ a.T
    values, vectors = largest_eigenpairs(lambda columns: a @ columns, size, 3)
    expected, axes = np.linalg.eigh(a)
    assert np.allclose(values, expected[::-1][:3], rtol=1e-13)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :3]).sum(axis=0)), 1, atol=1e-13)


def test_equal_eigenvalues_give_an_orthonormal_set():
    a = np.diag([4.0, 4, 4, 2] + [1.0] * 50)
    values, vectors = largest_eigenpairs(lambda columns: a @ columns, len(a), 4)
    assert np.allclose(values, [4, 4, 4, 2]) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_whitening_matches_a_dense_covariance(spark):
    rows, values = vector_rows()
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(5))
    model = whitening.fit_whitening(vectors, 3)
    x = np.floor(256 * values.astype(np.float32).astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    got = {r.vec_id: r for r in whitening.with_whitened(vectors, model).collect()}
    assert sorted(got) == list(range(len(values))) and model.rows == len(fit) and model.identity_error < 1e-12
    found = np.array([got[i].whitened for i in range(len(values))])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-10)
    sums = fit.sum(axis=0).astype(int)
    assert [got[i].deviation for i in range(len(values))] == [int(((len(fit) * r.astype(int) - sums) ** 2).sum()) for r in x]
    assert np.isclose(model.total_variance, variances.sum(), rtol=1e-12)


def test_whitening_of_equal_or_no_vectors_has_no_axes(spark):
    for rows in ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], []):
        vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        model = whitening.fit_whitening(vectors)
        assert model is None or len(model.variances) == 0
        if model:
            assert {tuple(r.whitened) for r in whitening.with_whitened(vectors, model).collect()} == {()}


def brute_force_search(ids, x, every, k):
    out = []
    for q in (i for i, v in enumerate(ids) if v % every == 0):
        best = sorted(((-int(x[q] @ x[i]), ids[i]) for i in range(len(ids)) if ids[i] != ids[q]))[:k]
        out += [(ids[q], rank, vec_id, -score) for rank, (score, vec_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows", [16, 8192])
def test_search_matches_brute_force_with_ties_and_copies(spark, monkeypatch, part_rows):
    monkeypatch.setattr(vector_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 70)
    monkeypatch.setattr(vector_search, "QUERY_GROUP", 20)
    rows, values = vector_rows(size=20)
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"), 4)
    x = np.floor(4 * values).astype(int)
    # Small partitions stay apart, as large ones do, so that shards and groups must meet by their keys.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = vector_search.nearest(vectors.where("vec_id % 7 = 0"), vectors, 5).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found)) == brute_force_search(list(range(len(x))), x, 7, 5)


def test_search_among_few_or_very_large_numbers(spark):
    big = 2 ** 29 + 1
    vectors = spark.createDataFrame([(0, [big, 1]), (1, [big, 3]), (2, [big, 2]), (None, [big, 9])], "vec_id long, x array<long>")
    found = vector_search.nearest(vectors.where("vec_id = 0"), vectors)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, big * big + 3), (0, 2, 2, big * big + 2)]
    assert vector_search.nearest(vectors.where("false"), vectors).count() == 0
    assert vector_search.nearest(vectors.where("vec_id = 0"), vectors.where("false")).count() == 0


def brute_force_resampling(documents, target, longest, buckets, least, percent, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in documents]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in s}
    out = {}
    for i, words, f in found:
        head = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = (words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((head + 0.5) / 4294967296))))
    pool = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i))
    ranks = {i: rank for rank, i in enumerate(pool[:percent * len(pool) // 100], 1)}
    return {i: (*v[1:], ranks.get(i)) for i, v in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "SLICE_BYTES", 500)
    monkeypatch.setattr(importance, "RANGES", 8)
    random = np.random.default_rng(5)
    words = ["Goal", "pass", "ÜBER", "x1", "naïve", "İstanbul", "42", "東京", "the", "THE"]
    texts = [None, "", " .,\x00 ", "one", "a" * 5000, "\n", *("the same words again " * 3 for _ in range(30))]
    texts += ["".join(str(w) + " -'\t"[random.integers(4)] * random.integers(1, 3) for w in random.choice(words, random.integers(0, 40))) for _ in range(150)]
    documents, target = list(enumerate(texts)), ["pass the GOAL over", None, "42 x1"]
    found = importance.resampled(spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' weight").repartition(4),
                                 spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, 101, 5, 9)
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == brute_force_resampling(documents, target, longest, 101, 5, 30, 9)
    assert any(r[3] for r in got.values())


def test_resampling_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(empty, empty).count() == 0
