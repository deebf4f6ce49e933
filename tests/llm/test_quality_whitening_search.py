"""Quality, whitening and search against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pinloom.llm import quality, search, whitening


def counts_of(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_are_trusted_as_far_as_they_agree():
    rng = np.random.default_rng(2)
    truth, right = rng.random(20_000) < 0.7, np.array([0.95, 0.9, 0.85, 0.6, 0.9])
    good = np.array([True, False, True, False, False])
    says = np.where(rng.random((20_000, 5)) < right, truth[:, None], ~truth[:, None])
    votes, inverse, times = np.unique((says == good) & (rng.random((20_000, 5)) < 0.9), axis=0, return_inverse=True, return_counts=True)
    found, trust = quality.learn(votes.astype(int), good, times)
    assert ((found[inverse.ravel()] >= 0.5) == truth).mean() > 0.93
    assert trust[3] < min(trust[[0, 1, 2, 4]])  # the rule that errs most


def test_components_are_eigenvectors():
    rng = np.random.default_rng(4)
    for n, rank in ((1, 1), (2, 2), (7, 7), (30, 12)):
        data = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, n)) * np.logspace(0, -3, n)
        scatter = data.T @ data
        values, vectors = whitening.components(scatter)
        want = np.linalg.eigvalsh(scatter)[::-1][:rank]
        assert len(values) == rank and values == pytest.approx(want, rel=1e-9, abs=1e-12 * want[0])
        assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-9
        assert np.abs(scatter @ vectors - vectors * values).max() < 1e-12 * want[0]
    assert whitening.components(np.zeros((3, 3)))[0].size == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(i, data[0].tolist(), "x") for i in (7, 900, 901)]
    bad = [(1000, None, "x"), (1001, [], "x"), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (1003, [math.nan] * 6, "x"),
           (1004, [math.inf] * 6, "x"), (1005, [1.0], "x")]
    schema = "vec_id long, embedding array<float>, point string"
    got = whitening.whiten(spark.createDataFrame(rows + bad, schema)).toPandas()
    assert sorted(got.vec_id) == sorted(i for i, *_ in rows for _ in range(4))
    grid = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    fit = np.unique([np.floor(256 * np.array(v)).astype(int) for _, v, _ in rows], axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id != 7)].set_index("vec_id")
        x = np.array([grid[i] for i in part.index])
        want = (x - fit.mean(0)) @ vectors[:, -k] / math.sqrt(values[-k])
        assert min(np.abs(part.whitened - want).max(), np.abs(part.whitened + want).max()) < 1e-8
        assert part.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
        assert (part.deviation == ((n * x - sums) ** 2).sum(1)).all()


def test_whitening_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    got = whitening.whiten(spark.createDataFrame([(1, [1e30, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0])], schema)).collect()
    assert [(r.component, r.deviation) for r in got] == [(1, None)] * 3


def ranking(docs, items, most=20):
    """Each score by the formula, document by document."""
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
                          re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", text or "")]
    bags = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    total, held = sum(sum(b.values()) for _, b in bags), Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return Counter(out)
