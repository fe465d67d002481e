"""Paragraph vectors separate the platforms; word vectors follow co-occurrence."""

import random
from collections import Counter

import numpy as np
import pytest
from socialtext.operators.word_vectors import neighbours, word_vectors
from socialtext.plans.vectors import clean_tagged_posts


def _cos(a, b):
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_word_vectors_are_the_factors_of_the_attraction_table(spark):
    """Made-up texts about two subjects; a lone word has no neighbours."""
    pick = random.Random(4)
    subjects = [[f"{name}{k}" for k in range(8)] for name in "ab"]
    docs = [(pick.choices(pick.choice(subjects), k=9),) for _ in range(60)] + [(["lone"],), ([],)]
    df = spark.createDataFrame(docs, "tokens array<string>")
    pairs = Counter((x, y) for (t,) in docs for k, x in enumerate(t) for y in t[max(0, k - 2):k] + t[k + 1:k + 3])
    assert {(r.word, r.near): r.n for r in neighbours(df, 2).collect()} == pairs
    words, total = sorted({t for d, in docs for t in d}), sum(pairs.values())
    uses = Counter()
    for (x, _), n in pairs.items():
        uses[x] += n
    table = np.array([[max(0, np.log(pairs[x, y] * total / uses[x] / uses[y])) if pairs[x, y] else 0 for y in words] for x in words])
    got = {r.word: r.vector for r in word_vectors(df, size=17, window=2, rounds=3).collect()}
    vectors = np.array([got[w] for w in words])
    values, axes = np.linalg.eigh(table)
    assert np.allclose(vectors @ vectors.T, axes * np.abs(values) @ axes.T, atol=1e-6) and not any(got["lone"])
