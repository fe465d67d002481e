"""Influence among authors, and telling platforms apart, against plain computations on made-up rows."""

import math
import random

import numpy as np
import pytest

from socialtext.operators.influence import author_influence
from socialtext.operators.platform_words import held_out_odds, roc_curve, telling_words


def solved(authors, replies):
    """The influences as the solution of their linear equations."""
    n, at = len(authors), {a: k for k, a in enumerate(authors)}
    counts = np.zeros((n, n))
    for one, to in replies:
        counts[at[to], at[one]] += 1
    written = counts.sum(axis=0)
    shares = np.where(written > 0, counts / np.maximum(written, 1), 1 / n)
    found = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    return {a: (int(counts[k].sum()), found[k]) for a, k in at.items()}


def agrees(rows, want):
    got = {r.author_id: (r.replies_received, r.influence) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[a][0] == n and math.isclose(got[a][1], x, rel_tol=1e-3) for a, (n, x) in want.items())
    assert math.isclose(sum(x for _, x in got.values()), 1)


@pytest.mark.parametrize("kind", ["crowd", "chain", "pairs", "silent"])
def test_influence_solves_its_equations(spark, kind):
    pick = random.Random(5)
    authors = [f"a{k}" for k in range(60)]
    replies = {"crowd": [(a, b) for a, b in (pick.choices(authors, range(60, 0, -1), k=2) for _ in range(400)) if a != b],
               "chain": list(zip(authors, authors[1:12])),
               # Two who only answer each other, and many who answer one of them.
               "pairs": [("a0", "a1"), ("a1", "a0")] + [(a, "a0") for a in authors[2:40]],
               "silent": []}[kind]
    got = author_influence(spark.createDataFrame([(a,) for a in authors], "author_id string"),
                           spark.createDataFrame(replies, "author_id string, to_author string"))
    agrees(got.collect(), solved(authors, replies))


def test_influence_of_nobody(spark):
    assert author_influence(spark.createDataFrame([], "author_id string"),
                            spark.createDataFrame([], "author_id string, to_author string")).collect() == []


def test_a_fold_is_judged_without_its_own_platforms(spark):
    """Made-up documents; turning one fold's platforms around changes nothing in it."""
    pick = random.Random(2)
    docs = [(f"d{k}", k // 2 % 5, k % 2 == 0, pick.choices(["tag", "link", "well", "sure"], [4, 3, 2, 1][::1 if k % 2 else -1], k=8))
            for k in range(200)] + [("odd", 0, True, ["unseen"]), ("empty", 1, False, [])]
    schema = "doc_ref string, fold int, is_post boolean, tokens array<string>"
    odds = lambda rows: {r.doc_ref: r.log_odds for r in held_out_odds(spark.createDataFrame(rows, schema), 5).collect()}
    got, turned = odds(docs), odds([(d, f, p != (f == 3), t) for d, f, p, t in docs])
    assert len(got) == len(docs)
    assert all(math.isclose(got[d], turned[d], abs_tol=1e-9) for d, fold, *_ in docs if fold == 3)
    posts, comments = ([got[d] for d, _, p, _ in docs if p == side] for side in (True, False))
    area = sum((a > b) + (a == b) / 2 for a in posts for b in comments) / len(posts) / len(comments)
    frame = spark.createDataFrame([(got[d], p) for d, _, p, _ in docs], "log_odds double, is_post boolean")
    last = roc_curve(frame).orderBy("log_odds").first()
    assert area > 0.8 and math.isclose(last.area, area, abs_tol=0.01) and last.posts == last.comments == 1
    words = {r.word: r.is_post for r in telling_words(spark.createDataFrame(docs, schema)).collect()}
    assert words["sure"] and not words["tag"]
