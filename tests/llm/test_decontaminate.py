"""Benchmark leaks against a brute-force comparison of shingle sets."""

import random
import re

import pytest

from socialtext.llm.decontaminate import leaked_items


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def made_up_rows():
    """Made-up items and documents that hold whole, damaged and partial copies of them."""
    pick = random.Random(8)
    say = lambda n: [f"v{pick.randrange(3000)}" for _ in range(n)]
    items = [say(n) for n in (4, 5, 6, 9, 14, 31, 32, 60, 200) for _ in range(3)]
    docs = [None, "", "v1", " ".join(say(30_000))]
    for item in items:
        for change in (0, 1, 3):
            part = list(item)
            for _ in range(change):
                part[pick.randrange(len(part))] = "changed"
            docs.append(" ".join(say(pick.randrange(300)) + part + say(pick.randrange(50))))
        docs.append(", ".join(item).upper() + ".")
        cut = int(len(item) * pick.choice([0.7, 0.8, 0.85, 0.9]))
        docs.append(" ".join(item[:cut]))
    return (list(enumerate(docs)) + [(None, docs[9]), (9, docs[9])],
            [(k, " ".join(t)) for k, t in enumerate(items)] + [(99, None), (98, ""), (None, " ".join(items[7]))])


def test_leaks_match_brute_force(spark):
    docs, items = made_up_rows()
    want = {(d, i): (len(a & b), len(b)) for d, t in docs for i, u in items
            for a, b in [(shingles(t), shingles(u))] if b and len(a & b) >= 0.8 * len(b)}
    got = leaked_items(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item long"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(want) > 60
    assert {(r.doc_id, r.item_id): (r.shared_shingles, r.item_shingles) for r in got} == want
    assert len(got) == len(want)


@pytest.mark.parametrize("docs,items", [([], [(1, "a b c d e f")]), ([(1, "a b c d e f")], [])])
def test_empty_tables(spark, docs, items):
    assert leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).count() == 0
