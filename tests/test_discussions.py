"""Similarity joins, reply trees and ids against plain comparisons on made-up rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from socialtext.operators.identity import with_doc_id
from socialtext.operators.reply_trees import reply_trees


def made_up_documents(pick, side, n):
    words = [f"w{k}" for k in range(60)]
    docs = [(f"{side}{k}", pick.choices(words, [1 / (j + 1) for j in range(60)], k=pick.randrange(12))) for k in range(n)]
    return docs + [(f"{side}{k}copy", tokens) for k, (_, tokens) in enumerate(docs[:20])] + [(f"{side}-same{k}", ["w0", "w1"]) for k in range(5)]


def expected_trees(parents):
    """By walking up from each comment."""
    depth, below = {}, Counter()
    for one in parents:
        seen, at = [], one
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at][3:] if parents[at] and parents[at].startswith("t1_") else parents[at]
        below.update(x for x in seen if x != one)
        depth[one] = len(seen) if at and at.startswith("t3_") else None
    replies = Counter(p[3:] for one, p in parents.items() if p and p.startswith("t1_") and p[3:] != one)
    return {(one, depth[one], replies[one], below[one]) for one in parents}


def test_reply_trees_match_a_walk(spark):
    """A made-up forest with absent and null parents, and circles with trees on them."""
    pick = random.Random(8)
    parents = {f"c{k}": pick.choice(["t3_s", f"t1_c{pick.randrange(k + 1)}", f"t1_c{pick.randrange(k + 1)}"]) for k in range(300)}
    parents |= {"gone": "t1_absent", "under": "t1_gone", "odd": "other", "null": None, "self": "t1_self", "fan": "t1_self"}
    parents |= {f"r{k}": f"t1_r{(k + 1) % 7}" for k in range(7)} | {f"tail{k}": f"t1_tail{k - 1}" if k else "t1_r3" for k in range(30)}
    got = reply_trees(spark.createDataFrame(list(parents.items()), "id string, parent_id string")).collect()
    assert len(got) == len(parents) and {tuple(r) for r in got} == expected_trees(parents)


def test_a_chain_of_ten_thousand_replies(spark):
    chain = spark.range(10_000).select(F.col("id").cast("string"), F.when(F.col("id") == 0, "t3_s").otherwise(
        F.concat(F.lit("t1_"), (F.col("id") - 1).cast("string"))).alias("parent_id"))
    assert reply_trees(chain).where("depth = id + 1 and n_descendants = 9999 - id").count() == 10_000
    assert reply_trees(chain.limit(0)).collect() == []


def test_ids_only_depend_on_the_text_and_its_occurrence(spark):
    rows = [("x", "same", k) for k in range(500)] + [("x", None, 1), (None, "x", 1), ("", "x", 1), ("x", "", 1), ("same", "x", 2), ("x", "Same", 1)]
    docs = spark.createDataFrame(rows, "platform string, text string, other int")
    ids = lambda df: {(r.platform, r.text, r.occurrence): r.doc_id for r in with_doc_id(df, ["platform", "text"]).collect()}
    want = ids(docs.repartition(7))
    assert len(want) == len(set(want.values())) == len(rows) and {n for p, t, n in want if t == "same"} == set(range(1, 501))
    assert ids(docs.coalesce(1)) == want and ids(docs.where("other < 100")).items() <= want.items()
