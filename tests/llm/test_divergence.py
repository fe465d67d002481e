"""Distances between sources against a count of all terms."""

import random
import re
from collections import Counter

import pytest

from socialtext.llm import divergence as d

SCHEMA = "lang string, source string, text string, term string, documents int"


def expected(docs, top):
    docs = [[x or "" for x in row[:3]] for row in docs]
    terms = lambda text: ["".join(c.lower() if c < "a" else c for c in t)
                          for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    rows = set()
    for lang in {x[0] for x in docs}:
        own = [(source, Counter(terms(text))) for x, source, text in docs if x == lang]
        holders = Counter(t for _, counts in own for t in counts)
        kept = sorted(t for t, n in holders.items() if n >= 3)
        uses = {s: Counter() for s, _ in own}
        for s, counts in own:
            uses[s].update({t: n for t, n in counts.items() if holders[t] >= 3})
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts.values()) + len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in uses.items()}, share(sum(uses.values(), Counter()))
        gap = lambda a, b: (a - b) * (a - b) // b
        for s in uses:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in uses if o != s]
            above = [(-gap(p[s][t], q[t]), t.encode()) for t in kept if uses[s][t] and p[s][t] > q[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(above)[:top]):
                rows |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("sources,held", [(1_000, 200_000), (2, 5)])
def test_matches_a_count_of_all_terms(spark, monkeypatch, sources, held):
    """Made-up texts in several scripts; null languages, sources and texts; repeated rows; clashing columns."""
    monkeypatch.setattr(d, "SOURCES", sources)
    monkeypatch.setattr(d, "HELD_COUNTS", held)
    pick = random.Random(2)
    words = ["".join(pick.choice(["ab", "Straße", "É", "日本", "X", "é\u0085", "tion"]) for _ in range(pick.randrange(1, 6))) for _ in range(150)]
    docs = [(pick.choice(["en", "de", None]), pick.choice(["b", "a", None, "é", "z"]),
             pick.choice([" ", "1", "_\n"]).join(pick.choices(words, range(150), k=pick.randrange(40)))) for _ in range(150)]
    docs += [docs[3]] * 4 + [("en", "quiet", None), ("xx", "p", "rare"), ("xx", "q", ""), ("yy", "only", "w " * 9_000)]
    df = spark.createDataFrame([(*x, "x", 0) for x in docs], SCHEMA)
    got = [tuple(r) for r in d.divergence(df, top=20).collect()]
    want = expected(docs, 20)
    assert len(got) == len(want) and set(got) == want
    assert {("xx", "p", "pair", "q", 0, 1), ("xx", "q", "pair", "p", 0, 1)} <= want


def test_levels_leave_out_rare_beginnings(spark):
    docs = spark.createDataFrame([("en", "a", f"common rare{'abcdefgh'[k]}") for k in range(8)], "lang string, source string, text string")
    bits = d._beginnings_left(docs, None, 0, 4, 3)
    left = d._Left("en", bits)
    assert left[b"comm"] and left[b"rare"] and not left[b"othe"] and not d._Left("de", bits)[b"comm"]
    left = d._Left("en", d._beginnings_left(docs, bits, 4, 8, 3))
    assert left[b"common"] and not left[b"rarea"]


def test_large_counts_stay_exact():
    n, total = 3 * 10**12, 7 * 10**12
    assert d._shares(d.np.array([n]), d.np.array([total]))[0] == 1 + 10**9 * (n + 1) // total


def test_no_documents(spark):
    assert d.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
