"""Spelling groups against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from socialtext.llm import spelling
from socialtext.llm.edit_distance import within
from socialtext.llm.spelling import near_words, spelling_groups

SCHEMA = "doc_id long, text string, word string, n long"


def expected(texts, least_chars, least_uses, times):
    """By comparing every two words."""
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c < "a" else c for c in w) for w in runs)
    counts = {w: n for w, n in counts.items() if n >= least_uses and len(w) >= least_chars}
    near = {w: sorted((-counts[x], x) for x in counts if x != w and within(x, w, 1)) for w in counts}
    form = {w: x[0][1] for w, x in near.items() if x and -x[0][0] >= times * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("list_words,common_share", [(5_000, 1e-5), (5_000, 0.01), (3, 0.003)])
def test_groups_match_all_pairs(spark, monkeypatch, list_words, common_share):
    """Made-up words of few syllables with misspellings, so that grams and lists are crowded; odd texts; clashing columns."""
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling, "COMMON_SHARE", common_share)
    pick, said = random.Random(5), []
    for _ in range(120):
        word = "".join(pick.choice(["tion", "re", "an", "É", "éa", "Th", "ing"]) for _ in range(pick.randrange(2, 6)))
        for uses in (150, 12, 1):
            said += [word] * pick.choice([uses, 2])
            at = pick.randrange(len(word) + 1)
            word = word[:at] + pick.choice(["", "x", "ÿ"]) + word[at + pick.randrange(2):]
    long = "ab" * 70
    said += [long, long[1:], long[:99], long[:100], long[:101], "×÷ß", "x" * 5_000] * 2
    said += ["harbours"] * 300 + ["harbour"] * 20 + ["harbou"] * 2
    pick.shuffle(said)
    texts = [" ".join(said[k::40]) for k in range(40)] + [None, "", "12 — 日本 \ud800".encode("utf-8", "replace").decode()]
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], SCHEMA)
    got = [tuple(r) for r in spelling_groups(docs, least_chars=4).collect()]
    want = expected(texts, 4, 2, 10)
    assert len(got) == len(want) and set(got) == want
    assert sum(x[1] is not None for x in want) > 20 and any(x[1] not in (None, x[2]) for x in want)


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_groups(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect() == []


def test_each_pair_once(spark):
    words = spark.createDataFrame([("abc", 1), ("abcd", 2), ("abd", 3), ("xyz", 4)], "word string, n long")
    got = {(r.a, r.a_n, r.b, r.b_n) for r in near_words(words).collect()}
    assert got == {("abc", 1, "abcd", 2), ("abc", 1, "abd", 3), ("abcd", 2, "abd", 3)}
