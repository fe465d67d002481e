"""Repeated lines against a comparison of all pairs."""

import random

import pytest

from socialtext.llm import line_dedup
from socialtext.llm.edit_distance import within
from socialtext.llm.line_dedup import line_classes, without_repeats


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(line, edits, pick):
    line = list(line)
    for _ in range(edits):
        at = pick.randrange(len(line) + 1)
        line[at:at + pick.randrange(2)] = pick.choice(["", "x", "é"])
    return "".join(line)


def test_within_matches_the_full_table():
    pick = random.Random(6)
    for _ in range(4_000):
        a = "".join(pick.choice("abé") for _ in range(pick.randrange(16)))
        b, most = changed(a, pick.randrange(6), pick), pick.randrange(5)
        assert within(a, b, most) == (distance(a, b) <= most)


@pytest.mark.parametrize("edits,block", [(1, 500), (2, 500), (2, 2), (4, 500)])
def test_classes_match_all_pairs(spark, monkeypatch, edits, block):
    """Made-up lines in chains of small changes, short lines, and one very common line."""
    monkeypatch.setattr(line_dedup, "BLOCK", block)
    pick, lines = random.Random(edits), ["", " ", "short", "shor", "a" * 20, "a" * 21, "b" * 3_000]
    for _ in range(14):
        line = "".join(pick.choice("abcd ") for _ in range(pick.randrange(16, 70))).strip()
        for _ in range(6):
            lines.append(line)
            line = changed(line, pick.randrange(edits + 2), pick).strip()
    lines += [lines[10]] * 60
    pick.shuffle(lines)
    docs = [(k, "\n".join(lines[k * 9:k * 9 + 9])) for k in range(len(lines) // 9 + 1)] + [(900, None), (901, "")]
    said = {(k, n): line.strip() for k, t in docs if t for n, line in enumerate(t.split("\n")) if line.strip()}
    label, changing = {line: line for line in said.values()}, True
    while changing:
        changing = False
        for a in label:
            for b in label:
                if min(len(a), len(b)) >= 20 and label[b] < label[a] and distance(a, b) <= edits:
                    label[a], changing = label[b], True
    got = line_classes(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string"), edits).collect()
    assert {(r.doc_id, r.line_no) for r in got} == said.keys() and len(got) == len(said)
    groups = lambda name: {frozenset(k for k in said if name[k] == v) for v in set(name.values())}
    want = groups({k: label[line] for k, line in said.items()})
    assert groups({(r.doc_id, r.line_no): r.class_id for r in got}) == want
    assert {(r.doc_id, r.line_no) for r in got if r.first} == {min(g) for g in want}
    assert all(r.class_lines == next(len(g) for g in want if (r.doc_id, r.line_no) in g) for r in got)


def test_texts_without_repeats(spark):
    """Null and repeated ids, null texts."""
    rows = [(2, "one line of some length\nother"), (1, "other\nkeep\nother"), (None, "one line of some lenght"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = without_repeats(docs, line_classes(docs)).collect()
    assert {r.doc_id: r.text for r in got} == {2: "one line of some length", 1: "other\nkeep", None: "", 3: ""}
    assert line_classes(docs.limit(0)).count() == 0
