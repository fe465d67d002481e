"""Mixes of sources: quotas, disjoint draws and round trips."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from socialtext.llm import mixing
from socialtext.llm.mixing import _part, _permuted, lined_up, mixed, mixed_texts, mixture, sources, targets

SCHEMA = "doc_id long, text string, source string, size string, name string, shard int"


@pytest.fixture
def docs(spark):
    """Made-up texts: one large source, a tiny one, one of a single long text, nulls, empty texts and repeated rows."""
    rows = [(k, " ".join(f"w{k}_{n}" for n in range(k % 90)), "big") for k in range(400)]
    rows += [(1_000 + k, f" one\ttwo\n{k} ", None if k % 3 else "") for k in range(40)]
    rows += [(2_000, "x " * 30_000, "long"), (2_001, None, "long"), (2_002, "", "none"), (2_003, "three small words", "tiny"), (None, "a b c", "big")]
    return spark.createDataFrame([(*x, "x", "y", 0) for x in rows + rows[50:60]], SCHEMA)


def test_targets_share_what_is_too_much_by_weight():
    assert targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert targets([10, 1_000], [3, 1], 1.5, 2) == [20, 1_495]
    assert targets([], [], 1.5, 2) == [] and targets([0, 0], [1, 2], 1.5, 2) == [0, 0] and targets([5], [0], 1, 2) == [0]
    assert targets([4, 4], [1, 1], 3, 2) == [8, 8]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1_000, 4_097])
def test_permutations_hit_every_place_once(size):
    assert sorted(_permuted(np.arange(size), size, 3).tolist()) == list(range(size))


def test_the_tree_deals_every_draw_once():
    draws = np.array([1_000, 3, 0, 77])
    parts = [_part(draws, 13, shard) for shard in range(13)]
    for k, n in enumerate(draws):
        assert [x for first, size in parts for x in range(first[k], first[k] + size[k])] == list(range(n))
    assert {int(size.sum()) for _, size in parts} == {83, 84} or {int(size.sum()) for _, size in parts} == {83}


def test_each_source_comes_near_its_target(docs):
    rows = mixture(docs, (3, 1, 2), 1.5, 2).collect()
    assert len(rows) == docs.count() and sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixture(
        docs.repartition(7), (3, 1, 2), 1.5, 2).collect()), key=repr)
    groups = defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        groups[row.source_size, row.target].append(row)
    for (size, target), same in groups.items():
        assert sum(r.size for r in same) == size and abs(sum(r.taken for r in same) - target) <= max(1, 0.02 * size)
    assert sum(t for _, t in groups) == pytest.approx(1.5 * sum(s for s, _ in groups))


def test_texts_of_the_mix_are_the_documents_words(docs, monkeypatch):
    """Taking everything exactly twice returns every word twice, in shuffled shards of whole blocks."""
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 50)
    line = lined_up(docs)
    pieces = mixed(line, sources(line, (1,), 2, 2))
    rows = mixed_texts(docs, pieces).collect()
    words = lambda texts: Counter(w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert words(r.text for r in rows) == {w: 2 * n for w, n in words(r.text for r in docs.collect()).items()}
    shards = Counter(r.shard for r in rows)
    assert len(shards) > 5 and {r.doc_id for r in rows if r.shard == 0} != {r.doc_id for r in rows if r.shard == 1}


def test_no_documents(spark):
    assert mixture(spark.createDataFrame([], SCHEMA), (3, 1, 2), 1.5, 2).collect() == []
    assert mixture(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA), (1,), 1.5, 2).first().taken == 0
