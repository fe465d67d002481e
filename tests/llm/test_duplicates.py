"""Exact and near duplicates against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from socialtext.llm import simhash_dedup as simhash
from socialtext.llm.components import components
from socialtext.llm.exact_dedup import exact_duplicates, without_copies
from socialtext.llm.simhash_dedup import simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows, schema=SCHEMA):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return write


def odd_rows():
    """Made-up texts: copies, white-space variants, null, empty and long ones."""
    pick = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "a", "a ", " a", "one two", "one  two\x0b", "onetwo", "ONE two", " a",
             "long " * 30_000, "long " * 30_000 + "end"]
    for _ in range(40):
        base = [pick.choice(words) for _ in range(pick.choice([3, 60, 400]))]
        texts += [" ".join(base)] * pick.choice([1, 2, 5])
        for _ in range(3):
            base[pick.randrange(len(base))] = pick.choice(words)
            texts.append(" ".join(base))
    return [(k * 7 % 1009, t, None, "s", 0) for k, t in enumerate(texts)]


def test_exact_duplicates_match_brute_force(spark, folder):
    rows = odd_rows()
    groups = {}
    for k, t, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, k in g}
    got = exact_duplicates(spark, folder(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_copies_leave_with_all_columns(spark):
    rows = [(3, "a b", "x"), (2, "ab", "y"), (5, "c", None), (None, None, "z"), (7, "", "z"), (5, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(map(str, [
        docs.where("doc_id = 3").first(), docs.where("doc_id = 7").first(),
        docs.where("doc_id = 5").first()]))
    assert without_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text, k):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + k]).encode(), seed=42).intdigest()
              for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups_match_brute_force(spark, folder):
    rows = odd_rows()
    prints = {k: plain_fingerprint(t, 3) for k, t, *_ in rows}
    label = plain_components(prints, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark, folder(rows)).collect()}
    assert got == {k: (f"{prints[k]:016x}", label[k]) for k in prints}


@pytest.mark.parametrize("distance,block", [(1, 2000), (3, 2000), (3, 3), (6, 5)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, block):
    """Chains of fingerprints a few bits apart, also with tiny blocks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    pick, prints = random.Random(distance), []
    for _ in range(12):
        one = pick.getrandbits(64)
        for _ in range(12):
            prints.append(one)
            for _ in range(pick.randrange(1, distance + 3)):
                one ^= 1 << pick.randrange(64)
    prints = {k: p for k, p in enumerate(dict.fromkeys(prints))}
    signed = np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    links = simhash.linked(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    assert all((a ^ b & (1 << 64) - 1).bit_count() <= distance or
               bin((a ^ b) & (1 << 64) - 1).count("1") <= distance for a, b in links.collect())
    root = {r.node: r.root for r in components(links).collect()}
    want = plain_components(prints, distance)
    groups = lambda label: {frozenset(k for k in prints if label[k] == v) for v in label.values()}
    assert groups({k: root.get(s, s) for k, s in enumerate(signed)}) == groups(want)


def test_simhash_of_an_empty_table(spark, folder):
    assert simhash_groups(spark, folder([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901), (5, 5), (None, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {k: 0 for k in range(301)} | {900: 900, 901: 900}
