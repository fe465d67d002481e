"""Packing: an exact round trip through the tokenizer, and little padding."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from socialtext.llm.cutting_stock import plan
from socialtext.llm.packing import packed, packed_documents
from socialtext.llm.tokens import encoder, vocabulary_file


def check(rows, texts, length):
    """Pieces cover each document's ids once, and sequences have no holes."""
    plain = Tokenizer.from_file(vocabulary_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = plain.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, n in sorted(placed):
            assert offset == end
            end += n
        assert end <= length
    return len(sequences)


def test_documents_round_trip(spark, sf01):
    rows = packed_documents(spark, sf01).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    used = check(rows, texts, 2048)
    assert sum(r.length for r in rows) >= 0.97 * 2048 * used


def test_odd_texts(spark):
    """Made-up texts: null, empty, one very long, white space, the vocabulary's own marker, copies."""
    texts = dict(enumerate([None, "", "a", "word " * 30_000, " " * 60_000, "\n\n x", "a<|endoftext|> b", *["copy me"] * 50]))
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id int, text string, size int")
    check(packed(docs.repartition(5), vocabulary_file(), 64, 4).collect(), texts, 64)
    assert packed(docs.limit(0), vocabulary_file()).count() == 0


def test_encoder_equals_the_tokenizer(spark, sf01):
    plain, fast = Tokenizer.from_file(vocabulary_file()), encoder(vocabulary_file())
    texts = [r.text for r in spark.read.parquet(f"{sf01}/pages.parquet").selectExpr("html as text").limit(60).collect()]
    for text in [*texts, "I'm don'T\t\tx  y 　z", "\x00\x7f́é 12³"]:
        assert fast(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_meets_demand_near_the_bound():
    demand = {3: 700, 7: 411, 11: 90, 20: 333, 31: 5}
    found, made = plan(demand, 31), defaultdict(int)
    for times, pattern in found:
        assert sum(s * n for s, n in pattern.items()) <= 31
        for s, n in pattern.items():
            made[s] += times * n
    assert made == demand
    assert sum(t for t, _ in found) <= 1.03 * sum(s * n for s, n in demand.items()) / 31 + 5
    assert plan({}, 31) == []


def test_ids_stay_exact_beside_a_null(spark):
    big = 1_152_921_504_606_846_977
    docs = spark.createDataFrame([(big, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in packed(docs, vocabulary_file()).collect()) == [0, 0, big]
