"""TF-IDF similarity against a brute-force computation, and hash buckets."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from socialtext.operators import keywords as kw
from socialtext.operators import tfidf
from socialtext.plans.terms import hashed_counts
from socialtext.operators.words import vocabulary_overlap


def murmur3_bucket(term: str, buckets: int = 1 << 18, seed: int = 42) -> int:
    data = term.encode("utf-8")
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n, r = len(data), len(data) % 4

    def mix(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF
    for i in range(0, n - r, 4):
        h ^= mix(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    if r:
        h ^= mix(int.from_bytes(data[n - r:], "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    if h >= 1 << 31:
        h -= 1 << 32
    return h % buckets


def test_hash_buckets(spark):
    words = ["a", "ab", "abc", "abcd", "hello", "café", "\U0001f37f", "longer-token!"]
    docs = spark.createDataFrame([("d", words + ["a"])], "doc_ref string, tokens array<string>")
    got = {(r.term, r.tf) for r in hashed_counts(docs).collect()}
    expected = Counter(murmur3_bucket(w) for w in words + ["a"])
    assert got == set(expected.items())


def brute_similarity(posts, comments):
    """posts: {id: tokens}; comments: {(g, id): tokens}; all communities in comments."""
    out = {}
    for g in {g for g, _ in comments}:
        docs = {("p", k): v for k, v in posts.items()}
        docs.update({("c", c): v for (gg, c), v in comments.items() if gg == g})
        n = len(docs)
        df = Counter(t for v in docs.values() for t in set(v))
        w = {d: {t: c * math.log((n + 1) / (df[t] + 1)) for t, c in Counter(v).items()}
             for d, v in docs.items()}
        norm = {d: math.sqrt(sum(x * x for x in v.values())) for d, v in w.items()}
        for (kp, p) in [d for d in docs if d[0] == "p"]:
            for (kc, c) in [d for d in docs if d[0] == "c"]:
                dot = sum(x * w[(kc, c)].get(t, 0.0) for t, x in w[(kp, p)].items())
                if dot > 0:
                    out[(g, p, c)] = dot / (norm[(kp, p)] * norm[(kc, c)])
    return out


def test_cosine_matches_brute_force(spark):
    # Made-up corpora: a term in every post, repeats, identical posts, and a
    # community whose only comment has no tokens.
    posts = {"p1": ["fog", "lantern", "fog"], "p2": ["fog", "sequel"], "p3": ["fog", "x"],
             "p4": ["fog", "lantern", "fog"], "p5": ["fog"]}
    comments = {("g1", "c1"): ["fog", "lantern"], ("g1", "c2"): ["plot", "plot"],
                ("g2", "c3"): ["fog", "sequel", "sequel"], ("g3", "c4"): []}
    post_df = spark.createDataFrame([(k, "Twitter", v) for k, v in posts.items()],
                                    "doc_ref string, platform string, tokens array<string>")
    com_df = spark.createDataFrame([(g, c, v) for (g, c), v in comments.items()],
                                   "community string, doc_ref string, tokens array<string>")
    corpus = tfidf.CommunityCorpus.build(post_df, com_df, com_df.select("community"))
    got = {(r.community, r.post_id, r.comment_id): r.similarity
           for r in tfidf.cosine_pairs(corpus).collect()}
    expected = brute_similarity(posts, comments)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)
    summary = {(r.community, r.side, r.doc_ref): r for r in tfidf.similarity_summary(corpus).collect()}
    # p5 holds only "fog", a term of every post and every g2 comment: zero vector in g2.
    assert ("g2", "post", "p5") not in summary
    assert ("g1", "post", "p5") in summary
    row = summary[("g1", "post", "p2")]
    sims = [expected.get(("g1", "p2", c), 0.0) for c in ("c1", "c2")]
    assert row.n_pairs == 2 and math.isclose(row.mean, sum(sims) / 2, abs_tol=1e-12)


def test_weights_cover_every_community(spark):
    post_df = spark.createDataFrame([("p1", "Twitter", ["a", "b"])],
                                    "doc_ref string, platform string, tokens array<string>")
    com_df = spark.createDataFrame([("g1", "c1", ["a"])],
                                   "community string, doc_ref string, tokens array<string>")
    comms = spark.createDataFrame([("g1",), ("g2",)], "community string")
    corpus = tfidf.CommunityCorpus.build(post_df, com_df, comms)
    w = {(r.community, r.doc_ref, r.term): r.weight
         for r in tfidf.community_weights(corpus).collect()}
    assert math.isclose(w[("g2", "p1", "a")], math.log(2 / 2))
    assert math.isclose(w[("g1", "p1", "b")], math.log(3 / 2))
    assert math.isclose(w[("g1", "c1", "a")], math.log(3 / 3))
    assert ("g2", "c1", "a") not in w


def test_near_universal_term_keeps_precision(spark):
    # 170,000 made-up posts hold one term, and one post does not: equal documents stay equal.
    posts = spark.range(170_000).select(
        F.format_string("p%d", "id").alias("doc_ref"), F.lit("Twitter").alias("platform"),
        F.when(F.col("id") == 0, F.array(F.lit("rare"))).otherwise(F.array(F.lit("fog"))).alias("tokens"))
    comments = spark.createDataFrame([("g", "c1", ["fog"]), ("g", "c2", ["other"])],
                                     "community string, doc_ref string, tokens array<string>")
    corpus = tfidf.CommunityCorpus.build(posts, comments, comments.select("community"))
    low, high, n = tfidf.cosine_pairs(corpus).agg(F.min("similarity"), F.max("similarity"), F.count("*")).first()
    assert n == 169_999 and abs(low - 1) < 1e-6 and abs(high - 1) < 1e-6


def test_keyword_sums_match_top_terms_of_all_weights(spark):
    # Made-up posts whose top term the comments of some communities share.
    pick = random.Random(3)
    say = lambda n: [pick.choice("abcdefghij") for _ in range(n)]
    posts = spark.createDataFrame([(f"p{k}", "Twitter", say(pick.randrange(6))) for k in range(200)],
                                  "doc_ref string, platform string, tokens array<string>")
    comments = spark.createDataFrame([(f"g{k % 4}", f"c{k}", say(k % 5)) for k in range(22)],
                                     "community string, doc_ref string, tokens array<string>")
    groups = spark.createDataFrame([(f"g{k}",) for k in range(6)], "community string")
    corpus = tfidf.CommunityCorpus.build(posts, comments, groups)
    rows = lambda df: {(r.community, r.platform, r.term): round(r.weight, 9) for r in df.collect()}
    want = rows(kw.keyword_weights(kw.top_terms(tfidf.community_weights(corpus))))
    assert rows(kw.keyword_sums(corpus)) == want and len(want) > 30


def test_similar_pairs_are_not_shuffled(spark):
    # Made-up documents; only blocks of them may be moved, not the pairs that share a word.
    posts = spark.createDataFrame([("p1", "Twitter", ["fog", "lantern"]), ("p2", "Twitter", ["sequel"])],
                                  "doc_ref string, platform string, tokens array<string>")
    comments = spark.createDataFrame([("g", "c1", ["fog", "plot"]), ("h", "c2", ["sequel", "fog"])],
                                     "community string, doc_ref string, tokens array<string>")
    corpus = tfidf.CommunityCorpus.build(posts, comments, comments.select("community"))
    pairs = tfidf.cosine_pairs(corpus)
    assert {(r.community, r.post_id, r.comment_id) for r in pairs.collect()} == {("g", "p1", "c1"), ("h", "p1", "c2"), ("h", "p2", "c2")}
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_closer_community_is_found_without_shuffling_pairs(spark):
    # Made-up documents: the first post says what g's comment says, and shares one word with h's.
    posts = spark.createDataFrame([("p1", "Twitter", ["fog", "lantern"]), ("p2", "Twitter", ["sequel"])],
                                  "doc_ref string, platform string, tokens array<string>")
    comments = spark.createDataFrame([("g", "c1", ["fog", "lantern"]), ("h", "c2", ["fog", "plot"])],
                                     "community string, doc_ref string, tokens array<string>")
    corpus = tfidf.CommunityCorpus.build(posts, comments, comments.select("community"))
    closer = tfidf.closer_communities(tfidf.paired_communities(corpus))
    (row,) = closer.collect()
    assert (row.community_a, row.community_b, row.post_id, row.closer) == ("g", "h", "p1", "g")
    assert math.isclose(row.similarity_a, 1) and 0 < row.similarity_b < 1
    assert "Exchange" not in closer._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_overlap_counts_words_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("c", "reddit", "a", 2), ("c", "reddit", "b", 1), (None, "Twitter", "a", 5)]
    schema = "community string, platform string, word string, count long"
    found = vocabulary_overlap(spark.createDataFrame(rows, schema).mapInPandas(seen, schema)).collect()
    assert [(r.n_comment_words, r.n_post_words, r.n_shared_words) for r in found] == [(2, 1, 1)] and read.value == 3
