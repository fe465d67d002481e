"""Cross-parsing against a plain longest-match search, and held-out accuracy."""

import random

from pyspark.sql import functions as F

from socialtext.llm import language
from socialtext.llm.language import Parser, document_languages, learned, predicted, sampled, symbols


def plain_phrases(text, reference):
    count = 0
    for k in range(0, len(text), language.BLOCK):
        block = text[k:k + language.BLOCK]
        while block:
            n = 1
            while n < len(block) and block[:n + 1] in reference:
                n += 1
            block, count = block[n:], count + 1
    return count


def test_phrases_match_plain_search():
    pick = random.Random(3)
    say = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    sample = (("aa", say("abc ", 300)), ("bb", say("bcdé ", 200)), ("cc", "x"))
    parser = Parser(sample)
    texts = [symbols(say("abcdéxz ", n)) for n in (1, 2, 30, 255, 256, 257, 900)] + [b"", b" ", b"zzz"]
    want = [[plain_phrases(t, symbols(ref)) for _, ref in sample] for t in texts]
    assert parser.phrases(texts).tolist() == want


def test_held_out_accuracy(spark, sf01):
    rows = (document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id")
            .where("held_out and lang is not null and lang_pred != 'und'").select("lang", "lang_pred").collect())
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_odd_texts(spark):
    """Made-up texts without letters, very long and repeated, and labels with gaps."""
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de"),
                                      ("der hund", None), ("the cat and the dog", "en")], "text string, lang string")
    sample = sampled(labelled)
    assert set(sample) == {"en", "fr"}
    assert sample["en"].strip() == "the cat and the dog"
    docs = spark.createDataFrame([(None, 1), ("", 2), ("12 % ́", 3), ("the " * 50_000, 4), ("chien", 5), ("chien", 5)],
                                 "text string, lang int")
    got = docs.select("lang", predicted(F.col("text"), sample).alias("p")).collect()
    assert {(r.lang, r.p.lang) for r in got} == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "fr")}
    assert all(0 <= r.p.score <= 1 and (r.p.score == 0) == (r.lang < 4) for r in got)
    assert predicted_of_nothing(spark, docs) == {"und"}


def predicted_of_nothing(spark, docs):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    sample = learned(empty)
    assert empty.select(predicted(F.col("text"), sample)).count() == 0
    return {r.p.lang for r in docs.select(predicted(F.col("text"), sample).alias("p")).collect()}
