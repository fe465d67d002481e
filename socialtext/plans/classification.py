"""Whether the words of a document tell its platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.operators.platform_words import held_out_odds
from socialtext.operators.sizing import materialize
from socialtext.plans.embedding_inputs import EMBEDDING_TRAINING_CORPUS_SQL, embedding_training_corpus

FOLDS = 5


def dealt_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The embedding corpus with ``is_post`` and a ``fold``; a post and the comment after it share theirs."""
    return materialize(embedding_training_corpus(spark, root).select(
        "doc_ref", "platform", (F.col("platform") != "reddit").alias("is_post"),
        (F.floor(F.col("position") / 2) % FOLDS).cast("int").alias("fold"), "tokens"))


def scored_corpus(docs: DataFrame) -> DataFrame:
    """``doc_ref``, ``platform``, ``fold``, ``is_post``, ``log_odds`` and ``post_probability`` of a dealt corpus."""
    return docs.drop("tokens").join(held_out_odds(docs, FOLDS), "doc_ref")


def tell_platforms_apart(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is a post, by its words, judged by a model that hasn't seen it."""
    return scored_corpus(dealt_corpus(spark, root)).select("doc_ref", "platform", "fold", "post_probability")


TELL_PLATFORMS_APART_SQL = "WITH docs AS (" + EMBEDDING_TRAINING_CORPUS_SQL + """),
dealt AS (SELECT doc_ref, platform, platform <> 'reddit' AS post, (position // 2 % 5)::INTEGER AS fold, tokens FROM docs),
folds AS (SELECT DISTINCT fold AS f FROM dealt),
said AS (SELECT fold, post, unnest(tokens) AS word FROM dealt),
seen AS (SELECT f, word, count(*) FILTER (post) AS p, count(*) FILTER (NOT post) AS c FROM said JOIN folds ON fold <> f GROUP BY ALL),
total AS (SELECT f, sum(p) AS p, sum(c) AS c, count(*) AS v FROM seen GROUP BY f),
weight AS (SELECT f, word, ln((s.p + 1) / (t.p + v)) - ln((s.c + 1) / (t.c + v)) AS w FROM seen s JOIN total t USING (f)),
prior AS (SELECT f, ln((count(*) FILTER (fold <> f AND post) + 1) / (count(*) FILTER (fold <> f AND NOT post) + 1)) AS w
          FROM dealt CROSS JOIN folds GROUP BY f),
spoken AS (SELECT doc_ref, sum(w) AS w FROM (SELECT doc_ref, fold AS f, unnest(tokens) AS word FROM dealt) JOIN weight USING (f, word)
           GROUP BY doc_ref)
SELECT doc_ref, platform, fold, 1 / (1 + exp(-(p.w + coalesce(s.w, 0)))) AS post_probability
FROM dealt JOIN prior p ON f = fold LEFT JOIN spoken s USING (doc_ref)"""
