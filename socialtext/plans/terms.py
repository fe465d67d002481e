"""TF-IDF jobs: weights, similarity, top terms, keywords and term counts."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialtext.operators import keywords as kw
from socialtext.operators import tfidf
from socialtext.plans.inputs import load_text_inputs
from socialtext.plans.shared_sql import (CLEAN_COMMENTS_CTE, COMMUNITY_WEIGHTS_CTE,
                                         CURRENT_COMMENTS_CTE, PARSED_POSTS_CTE,
                                         SIMILARITY_CTE, STOP_WORDS_CTE, with_ctes)

_WEIGHT_CTES = (STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE,
                COMMUNITY_WEIGHTS_CTE)

NUM_BUCKETS = 1 << 18


def community_tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights fitted separately for each community."""
    return tfidf.community_weights(load_text_inputs(spark, root).corpus())


COMMUNITY_TFIDF_WEIGHTS_SQL = with_ctes(*_WEIGHT_CTES, select="""
SELECT community, doc_ref, platform, term, tf, weight FROM weights""")


def cross_platform_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Every post with positive cosine similarity to one of a community's
    top comments."""
    return tfidf.cosine_pairs(load_text_inputs(spark, root).corpus())


CROSS_PLATFORM_SIMILARITY_SQL = with_ctes(*_WEIGHT_CTES, SIMILARITY_CTE, select="""
SELECT community, post_id, comment_id, similarity FROM similarity""")


def similarity_by_community_pair(spark: SparkSession, root: str) -> DataFrame:
    """For every two communities, which one's top comments each post is closer
    to; both are measured in one corpus, so their similarities compare."""
    return tfidf.closer_communities(tfidf.paired_communities(load_text_inputs(spark, root).corpus()))


# The weights of the text jobs, over the corpora of two communities each.
_PAIR_CTES = (STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE, """
communities AS (SELECT DISTINCT subreddit_name AS name FROM current_comments WHERE subreddit_name IS NOT NULL),
pairs AS (SELECT a.name AS a, b.name AS b FROM communities a JOIN communities b ON a.name < b.name),
top_comments AS (
  SELECT subreddit_name AS community, id AS comment_id FROM current_comments
  QUALIFY row_number() OVER (PARTITION BY subreddit_name ORDER BY score DESC, id) <= 25
),
kept AS (SELECT community, comment_id, tokens FROM clean_comments JOIN top_comments USING (community, comment_id)),
corpus AS (
  SELECT a, b, post_id AS ref, NULL AS side, tokens FROM post_docs CROSS JOIN pairs
  UNION ALL SELECT a, b, comment_id, community, tokens FROM kept JOIN pairs ON community IN (a, b)
),
size AS (SELECT a, b, count(*) AS n FROM corpus GROUP BY ALL),
tf AS (SELECT a, b, ref, side, term, count(*) AS tf FROM (SELECT * EXCLUDE tokens, unnest(tokens) AS term FROM corpus) GROUP BY ALL),
df AS (SELECT a, b, term, count(*) AS df FROM tf GROUP BY ALL),
w AS (SELECT a, b, ref, side, term, tf * ln((n + 1) / (df + 1)) AS w FROM tf JOIN df USING (a, b, term) JOIN size USING (a, b)),
norm AS (SELECT a, b, ref, sqrt(sum(w * w)) AS norm FROM w GROUP BY ALL),
dots AS (
  SELECT p.a, p.b, p.ref AS post_id, c.ref AS comment_id, c.side, sum(p.w * c.w) AS dot
  FROM w p JOIN w c USING (a, b, term) WHERE p.side IS NULL AND c.side IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT d.a, d.b, post_id, coalesce(max(least(dot / (p.norm * c.norm), 1.0)) FILTER (side = d.a), 0) AS sim_a,
         coalesce(max(least(dot / (p.norm * c.norm), 1.0)) FILTER (side = d.b), 0) AS sim_b
  FROM dots d JOIN norm p ON (p.a, p.b, p.ref) = (d.a, d.b, post_id) JOIN norm c ON (c.a, c.b, c.ref) = (d.a, d.b, comment_id)
  WHERE dot > 0 GROUP BY ALL
)""")

SIMILARITY_BY_COMMUNITY_PAIR_SQL = with_ctes(*_PAIR_CTES, select="""
SELECT a AS community_a, b AS community_b, post_id, sim_a AS similarity_a, sim_b AS similarity_b,
       CASE WHEN round(sim_a, 9) > round(sim_b, 9) THEN a WHEN round(sim_a, 9) < round(sim_b, 9) THEN b END AS closer
FROM best""")


def score_filtered_similarity(spark: SparkSession, root: str) -> DataFrame:
    """The similarity job on well-received comments: only those scoring above
    10 compete for a community's places."""
    return tfidf.cosine_pairs(load_text_inputs(spark, root).corpus(above=10))


SCORE_FILTERED_SIMILARITY_SQL = with_ctes(
    STOP_WORDS_CTE, """
current_comments AS (
  SELECT * FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) = 1)
  WHERE score > 10
)""", *_WEIGHT_CTES[2:], SIMILARITY_CTE, select="""
SELECT community, post_id, comment_id, similarity FROM similarity""")


def document_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each document's highest-weighted term in each community's fit."""
    return kw.top_terms(community_tfidf_weights(spark, root))


_TOP_TERMS_CTE = """
top_terms AS (
  SELECT community, doc_ref, platform, term, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY community, doc_ref
                                 ORDER BY round(weight, 9) DESC, term) AS rn
    FROM weights WHERE weight > 0) WHERE rn = 1
)"""

DOCUMENT_TOP_TERMS_SQL = with_ctes(*_WEIGHT_CTES, _TOP_TERMS_CTE, select="""
SELECT community, doc_ref, platform, term, weight FROM top_terms""")


def platform_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Ranked keywords per community and platform."""
    return kw.platform_keywords(kw.keyword_sums(load_text_inputs(spark, root).corpus()))


_KEYWORDS_CTE = """
keyword_sums AS (
  SELECT community, platform, term, sum(weight) AS weight FROM top_terms GROUP BY ALL
),
keywords AS (
  SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY community, platform
                                ORDER BY round(weight, 9) DESC) AS INTEGER) AS rank
    FROM keyword_sums)
  WHERE rank <= CASE WHEN platform = 'reddit' THEN 20 ELSE 2000 END
)"""

PLATFORM_KEYWORDS_SQL = with_ctes(*_WEIGHT_CTES, _TOP_TERMS_CTE, _KEYWORDS_CTE, select="""
SELECT community, platform, term, weight, rank FROM keywords""")


def keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keywords a community's comments share with its posts."""
    return kw.keyword_overlap(platform_keywords(spark, root))


KEYWORD_OVERLAP_SQL = with_ctes(*_WEIGHT_CTES, _TOP_TERMS_CTE, _KEYWORDS_CTE, select="""
SELECT c.community, c.term, c.weight AS comment_weight, c.rank AS comment_rank,
       p.weight AS post_weight, p.rank AS post_rank
FROM keywords c JOIN keywords p
  ON c.community = p.community AND c.term = p.term
 AND c.platform = 'reddit' AND p.platform <> 'reddit'""")


def top_matches_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Each post's five most similar top comments per community, ties kept."""
    return kw.top_matches(cross_platform_similarity(spark, root), 5)


TOP_MATCHES_PER_POST_SQL = with_ctes(*_WEIGHT_CTES, SIMILARITY_CTE, select="""
SELECT * FROM (
  SELECT community, post_id, comment_id, similarity,
         CAST(rank() OVER (PARTITION BY community, post_id
                           ORDER BY round(similarity, 9) DESC) AS INTEGER) AS rank
  FROM similarity) WHERE rank <= 5""")


def similarity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each document's similarity to the other platform's documents."""
    return tfidf.similarity_summary(load_text_inputs(spark, root).corpus())


SIMILARITY_SUMMARY_SQL = with_ctes(*_WEIGHT_CTES, SIMILARITY_CTE, """
nonzero AS (SELECT community, doc_ref, kind FROM weights GROUP BY ALL HAVING max(weight) > 0),
all_pairs AS (
  SELECT p.community, p.doc_ref AS post_id, c.doc_ref AS comment_id,
         coalesce(s.similarity, 0.0) AS similarity
  FROM nonzero p JOIN nonzero c
    ON p.community = c.community AND p.kind = 'post' AND c.kind = 'comment'
  LEFT JOIN similarity s
    ON s.community = p.community AND s.post_id = p.doc_ref AND s.comment_id = c.doc_ref
)""", select="""
SELECT community, 'post' AS side, post_id AS doc_ref, count(*) AS n_pairs,
       max(similarity) AS max, min(similarity) AS min, avg(similarity) AS mean,
       stddev_samp(similarity) AS stddev
FROM all_pairs GROUP BY ALL
UNION ALL
SELECT community, 'comment', comment_id, count(*), max(similarity), min(similarity),
       avg(similarity), stddev_samp(similarity)
FROM all_pairs GROUP BY community, comment_id""")


def hashed_counts(docs: DataFrame, doc_col: str = "doc_ref", tokens_col: str = "tokens",
                  keep: tuple[str, ...] = (), num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``(doc, term=bucket, tf)``: term counts folded into hash buckets.

    Buckets are MLlib's ``HashingTF`` indices: MurmurHash3 (x86, 32-bit,
    seed 42) of the UTF-8 bytes, reduced non-negatively modulo the bucket
    count. The sparse vector is unpacked in the JVM, one row per bucket.
    """
    hashed = HashingTF(numFeatures=num_buckets, inputCol=tokens_col,
                       outputCol="_tf").transform(docs.select(doc_col, *keep, tokens_col))
    u = F.unwrap_udt("_tf")
    return (hashed.select(doc_col, *keep,
                          F.explode(F.arrays_zip(u.indices.alias("term"),
                                                 u.values.alias("tf"))).alias("_e"))
            .select(doc_col, *keep, F.col("_e.term").cast("int").alias("term"),
                    F.col("_e.tf").cast("long").alias("tf")))


def hashed_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw term counts of every post and cleaned comment in 2^18 hash buckets."""
    t = load_text_inputs(spark, root)
    docs = (t.posts.select(F.col("post_id").alias("doc_ref"), "tokens")
            .unionByName(t.cleaned.select(F.col("comment_id").alias("doc_ref"), "tokens")))
    return hashed_counts(docs).select("doc_ref", F.col("term").alias("bucket"),
                                      F.col("tf").alias("count"))


def hashed_cross_platform_similarity(spark: SparkSession, root: str) -> DataFrame:
    """The similarity job over hash buckets instead of exact terms."""
    return tfidf.cosine_pairs(load_text_inputs(spark, root).corpus(term_fn=hashed_counts))


def vocabulary_term_counts(spark: SparkSession, root: str, vocab_size: int = 50_000,
                           min_df: int = 2) -> DataFrame:
    """Comment term counts over a bounded vocabulary.

    The vocabulary is the ``vocab_size`` most frequent terms seen in at least
    ``min_df`` comments (ties by term). Selecting it is a global top-k, which
    Spark runs as per-task top-k plus a merge of at most ``vocab_size`` rows
    per task; the chosen vocabulary is bounded by ``vocab_size`` and joined
    by broadcast.
    """
    cleaned = load_text_inputs(spark, root).cleaned
    tf = tfidf.term_counts(cleaned.select(F.col("comment_id").alias("doc_ref"), "tokens"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    vocab = (stats.filter(F.col("df") >= min_df)
             .orderBy(F.desc("total"), F.asc("term")).limit(vocab_size))
    indexed = vocab.select(
        "term", (F.row_number().over(Window.orderBy(F.desc("total"), F.asc("term"))) - 1)
        .cast("int").alias("term_index"))
    return tf.join(F.broadcast(indexed), "term").select(
        F.col("doc_ref").alias("comment_id"), "term", "term_index", F.col("tf").alias("count"))


VOCABULARY_TERM_COUNTS_SQL = with_ctes(
    STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, """
tf AS (
  SELECT comment_id, term, count(*) AS tf
  FROM (SELECT comment_id, unnest(tokens) AS term FROM clean_comments) GROUP BY ALL
),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS term_index
  FROM (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term)
  WHERE df >= 2 ORDER BY total DESC, term LIMIT 50000
)""", select="""
SELECT comment_id, term, term_index, tf AS count FROM tf JOIN vocab USING (term)""")


def community_similarity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per community: posts resembling its top comments, and how closely."""
    return kw.similarity_profile(cross_platform_similarity(spark, root))


COMMUNITY_SIMILARITY_PROFILE_SQL = with_ctes(*_WEIGHT_CTES, SIMILARITY_CTE, select="""
SELECT community, count(*) AS n_posts_matched, sum(n) AS n_pairs, sum(s) / sum(n) AS mean_similarity,
       avg(best) AS mean_best_similarity, max(best) AS max_similarity
FROM (SELECT community, post_id, count(*) AS n, sum(similarity) AS s, max(similarity) AS best
      FROM similarity GROUP BY ALL)
GROUP BY community""")
