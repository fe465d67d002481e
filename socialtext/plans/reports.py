"""Score reports and word-frequency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.functions.text import tokenize_lower
from socialtext.functions.time import utc_day
from socialtext.operators import bursts, stats, words
from socialtext.operators.corpus import clean_comment_bodies
from socialtext.operators.versions import latest_versions
from socialtext.plans.inputs import current_comments, load_stop_words, load_text_inputs
from socialtext.plans.shared_sql import (CLEAN_COMMENTS_CTE, CURRENT_COMMENTS_CTE,
                                         PARSED_POSTS_CTE, STOP_WORDS_CTE, with_ctes)
from socialtext.plans.topic_posts import SEARCH_CTE, search_topic_posts
from socialtext.sources.tables import read_table


def score_report(spark: SparkSession, root: str) -> DataFrame:
    """Comment score distribution per community."""
    current = current_comments(spark, root, "subreddit_name", "score").withColumnRenamed(
        "subreddit_name", "community")
    return stats.score_stats(current, ["community"])


_SCORE_REPORT_CTE = """
score_report AS (
  SELECT subreddit_name AS community, count(score) AS n, avg(score) AS mean,
         stddev_samp(score) AS stddev, min(score) AS min, max(score) AS max
  FROM current_comments GROUP BY ALL
)"""

SCORE_REPORT_SQL = with_ctes(CURRENT_COMMENTS_CTE, _SCORE_REPORT_CTE,
                             select="SELECT * FROM score_report")


def thread_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Comment score statistics per thread."""
    current = current_comments(spark, root, "link_id", "subreddit_name", "score").withColumn(
        "thread_id", F.regexp_replace("link_id", "^t3_", ""))
    return stats.score_stats(current, ["thread_id"], "score", F.min("subreddit_name").alias("community")).select(
        "thread_id", "community", "n", "mean", "stddev", "min", "max")


THREAD_SCORE_STATS_SQL = with_ctes(CURRENT_COMMENTS_CTE, select="""
SELECT regexp_replace(link_id, '^t3_', '') AS thread_id, min(subreddit_name) AS community,
       count(score) AS n, avg(score) AS mean, stddev_samp(score) AS stddev,
       min(score) AS min, max(score) AS max
FROM current_comments GROUP BY 1""")


def score_chart_series(spark: SparkSession, root: str) -> DataFrame:
    """AVG, MIN and MAX score series per community."""
    return stats.score_series(score_report(spark, root))


SCORE_CHART_SERIES_SQL = with_ctes(CURRENT_COMMENTS_CTE, _SCORE_REPORT_CTE, select="""
SELECT community, 'AVG' AS series, mean::DOUBLE AS value FROM score_report
UNION ALL SELECT community, 'MIN', min::DOUBLE FROM score_report
UNION ALL SELECT community, 'MAX', max::DOUBLE FROM score_report""")


def describe_submission_scores(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of current submissions' score, upvote ratio and comments."""
    columns = ["score", "upvote_ratio", "num_comments"]
    current = latest_versions(read_table(spark, root, "submissions").select("id", "crawled_at", *columns))
    return stats.describe_columns(current, columns)


DESCRIBE_SUBMISSION_SCORES_SQL = """
WITH current AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC) = 1
),
v AS (
  SELECT 'score' AS col, score::DOUBLE AS x FROM current
  UNION ALL SELECT 'upvote_ratio', upvote_ratio::DOUBLE FROM current
  UNION ALL SELECT 'num_comments', num_comments::DOUBLE FROM current
),
s AS (
  SELECT col, count(x)::DOUBLE AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
         min(x) AS min, max(x) AS max FROM v GROUP BY col
)
SELECT col AS "column", 'count' AS statistic, count AS value FROM s
UNION ALL SELECT col, 'mean', mean FROM s
UNION ALL SELECT col, 'stddev', stddev FROM s
UNION ALL SELECT col, 'min', min FROM s
UNION ALL SELECT col, 'max', max FROM s"""


def _dated_words(spark: SparkSession, root: str) -> DataFrame:
    """``platform``, ``day`` and ``tokens`` of the topic's posts and the cleaned comments."""
    stop = load_stop_words(spark, root)
    posts = search_topic_posts(spark, root).select(
        F.lit("Twitter").alias("platform"), utc_day(F.unix_seconds("created_at")).alias("day"),
        tokenize_lower(F.col("full_text"), stop).alias("tokens"))
    comments = clean_comment_bodies(current_comments(spark, root, "body", "created_utc"),
                                    stop, keep=("created_utc",)).select(
        F.lit("reddit").alias("platform"), utc_day(F.col("created_utc")).alias("day"), "tokens")
    return posts.unionByName(comments)


def weekly_word_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's words by week, with their share of all words then and the week before."""
    return words.weekly_trends(_dated_words(spark, root))


def word_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When each platform takes up a subject: the weeks in which a word bursts, beside the other platform's first."""
    return bursts.word_bursts(words.weekly_counts(_dated_words(spark, root)))


WEEKLY_WORD_TRENDS_SQL = with_ctes(STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, SEARCH_CTE.strip(), r"""
said AS (
  SELECT 'reddit' AS platform, date_trunc('week', make_timestamp((created_utc * 1000000)::BIGINT))::DATE AS week,
         unnest(tokens) AS word FROM clean_comments
  UNION ALL
  SELECT 'Twitter', date_trunc('week', created_at::TIMESTAMP)::DATE,
         unnest(list_filter(regexp_split_to_array(lower(full_text), '[ 	

]+'),
                            lambda x: x <> '' AND NOT list_contains(sw, x))) FROM topic, stop_set
),
counted AS (SELECT platform, week, word, count(*) AS count FROM said GROUP BY ALL),
totals AS (SELECT platform, week, sum(count) AS total FROM counted GROUP BY ALL)""", select="""
SELECT c.platform, c.week, c.word, c.count, c.count / t.total AS share,
       CASE WHEN b.total IS NOT NULL THEN coalesce(p.count, 0) / b.total END AS previous_share
FROM counted c JOIN totals t USING (platform, week)
LEFT JOIN totals b ON b.platform = c.platform AND b.week = c.week - 7
LEFT JOIN counted p ON p.platform = c.platform AND p.week = c.week - 7 AND p.word = c.word""")


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned comment words per community and post words per platform tag."""
    t = load_text_inputs(spark, root, "subreddit_name")
    comments = words.word_counts(t.cleaned.withColumn("platform", F.lit("reddit")),
                                 ["community", "platform"])
    posts = words.word_counts(t.posts.withColumn("community", F.lit(None).cast("string")),
                              ["community", "platform"])
    return comments.unionByName(posts).select("community", "platform", "word", "count")


_WORD_FREQ_CTE = """
word_frequencies AS (
  SELECT community, 'reddit' AS platform, word, count(*) AS count
  FROM (SELECT community, unnest(tokens) AS word FROM clean_comments) GROUP BY ALL
  UNION ALL
  SELECT NULL::VARCHAR, platform, word, count(*)
  FROM (SELECT platform, unnest(tokens) AS word FROM post_docs) GROUP BY ALL
)"""

WORD_FREQUENCIES_SQL = with_ctes(
    STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE, _WORD_FREQ_CTE,
    select="SELECT community, platform, word, count FROM word_frequencies")


def word_cloud_table(spark: SparkSession, root: str) -> DataFrame:
    """The 300 most used words of four or more characters per group."""
    return words.top_words(word_frequencies(spark, root), ["community", "platform"], 300, 4) \
        .select("community", "platform", "word", "count", "rank")


WORD_CLOUD_TABLE_SQL = with_ctes(
    STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE, _WORD_FREQ_CTE,
    select="""
SELECT * FROM (
  SELECT community, platform, word, count,
         CAST(row_number() OVER (PARTITION BY community, platform
                                 ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM word_frequencies WHERE length(word) >= 4) WHERE rank <= 300""")


def contrast_platform_words(spark: SparkSession, root: str) -> DataFrame:
    """Top word frequencies of posts and of comments side by side."""
    t = load_text_inputs(spark, root)
    return words.contrast_words(t.posts, t.cleaned, 750, 4)


CONTRAST_PLATFORM_WORDS_SQL = with_ctes(
    STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE, """
p AS (
  SELECT word, count(*) AS posts_count FROM (SELECT unnest(tokens) AS word FROM post_docs)
  WHERE length(word) >= 4 GROUP BY word ORDER BY posts_count DESC, word LIMIT 750
),
c AS (
  SELECT word, count(*) AS comments_count FROM (SELECT unnest(tokens) AS word FROM clean_comments)
  WHERE length(word) >= 4 GROUP BY word ORDER BY comments_count DESC, word LIMIT 750
)""", select="""
SELECT coalesce(p.word, c.word) AS word, posts_count, comments_count
FROM p FULL OUTER JOIN c ON p.word = c.word""")


def community_vocabulary_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per community: the share of its comment vocabulary used in posts."""
    return words.vocabulary_overlap(word_frequencies(spark, root))


COMMUNITY_VOCABULARY_OVERLAP_SQL = with_ctes(
    STOP_WORDS_CTE, CURRENT_COMMENTS_CTE, CLEAN_COMMENTS_CTE, PARSED_POSTS_CTE, _WORD_FREQ_CTE, """
pw AS (SELECT DISTINCT word FROM word_frequencies WHERE community IS NULL),
cw AS (SELECT community, word, count, word IN (SELECT word FROM pw) AS shared
       FROM word_frequencies WHERE platform = 'reddit' AND community IS NOT NULL),
per AS (SELECT community, count(*) AS n_comment_words,
               sum(CASE WHEN shared THEN 1 ELSE 0 END) AS n_shared_words,
               sum(count) AS comment_tokens,
               sum(CASE WHEN shared THEN count ELSE 0 END) AS shared_tokens
        FROM cw GROUP BY community)""", select="""
SELECT community, n_comment_words, (SELECT count(*) FROM pw) AS n_post_words, n_shared_words,
       n_shared_words / (n_comment_words + (SELECT count(*) FROM pw) - n_shared_words) AS jaccard,
       shared_tokens / comment_tokens AS shared_token_share
FROM per""")
