"""Jobs over the landed short posts: topic search, cursor pages, crawler lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.operators import posts as ops
from socialtext.sources.tables import read_table


def search_topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """Original English posts carrying the topic hashtag."""
    return ops.search_posts(read_table(spark, root, "posts"))


SEARCH_CTE = r"""
firsts AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id) = 1
),
topic AS (
  SELECT id, created_at, full_text, batch_id FROM firsts
  WHERE lang = 'en' AND NOT is_retweet
    AND regexp_matches(lower(full_text), '#harborlights2([^\p{L}\p{N}_]|$)')
)"""

SEARCH_TOPIC_POSTS_SQL = "WITH" + SEARCH_CTE + "\nSELECT * FROM topic"


def topic_post_pages(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's cursor walk over topic posts, 100 per page."""
    return ops.cursor_pages(search_topic_posts(spark, root), 100, 20_000)


TOPIC_POST_PAGES_SQL = "WITH" + SEARCH_CTE + """,
paged AS (
  SELECT id, CAST((row_number() OVER (ORDER BY id DESC) - 1) // 100 + 1 AS INTEGER) AS page
  FROM topic ORDER BY id DESC LIMIT 20000
)
SELECT p.id, p.page, m.cursor FROM paged p
LEFT JOIN (SELECT page + 1 AS page, min(id) AS cursor FROM paged GROUP BY page) m USING (page)"""


def collect_topic_posts(spark: SparkSession, root: str) -> DataFrame:
    """The newest 20,000 topic posts as tagged word-list lines."""
    top = ops.newest(search_topic_posts(spark, root), 20_000)
    return top.select(F.col("id").alias("post_id"), ops.post_line(F.col("full_text")).alias("line"))
