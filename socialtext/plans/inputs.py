"""Loading the raw tables into the shared inputs of the text jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.operators.corpus import clean_comment_bodies, top_comments
from socialtext.operators.sizing import broadcast_if_small
from socialtext.operators.tfidf import CommunityCorpus
from socialtext.operators.versions import latest_versions
from socialtext.sources.post_lines import read_post_lines
from socialtext.sources.stop_list import stop_words
from socialtext.sources.tables import read_table


@dataclass
class TextInputs:
    stop: list[str]         # stop words
    posts: DataFrame        # parsed post lines
    cleaned: DataFrame      # cleaned, tokenised current comments
    raw_comments: DataFrame  # every crawl of every comment

    def corpus(self, top_n: int = 25, term_fn=None, above: int | None = None) -> CommunityCorpus:
        """Per-community TF-IDF inputs: all posts plus each community's kept
        top comments, of those that score over ``above`` if it is given.

        The ranking needs only ids, communities, scores and crawl times, so
        it runs on that narrow projection; bodies are fetched and cleaned
        only for the selected comments (at most ``top_n`` per community).
        """
        narrow = latest_versions(self.raw_comments.select("id", "subreddit_name", "score",
                                                          "crawled_at"))
        if above is not None:
            narrow = narrow.where(F.col("score") > above)
        top = broadcast_if_small(top_comments(narrow, top_n).select(
            "community", F.col("comment_id").alias("id")))
        bodies = latest_versions(self.raw_comments.select("id", "subreddit_name", "body", "crawled_at")
                                 .join(top.select("id"), "id", "left_semi"))
        kept = (clean_comment_bodies(bodies, self.stop)
                .join(top.withColumnRenamed("id", "comment_id"), ["comment_id", "community"])
                .select("community", F.col("comment_id").alias("doc_ref"), "tokens"))
        post_docs = self.posts.select(F.col("post_id").alias("doc_ref"), "platform", "tokens")
        communities = narrow.select(F.col("subreddit_name").alias("community"))
        return CommunityCorpus.build(post_docs, kept, communities, term_fn=term_fn)


def current_comments(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The latest version of every comment; only the named columns are read, if any are named.

    A version is picked as a whole, so columns that are not named here are read
    even if nothing uses them later.
    """
    comments = read_table(spark, root, "comments")
    return latest_versions(comments.select("id", "crawled_at", *columns) if columns else comments)


def load_stop_words(spark: SparkSession, root: str) -> list[str]:
    return stop_words(read_table(spark, root, "stop_list"))


def load_text_inputs(spark: SparkSession, root: str, *columns: str, keep: tuple[str, ...] = ()) -> TextInputs:
    """Posts and cleaned comments; ``columns`` and ``keep`` name what is read of the comments besides id and body."""
    stop = load_stop_words(spark, root)
    posts = read_post_lines(read_table(spark, root, "post_lines"), stop)
    cleaned = clean_comment_bodies(current_comments(spark, root, "body", *columns, *keep), stop, keep=keep)
    return TextInputs(stop, posts, cleaned, read_table(spark, root, "comments"))
