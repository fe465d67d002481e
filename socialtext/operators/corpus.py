"""Comment selection and cleaning, and the two-platform document table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialtext.functions.text import WORD_CHARACTER, flatten_lines, normalize_text, remove_words

DELETED_MARKERS = ("[deleted]",)


def clean_comment_bodies(current: DataFrame, stop: Iterable[str],
                         deleted: Iterable[str] = DELETED_MARKERS,
                         keep: Iterable[str] = ()) -> DataFrame:
    """Drop deleted bodies, keep letters and sentence marks, tokenise.

    ``normalized`` replaces every run of other characters by one space;
    ``tokens`` is its lower case split on spaces without stop words, order and
    repeats kept. Comments whose normalized text is empty are left out.
    Extra ``keep`` columns of ``current`` are carried along, and the community
    and score if it has them.
    """
    normalized = normalize_text("body")
    known = [F.col(c).alias(name) for c, name in (("subreddit_name", "community"), ("score", "score")) if c in current.columns]
    # Single spaces are all the white space left.
    tokens = remove_words(F.split(F.lower(F.col("normalized")), " "), stop)
    return (current
            .filter(~F.col("body").isin(list(deleted)) & F.col("body").rlike(WORD_CHARACTER))
            .select(F.col("id").alias("comment_id"), *known, normalized.alias("normalized"), *keep)
            .withColumn("tokens", tokens))


def top_comments(current: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` highest-scoring comments of each community, ties by id.

    The rank filter is a literal bound, so Spark computes a partial top-n per
    task before the shuffle and a hot community costs no more than a cold one.
    """
    w = Window.partitionBy("subreddit_name").orderBy(F.desc("score"), F.asc("id"))
    return (current
            .select(F.col("subreddit_name").alias("community"),
                    F.col("id").alias("comment_id"), "score",
                    F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= n))


def high_score_comments(current: DataFrame, above: int = 10) -> DataFrame:
    """Comments scoring over ``above``; deleted bodies are kept."""
    return current.filter(F.col("score") > above).select(
        F.col("id").alias("comment_id"), F.col("subreddit_name").alias("community"),
        "score", "body")


def kept_top_comments(current: DataFrame, cleaned: DataFrame, n: int = 25) -> DataFrame:
    """Top comments that survive cleaning; removed ones are not replaced."""
    top = top_comments(current, n).select("community", "comment_id")
    return cleaned.join(top, ["comment_id", "community"], "inner")


def canonical_corpus(posts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One document table for both platforms, duplicates kept."""
    p = posts.select(F.col("post_id").alias("doc_ref"), "platform",
                     F.lit(None).cast("string").alias("community"),
                     "text", F.lit(None).cast("long").alias("score"))
    c = cleaned.select(F.col("comment_id").alias("doc_ref"), F.lit("reddit").alias("platform"),
                       "community", F.col("normalized").alias("text"), "score")
    return p.unionByName(c)


def bracketed_lines(docs: DataFrame) -> DataFrame:
    """``docs(doc_ref, platform, text)`` as lines ``platform;[text]``, line
    breaks made spaces and nothing else changed."""
    return docs.select("doc_ref", F.concat("platform", F.lit(";["), flatten_lines("text"), F.lit("]")).alias("line"))


def flatten_comments_text(current: DataFrame, min_chars: int = 2,
                          keep: Iterable[str] = ()) -> DataFrame:
    """Every body on one ``reddit;`` line; lines of ``min_chars`` or fewer go."""
    text = flatten_lines("body")
    return (current.select(F.col("id").alias("comment_id"), text.alias("_text"), *keep)
            .filter(F.length("_text") > min_chars)
            .select("comment_id", F.concat(F.lit("reddit;"), "_text").alias("line"), *keep))
