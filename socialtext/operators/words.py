"""Word counts, word-cloud tables and the two-platform word contrast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialtext.operators.sizing import materialize


def word_counts(docs: DataFrame, by: list[str], tokens: str = "tokens") -> DataFrame:
    """Occurrences of each word per group; repeats in a document all count."""
    return (docs.select(*by, F.explode(tokens).alias("word"))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def weekly_counts(docs: DataFrame) -> DataFrame:
    """Counts of words per platform and week (``docs`` has ``platform``, ``day``, ``tokens``)."""
    week = F.date_trunc("week", "day").cast("date").alias("week")
    return word_counts(docs.select("platform", week, "tokens"), ["platform", "week"])


def weekly_trends(docs: DataFrame) -> DataFrame:
    """Counts and shares of words per platform and week (``docs`` has ``platform``, ``day``, ``tokens``).

    ``previous_share`` is the word's share in the week before: 0 if the
    platform used other words then, null if it used none.
    """
    counts = weekly_counts(docs)
    totals = counts.groupBy("platform", "week").agg(F.sum("count").alias("total"))
    before = lambda df, name: df.withColumn("week", F.date_add("week", 7)).withColumnRenamed(name, f"previous_{name}")
    return (counts.join(totals, ["platform", "week"])
            .join(before(totals, "total"), ["platform", "week"], "left")
            .join(before(counts, "count"), ["platform", "week", "word"], "left")
            .select("platform", "week", "word", "count", (F.col("count") / F.col("total")).alias("share"),
                    (F.coalesce("previous_count", F.when(F.col("previous_total") > 0, 0)) / F.col("previous_total"))
                    .alias("previous_share")))


def top_words(counts: DataFrame, by: list[str], n: int = 300, min_length: int = 4) -> DataFrame:
    """The ``n`` most used words of at least ``min_length`` characters per
    group, ties by word; ``rank`` runs 1..n without ties."""
    w = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc("word"))
    return (counts.filter(F.length("word") >= min_length)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .withColumn("rank", F.col("rank").cast("int")))


def _side_top(tokens_df: DataFrame, n: int, min_length: int) -> DataFrame:
    counts = word_counts(tokens_df, [])
    # A single group: a global top-n, run as per-task top-n plus a bounded merge.
    return (counts.filter(F.length("word") >= min_length)
            .orderBy(F.desc("count"), F.asc("word")).limit(n))


def contrast_words(posts: DataFrame, comments: DataFrame, n: int = 750,
                   min_length: int = 4) -> DataFrame:
    """Each side's top ``n`` words side by side; a word missing from a side's
    list has a null count there."""
    p = _side_top(posts.select("tokens"), n, min_length).withColumnRenamed("count", "posts_count")
    c = _side_top(comments.select("tokens"), n, min_length).withColumnRenamed("count", "comments_count")
    return p.join(c, "word", "full_outer").select("word", "posts_count", "comments_count")


def vocabulary_overlap(counts: DataFrame, comment_platform: str = "reddit") -> DataFrame:
    """Per community: how much of its comment vocabulary the posts share.

    ``counts`` is the word-frequency table (community words on the comment
    platform, post words with a null community). Post words are joined by
    word, so no community is paired with every post word; the post
    vocabulary size is one aggregate row. The counts are written once, as
    three parts of the result read them.
    """
    counts = materialize(counts)
    post_words = counts.filter(F.col("community").isNull()).select("word").distinct()
    n_post = post_words.agg(F.count(F.lit(1)).alias("n_post_words"))
    comm = counts.filter((F.col("platform") == comment_platform) & F.col("community").isNotNull()) \
        .select("community", "word", "count")
    shared = comm.join(post_words.withColumn("_in_posts", F.lit(True)), "word", "left")
    per = shared.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_comment_words"),
        F.sum(F.when(F.col("_in_posts"), 1).otherwise(0)).alias("n_shared_words"),
        F.sum("count").alias("comment_tokens"),
        F.sum(F.when(F.col("_in_posts"), F.col("count")).otherwise(0)).alias("shared_tokens"))
    union_size = F.col("n_comment_words") + F.col("n_post_words") - F.col("n_shared_words")
    return per.crossJoin(F.broadcast(n_post)).select(
        "community", "n_comment_words", "n_post_words", "n_shared_words",
        (F.col("n_shared_words") / union_size).alias("jaccard"),
        (F.col("shared_tokens") / F.col("comment_tokens")).alias("shared_token_share"))
