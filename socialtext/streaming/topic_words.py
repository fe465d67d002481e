"""Daily word counts of a topic's posts, kept up to date as posts arrive.

Posts often arrive long after newer ones, so no day is ever closed. Each
micro-batch archives its new posts by day and then counts the days that it
touched anew from the archive. A stopped micro-batch is simply repeated: its
posts are known by then, and its days are counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialtext.functions.text import tokenize_lower
from socialtext.functions.time import utc_day
from socialtext.operators.posts import first_delivery, search_posts
from socialtext.operators.sizing import materialize
from socialtext.sources.tables import POSTS, read_existing
from socialtext.streaming.ingest import run_stream, stream_files

ARCHIVE = T.StructType().add("id", "long").add("full_text", "string").add("day", "date")
COUNTS = T.StructType().add("word", "string").add("n_posts", "long").add("count", "long").add("day", "date")


def daily_counts(posts: DataFrame, stop: list[str]) -> DataFrame:
    """``day``, ``word``, the posts that use it then, and how often they do (``posts`` has ``day`` and ``full_text``)."""
    words = posts.select("day", tokenize_lower("full_text", stop).alias("tokens")).select(
        "day", "tokens", F.posexplode("tokens").alias("place", "word"))
    first_use = F.array_position("tokens", F.col("word")) == F.col("place") + 1
    return words.groupBy("day", "word").agg(F.count_if(first_use).alias("n_posts"), F.count(F.lit(1)).alias("count"))


def _days_of(rows: DataFrame) -> Column:
    """A filter for the days that occur in ``rows``; their number is bounded by the calendar."""
    return F.col("day").isin([r.day for r in rows.select("day").distinct().collect()])


def count_batch(spark: SparkSession, batch: DataFrame, out: str, stop: list[str]) -> None:
    """Archive the new posts of one micro-batch and count its days anew.

    The first delivery of a post decides whether it belongs to the topic, so
    other posts are archived too, without their text.
    """
    first = first_delivery(batch)
    topic = search_posts(first).select("id", "full_text")
    arrived = materialize(first.select("id", utc_day(F.unix_seconds("created_at")).alias("day")).join(topic, "id", "left"))
    held = read_existing(spark, f"{out}/posts", ARCHIVE)
    (arrived.join(held.select("id"), "id", "left_anti").select(*ARCHIVE.names)
     .write.mode("append").partitionBy("day").parquet(f"{out}/posts"))
    touched = read_existing(spark, f"{out}/posts", ARCHIVE).where(_days_of(arrived) & F.col("full_text").isNotNull())
    (daily_counts(touched, stop).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/counts"))


def stream_topic_words(spark: SparkSession, landing: str, out: str, checkpoint: str, stop: list[str],
                       glob: str | None = None, max_files: int | None = None, available_now: bool = True):
    """Stream landed posts, in the order of their batches, into the table ``counts`` below ``out``."""
    return run_stream(stream_files(spark, landing, POSTS, glob, max_files),
                      lambda batch, _: count_batch(spark, batch, out, stop), checkpoint, "topic_words", available_now)


def topic_words(spark: SparkSession, out: str) -> DataFrame:
    """The counts as they stand."""
    return read_existing(spark, f"{out}/counts", COUNTS).select("day", "word", "n_posts", "count")
