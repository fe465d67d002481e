"""Bringing the archive up to date with landed crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialtext.plans.threads import ARCHIVED_THREADS_CTE, parsed_landed
from socialtext.session import run_folder
from socialtext.sources import landed
from socialtext.sources.current_table import CurrentTable
from socialtext.sources.tables import COMMENTS, SUBMISSIONS, read_table

def _order_type(record: T.DataType) -> T.StructType:
    """How versions rank: by date; then archived rows before landed ones; then
    by the landed file, the record and the place in it."""
    return (T.StructType().add("at", T.TimestampType()).add("archived", T.BooleanType())
            .add("file_name", T.StringType()).add("record", record).add("place", T.IntegerType()))


def _order(at: str, archived: bool, file_name: Column, record: Column, place: Column) -> Column:
    return F.struct(F.col(at).alias("at"), F.lit(archived).alias("archived"), file_name.alias("file_name"),
                    record.alias("record"), place.alias("place")).alias("_order")


def _archived(spark: SparkSession, root: str, name: str) -> DataFrame:
    nothing = F.lit(None)
    return read_table(spark, root, name).select("*", _order("crawled_at", True, nothing, nothing, nothing))


def current_submissions(path: str) -> CurrentTable:
    return CurrentTable(path, SUBMISSIONS, _order_type(T.StringType()))


def current_comments(path: str) -> CurrentTable:
    """A record ranks by its hash here, so that its text isn't stored with each of its comments."""
    return CurrentTable(path, COMMENTS, _order_type(T.LongType()))


def landed_submissions(parsed: DataFrame) -> DataFrame:
    """Landed threads as versions of submissions, dated by their landing."""
    rows = landed.project_submissions(parsed, keep=("landed_at", "file_name", "record"))
    order = _order("landed_at", False, F.col("file_name"), F.col("record"), F.lit(0))
    return rows.select("*", F.col("landed_at").alias("crawled_at"), order)


def landed_comments(parsed: DataFrame) -> DataFrame:
    """Comments of landed threads as versions of comments; of those that repeat an id in a record, the first wins."""
    rows = landed.project_comments(parsed.withColumn("_hash", F.xxhash64("record")), keep=("landed_at", "file_name", "_hash"))
    order = _order("landed_at", False, F.col("file_name"), F.col("_hash"), -F.col("_pos"))
    return rows.where("id is not null").select("*", F.col("landed_at").alias("crawled_at"), order)


def refresh_current_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The current submissions after merging landed threads: newest scores and texts, and new threads."""
    table = current_submissions(run_folder(spark, "current-submissions"))
    table.merge(_archived(spark, root, "submissions"))
    table.merge(landed_submissions(parsed_landed(spark, root)))
    return table.read(spark)


def refresh_archive(spark: SparkSession, root: str, out: str) -> None:
    """Merge the tables in ``root`` into the current ``submissions`` and ``comments`` below ``out``.

    Bad records go to ``quarantine``, where those of a landing batch replace
    what the batch left there before.
    """
    parsed = parsed_landed(spark, root)
    (landed.quarantine(parsed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{out}/quarantine"))
    for table, name, rows in ((current_submissions(f"{out}/submissions"), "submissions", landed_submissions(parsed)),
                              (current_comments(f"{out}/comments"), "comments", landed_comments(parsed))):
        table.merge(_archived(spark, root, name))
        table.merge(rows)


REFRESH_CURRENT_SUBMISSIONS_SQL = "WITH" + ARCHIVED_THREADS_CTE + """,
versions AS (
  SELECT *, true AS archived, NULL AS file_name, NULL AS record FROM submissions
  UNION ALL BY NAME
  SELECT * EXCLUDE (batch_id, landed_at), landed_at AS crawled_at, false AS archived FROM projected
)
SELECT id, subreddit_name, subreddit_id, title, selftext, is_self, url, author_name, author_id, score, upvote_ratio,
       num_comments, created_utc, edited, distinguished, over_18, is_video, locked, stickied, clicked, permalink, crawled_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, archived DESC, file_name DESC, record DESC) = 1"""
