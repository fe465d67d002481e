"""Declared schemas and readers for the raw tables.

Every read names its schema, so no job pays for schema inference and a
column that changes type upstream fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS = (T.StringType(), T.LongType(), T.DoubleType(),
                  T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SUBMISSIONS = _schema(
    ("id", S), ("subreddit_name", S), ("subreddit_id", S), ("title", S),
    ("selftext", S), ("is_self", B), ("url", S), ("author_name", S),
    ("author_id", S), ("score", L), ("upvote_ratio", D), ("num_comments", L),
    ("created_utc", D), ("edited", S), ("distinguished", S), ("over_18", B),
    ("is_video", B), ("locked", B), ("stickied", B), ("clicked", B),
    ("permalink", S), ("crawled_at", TS))

COMMENTS = _schema(
    ("id", S), ("link_id", S), ("parent_id", S), ("subreddit_name", S),
    ("subreddit_id", S), ("body", S), ("author_name", S), ("author_id", S),
    ("score", L), ("created_utc", D), ("edited", S), ("distinguished", S),
    ("is_submitter", B), ("stickied", B), ("permalink", S), ("crawled_at", TS))

LANDED_THREADS = _schema(
    ("batch_id", L), ("landed_at", TS), ("file_name", S), ("record", S))

POSTS = _schema(
    ("id", L), ("created_at", TS), ("full_text", S), ("lang", S),
    ("is_retweet", B), ("batch_id", L), ("landed_at", TS))

TEXT_LINES = _schema(("file_name", S), ("line_no", L), ("value", S))

STOP_LIST = _schema(("line_no", L), ("value", S))

SCHEMAS = {
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
    "landed_threads": LANDED_THREADS,
    "posts": POSTS,
    "post_lines": TEXT_LINES,
    "tagged_lines": TEXT_LINES,
    "vector_lines": TEXT_LINES,
    "stop_list": STOP_LIST,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A pattern that only the table's path matches. A stream reads a folder
    of parquet files by its plain path, but a single file only by a pattern."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw tables stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
