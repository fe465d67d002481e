"""Reading the text tables, and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.session import run_folder

#: A side of a join is copied to every task only up to this many rows.
BROADCAST_ROWS = 300_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the written rows, so a lost executor costs a
    re-read and never a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether a saved table has few enough rows to be copied to every task."""
    return df.limit(rows + 1).count() <= rows


def offered(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcasting if it is small; else leave the join to Spark."""
    return F.broadcast(df) if is_small(df, rows) else df
