"""Guards for tables that are copied to every task.

A table may be broadcast only after its size has been checked. The check
materialises the table once into the shared checkpoint folder (so it is not
recomputed and survives lost executors), counts it, and falls back to a
shuffle join when it is larger than the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.session import checkpoint_root

# Default bound on the rows of a broadcast side.
BROADCAST_ROWS = 300_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df``; broadcast it when it has at most ``max_rows`` rows."""
    df = materialize(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class RoundStore:
    """Per-round tables of an iterative job, written under one fresh folder
    of the checkpoint root and read back, so each round starts from a plain
    table scan whatever the previous rounds did."""

    def __init__(self, spark, purpose: str):
        from socialtext.session import run_folder
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/round-{self.count:05d}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)
