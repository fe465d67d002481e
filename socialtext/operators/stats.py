"""Score statistics and their chart table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def score_stats(df: DataFrame, by: Sequence[str], col: str = "score", *more: Column) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per group.

    A plain grouped aggregate: each task pre-aggregates before the shuffle,
    so a community holding a third of all rows costs one partial row per
    task. The spread is null for a group of one. ``more`` aggregates are added.
    """
    c = F.col(col)
    return df.groupBy(*by).agg(
        F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"), F.max(c).alias("max"), *more)


STATISTICS = ("count", "mean", "stddev", "min", "max")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column, statistic), values as double."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"),
                      F.col(f"{c}__{s}").alias("value"))
             for c in cols for s in STATISTICS]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def score_series(stats: DataFrame, by: str = "community") -> DataFrame:
    """Chart table: AVG, MIN and MAX series per group."""
    series = F.array(
        F.struct(F.lit("AVG").alias("series"), F.col("mean").cast("double").alias("value")),
        F.struct(F.lit("MIN").alias("series"), F.col("min").cast("double").alias("value")),
        F.struct(F.lit("MAX").alias("series"), F.col("max").cast("double").alias("value")))
    return stats.select(by, F.explode(series).alias("s")).select(by, "s.series", "s.value")
