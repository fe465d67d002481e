"""Current versions of re-crawled rows.

Crawlers fetch the same submission or comment more than once; the current
version of a row is the one with the latest ``crawled_at``. Rows equal in
key and crawl time are identical copies, so any of them may win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", order: str = "crawled_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Written as a ``max_by`` aggregate rather than a ranking window so Spark
    reduces repeats map-side before the shuffle on ``key``.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key)
            .agg(F.max_by(packed, F.col(order)).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))
