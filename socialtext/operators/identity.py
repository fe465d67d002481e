"""Ids for documents that have no key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialtext.operators.sizing import materialize


def with_doc_id(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``docs`` with ``occurrence`` and ``doc_id``.

    Rows equal in ``keys`` are numbered from 1, and the id is a 64-bit hash of the
    keys and that number. So it does not depend on other rows, nor on their
    order or distribution. Equal rows are numbered where they are, after those
    of earlier partitions, so a text that makes up much of the table is never
    gathered in one task. Among n documents, two share an id with a probability
    of about n * n / 3.7e19.
    """
    # Nulls are skipped by the hash, so it is told where they are.
    told = [x for key in keys for x in (F.col(key).isNull(), F.col(key))]
    rows = materialize(docs.withColumn("_same", F.struct(*keys)))
    rows = rows.withColumn("_part", F.spark_partition_id())
    counts = rows.groupBy("_same", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.select("_same", "_part", (F.sum("_n").over(
        Window.partitionBy("_same").orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_same", "_part").orderBy(F.lit(0)))
    return (rows.withColumn("_place", place).join(earlier, ["_same", "_part"])
            .withColumn("occurrence", (F.col("_before") + F.col("_place")).cast("int"))
            .withColumn("doc_id", F.xxhash64(*told, "occurrence"))
            .select(*docs.columns, "occurrence", "doc_id"))
