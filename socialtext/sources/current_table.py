"""Current tables: one row per id, kept up to date by merging batches.

Rows lie in hash buckets of their id, one folder each. A merge reads and
rewrites only the buckets in which something changes, so a small batch costs
little however large the table is, and a batch that was merged before changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialtext.operators.sizing import materialize
from socialtext.operators.versions import latest_versions
from socialtext.sources.tables import read_existing


def _write_buckets(rows: DataFrame, path: str, replace: str) -> None:
    """Write rows by bucket, in place of the whole table ("static") or of the buckets that occur ("dynamic")."""
    (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy("bucket").parquet(path))


@dataclass
class CurrentTable:
    """A table below ``path`` with the columns ``fields``, among them ``id``.

    ``order`` is the type of the column ``_order`` by which versions of a row
    are ranked; it is stored with each row, so batches may be merged in any
    order. ``buckets`` must stay the same for the life of a table: choose it so
    that one bucket holds about a gigabyte. One merge may run at a time.
    """

    path: str
    fields: T.StructType
    order: T.StructType
    buckets: int = 64

    def _stored(self, spark: SparkSession, part: str) -> DataFrame:
        schema = T.StructType([*self.fields, T.StructField("_order", self.order), T.StructField("bucket", T.IntegerType())])
        return read_existing(spark, f"{self.path}/{part}", schema)

    def _mark(self, spark: SparkSession, ready: bool) -> None:
        spark.range(1).select(F.lit(ready).alias("ready")).write.mode("overwrite").parquet(f"{self.path}/merge_ready")

    def _replace(self, spark: SparkSession) -> None:
        """Put the buckets of a finished merge in place; harmless if it was done before."""
        marks = read_existing(spark, f"{self.path}/merge_ready", T.StructType([T.StructField("ready", T.BooleanType())]))
        if marks.where("ready").count():
            _write_buckets(self._stored(spark, "merged"), f"{self.path}/rows", "dynamic")
            self._mark(spark, False)

    def merge(self, batch: DataFrame) -> int:
        """Merge rows with the table's columns and ``_order``; returns how many buckets changed.

        Of several rows with an id, the greatest ``_order`` wins as a whole. The
        merged buckets are written apart first. If a run stops while they are put
        in place, the next merge does that again.
        """
        spark = batch.sparkSession
        self._replace(spark)
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int").alias("bucket")
        best = materialize(latest_versions(batch.select(*self.fields.names, F.col("_order").cast(self.order), bucket), order="_order"))
        held = self._stored(spark, "rows")

        def among(rows: DataFrame) -> DataFrame:
            return held.where(F.col("bucket").isin([r.bucket for r in rows.select("bucket").distinct().collect()]))

        known = among(best).select("id", F.col("_order").alias("_held"))
        newer = materialize(best.join(known, "id", "left").where("_held is null or _order > _held").drop("_held"))
        kept = among(newer).join(newer.select("id"), "id", "left_anti")
        changed = newer.select("bucket").distinct().count()
        if changed:
            _write_buckets(kept.unionByName(newer), f"{self.path}/merged", "static")
            self._mark(spark, True)
            self._replace(spark)
        return changed

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._stored(spark, "rows").select(*self.fields.names)
