"""Exact duplicates by progressive refinement.

Texts are equal when they agree after every space, tab, line feed, vertical
tab, form feed and carriage return is deleted. Rows are compared by ever
finer keys: the length of that text, then a hash of its beginning, then a hash
of all of it. A row whose length or beginning nobody shares has no copy, so
the whole content is hashed only for rows that share both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.llm.tables import is_small, offered, read, saved

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD_CHARS = 128


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest(text: Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hex."""
    return F.sha2(squeezed(text), 256)


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that at least two rows share."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per group of at least two equal texts.

    Returns ``digest``, ``keep_id`` (the row that stays: the longest original
    text, then the smallest id), ``group_size``, and ``chars`` and ``keep_rows``: the length of
    the text that stays and how many rows share it and the id. Null texts equal empty
    ones. A null id loses to any other. Rows that repeat an id count as rows.
    Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = (rows.withColumn("squeezed", squeezed(F.col("text")))
             .select("id", "text", F.length("squeezed").alias("size"),
                     F.xxhash64(F.substring("squeezed", 1, HEAD_CHARS)).alias("head")))
    measured = saved(keyed.select("size", "head"), "text-sizes")
    # A size that many rows share must not gather them: copying the few sizes leaves the rows where they are.
    same_size = offered(saved(_shared(measured, ["size"]), "shared-sizes"))
    same_head = saved(_shared(measured.join(same_size, "size", "left_semi"), ["size", "head"]),
                      "text-heads")
    content = [F.coalesce(F.length("text"), F.lit(0)).alias("chars"), digest(F.col("text")).alias("digest")]
    if is_small(same_head):
        survivors = (keyed.join(offered(same_head), ["size", "head"], "left_semi")
                     .select("id", *content))
    else:
        # Too many groups to copy to every task: hash first, so that the join
        # moves digests instead of texts.
        survivors = (keyed.select("id", "size", "head", *content)
                     .join(same_head, ["size", "head"], "left_semi"))
    return (survivors.groupBy("digest", "id", "chars").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("digest")
            .agg(F.sum("rows").alias("group_size"),
                 F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("n"),
                                F.col("id").alias("id"), F.col("chars").alias("chars"), "rows")).alias("best"))
            .where("group_size > 1")
            .select("digest", F.col("best.id").alias("keep_id"), "group_size",
                    F.col("best.chars").alias("chars"), F.col("best.rows").alias("keep_rows")))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept.

    Of rows that share the id and length of the one that stays, one stays too.
    """
    groups = saved(duplicate_groups(docs, id_col, text_col), "copies")
    row = F.struct(*docs.columns).alias("row")
    chars = F.coalesce(F.length(F.col("row")[text_col]), F.lit(0))
    stays = F.col("row")[id_col].eqNullSafe(F.col("keep_id")) & (chars == F.col("chars"))
    rows = (docs.select(row, digest(F.col(text_col)).alias("key"))
            .join(offered(groups.withColumnRenamed("digest", "key")), "key", "left")
            .where(F.col("group_size").isNull() | stays))
    repeated = F.coalesce("keep_rows", F.lit(1)) > 1
    if groups.where(repeated).head(1):
        rows = rows.where(~repeated).unionByName(rows.where(repeated).dropDuplicates(["key"]))
    return rows.select("row.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which equal text stays, how many there are, and the text's digest."""
    docs = read(spark, root, "documents")
    groups = saved(duplicate_groups(docs), "copies")
    rows = docs.select("doc_id", digest(F.col("text")).alias("text_sha256"))
    return (rows.join(offered(groups), rows.text_sha256 == groups.digest, "left")
            .select("doc_id",
                    F.when(F.col("digest").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("digest").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
                    .alias("kept"),
                    "text_sha256"))
