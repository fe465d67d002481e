"""Find benchmark items inside documents: MinHash containment search, then an exact check.

A test item is short and a document long, so their similarity as sets says
little; what counts is the share of the item's shingles that the document
holds. Items are partitioned by size. Each partition has one sketch length:
so many of an item's smallest shingle hashes that a document which holds the
wanted share of the item must hold one of them. Documents are searched for
sketch entries only, and the pairs found are verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.llm.tables import is_small, offered, read, saved

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Runs of letters, marks and digits in lower case; null counts as empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _at_each_shingle(texts: DataFrame, size: int) -> DataFrame:
    """One row per word position at which a shingle begins; texts that are too short have none."""
    return (texts.withColumn("words", words(F.col("text"))).where(F.size("words") >= size)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size))))


def _shingle_words(size: int) -> list[Column]:
    return [F.col("words")[F.col("at") + k] for k in range(size)]


def item_shingles(items: DataFrame, size: int, share: float) -> DataFrame:
    """Distinct shingles of each item text, with the item's count and whether the sketch has them."""
    rows = (_at_each_shingle(items, size)
            .select("item", F.concat_ws(" ", *_shingle_words(size)).alias("shingle"),
                    F.xxhash64(*_shingle_words(size)).alias("hash")).distinct()
            .groupBy("item").agg(F.array_sort(F.collect_list(F.struct("hash", "shingle"))).alias("all")))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("all"))) + 1) - 1
    missing = F.floor(largest * (1 - share) + 1e-9)
    return (rows.withColumn("sketch", missing + 1).withColumn("item_shingles", F.size("all").cast("long"))
            .select("item", "item_shingles", "sketch", F.posexplode("all").alias("rank", "one"))
            .select("item", "item_shingles", "one.hash", "one.shingle",
                    (F.col("rank") < F.col("sketch")).alias("in_sketch")))


def leaked_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 least_containment: float = LEAST_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. Returns ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment`` where at least
    ``least_containment`` of the item's distinct word shingles occur in the
    document. An item shorter than one shingle is never found. Rows that
    repeat an id count as one text; null ids are compared like any other.
    """
    size = shingle_words
    items = saved(item_shingles(benchmark.select(F.struct("item_id").alias("item"), "text"),
                                size, least_containment), "benchmark-shingles")
    texts = docs.select(F.struct("doc_id").alias("doc"), "text")
    sketch = items.where("in_sketch").select("hash").distinct()
    sketch = F.broadcast(sketch) if is_small(items) else sketch
    found = saved(_at_each_shingle(texts, size)
                  .select("doc", F.xxhash64(*_shingle_words(size)).alias("hash"))
                  .join(sketch, "hash").distinct()
                  .join(items.where("in_sketch").select("hash", "item"), "hash")
                  .select("doc", "item").distinct(), "leak-candidates")
    suspects = saved(found.select("doc").distinct(), "leak-suspects")
    if is_small(suspects):
        # Read only the suspects again. More of them than a task may hold are
        # not worth moving every text for: then all documents are verified.
        texts = texts.join(F.broadcast(suspects), "doc", "left_semi")
    shared = (_at_each_shingle(texts, size)
              .select("doc", F.concat_ws(" ", *_shingle_words(size)).alias("shingle"))
              .join(offered(items).select("item", "item_shingles", "shingle"), "shingle")
              .distinct().groupBy("doc", "item", "item_shingles")
              .agg(F.count(F.lit(1)).alias("shared_shingles")))
    return (shared.join(found, ["doc", "item"], "left_semi")
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
            .where(F.col("containment") >= least_containment)
            .select("doc.doc_id", "item.item_id", "shared_shingles", "item_shingles", "containment"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share it contains."""
    return leaked_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
