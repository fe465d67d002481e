"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns the documents that it keeps,
with all their columns; the last returns the packed pieces. ``run`` writes what
a stage returns to the shared checkpoint folder, and the next stage reads it.

A document is told apart by its ``doc_id``: rows that share one leave
together, and rows without one only leave where a stage looks at the row
itself (language, exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.llm import decontaminate, exact_dedup, language, packing, simhash_dedup
from socialtext.llm.tables import offered, read, saved
from socialtext.llm.tokens import vocabulary_file


def _without(docs: DataFrame, leaving: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in the one column of ``leaving``."""
    leaving = saved(leaving.toDF("id").distinct(), "leaving")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"))
    return rows.join(offered(leaving), "id", "left_anti").select("row.*")


def in_a_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without any letters go.

    If no document is labelled with a language, every text with a letter stays.
    """
    sample = {lang: text for lang, text in language.learned(docs).items() if lang != language.UNDETERMINED}
    if not sample:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predicted(F.col("text"), sample)["lang"] != language.UNDETERMINED)


def one_of_equals(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts: the longest as written."""
    return exact_dedup.without_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs, shingle_words=3, max_distance=3)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, decontaminate.leaked_items(docs, read(spark, root, "benchmark")).select("doc_id"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048."""
    return packing.packed(docs, vocabulary_file())


STAGES = [
    ("language", in_a_language),
    ("exact copies", one_of_equals),
    ("near copies", one_of_near_copies),
    ("benchmark items", without_benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
