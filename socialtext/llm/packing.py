"""Pack documents into training sequences of a fixed length with little padding.

Every document becomes token ids. Full-length pieces are cut off its front and
its last piece keeps what is left. The histogram of piece lengths, in steps of a
few tokens, is all that the cutting-stock problem needs; its patterns say how
many pieces of each length share a sequence. Pieces are ranked within their
length, and the rank alone tells a piece its sequence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialtext.llm.cutting_stock import plan
from socialtext.llm.tables import read, saved
from socialtext.llm.tokens import encoder, vocabulary_file
from socialtext.session import ensure_importable

SEQUENCE_TOKENS = 2048
#: Lengths count in steps of this many tokens, rounded up.
STEP = 16
END_OF_DOCUMENT = 1


def pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int, step: int, end: int) -> DataFrame:
    """Each document's pieces, with the piece's number among those of its size in its task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start:start + sequence_tokens]
                    size = -(-len(piece) // step)
                    found.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, size, seen[size]))
                    seen[size] += 1
            rows, *columns = np.array(found, np.int64).reshape(-1, 8).T
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *(pa.array(c.copy()).cast(kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task int, size int, nth long")


def packed(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, step: int = STEP,
           end: int = END_OF_DOCUMENT) -> DataFrame:
    """Assign every token of ``docs`` to a place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns
    one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A document ends with the id ``end``, so a null
    or empty text is that one token. Repeated rows are packed each,
    and so are rows without an id.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    cut = saved(pieces(docs, vocabulary, sequence_tokens, step, end), "pieces")
    by_task = cut.groupBy("task", "size").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")
    by_task = saved(by_task.withColumn("before", before), "piece-ranks")
    # At most sequence_tokens / step rows, whatever the input.
    histogram = {r["size"]: r["n"] for r in by_task.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    rows, ranked, sequences = [], Counter(), 0
    for times, pattern in plan(histogram, sequence_tokens // step):
        for size, each in pattern.items():
            rows.append((size, ranked[size], ranked[size] + times * each, each, sequences))
            ranked[size] += times * each
        sequences += times
    patterns = F.broadcast(spark.createDataFrame(
        rows, "size int, first_rank long, end_rank long, each long, first_sequence long"))
    ranks = cut.join(by_task.select("task", "size", "before"), ["task", "size"]).withColumn(
        "rank", F.col("before") + F.col("nth"))
    placed = ranks.join(patterns, "size").where("rank >= first_rank and rank < end_rank").withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div each"))
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.withColumn("offset", F.sum("length").over(in_order) - F.col("length")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2048."""
    return packed(read(spark, root, "documents"), vocabulary_file())
