"""Word vectors from the words around each word.

Skip-gram training with negative draws factorises, in effect, the table of how
much more often than by chance two words stand near each other (Levy and
Goldberg, 2014). That table is counted and factorised here directly: vectors
are multiplied by it a few times and made orthogonal in between. Each round is
a join and an aggregate over the table, and only one matrix of size x size
numbers reaches the driver, however many words there are. The result does not
depend on how the documents are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.operators.sizing import RoundStore
from socialtext.session import ensure_importable


def neighbours(docs: DataFrame, window: int) -> DataFrame:
    """``word``, ``near`` and ``n``: how often two words stand at most ``window`` places apart, in both orders."""
    size = F.size("tokens")
    at = F.transform(F.sequence(F.lit(1), F.least(F.lit(window), size - 1)), lambda step: F.transform(
        F.sequence(F.lit(0), size - 1 - step), lambda k: F.struct(
            F.get("tokens", k).alias("word"), F.get("tokens", k + step).alias("near"))))
    pairs = docs.where(size > 1).select(F.explode(F.flatten(at)).alias("pair")).groupBy("pair.word", "pair.near").agg(
        F.count(F.lit(1)).alias("n"))
    return (pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), "n"))
            .groupBy("word", "near").agg(F.sum("n").alias("n")))


def attractions(pairs: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``weight``: the logarithm of how much more often than by chance they meet, if above 0."""
    uses = pairs.groupBy("word").agg(F.sum("n").alias("uses"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    weight = F.log(F.col("n") * F.lit(float(total)) / F.col("uses") / F.col("near_uses"))
    return (pairs.join(uses, "word").join(uses.select(F.col("word").alias("near"), F.col("uses").alias("near_uses")), "near")
            .select("word", "near", weight.alias("weight")).where("weight > 0"))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _products(vectors: DataFrame, size: int) -> np.ndarray:
    """The dot products of all columns with each other."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            found += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(found.ravel())], ["place", "value"])

    found = np.zeros(size * size)
    for row in vectors.select("vector").mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        found[row[0]] = row[1]
    return found.reshape(size, size)


def _turned(vectors: DataFrame, size: int, power: float) -> DataFrame:
    """Turn the columns into orthogonal ones and divide each by its length to the ``power``."""
    squares, turn = np.linalg.eigh(_products(vectors, size))
    lengths = np.sqrt(np.maximum(squares, 0))
    used = lengths > 1e-9 * max(lengths.max(), 1e-300)
    turn = turn * np.where(used, np.where(used, lengths, 1.0) ** -power, 0.0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), size) @ turn
            ends = pa.array(np.arange(0, rows.size + 1, size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["word", "vector"])

    return vectors.mapInArrow(apply, "word string, vector array<double>")


def word_vectors(docs: DataFrame, size: int = 50, window: int = 5, rounds: int = 4) -> DataFrame:
    """``word``, ``count`` and ``vector`` of every distinct token of ``docs(tokens)``.

    Words that stand near the same words get similar vectors. One that never has
    a neighbour, or only by chance, gets zeros.
    """
    ensure_importable(docs.sparkSession)
    store = RoundStore(docs.sparkSession, "word-vectors")
    counts = store.save(docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    table = store.save(attractions(store.save(neighbours(docs, window))))
    start = F.array(*[F.when(F.xxhash64("word", F.lit(k)) > 0, 1.0).otherwise(-1.0) for k in range(size)])
    vectors = counts.select("word", start.alias("vector"))
    for left in reversed(range(rounds)):
        near = vectors.select(F.col("word").alias("near"), "vector")
        summed = store.save(table.join(near, "near").groupBy("word").agg(
            F.array(*[F.sum(F.col("weight") * F.get("vector", F.lit(k))) for k in range(size)]).alias("vector")))
        # Between rounds all columns count alike; the last ones keep the square root of their weight.
        vectors = store.save(_turned(summed, size, 1.0 if left else 0.5))
    return counts.join(vectors, "word", "left").select(
        "word", "count", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))
