"""Mix the sources of a corpus to target weights.

The words of each source are one long line of equal blocks. A source enters
the mix with an exact number of blocks, and those of all sources are dealt out
to output shards by a tree: at each node the blocks are split between the two
halves of its shards as if drawn without replacement, so every shard is a
random sample of the mix and no block count is ever off. A shard finds its own
part by walking down the tree, then looks up its blocks in a permutation of
each source's blocks and shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialtext.llm.tables import read, saved
from socialtext.session import ensure_importable

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block. Small sources have shorter blocks, so that they meet their targets too; very large mixes have longer ones.
BLOCK_WORDS = 4_096
LEAST_BLOCKS = 100
MOST_BLOCKS = 500_000_000
#: Blocks of an output shard.
SHARD_BLOCKS = 1_024
SEED = 7


def words(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: in proportion to ``weights``, ``share`` times all words together.

    No source gives over ``most`` times its size; what is too much for one is
    shared among the rest by weight, until none is above.
    """
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    found = [0.0] * len(sizes)
    while open_:
        weight = sum(weights[k] for k in sorted(open_))
        if not weight:
            break
        full = {k for k in open_ if left * weights[k] / weight >= most * sizes[k]}
        for k in full or open_:
            found[k] = most * sizes[k] if full else left * weights[k] / weight
        if not full:
            break
        left, open_ = left - sum(found[k] for k in sorted(full)), open_ - full
    return found


@dataclass(frozen=True)
class Source:
    """A source of the mix; its line is cut into blocks of ``length`` words, of which ``draws`` are taken."""

    name: str
    size: int
    target: float
    length: int
    draws: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.length)


def lined_up(docs: DataFrame) -> DataFrame:
    """Put the documents of each source in line, in an order that only depends on what they hold.

    Returns ``doc_id``, ``source``, ``size`` (words), ``name`` (the source; ``b`` for null,
    which comes last, else ``a`` and its name), ``key`` (a hash of the row) and
    ``begin``, the words of the source before the document; null if it has none.
    Places are summed up within groups and over groups, both as many as the
    square root of all rows, so a large source is never in one task.
    """
    rows = saved(docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b")).alias("name"),
                             words(F.col("text")).alias("size"), F.xxhash64("doc_id", "source", "text").alias("key")), "sizes")
    groups = int(rows.count() ** 0.5) + 1
    rows = rows.withColumn("group", F.pmod("key", F.lit(groups)))
    sums = rows.groupBy("name", "group").agg(F.sum("size").alias("words"))
    before = sums.select("name", "group", (F.sum("words").over(Window.partitionBy("name").orderBy("group")) - F.col("words")).alias("before"))
    place = Window.partitionBy("name", "group").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return saved(rows.withColumn("to", F.sum("size").over(place)).join(before, ["name", "group"]).select(
        "doc_id", "source", "size", "name", "key",
        F.when(F.col("size") > 0, F.col("before") + F.col("to") - F.col("size")).alias("begin")), "lines")


def sources(line: DataFrame, weights: tuple[float, ...], share: float, most: float) -> list[Source]:
    """What to take from each source, in code-point order; ``weights`` start over when they run out."""
    sizes = sorted((row.name, row.size) for row in line.groupBy("name").agg(F.sum("size").alias("size")).collect())
    wanted = targets([n for _, n in sizes], list(islice(cycle(weights), len(sizes))), share, most)
    longest = max(BLOCK_WORDS, -(-int(sum(wanted)) // MOST_BLOCKS))
    found = []
    for (name, size), target in zip(sizes, wanted):
        length = max(1, min(longest, size // LEAST_BLOCKS))
        found.append(Source(name, size, float(target), length, round(target / max(size, 1) * -(-size // length))))
    return found


def _permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each place goes in a permutation of ``size`` places, by swapping and mixing two halves of its bits."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, found = np.uint64((1 << half) - 1), places.astype(np.uint64)
    outside = np.ones(len(found), bool)
    while outside.any():
        left, right = found[outside] >> np.uint64(half), found[outside] & mask
        for step in range(4):
            mixed = (right + np.uint64(key * 4 + step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        found[outside] = left << np.uint64(half) | right
        outside = found >= size
    return found.astype(np.int64)


def _part(draws: np.ndarray, shards: int, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """(first draw, number of draws) of a shard, for each source: the path down the splitting tree."""
    first, left, low, high, total = np.zeros_like(draws), draws, 0, shards, int(draws.sum())
    while high - low > 1:
        middle = (low + high) // 2
        size = middle * total // shards - low * total // shards
        taken = np.random.default_rng([SEED, low, high]).multivariate_hypergeometric(left, size, method="marginals")
        if shard < middle:
            left, high = taken, middle
        else:
            first, left, low = first + taken, left - taken, middle
    return first, left


def dealt(spark: SparkSession, taken: list[Source]) -> DataFrame:
    """The mix as blocks: ``shard``, ``place`` (from 0 in each shard), ``name`` of the source and number of the ``block``.

    Every draw of a source takes another block until all are taken; then it
    starts over in a new order.
    """
    ensure_importable(spark)
    taken = [x for x in taken if x.draws]
    draws = np.array([x.draws for x in taken], np.int64)
    shards = max(1, round(int(draws.sum()) / SHARD_BLOCKS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (n for batch in batches for n in batch.column(0).to_pylist()):
            first, size = _part(draws, shards, shard)
            own, blocks = np.repeat(np.arange(len(taken)), size), []
            for k, source in enumerate(taken):
                places = np.arange(first[k], first[k] + size[k])
                for turn in np.unique(places // source.blocks).tolist():
                    blocks.append(_permuted(places[places // source.blocks == turn] % source.blocks, source.blocks, SEED + turn))
            order = np.random.default_rng([SEED, shard]).permutation(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own), shard)), pa.array(np.arange(len(own))),
                 pa.array([x.name for x in taken], pa.string()).take(pa.array(own[order])),
                 pa.array(np.concatenate(blocks)[order])], ["shard", "place", "name", "block"])

    return spark.range(shards if taken else 0).mapInArrow(deal, "shard long, place long, name string, block long")


def mixed(line: DataFrame, taken: list[Source]) -> DataFrame:
    """The mix as pieces of documents.

    ``line`` is the result of ``lined_up``. Returns its columns with ``shard`` and
    ``place`` of the piece's block, and ``start`` and ``words``: which words of the document it
    holds. Pieces of a block are in order of ``begin``. Each document is taken
    whole, or as often as its blocks are drawn, and never more than the most
    that ``sources`` allowed. Documents without words are not in the mix.
    """
    spark = line.sparkSession
    lengths = spark.createDataFrame([(x.name, x.length) for x in taken], "name string, length long")
    end = F.col("begin") + F.col("size")
    pieces = (line.where("begin is not null").join(F.broadcast(lengths), "name")
              .withColumn("block", F.explode(F.sequence(F.expr("begin div length"), F.expr("(begin + size - 1) div length"))))
              .withColumn("from", F.greatest("begin", F.col("block") * F.col("length")))
              .withColumn("words", F.least(end, (F.col("block") + 1) * F.col("length")) - F.col("from")))
    return pieces.join(dealt(spark, taken), ["name", "block"]).select(
        *line.columns, "shard", "place", (F.col("from") - F.col("begin")).alias("start"), "words")


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``shard``, ``place``, ``begin``, ``doc_id`` and ``text`` of each piece, with the white space inside it."""
    texts = docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), "text").dropDuplicates(["key"])
    found = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    part = F.slice(found, (F.col("start") + 1).cast("int"), F.col("words").cast("int"))
    return pieces.join(texts, "key").select(
        "shard", "place", "begin", "doc_id", F.regexp_replace(F.array_join(part, ""), r"[\x20\x09-\x0D]+$", "").alias("text"))


def mixture(docs: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; null texts count as empty, a null
    source is one of its own, and other columns are not read. Returns one row
    per document: ``doc_id``, ``size``, ``source_size``, ``target`` (words to take from its
    source) and ``taken`` (words taken, repeats counted). Repeated rows are
    documents of their own. Runs over the same documents agree.
    """
    line = lined_up(docs)
    taken = sources(line, weights, share, most)
    wanted = docs.sparkSession.createDataFrame([(x.name, x.size, x.target) for x in taken],
                                               "name string, source_size long, target double")
    sums = mixed(line, taken).groupBy("name", "begin").agg(F.sum("words").alias("taken"))
    return (line.join(F.broadcast(wanted), "name").join(sums, ["name", "begin"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix of half as many words again takes, with every third source weighted most."""
    return mixture(read(spark, root, "documents"), weights=(3, 1, 2), share=1.5, most=2)
