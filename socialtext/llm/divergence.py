"""How far the word use of each source lies from the others of its language.

Only terms that enough documents of a language hold are compared, and most
terms of a corpus are rare. They are never counted in full: documents are
counted per beginning of a term first, beginnings that too few documents hold
are discarded, and the rest is extended, until whole terms are left. What is
passed from one level to the next is a table of bits of fixed size, so a rare
term may get through where its bit is taken; the last count is exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from socialtext.llm.tables import offered, read, saved
from socialtext.session import ensure_importable

#: Bytes of a term's beginning at each level; whole terms follow.
LEVELS = (4, 8)
#: Bits that say which beginnings are left: 8 MB at any size of the corpus.
BITS = 1 << 26
BLOCK_BITS = 1 << 15
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 400_000
#: Sources of a language that are compared with all others at once.
SOURCES = 1_000
CELLS = 1 << 20
SCALE = 1_000_000_000
#: UTF-8 text to terms: A-Z in lower case, a space for every other ASCII character that is no letter.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


class _Left(dict):
    """Whether a beginning of the level before is among those left; each is looked up once."""

    def __init__(self, lang: str, bits: bytes | None) -> None:
        super().__init__()
        self.seed, self.bits = zlib.crc32(lang.encode("utf-8", "replace")), bits

    def slot(self, beginning: bytes) -> int:
        return xxhash.xxh64_intdigest(beginning, self.seed) % BITS

    def __missing__(self, beginning: bytes) -> bool:
        slot = 0 if self.bits is None else self.slot(beginning)
        found = self[beginning] = self.bits is None or self.bits[slot >> 3] >> (slot & 7) & 1 == 1
        return found


def _each(names: list[str], times: list[int]) -> pa.Array:
    """Every name as many times as given, one after another."""
    return pa.array(names, pa.string()).take(pa.array(np.repeat(np.arange(len(names)), times)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, str | None]]:
    """(language, source, text) of each row."""
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (x.as_py() for x in batch.column(2)))


def _beginnings_left(docs: DataFrame, left: bytes | None, before: int, width: int, least: int) -> bytes:
    """One more level: the bits of beginnings of ``width`` bytes that at least ``least`` documents hold."""
    known = docs.sparkSession.sparkContext.broadcast(left)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[_Left, Counter]] = {}

        def rows() -> pa.RecordBatch:
            found, slots, documents = [], [], []
            for passes, counts in held.values():
                found += counts
                slots += map(passes.slot, counts)
                documents += counts.values()
            return pa.RecordBatch.from_arrays(
                [_each(list(held), [len(counts) for _, counts in held.values()]), pa.array(found, pa.binary()),
                 pa.array(slots, pa.int64()), pa.array(documents, pa.int64())], ["lang", "beginning", "slot", "documents"])

        for lang, _, text in _rows(batches):
            if lang not in held:
                held[lang] = _Left(lang, known.value), Counter()
            passes, counts = held[lang]
            counts.update({term[:width] for term in set(terms(text)) if passes[term[:before]]})
            if len(counts) + len(passes) > HELD_COUNTS:
                yield rows()
                held.clear()
        yield rows()

    counted = (docs.mapInArrow(count, "lang string, beginning binary, slot long, documents long")
               .groupBy("slot", "lang", "beginning").agg(F.sum("documents").alias("documents")))
    blocks = (counted.where(F.col("documents") >= least).groupBy(F.floor(F.col("slot") / BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("slot") % BLOCK_BITS).alias("bits")).collect())
    found = bytearray(BITS // 8)
    for row in blocks:
        found[row.block * BLOCK_BITS // 8:(row.block + 1) * BLOCK_BITS // 8] = row.bits
    return bytes(found)


def kept_terms(docs: DataFrame, least: int = 3, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """The terms that at least ``least`` documents of a language hold, with their uses.

    Returns ``lang``, ``term``, ``n`` (uses in the language), and ``sources`` and ``uses``,
    two lists of equal length: where the term occurs and how often. Null
    language, source or text counts as empty. Each row is a document.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")], "text")
    left, before = None, 0
    for width in levels:
        left, before = _beginnings_left(docs, left, before, width, least), width
    known = docs.sparkSession.sparkContext.broadcast(left)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Uses and documents of each term; both list the terms in the same order.
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            groups, times, found, n, documents = sorted(held), [], [], [], []
            for lang, same in groupby(groups, lambda group: group[0]):
                passes = _Left(lang, known.value)
                for group in same:
                    uses, holders = held.pop(group)
                    left_of = [passes[term[:before]] for term in uses]
                    times.append(sum(left_of))
                    found += compress(uses, left_of)
                    n += compress(uses.values(), left_of)
                    documents += compress(holders.values(), left_of)
            return pa.RecordBatch.from_arrays(
                [_each([lang for lang, _ in groups], times), _each([source for _, source in groups], times),
                 pa.array(found, pa.binary()), pa.array(n, pa.int64()), pa.array(documents, pa.int64())],
                ["lang", "source", "term", "n", "documents"])

        for lang, source, text in _rows(batches):
            if (lang, source) not in held:
                held[lang, source] = Counter(), Counter()
            uses, holders = held[lang, source]
            size -= len(uses)
            found = terms(text)
            uses.update(found)
            holders.update(dict.fromkeys(found).keys())
            size += len(uses)
            if size > HELD_COUNTS:
                yield rows()
                size = 0
        yield rows()

    return (docs.mapInArrow(count, "lang string, source string, term binary, n long, documents long")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("documents") >= least)
            .select("lang", F.col("term").cast("string").alias("term"), "n",
                    F.col("counts.source").alias("sources"), F.col("counts.n").alias("uses")))


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, one more than rounded down."""
    return F.expr(f"1 + cast({n} + 1 as decimal(20, 0)) * {SCALE} div ({total} + terms)")


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``_share`` of whole arrays; three digits at a time, so that no product overflows."""
    rest, found = n + 1, np.zeros_like(n)
    for _ in range(3):
        rest = rest * 1_000
        found = found * 1_000 + rest // total
        rest = rest % total
    return found + 1


def _between_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the summed distance of each source from each other one.

    Every task gets the totals of all groups, which are as many as the square
    root of the rows that this returns, and adds up one block of sources at a
    time.
    """
    totals: dict[str, list[tuple[str, int]]] = {}
    for row in groups.where("terms > 0").select("lang", "source", F.col("total") + F.col("terms")).toLocalIterator():
        totals.setdefault(row[0], []).append((row[1], row[2]))
    blocks = -(-max(map(len, totals.values()), default=0) // SOURCES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sums = None, None

        def rows() -> pa.RecordBatch:
            lang, block = at
            names = pa.array([name for name, _ in totals[lang]], pa.string())
            own = np.repeat(np.arange(len(sums)) + block * SOURCES, len(names))
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), names.take(pa.array(own)),
                 names.take(pa.array(np.tile(np.arange(len(names)), len(sums)))), pa.array(sums.ravel())],
                ["lang", "source", "item", "value"])

        for batch in batches:
            start = 0
            for key, same in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                size = len(list(same))
                known = totals[key[0]]
                if key != at:
                    if at:
                        yield rows()
                    at, sums = key, np.zeros((len(known[key[1] * SOURCES:(key[1] + 1) * SOURCES]), len(known)), np.int64)
                names, total = pa.array([name for name, _ in known], pa.string()), np.array([n for _, n in known], np.int64)
                step = max(1, CELLS // len(known))
                for k in range(start, start + size, step):
                    sources, uses = (batch.column(c).slice(k, min(step, start + size - k)) for c in (2, 3))
                    uses_of = np.zeros((len(sources), len(known)), np.int64)
                    row = np.repeat(np.arange(len(sources)), pc.list_value_length(sources).to_numpy())
                    uses_of[row, pc.index_in(sources.flatten(), value_set=names).to_numpy()] = uses.flatten().to_numpy()
                    q = _shares(uses_of, total)
                    for own in range(len(sums)):
                        gap = q[:, own + key[1] * SOURCES, None] - q
                        sums[own] += (gap * gap // q).sum(axis=0)
                start += size
        if at:
            yield rows()

    block = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block")
    return (kept.select("lang", block, "sources", "uses").sortWithinPartitions("lang", "block")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Which sources differ from the others of their language, and by which terms.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as empty, every row is a
    document, and other columns are not read. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. In part ``pair`` the item is another source and the
    value the chi-square distance of the two, in billionths; in part ``term`` it
    is a term that the source uses more than the language does, with its share
    of the distance from the language, the first ``top`` only. Ties go by item. A
    source without terms takes part; no documents give no rows.
    """
    kept = saved(kept_terms(docs, least), "kept-terms")
    each = kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode(F.arrays_zip("sources", "uses")).alias("one")).select(
        "lang", "term", "lang_n", F.col("one.sources").alias("source"), F.col("one.uses").alias("n"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = saved(docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
                   .join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(languages, "lang", "left").fillna(0), "sources")
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(_between_sources(kept, groups), ["lang", "source", "item"], "left").fillna(0, ["value"]))
    above = (each.join(offered(groups), ["lang", "source"])
             .withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "lang_total")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns)
            .unionByName(above.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top).select(columns)))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source of the documents lies from the others of its language."""
    return divergence(read(spark, root, "documents"))
