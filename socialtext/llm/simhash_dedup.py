"""Near duplicates by SimHash fingerprints, with pigeonring filtering.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
``max_distance`` bits. Cut the bits into ``max_distance + 1`` segments laid in
a ring. If two fingerprints are close enough, then from some segment on every
chain of consecutive segments keeps within its share of the allowed bits: the
first segment agrees, the first two differ in at most one bit, and so on. The
first two conditions become join keys, the others prune what meets there, and
the full distance is counted for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.llm.components import components
from socialtext.llm.tables import read, saved
from socialtext.session import ensure_importable

BITS = 64
SEED = 42
#: Fingerprints that share a key are compared in blocks of about this many.
BLOCK = 2_000
#: Shingles whose bits are counted at once.
COUNTED = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is
    set if it is set in over half the shingles' XXH64 hashes. A shorter text is
    one shingle; a text without words gets zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), COUNTED):
        part = hashes[k:k + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of each text as a signed 64-bit column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


@cache
def _segments(max_distance: int) -> list[int]:
    """The ring's segments as bit masks."""
    edges = [BITS * k // (max_distance + 1) for k in range(max_distance + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _keys(max_distance: int) -> list[tuple[int, int]]:
    """(first segment, mask) of the join keys.

    The first segment agrees and the next differs in one bit at most, so of
    that one's quarters at least three agree: one key leaves out each quarter.
    """
    segments, found = _segments(max_distance), []
    for k, first in enumerate(segments):
        after = segments[(k + 1) % len(segments)]
        low, width = (after & -after).bit_length() - 1, after.bit_count()
        edges = [low + width * q // 4 for q in range(5)]
        found += [(k, first | after & ~((1 << b) - (1 << a))) for a, b in zip(edges, edges[1:])]
    return found


def _close(a: np.ndarray, one: np.uint64, first: int, max_distance: int) -> np.ndarray:
    """Positions in ``a`` that pass every chain from segment ``first``, and so the full check."""
    segments = _segments(max_distance)
    left, differing, chain = np.arange(len(a)), a ^ one, 0
    for k in range(len(segments)):
        chain |= segments[(first + k) % len(segments)]
        budget = (k + 1) * max_distance // len(segments)
        ok = np.bitwise_count(differing & np.uint64(chain)) <= budget
        left, differing = left[ok], differing[ok]
    return left


def _forest(members: np.ndarray, first: int, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``members``, fewer than there are members."""
    links, rest = [], members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _close(rest, one, first, max_distance)
            found = rest[near]
            links += [(int(one), int(x)) for x in found]
            reached.extend(found)
            rest = np.delete(rest, near)
    return links


def linked(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints at ``max_distance`` bits or fewer.

    ``prints`` has one column of distinct signed fingerprints. Returns columns
    ``a`` and ``b``: not every pair, but enough links to connect all that is
    connected. Fingerprints under a crowded key are compared in blocks, so no
    task holds more than two blocks of a key and every pair still meets.
    """
    ensure_importable(prints.sparkSession)
    keys = _keys(max_distance)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keyed = prints.select(F.col(prints.columns[0]).alias("fp")).select("fp", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(signed(mask))).alias("bits"))
        for n, (_, mask) in enumerate(keys)])).alias("key")).select("fp", "key.n", "key.bits")
    shared = keyed.groupBy("n", "bits").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    blocks = (keyed.join(shared, ["n", "bits"])
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
              .withColumn("own", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .groupBy("n", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("fp").alias("members")).select("n", "members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(1)
            values = members.values.to_numpy().view(np.uint64)
            edges = members.offsets.to_numpy()
            links = [x for n, a, b in zip(batch.column(0).to_pylist(), edges, edges[1:])
                     for x in _forest(values[a:b], keys[n][0], max_distance)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    return blocks.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (signed) and
    ``component_id``, the smallest id of its group. A null text counts as
    empty; texts without words share fingerprint zero. A null id takes part
    but never names a group that has another id. Other columns are not read.
    """
    ensure_importable(docs.sparkSession)
    rows = saved(docs.select(F.col(id_col).alias("id"),
                             fingerprints(F.col(text_col), shingle_words).alias("fingerprint")),
                 "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    if max_distance:
        roots = components(linked(prints.select("fingerprint"), max_distance))
        prints = (prints.join(roots, prints.fingerprint == roots.node, "left")
                  .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
        least = prints.groupBy("root").agg(F.min("least").alias("component_id"))
        prints = prints.join(least, "root").select("fingerprint", "component_id")
    else:
        prints = prints.withColumnRenamed("least", "component_id")
    return (rows.join(prints, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its fingerprint and the group of near copies it belongs to."""
    return (near_duplicates(read(spark, root, "documents"), shingle_words=3, max_distance=3)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
