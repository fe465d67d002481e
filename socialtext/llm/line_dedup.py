"""Lines that repeat across documents, also with a few characters changed.

If at most ``k`` edits separate two lines, and the shorter is cut into
``k + 1`` segments, then one segment occurs in the longer line unchanged, and
close to its own place. So each line enters an index with its segments and
probes it with the substrings of the right length at the right places, for its
own length and the ``k`` below. What meets there is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialtext.llm.components import components
from socialtext.llm.edit_distance import within
from socialtext.llm.tables import offered, read, saved
from socialtext.session import ensure_importable

MAX_EDITS = 2
#: Shorter lines are repeats only if they are equal.
LEAST_CHARS = 20
#: Lines that share a key are compared in blocks of about this many.
BLOCK = 500


def text_lines(text: Column) -> Column:
    """The lines of a text, trimmed; null counts as empty."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line, F.lit(" \t\r")))


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """(segment, how much longer the probing line is, how far the segment has moved) worth a look.

    With ``k`` segments before this one, it moved by ``k`` at most if it is the
    first that survived; the same holds from the end of the line.
    """
    return [(k, longer, moved) for longer in range(edits + 1) for k in range(edits + 1)
            for moved in range(max(-k, longer - (edits - k)), min(k, longer + edits - k) + 1)]


def segment_keys(line: Column, edits: int) -> Column:
    """Hashes of a line's segments and probes; lines within ``edits`` edits share one at least."""
    keys = []
    for k, longer, moved in _probes(edits):
        length = F.length(line) - longer
        begin, end = (F.floor(length * n / (edits + 1)).cast("int") for n in (k, k + 1))
        keys.append(F.xxhash64(F.lit(k), length, F.substring(line, begin + moved + 1, end - begin)))
    return F.array_distinct(F.array(*keys))


def _links(members: list[tuple[int, str]], edits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among the lines, fewer than there are lines."""
    while members:
        reached, members = [members[0]], members[1:]
        while reached and members:
            one, line = reached.pop()
            near = [m for m in members if within(m[1], line, edits)]
            if near:
                found = {m[0] for m in near}
                members = [m for m in members if m[0] not in found]
                reached += near
                yield from ((one, n) for n in found)


def similar_lines(lines: DataFrame, edits: int = MAX_EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Links between distinct lines (``id``, ``line``) at most ``edits`` edits apart.

    Returns ``a`` and ``b``: enough links to connect all that is connected.
    Lines under a crowded key are compared in blocks; every pair still meets.
    """
    ensure_importable(lines.sparkSession)
    keyed = (lines.where(F.length("line") >= max(least_chars, 2 * edits + 1))
             .select("id", F.explode(segment_keys(F.col("line"), edits)).alias("key")))
    same_key = Window.partitionBy("key")
    shared = saved(keyed.withColumn("members", F.count(F.lit(1)).over(same_key)).where("members > 1"), "shared-segments")
    texts = lines.join(offered(saved(shared.select("id").distinct(), "similar-lines")), "id", "left_semi")
    blocks = (shared.join(texts, "id")
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
              .withColumn("own", F.pmod(F.col("id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list(F.struct("id", "line")).alias("members")).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            ids, texts = (members.values.field(k) for k in range(2))
            edges = members.offsets.to_pylist()
            found = [x for a, b in zip(edges, edges[1:]) if b - a > 1
                     for x in _links(list(zip(ids[a:b].to_pylist(), texts[a:b].to_pylist())), edits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], ["a", "b"])

    return blocks.mapInArrow(link, "a long, b long")


def line_classes(docs: DataFrame, edits: int = MAX_EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every line that is not blank, with its class of equal and similar lines.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns
    ``doc_id``, ``line_no`` (from 0), ``class_id``, ``class_lines`` (how often
    the class occurs) and ``first``, true for its occurrence with the smallest
    ``doc_id`` and line number, which is the one to keep. A null id comes last.
    Rows that repeat an id share their first occurrence. Lines are told apart
    by 64-bit hashes.
    """
    lines = (docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line")).where("line != ''")
             .withColumn("id", F.xxhash64("line")))
    places = saved(lines.select("doc_id", "line_no", "id"), "line-places")
    roots = components(similar_lines(saved(lines.select("id", "line").distinct(), "distinct-lines"), edits, least_chars))
    places = places.join(roots, places.id == roots.node, "left").select(
        "doc_id", "line_no", F.coalesce("root", "id").alias("class_id"))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "line_no")
    classes = places.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_lines"), F.min(place).alias("begin"))
    return places.join(classes, "class_id").select(
        "doc_id", "line_no", "class_id", "class_lines",
        (F.col("doc_id").eqNullSafe(F.col("begin.doc_id")) & (F.col("line_no") == F.col("begin.line_no"))).alias("first"))


def without_repeats(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with only the first occurrence of each class of lines left."""
    left = (classes.where("first").groupBy(F.struct("doc_id").alias("doc")).agg(F.collect_set("line_no").alias("kept")))
    rows = docs.select(F.struct("doc_id").alias("doc"), text_lines(F.col("text")).alias("lines"))
    return rows.join(left, "doc", "left").select("doc.doc_id", F.concat_ws("\n", F.filter(
        "lines", lambda line, n: F.coalesce(F.array_contains("kept", n), F.lit(False)))).alias("text"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every document, with the class of lines that it repeats."""
    return line_classes(read(spark, root, "documents"))
