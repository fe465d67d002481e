"""Groups of spelling variants: words one edit away from a far more common word.

Words are cut into grams of different lengths: from each letter on, the
shortest gram that few words share. No gram is the beginning of another, so
an edit changes only the grams that lie across it, and those can be counted:
if an edit touches at most ``b`` grams of a word, a word one edit away shares
at least one of its ``b + 1`` rarest grams, at the same place or one letter
further on. Only the lists of those grams are merged, and what meets in a list
is verified.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from operator import ne

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.llm.edit_distance import within
from socialtext.llm.tables import offered, saved
from socialtext.session import ensure_importable

#: Gram lengths, in the groups that are counted together.
GRAM_LENGTHS = ((2, 3, 4), (5, 6), (7, 8))
#: A gram is common if it makes up over this share of all grams of its length, so there are at most 700,000.
COMMON_SHARE = 1e-5
#: A list of more words is dealt out over several tasks.
LIST_WORDS = 5_000
#: Words of a shorter list are compared pair by pair.
FEW_WORDS = 16
#: Counts that a task holds before it hands them on.
HELD_COUNTS = 200_000
#: Longer words are compared pair by pair within a list, not by what is left without a letter.
LONG_WORD = 100
#: Latin-1 text to words: A-Z in lower case, a space for all that is not a letter of ``[A-Za-zÀ-ÿ]``.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)


def _counts(counted: Iterator[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Add up how often each item occurs, in bounded memory; an item can come out several times."""
    held: Counter = Counter()

    def rows() -> pa.RecordBatch:
        names = pa.array([item.decode("latin-1") for item in held], pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(held.values(), pa.int64())], ["word", "n"])

    for items in counted:
        held.update(items)
        if len(held) > HELD_COUNTS:
            yield rows()
            held.clear()
    yield rows()


def word_counts(docs: DataFrame, least_chars: int = 7, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of ``least_chars`` letters or more occurs in the texts.

    Words are runs of ``[A-Za-z\\u00C0-\\u00FF]`` with A-Z in lower case. Null texts
    have none; repeated rows count each time; other columns are not read.
    """
    ensure_importable(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counts([w for w in (text.as_py() or "").encode("latin-1", "replace").translate(_WORDS).split()
                            if len(w) >= least_chars] for batch in batches for text in batch.column(0))

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_grams(words: DataFrame) -> dict[str, int]:
    """The grams that many words share, with their counts; a word ends in a ``$``.

    Longer grams are counted only where their beginning is common. By
    ``COMMON_SHARE`` the number of grams found has a bound that does not depend
    on the number of words.
    """
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    common: dict[str, int] = {}
    for lengths in GRAM_LENGTHS:
        known, shorter = common, lengths[0] - 1

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ended = (f"{word}$" for batch in batches for word in batch.column(0).to_pylist())
            yield from _counts([w[k:k + n].encode("latin-1") for k in range(len(w) - lengths[0] + 1)
                                if shorter < 2 or w[k:k + shorter] in known for n in lengths if k + n <= len(w)]
                               for w in ended)

        found = (words.select("word").mapInArrow(count, "word string, n long").groupBy("word")
                 .agg(F.sum("n").alias("n")).where(F.col("n") > letters * COMMON_SHARE))
        common = common | {row.word: row.n for row in found.collect()}
    return common


def _grams(word: str, longest: int, common: dict[str, int]) -> list[tuple[int, str, int]]:
    """(frequency, gram, place) for each letter; rare grams count as zero."""
    found = []
    for start in range(len(word) - 1):
        end = start + 2
        while end < len(word) and end - start < longest and word[start:end] in common:
            end += 1
        found.append((common.get(word[start:end], 0), word[start:end], start))
    return found


def _rarest(word: str, longest: int, common: dict[str, int]) -> list[tuple[int, str, int]]:
    """The grams of which a word one edit away shares at least one.

    One gram begins at each letter, so an edit lies in no more grams than the
    longest of them has letters.
    """
    grams = _grams(f"{word}$", longest, common)
    touched = max(len(gram) for _, gram, _ in grams)
    return sorted(grams)[:touched + 1]


def gram_keys(word: str, common: dict[str, int]) -> Iterator[tuple[int, bool]]:
    """Hashes of the lists that a word belongs to, and whether it only looks there for a word one letter shorter.

    Lists are kept by word length, and grams are at most half as long as the
    words of the list, so that the rare ones lie on either side of an edit.
    """
    digest, size = xxhash.xxh64_intdigest, len(word)
    for _, gram, start in _rarest(word, max(2, min((size + 1) // 2, GRAM_LENGTHS[-1][-1])), common):
        yield digest(gram, size << 32 | start) - (1 << 63), False
    for _, gram, start in _rarest(word, max(2, min(size // 2, GRAM_LENGTHS[-1][-1])), common):
        yield digest(gram, size - 1 << 32 | start) - (1 << 63), True
        if start:
            yield digest(gram, size - 1 << 32 | start - 1) - (1 << 63), True


def _replaced(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of words with one letter replaced; those of a long list are found by what is left without that letter."""
    if len(words) <= FEW_WORDS:
        yield from ((a, b) for a, b in combinations(words, 2) if len(a) == len(b) and sum(map(ne, a, b)) == 1)
        return
    without: dict[tuple[int, str], list[str]] = defaultdict(list)
    for word in words:
        for k in range(len(word)):
            without[k, word[:k] + word[k + 1:]].append(word)
    for same in without.values():
        yield from combinations(same, 2)


def _near(longer: list[tuple[str, int]], words: list[tuple[str, int]]) -> Iterator[tuple]:
    """Pairs among ``words`` with one letter replaced, and pairs with one of ``longer`` that has a letter more."""
    counts = dict(words)
    for a, b in _replaced([word for word in counts if len(word) <= LONG_WORD]):
        yield a, counts[a], b, counts[b]
    for word, n in longer:
        if len(word) <= LONG_WORD:
            for other in counts.keys() & {word[:k] + word[k + 1:] for k in range(len(word))}:
                yield other, counts[other], word, n
    long = [x for x in counts.items() if len(x[0]) >= LONG_WORD]
    for k, (a, n) in enumerate(long):
        for b, m in long[k + 1:] + [x for x in longer if len(x[0]) > LONG_WORD]:
            if max(len(a), len(b)) > LONG_WORD and within(a, b, 1):
                yield a, n, b, m


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words with one letter inserted, deleted or replaced.

    ``words`` has distinct ``word`` and a count ``n``, and is read several times.
    Returns each pair once: ``a``, ``a_n``, ``b``, ``b_n``. A list of very many words is
    dealt out by what is left of them without one letter, which near words
    share, so no task holds a whole one and no pair is lost. Words of fewer
    than three letters have no gram on either side of an edit and are left out.
    """
    spark = words.sparkSession
    ensure_importable(spark)
    common = spark.sparkContext.broadcast(common_grams(words))
    entries = pa.schema([("key", pa.int64()), ("word", pa.string()), ("n", pa.int64()), ("longer", pa.bool_())])
    ends = pa.schema([("a", pa.string()), ("a_n", pa.int64()), ("b", pa.string()), ("b_n", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1_000) for k in range(0, batch.num_rows, 1_000)):
                rows = [(key, word, n, longer) for word, n in zip(*(c.to_pylist() for c in part.columns))
                        for key, longer in gram_keys(word, common.value)]
                yield _batch(rows, entries)

    keyed = saved(words.where(F.length("word") > 2).select("word", "n")
                  .mapInArrow(index, "key long, word string, n long, longer boolean"), "gram-lists")
    crowded = saved(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > LIST_WORDS), "long-lists")
    letters = F.length("word")
    parts = F.ceil(10 * F.col("size") / LIST_WORDS)
    one_less = F.transform(F.sequence(F.lit(0), letters), lambda k: F.concat(
        F.col("word").substr(F.lit(1), k), F.col("word").substr(k + 2, letters)))
    part = F.explode(F.when(F.col("size").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.array_distinct(F.transform(one_less, lambda rest: F.pmod(F.xxhash64(rest), parts)))))
    entry = F.struct("word", "n")
    lists = (keyed.join(offered(crowded), "key", "left").select("key", "word", "n", "longer", part.alias("part"))
             .groupBy("key", "part").agg(F.collect_list(F.when(F.col("longer"), entry)).alias("longer"),
                                         F.collect_list(F.when(~F.col("longer"), entry)).alias("words"))
             .where((F.size("words") > 0) & (F.size("words") + F.size("longer") > 1)).select("longer", "words"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                items = list(zip(*(column.values.field(k).to_pylist() for k in range(2))))
                edges = column.offsets.to_pylist()
                sides.append([items[a:b] for a, b in zip(edges, edges[1:])])
            yield _batch(list({pair for longer, shorter in zip(*sides) for pair in _near(longer, shorter)}), ends)

    pairs = lists.mapInArrow(verify, "a string, a_n long, b string, b_n long")
    turned = F.col("a") > F.col("b")
    return pairs.select(*[F.when(turned, F.col(y)).otherwise(F.col(x)).alias(x)
                          for x, y in (("a", "b"), ("a_n", "b_n"), ("b", "a"), ("b_n", "a_n"))]).distinct()


def _last(links: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word until the last; each round doubles the steps taken."""
    reached = saved(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = step.drop("moved")
        if not step.where("moved").head(1):
            return reached


def spelling_groups(docs: DataFrame, least_chars: int = 7, least_uses: int = 2, times: int = 10,
                    text_col: str = "text") -> DataFrame:
    """The usual form of each word that looks like a misspelling.

    Words are those of ``word_counts`` that occur at least ``least_uses`` times.
    Returns one row for each: ``word``, ``form`` (its most frequent near word, of
    equals the first in code-point order, if that is at least ``times`` as
    frequent; else null), ``root`` (the end of the chain of forms, or the word
    itself), ``n`` (its occurrences), ``n_near`` (its near words) and ``form_n``.
    ``times`` is above 1, so that no chain comes back to its word. No texts, or
    none with words, give no rows.
    """
    words = saved(word_counts(docs, least_chars, text_col).where(F.col("n") >= least_uses), "words")
    pairs = near_words(words)
    ends = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = (pairs.select(ends.alias("end")).select("end.*").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    usual = -F.col("best.n") >= times * F.col("n")
    known = saved(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return (known.join(_last(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
