"""Language identification by cross-parsing.

Each language is represented by a suffix automaton of labelled text, which
recognises exactly the strings that occur in it. A document is cut greedily
into phrases, each the longest match that starts where the last one ended. The
better a language fits, the longer its matches and the fewer its phrases.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialtext.llm.resident import resident
from socialtext.llm.tables import read
from socialtext.session import ensure_importable

UNDETERMINED = "und"
#: The sample a language is learned from: so many texts, so many characters of each.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 120
#: Texts are parsed in blocks of so many bytes; a phrase ends where its block does.
BLOCK = 256
LANES = 1 << 13


def sampled(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded sample of text per language, from columns ``text`` and ``lang``.

    Takes the ``texts`` distinct texts with the smallest hashes, and of each an
    excerpt that starts at a place given by the hash. Rows without text or
    label are left out; copies of a text count once.
    """
    order = F.xxhash64("text")
    begin = F.pmod(order, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    rows = (labelled.where("text is not null and lang is not null")
            .select("lang", order.alias("order"), F.substring("text", begin, F.lit(chars)).alias("part"))
            .withColumn("rank", F.dense_rank().over(Window.partitionBy("lang").orderBy("order")))
            .where(F.col("rank") <= texts).select("lang", "order", "part").distinct())
    sample: dict[str, str] = {}
    for row in rows.orderBy("lang", "order", "part").collect():
        sample[row.lang] = sample.get(row.lang, "") + " " + row.part
    return sample


def symbols(text: str) -> bytes:
    """Lower-case letters in UTF-8, with one space for whatever stands between words."""
    return regex.sub(r"[^\p{L}\p{M}]+", " ", text.lower()).encode("utf-8", "surrogatepass")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that recognises the substrings of ``text``; state 0 is the start."""
    moves, length, link, last = [{}], [0], [-1], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] > length[p] + 1:
            copy = len(moves)
            moves.append(dict(moves[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and moves[p].get(c) == q:
                moves[p][c] = copy
                p = link[p]
            q = copy
        link[new] = q
    return moves


class Parser:
    """Counts phrases of many texts in many languages at once.

    ``table[state + symbol]`` holds, shifted left by two bits, the next state,
    and in those bits how many phrases ended: one if the symbol does not
    continue the phrase and starts another, and one for a symbol that the
    language does not have at all. Symbol 0 pads blocks and changes nothing.
    """

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        texts = [symbols(text) for _, text in sample]
        self.languages = [lang for lang, _ in sample]
        known = sorted(set(b"".join(texts)))
        self.width = len(known) + 2
        self.code = np.full(256, self.width - 1, np.uint8)
        self.code[known] = np.arange(1, len(known) + 1)
        # An automaton has at most two states for each byte.
        most = 8 * self.width * sum(map(len, texts))
        kind = np.int32 if most < 1 << 31 else np.int64
        tables, self.starts, size = [], [], 0
        for text in texts:
            moves = suffix_automaton(text)
            start = size * self.width
            first = np.full(self.width, start << 2, kind)
            for c, to in moves[0].items():
                first[self.code[c]] = (size + to) * self.width << 2
            ended = np.where(first == start << 2, 2, 1).astype(kind)
            table = np.tile(first + ended, (len(moves), 1))
            table[0] = first + (ended == 2)
            for state, then in enumerate(moves):
                for c, to in then.items():
                    table[state, self.code[c]] = (size + to) * self.width << 2
            table[:, 0] = (size + np.arange(len(moves))) * self.width << 2
            tables.append(table)
            self.starts.append(start)
            size += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, kind)
        self.cost = np.array([np.log2(len(text) + 2) for text in texts])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases per text and language."""
        blocks = [-(-len(t) // BLOCK) for t in texts]
        codes = np.zeros((sum(blocks), BLOCK), np.uint8)
        at = 0
        for text, n in zip(texts, blocks):
            codes[at:at + n].reshape(-1)[:len(text)] = self.code[np.frombuffer(text, np.uint8)]
            at += n
        owner = np.repeat(np.arange(len(texts)), blocks)
        counts = np.zeros((len(texts), len(self.languages)))
        start = np.array(self.starts, self.table.dtype)[:, None]
        for k in range(0, len(codes), LANES):
            lanes = np.ascontiguousarray(codes[k:k + LANES].T).astype(np.int64)
            state = np.repeat(start, lanes.shape[1], axis=1)
            ended = np.zeros(state.shape, np.int32)
            for column in lanes:
                found = self.table.take(state + column)
                ended += found & 3
                state = found >> 2
            ended += state != start
            for n, row in enumerate(ended):
                counts[:, n] += np.bincount(owner[k:k + LANES], row, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and how far it is ahead of the next, from 0 to 1."""
        spoken = [k for k, t in enumerate(texts) if t and regex.search(r"\p{L}", t)]
        best, ahead = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if spoken and self.languages:
            costs = self.phrases([symbols(texts[k]) for k in spoken]) * self.cost
            least = np.sort(costs, axis=1)
            for k, n in zip(spoken, costs.argmin(axis=1)):
                best[k] = self.languages[n]
            ahead[spoken] = 1 - least[:, 0] / least[:, 1] if len(self.languages) > 1 else 1
        return best, ahead


def predicted(text: Column, sample: dict[str, str]) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    ``und`` with score 0 for a text that is null or has no letter, or if no
    language was learned. Equal counts go to the first language by name.
    """
    known = tuple(sorted(sample.items()))

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        parser, parts, rest = resident(Parser, known), [], iter(texts)
        while some := list(islice(rest, 500)):
            lang, score = parser.predict([t if isinstance(t, str) else None for t in some])
            parts.append(pd.DataFrame({"lang": lang, "score": score}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

    return of(text)


def held_out(doc_id: Column) -> Column:
    """The fold that no model learns from: a quarter of the ids, by their CRC-32."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def learned(docs: DataFrame) -> dict[str, str]:
    """The sample of ``documents`` rows outside the held-out fold."""
    ensure_importable(docs.sparkSession)
    return sampled(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    docs = read(spark, root, "documents")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predicted(F.col("text"), learned(docs)).alias("best"))
            .select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"))
