"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves at places where no token can span the cut, whatever
follows. A tree over the leaves holds the characters and tokens below each node.
An edit encodes again only the leaves that it touches, and those next to it
whose cut it may have undone, and then updates the sums on the way up.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.llm.tokens import Encoder, encoder
from socialtext.session import ensure_importable

#: Characters of a leaf, at least.
LEAF_CHARS = 512
# A space between a letter, digit or mark and a letter or digit always begins a token.
CUT = regex.compile(r"(?<=[\p{L}\p{N}\p{P}]) (?=[\p{L}\p{N}])")
#: Characters on either side of a cut that decide whether it is one.
CONTEXT = 2


def leaves(text: str) -> list[str]:
    """Pieces of ``text`` that are encoded apart as they are together."""
    found, start = [], 0
    while cut := CUT.search(text, start + LEAF_CHARS):
        found.append(text[start:cut.start()])
        start = cut.start()
    return [*found, text[start:]]


class TokenTree:
    """A text's leaves in a binary tree; node ``k`` has the children ``2k`` and ``2k + 1``."""

    def __init__(self, text: str, encode: Encoder):
        self.encode, self.encoded = encode, 0
        self._build(leaves(text))

    def _build(self, parts: list[str]) -> None:
        self.width = 1 << (len(parts) - 1).bit_length()
        self.parts = parts + [""] * (self.width - len(parts))
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:] = [self._count(p) for p in self.parts]
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    def _count(self, part: str) -> tuple[int, int]:
        self.encoded += len(part)
        return len(part), len(self.encode(part)) if part else 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and its first character."""
        node, start = 1, 0
        at = min(max(at, 0), int(self.sums[1, 0]) - 1)
        while node < self.width:
            node *= 2
            if at >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, start: int, removed: int, inserted: str) -> None:
        """Put ``inserted`` in place of ``removed`` characters from ``start`` on; ends are cut to the text."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        if not size:
            self._build(leaves(inserted))
            return
        first, begin = self._leaf(start - CONTEXT)
        last, _ = self._leaf(end + CONTEXT)
        old = "".join(self.parts[first:last + 1])
        parts = leaves(old[:start - begin] + inserted + old[end - begin:])
        room = last + 1 - first
        if len(parts) > 2 * room + 2:
            # A long insertion: the tree gets new leaves, and counts what it has as it is.
            self._grow(first, last, parts)
            return
        parts = parts[:room - 1] + ["".join(parts[room - 1:])]
        for k in range(first, last + 1):
            self.parts[k] = parts[k - first] if k - first < len(parts) else ""
            self.sums[self.width + k] = self._count(self.parts[k])
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for k in range(low, high + 1):
                self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]
            low, high = low // 2, high // 2

    def _grow(self, first: int, last: int, parts: list[str]) -> None:
        counts = self.sums[self.width:]
        new = np.array([self._count(p) for p in parts], np.int64)
        kept = [k for k in range(self.width) if self.parts[k] and not first <= k <= last]
        before = [k for k in kept if k < first]
        self.parts = [self.parts[k] for k in before] + parts + [self.parts[k] for k in kept if k > last]
        counts = np.concatenate([counts[before], new, counts[[k for k in kept if k > last]]])
        self.width = 1 << (len(self.parts) - 1).bit_length()
        self.parts += [""] * (self.width - len(self.parts))
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(counts)] = counts
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]


def recounted(text: str | None, edits: Iterable[dict], encode: Encoder) -> tuple[int, int, int, int]:
    """Tokens before and after the edits, characters after them, and characters encoded again for them."""
    tree = TokenTree(text or "", encode)
    before, tree.encoded = tree.tokens, 0
    for edit in edits:
        tree.replace(edit["start"], edit["removed"], edit["inserted"])
    return before, tree.tokens, int(tree.sums[1, 0]), tree.encoded


def edited_counts(docs: DataFrame, edits: Column, vocabulary: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has ``doc_id`` and ``text``; ``edits`` is a column of arrays of
    (``start``, ``removed``, ``inserted``), applied in order, each to the text
    that the one before left. Returns ``doc_id``, ``tokens_before``,
    ``tokens_after``, ``chars_after`` and ``chars_encoded``, the characters
    encoded again for the edits. A null text is empty; null edits change
    nothing, and a null in an edit counts as zero or empty.
    """
    ensure_importable(docs.sparkSession)

    @F.pandas_udf("tokens_before long, tokens_after long, chars_after long, chars_encoded long")
    def count(texts: pd.Series, changes: pd.Series) -> pd.DataFrame:
        encode = encoder(vocabulary)
        return pd.DataFrame([recounted(t if isinstance(t, str) else None, e, encode) for t, e in zip(texts, changes)],
                            columns=["tokens_before", "tokens_after", "chars_after", "chars_encoded"])

    whole = F.transform(F.filter(edits, lambda e: e.isNotNull()), lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).cast("long").alias("start"),
        F.coalesce(e["removed"], F.lit(0)).cast("long").alias("removed"),
        F.coalesce(e["inserted"], F.lit("")).alias("inserted")))
    whole = F.coalesce(whole, F.array().cast("array<struct<start: long, removed: long, inserted: string>>"))
    return docs.select("doc_id", count(F.col("text"), whole).alias("n")).select("doc_id", "n.*")
