"""Byte-level BPE tokens from a public vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from socialtext.llm.resident import resident

#: How byte-level BPE cuts text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder overflows its stack on white space of about ten times this length.
LONG_SPACE = 50_000


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies print bytes as characters: visible ones as themselves, others from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Encoder:
    """Encodes whole texts to the ids that the vocabulary file's own tokenizer gives."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        to_byte = _bytes_of_characters()
        ranks = {bytes(to_byte[c] for c in token): n for token, n in model["model"]["vocab"].items()
                 if token not in special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                                       special_tokens=special)
        self._path = path
        self._special = tuple(special)
        self._long = regex.compile(rf"\s{{{LONG_SPACE}}}")

    @cached_property
    def _plain(self) -> Tokenizer:
        """The file's own tokenizer, loaded once a text needs it."""
        return Tokenizer.from_file(self._path)

    def __call__(self, text: str) -> np.ndarray:
        if any(s in text for s in self._special) or len(text) >= LONG_SPACE and self._long.search(text):
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text, disallowed_special=()), np.uint32)


def encoder(path: str) -> Encoder:
    return resident(Encoder, path)
