"""Column expressions for cleaning and tokenising text.

All of these are built-in Spark expressions, so they run inside the JVM and
never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Java's \s defines it: space, tab, newline, vertical
# tab, form feed and carriage return.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# Characters the term jobs keep: ASCII letters and the sentence marks . ' ? !
WORD_CHARACTER = "[A-Za-z.'?!]"
NON_WORD_RUN = "[^A-Za-z.'?!]+"
_ASCII_NON_WORD = "".join(c for c in map(chr, range(128)) if not c.isalpha() and c not in ".'?!")

# Characters the embedding jobs strip from every word: digits and
# . : , " ' ( ) [ ] | / ? ! ;
EMBEDDING_STRIP = "[0-9.:,\"'()\\[\\]|/?!;]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col_(c), f"^{ASCII_WS}+|{ASCII_WS}+\\z", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only string."""
    return col_(c).rlike(f"^{ASCII_WS}*\\z")


def normalize_text(c: Column | str) -> Column:
    """Replace each run of characters other than letters and . ' ? ! by one
    space, then trim. ``song`` and ``song!`` stay different.

    Plain ASCII text, where every character is one byte, needs no regular
    expression: its characters are replaced one by one, many times faster.
    """
    c = col_(c)
    ascii_only = F.when(F.octet_length(c) == F.length(c), c).otherwise(F.regexp_replace(c, NON_WORD_RUN, " "))
    spaced = F.translate(ascii_only, _ASCII_NON_WORD, " " * len(_ASCII_NON_WORD))
    return F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")


def flatten_lines(c: Column | str, replacement: str = " ") -> Column:
    """Put a body on one line: every CR and every LF becomes ``replacement``."""
    return F.regexp_replace(col_(c), "[\\r\\n]", replacement)


def split_ws(c: Column | str) -> Column:
    """Split on runs of ASCII white space, dropping empty pieces."""
    return F.filter(F.split(col_(c), f"{ASCII_WS}+"), lambda x: x != "")


def remove_words(tokens: Column | str, words: Iterable[str],
                 ignore_case: bool = False) -> Column:
    """Drop every token that is one of ``words``; order and repeats kept.

    ``words`` is a small, size-checked list (see ``stop_words``); Spark turns
    the membership test into a hash-set lookup.
    """
    words = sorted(set(words))
    if not words:
        return col_(tokens)
    if ignore_case:
        return F.filter(col_(tokens), lambda x: ~F.lower(x).isin(words))
    return F.filter(col_(tokens), lambda x: ~x.isin(words))


def tokenize_lower(c: Column | str, stop: Iterable[str] = ()) -> Column:
    """Lower-case, split on ASCII white space and drop stop words."""
    return remove_words(split_ws(F.lower(col_(c))), stop)


def embedding_tokens(words: Column | str) -> Column:
    """Lower-case each word, strip digits and common punctuation, drop empties."""
    cleaned = F.transform(col_(words),
                          lambda w: F.regexp_replace(F.lower(w), EMBEDDING_STRIP, ""))
    return F.filter(cleaned, lambda w: w != "")


# Backslash escapes a printed Python string may contain: \\ \' \" \n \r \t,
# \xHH, \uHHHH and \UHHHHHHHH.
_ESCAPE_PIECE = ("\\\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[\\\\'\"nrt])"
                 "|[^\\\\]+")


def _decode_piece(p: Column) -> Column:
    code = F.lpad(F.substring(p, 3, 8), 8, "0")
    return (F.when(~p.startswith("\\"), p)
            .when(p == "\\n", F.lit("\n"))
            .when(p == "\\r", F.lit("\r"))
            .when(p == "\\t", F.lit("\t"))
            .when(F.length(p) == 2, F.substring(p, 2, 1))
            .otherwise(F.decode(F.unhex(code), "UTF-32")))


def decode_escapes(c: Column | str) -> Column:
    """Decode the backslash escapes of a printed Python string body."""
    pieces = F.regexp_extract_all(col_(c), F.lit(_ESCAPE_PIECE), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


# One quoted item of a printed Python list: single- or double-quoted, with the
# escapes above. Written as an unrolled loop with possessive quantifiers so a
# long item costs no regex recursion.
_ESC = "\\\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[\\\\'\"nrt])"
LIST_ITEM = (f"'[^'\\\\]*+(?:{_ESC}[^'\\\\]*+)*+'"
             f"|\"[^\"\\\\]*+(?:{_ESC}[^\"\\\\]*+)*+\"")


def list_literal_items(c: Column | str) -> tuple[Column, Column]:
    """Parse ``['a', "b", ...]``: return (decoded items, is-valid flag).

    The literal is valid when it is exactly ``[`` + the quoted items joined by
    ``, `` + ``]``; checking that reconstruction avoids one huge regex whose
    repetition would recurse once per item.
    """
    c = col_(c)
    raw = F.regexp_extract_all(c, F.lit(LIST_ITEM), 0)
    valid = F.concat(F.lit("["), F.array_join(raw, ", "), F.lit("]")) == c
    items = F.transform(
        raw, lambda r: decode_escapes(r.substr(F.lit(2), F.length(r) - 2)))
    return items, valid
