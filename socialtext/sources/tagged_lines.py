"""Tagged sentence files: ``<tag>;<text>`` per line.

Three kinds exist: cleaned posts (``Twitter ;words ...`` ending in CRLF),
flattened comments (``reddit;text``) and bracketed comments
(``reddit;[text]``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.functions.text import strip_ws


def _unbracket(text: Column) -> Column:
    wrapped = text.startswith("[") & text.endswith("]") & (F.length(text) >= 2)
    return F.when(wrapped, F.expr("substring(_text, 2, length(_text) - 2)")).otherwise(text)


def _no_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\\r\\z", "")


def read_tagged_lines(lines: DataFrame) -> DataFrame:
    """Split each line once at its first ``;``; later ``;`` stay in the text."""
    v = _no_cr(F.col("value"))
    return (lines.select("file_name", "line_no", v.alias("_v"))
            .filter((F.col("_v") != "") & F.col("_v").contains(";"))
            .select("file_name", "line_no",
                    strip_ws(F.substring_index("_v", ";", 1)).alias("platform"),
                    F.expr("substring(_v, instr(_v, ';') + 1)").alias("_text"))
            .select("file_name", "line_no", "platform", _unbracket(F.col("_text")).alias("text")))


def read_tagged_lines_strict(lines: DataFrame) -> DataFrame:
    """Keep only lines with exactly two fields once trailing ``;`` are gone,
    as a split that drops trailing empty fields counts them."""
    v = F.regexp_replace(_no_cr(F.col("value")), ";+$", "")
    n_sep = F.length("_v") - F.length(F.replace("_v", F.lit(";"), F.lit("")))
    return (lines.select("file_name", "line_no", v.alias("_v"))
            .filter(n_sep == 1)
            .select("file_name", "line_no",
                    strip_ws(F.substring_index("_v", ";", 1)).alias("platform"),
                    F.substring_index("_v", ";", -1).alias("_text"))
            .select("file_name", "line_no", "platform", _unbracket(F.col("_text")).alias("text")))


def clean_tagged_posts(post_lines: DataFrame, fragments: list[str]) -> DataFrame:
    """The older embedding jobs' cleaning of raw post lines.

    Keeps lines with exactly two ``;`` fields, strips list syntax, splits the
    words on commas, removes spaces, and drops words holding ``@``, ``#`` or a
    link, and words whose lower case is a fragment of a stop word (which
    includes the empty word). Escapes are not decoded; case is kept.
    """
    v = F.col("value")
    kept_sep = F.regexp_replace(v, ";+$", "")
    n_sep = F.length(kept_sep) - F.length(F.replace(kept_sep, F.lit(";"), F.lit("")))
    stripped = F.regexp_replace(v, "[\\[\\]']", "")
    parts = F.split(stripped, ";", -1)
    tag = F.get(parts, 0)
    words = F.split(F.replace(F.get(parts, 1), F.lit('"'), F.lit("")), ",", -1)
    words = F.transform(words, lambda w: F.replace(w, F.lit(" "), F.lit("")))
    frag = sorted(set(fragments))
    words = F.filter(words, lambda w: ~(w.contains("@") | w.contains("#") | w.contains("https://")
                                       | F.lower(w).isin(frag)))
    return (post_lines.filter(n_sep == 1)
            .select("file_name", "line_no", tag.alias("tag"), words.alias("tokens"))
            .select("file_name", "line_no", "tag", "tokens",
                    F.concat("tag", F.lit(";"),
                             F.array_join(F.transform("tokens", lambda t: F.concat(t, F.lit(" "))), ""))
                    .alias("line")))
