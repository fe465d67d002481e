"""The crawler's post files: ``<tag> ;['word', "it's", ...]`` per line.

A post line is a platform tag, a ``;``, and the post split on single spaces
printed as a Python list literal. Blank lines separate posts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.functions.text import is_blank, list_literal_items, strip_ws, tokenize_lower


def _split_line(lines: DataFrame) -> DataFrame:
    sep = F.instr("value", ";")
    rest = strip_ws(F.expr("substring(value, instr(value, ';') + 1)"))
    items, valid = list_literal_items(rest)
    return (lines
            .filter(~is_blank("value"))
            .withColumn("_has_sep", sep > 0)
            .withColumn("_items", F.when(F.col("_has_sep"), items))
            .withColumn("_valid", F.col("_has_sep") & F.coalesce(valid, F.lit(False))))


def read_post_lines(lines: DataFrame, stop: Iterable[str] = (), keep: Iterable[str] = ()) -> DataFrame:
    """Parse post lines into tag, decoded items, text and lower-case tokens.

    ``post_id`` is ``file_name:line_no``, so identical lines stay separate
    posts. Lines that do not parse are left out (see ``invalid_post_lines``).
    Extra ``keep`` columns of ``lines`` are carried along.
    """
    parsed = _split_line(lines).filter("_valid")
    platform = strip_ws(F.substring_index("value", ";", 1))
    text = F.array_join("_items", " ")
    return parsed.select(
        "file_name", "line_no",
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("post_id"),
        platform.alias("platform"),
        F.col("_items").alias("items"),
        text.alias("text"),
        tokenize_lower(text, stop).alias("tokens"), *keep)


def invalid_post_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be parsed, with the reason."""
    parsed = _split_line(lines).filter(~F.col("_valid"))
    return parsed.select(
        "file_name", "line_no", "value",
        F.when(F.col("_has_sep"), "bad_list").otherwise("no_separator").alias("reason"))
