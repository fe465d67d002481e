"""The stop list: one word per line, lines holding ``#`` are notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A stop list is a hand-kept file; anything larger is a mistake in the input,
# and it would be copied into every task.
MAX_STOP_WORDS = 100_000


def read_stop_list(stop_lines: DataFrame) -> DataFrame:
    """Distinct lower-case words, skipping note lines and empty entries."""
    words = (stop_lines
             .filter(~F.col("value").contains("#"))
             .select(F.lower(F.trim("value")).alias("word"))
             .filter(F.col("word") != ""))
    return words.distinct()


def _bounded_collect(df: DataFrame, column: str) -> list[str]:
    rows = df.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list exceeds {MAX_STOP_WORDS} entries")
    return sorted(r[column] for r in rows)


def stop_words(stop_lines: DataFrame) -> list[str]:
    """The stop words as a small list for in-expression lookups."""
    return _bounded_collect(read_stop_list(stop_lines), "word")


def stop_fragments(stop_lines: DataFrame) -> list[str]:
    """Every substring of every raw stop entry without ``#``, empty included.

    A token whose lower case is in this set is a substring of some stop word;
    expanding the list once turns that test into a plain set lookup.
    """
    entries = _bounded_collect(
        stop_lines.filter(~F.col("value").contains("#")).select("value").distinct(),
        "value")
    frags = {""}
    for w in entries:
        for i in range(len(w)):
            for j in range(i + 1, len(w) + 1):
                frags.add(w[i:j])
    return sorted(frags)
