"""Writers for the formats the jobs exchange.

Every writer overwrites its target, so re-running a job replaces its output
instead of appending to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_grouped_json(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """JSON lines, one folder per value of ``by``."""
    df.write.mode("overwrite").partitionBy(*by).json(path)


def write_lines(df: DataFrame, line: Column | str, path: str, line_sep: str = "\n",
                order: Sequence[Column | str] = ()) -> None:
    """One text line per row; ``order`` sorts the file (range-partitioned)."""
    out = df.select(F.col(line) if isinstance(line, str) else line)
    if order:
        out = df.orderBy(*order).select(F.col(line) if isinstance(line, str) else line)
    out.write.mode("overwrite").option("lineSep", line_sep).text(path)


def write_report(df: DataFrame, path: str, header: bool = False) -> None:
    """A small delimited report as a single file (for tables of bounded size)."""
    df.coalesce(1).write.mode("overwrite").option("header", header).csv(path)


def vector_text(vector: Column, sep: str = ",") -> Column:
    return F.array_join(F.transform(vector, lambda x: x.cast("string")), sep)


def write_vectors(df: DataFrame, vector: str, path: str, label: str | None = None,
                  label_last: bool = False, sep: str = ",") -> None:
    """Headerless vector lines: ``label,v1,...`` or ``v1,...,label``."""
    values = vector_text(F.col(vector), sep)
    if label is None:
        line = values
    elif label_last:
        line = F.concat_ws(sep, values, F.col(label).cast("string"))
    else:
        line = F.concat_ws(sep, F.col(label).cast("string"), values)
    df.select(line.alias("value")).write.mode("overwrite").text(path)
