"""Labelled document vectors: ``<tag>,v1,...,vn`` per line, no header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.functions.text import is_blank, strip_ws

# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def finite_number(text: Column) -> Column:
    """The number that ``text`` writes; null if it is none, or too large for a double."""
    number = F.when(strip_ws(text).rlike(DECIMAL), strip_ws(text).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def read_vector_lines(lines: DataFrame) -> DataFrame:
    """Tag and numeric components; a field that is not a finite decimal
    number (empty, ``NaN``...) is a null component."""
    fields = F.split("value", ",", -1)
    comps = F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), finite_number)
    return (lines.filter(~is_blank("value"))
            .select("file_name", "line_no", strip_ws(F.get(fields, 0)).alias("platform"),
                    comps.alias("vector"))
            .withColumn("n_missing",
                        F.size(F.filter("vector", lambda x: x.isNull())).cast("int")))


def read_matrix_lines(lines: DataFrame, separator: str = "   ") -> DataFrame:
    """Components of unlabelled matrix lines, split at each separator from the
    left; fields that are no finite number are null, empty lines are kept."""
    fields = F.split("value", separator, -1)
    return lines.select("file_name", "line_no", F.transform(fields, finite_number).alias("vector"))


def invalid_vector_lines(vectors: DataFrame, dims: int = 50) -> DataFrame:
    """Lines whose length is not ``dims`` or that have a missing component."""
    n = F.size("vector")
    reason = (F.when(n < dims, "short").when(n > dims, "long")
              .when(F.col("n_missing") > 0, "missing"))
    return (vectors.select("file_name", "line_no", n.cast("int").alias("length"),
                           reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def relabel_vector_lines(lines: DataFrame) -> DataFrame:
    """The numbers with the platform label moved last (``Twitter`` or
    ``Reddit``), and without a label; numbers are copied as written."""
    v = F.col("value")
    head = F.substring_index(v, ",", 1)
    rest = F.expr("substring(value, instr(value, ',') + 1)")
    label = F.when(head.startswith("T"), "Twitter").otherwise("Reddit")
    return (lines.filter((v != "") & v.contains(","))
            .select("file_name", "line_no", F.concat(rest, F.lit(","), label).alias("labelled"),
                    rest.alias("bare")))
