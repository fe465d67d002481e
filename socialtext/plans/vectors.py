"""Jobs over the labelled document vectors and the tagged sentence files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialtext.operators import vectors as ops
from socialtext.sources import tagged_lines as tagged
from socialtext.sources import vector_lines as vl
from socialtext.sources.stop_list import stop_fragments
from socialtext.sources.tables import read_table


def read_vector_lines(spark: SparkSession, root: str) -> DataFrame:
    """Vector lines parsed into tag and components, missing ones null."""
    return vl.read_vector_lines(read_table(spark, root, "vector_lines"))


_PARSE_VECTORS_CTE = r"""
vectors AS (
  SELECT file_name, line_no,
         regexp_replace(f[1], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS platform,
         list_transform(f[2:], lambda x: CASE WHEN regexp_full_match(
             regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
             '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
           THEN regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')::DOUBLE END) AS vector
  FROM (SELECT file_name, line_no, string_split(value, ',') AS f FROM vector_lines
        WHERE NOT regexp_full_match(value, '[ \t\n\v\f\r]*'))
),
parsed AS (
  SELECT *, CAST(length(list_filter(vector, lambda x: x IS NULL)) AS INTEGER) AS n_missing FROM vectors
)"""

READ_VECTOR_LINES_SQL = "WITH" + _PARSE_VECTORS_CTE + "\nSELECT * FROM parsed"


def read_matrix_lines(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled vectors written with three spaces between values, and read back."""
    bare = vl.relabel_vector_lines(read_table(spark, root, "vector_lines"))
    return vl.read_matrix_lines(bare.select("file_name", "line_no", F.replace("bare", F.lit(","), F.lit("   ")).alias("value")))


READ_MATRIX_LINES_SQL = r"""
SELECT file_name, line_no, list_transform(list_transform(
         string_split(replace(substr(value, instr(value, ',') + 1), ',', '   '), '   '),
         lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')),
         lambda x: CASE WHEN regexp_full_match(x, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                        THEN x::DOUBLE END) AS vector
FROM vector_lines WHERE contains(value, ',')"""


def invalid_vector_lines(spark: SparkSession, root: str) -> DataFrame:
    """Vector lines that are not a tag and 50 numbers."""
    return vl.invalid_vector_lines(read_vector_lines(spark, root), 50)


INVALID_VECTOR_LINES_SQL = "WITH" + _PARSE_VECTORS_CTE + """
SELECT file_name, line_no, CAST(length(vector) AS INTEGER) AS length,
       CASE WHEN length(vector) < 50 THEN 'short' WHEN length(vector) > 50 THEN 'long'
            ELSE 'missing' END AS reason
FROM parsed WHERE length(vector) <> 50 OR n_missing > 0"""


def relabel_vector_lines(spark: SparkSession, root: str) -> DataFrame:
    """Vector lines with the label moved last, and without it."""
    return vl.relabel_vector_lines(read_table(spark, root, "vector_lines"))


RELABEL_VECTOR_LINES_SQL = """
SELECT file_name, line_no,
       substr(value, instr(value, ',') + 1) || ',' ||
         CASE WHEN starts_with(value, 'T') THEN 'Twitter' ELSE 'Reddit' END AS labelled,
       substr(value, instr(value, ',') + 1) AS bare
FROM vector_lines WHERE value <> '' AND contains(value, ',')"""


def impute_vector_means(spark: SparkSession, root: str) -> DataFrame:
    """Every vector completed to 50 positions with position means."""
    return ops.impute_means(read_vector_lines(spark, root), 50)


_IMPUTED_CTE = _PARSE_VECTORS_CTE + """,
means AS (
  SELECT j, avg(vector[j]) AS m
  FROM parsed, range(1, 51) t(j) WHERE j <= length(vector) GROUP BY j
),
imputed AS (
  SELECT file_name, line_no, platform,
         list(coalesce(CASE WHEN j <= length(vector) THEN vector[j] END, m) ORDER BY j) AS vector,
         CAST(sum(CASE WHEN j > length(vector) OR vector[j] IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_imputed
  FROM parsed, range(1, 51) t(j) LEFT JOIN means USING (j)
  GROUP BY file_name, line_no, platform
)"""

IMPUTE_VECTOR_MEANS_SQL = "WITH" + _IMPUTED_CTE + "\nSELECT * FROM imputed"


def fixed_centre_assignments(spark: SparkSession, root: str) -> DataFrame:
    parsed = read_vector_lines(spark, root)
    centres = ops.first_complete(parsed, 4, 50)
    return ops.assign_nearest(ops.impute_means(parsed, 50), centres)


def assign_fixed_centres(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's nearest of four fixed centres, with its distance."""
    return fixed_centre_assignments(spark, root).select(
        "file_name", "line_no", "platform", "centre", "distance")


_ASSIGN_CTE = _IMPUTED_CTE + """,
centres AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS centre, vector AS cv
  FROM parsed WHERE length(vector) = 50 AND n_missing = 0
  ORDER BY file_name, line_no LIMIT 4
),
dists AS (
  SELECT file_name, line_no, platform, centre,
         list_sum(list_transform(range(1, 51), lambda j: (vector[j] - cv[j]) * (vector[j] - cv[j]))) AS sq
  FROM imputed CROSS JOIN centres
),
assigned AS (
  SELECT file_name, line_no, platform, centre, sq, sqrt(sq) AS distance FROM dists
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY sq, centre) = 1
)"""

ASSIGN_FIXED_CENTRES_SQL = "WITH" + _ASSIGN_CTE + """
SELECT file_name, line_no, platform, centre, distance FROM assigned"""


def fixed_centre_cost(spark: SparkSession, root: str) -> DataFrame:
    """k-means cost of the vectors against the four fixed centres."""
    return ops.centre_cost(fixed_centre_assignments(spark, root))


FIXED_CENTRE_COST_SQL = "WITH" + _ASSIGN_CTE + """
SELECT count(*) AS n_vectors, sum(sq) AS cost FROM assigned"""


def fixed_centre_composition(spark: SparkSession, root: str) -> DataFrame:
    """Size and platform shares of each fixed-centre cluster."""
    return ops.composition(fixed_centre_assignments(spark, root), "centre")


FIXED_CENTRE_COMPOSITION_SQL = "WITH" + _ASSIGN_CTE + """
SELECT centre, platform, count(*) AS n, sum(count(*)) OVER (PARTITION BY centre) AS cluster_size,
       count(*) / sum(count(*)) OVER (PARTITION BY centre) AS share
FROM assigned GROUP BY centre, platform"""


def read_tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tagged sentence lines split once into tag and text."""
    return tagged.read_tagged_lines(read_table(spark, root, "tagged_lines"))


READ_TAGGED_LINES_SQL = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS v FROM tagged_lines),
s AS (
  SELECT file_name, line_no,
         regexp_replace(split_part(v, ';', 1), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS platform,
         substr(v, instr(v, ';') + 1) AS t
  FROM l WHERE v <> '' AND contains(v, ';')
)
SELECT file_name, line_no, platform,
       CASE WHEN starts_with(t, '[') AND ends_with(t, ']') AND length(t) >= 2
            THEN substr(t, 2, length(t) - 2) ELSE t END AS text
FROM s"""


def read_tagged_lines_strict(spark: SparkSession, root: str) -> DataFrame:
    """Tagged sentence lines with exactly two fields."""
    return tagged.read_tagged_lines_strict(read_table(spark, root, "tagged_lines"))


READ_TAGGED_LINES_STRICT_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(value, '\r$', ''), ';+$', '') AS v
  FROM tagged_lines
),
s AS (
  SELECT file_name, line_no,
         regexp_replace(split_part(v, ';', 1), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS platform,
         split_part(v, ';', 2) AS t
  FROM l WHERE length(v) - length(replace(v, ';', '')) = 1
)
SELECT file_name, line_no, platform,
       CASE WHEN starts_with(t, '[') AND ends_with(t, ']') AND length(t) >= 2
            THEN substr(t, 2, length(t) - 2) ELSE t END AS text
FROM s"""


def clean_tagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """The older embedding jobs' cleaning of crawled post lines."""
    frags = stop_fragments(read_table(spark, root, "stop_list"))
    return tagged.clean_tagged_posts(read_table(spark, root, "post_lines"), frags)


CLEAN_TAGGED_POSTS_SQL = r"""
WITH stops AS (SELECT coalesce(list(value), []::VARCHAR[]) AS sw FROM stop_list WHERE NOT contains(value, '#')),
kept AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(value, '[\[\]'']', '', 'g'), ';') AS parts
  FROM post_lines
  WHERE length(regexp_replace(value, ';+$', '')) - length(replace(regexp_replace(value, ';+$', ''), ';', '')) = 1
),
toks AS (
  SELECT file_name, line_no, parts[1] AS tag,
         list_filter(list_transform(string_split(replace(parts[2], '"', ''), ','),
                                    lambda w: replace(w, ' ', '')),
                     lambda w: NOT (contains(w, '@') OR contains(w, '#') OR contains(w, 'https://')
                                    OR list_bool_or(list_transform(sw, lambda s: contains(s, lower(w))))))
           AS tokens
  FROM kept, stops
)
SELECT file_name, line_no, tag, tokens,
       tag || ';' || array_to_string(list_transform(tokens, lambda t: t || ' '), '') AS line
FROM toks"""
