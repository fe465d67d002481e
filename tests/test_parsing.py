"""Post-line parsing and printing, tagged lines and escapes."""

import ast
import os
import random
import re

from pyspark.sql import functions as F

from socialtext.functions.text import decode_escapes, normalize_text
from socialtext.operators.posts import post_line
from socialtext.sources.post_lines import invalid_post_lines, read_post_lines
from socialtext.sources.tagged_lines import read_tagged_lines, read_tagged_lines_strict
from socialtext.sources.tables import read_table
from socialtext.sources.vector_lines import read_vector_lines

WS = " \t\n\x0b\x0c\r"
ESC = r"""\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[\\'"nrt])"""
ITEM = re.compile(r"'[^'\\]*(?:" + ESC + r"[^'\\]*)*'|" + r'"[^"\\]*(?:' + ESC + r'[^"\\]*)*"')
LIST = re.compile(r"\[(?:(?:" + ITEM.pattern + r")(?:, (?:" + ITEM.pattern + r"))*)?\]")


def parse_line(value):
    """Independent parser: the rest after the first ';' must be a list literal
    of quoted items; Python itself decodes the items."""
    if value.strip(WS) == "":
        return "blank"
    if ";" not in value:
        return "no_separator"
    tag, rest = value.split(";", 1)
    rest = rest.strip(WS)
    if not LIST.fullmatch(rest):
        return "bad_list"
    return tag.strip(WS), list(ast.literal_eval(rest))


def test_post_lines_match_independent_parser(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        lines = read_table(spark, os.path.join(data_dir, folder), "post_lines")
        raw = {(r.file_name, r.line_no): r.value for r in lines.collect()}
        got = {(r.file_name, r.line_no): (r.platform, list(r.items))
               for r in read_post_lines(lines).collect()}
        bad = {(r.file_name, r.line_no): r.reason for r in invalid_post_lines(lines).collect()}
        for key, value in raw.items():
            expected = parse_line(value)
            if expected == "blank":
                assert key not in got and key not in bad
            elif isinstance(expected, str):
                assert bad.get(key) == expected, (value, bad.get(key))
            else:
                assert got.get(key) == expected, value


def test_odd_post_lines(spark):
    # Made-up lines covering blank, unterminated and escaped items.
    rows = [("f", 1, "Twitter ;['a', \"it's\", '', 'x\\u200dy', '\\U0001f37f', 'b\\\\c']"),
            ("f", 2, "   \t"),
            ("f", 3, "Twitter ;['truncated"),
            ("f", 4, "no separator here"),
            ("f", 5, "Twitter ;[]"),
            ("f", 6, "Twitter ;['semi;colon', 'A&amp;B']")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r.line_no: (r.platform, list(r.items), list(r.tokens))
           for r in read_post_lines(lines, ["a"]).collect()}
    assert got[1] == ("Twitter", ["a", "it's", "", "x‍y", "\U0001f37f", "b\\c"],
                      ["it's", "x‍y", "\U0001f37f", "b\\c"])
    assert got[5] == ("Twitter", [], [])
    assert got[6][1] == ["semi;colon", "A&amp;B"]
    reasons = {r.line_no: r.reason for r in invalid_post_lines(lines).collect()}
    assert reasons == {3: "bad_list", 4: "no_separator"}


def test_printed_lines_parse_back(spark):
    # Made-up post texts with quotes, backslashes, controls and empty items.
    texts = ["plain words here", "it's \"quoted\" both'\"", "back\\slash\ttab\rcr",
             "line\nbreak  double  space ", "\x01\x7f  odd", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, full_text string")
    lines = df.select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
                      post_line(F.col("full_text")).alias("value"))
    got = {r.line_no: (r.platform, list(r.items)) for r in read_post_lines(lines).collect()}
    for i, t in enumerate(texts):
        assert got[i] == ("Twitter", t.replace("\n", " ").split(" "))


def test_escape_decoding_and_normalizing(spark):
    df = spark.createDataFrame([("a\\x41\\u00e9\\U0001f600\\n\\'\\\\",)], "s string")
    assert df.select(decode_escapes("s")).first()[0] == "aAé\U0001f600\n'\\"
    df = spark.createDataFrame([("  Hello,   wörld!! 123 song! it's  ",)], "s string")
    assert df.select(normalize_text("s")).first()[0] == "Hello w rld!! song! it's"


def test_tagged_lines(spark):
    # Made-up tagged lines: CRLF, extra and trailing separators, brackets.
    rows = [("t", 1, "Twitter ;words here\r"), ("t", 2, "reddit;[in brackets]"),
            ("t", 3, "reddit;a;b"), ("t", 4, "reddit;text;;"), ("t", 5, "no tag"),
            ("t", 6, ""), ("t", 7, "reddit;")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    loose = {r.line_no: (r.platform, r.text) for r in read_tagged_lines(lines).collect()}
    strict = {r.line_no: (r.platform, r.text) for r in read_tagged_lines_strict(lines).collect()}
    assert loose == {1: ("Twitter", "words here"), 2: ("reddit", "in brackets"),
                     3: ("reddit", "a;b"), 4: ("reddit", "text;;"), 7: ("reddit", "")}
    assert strict == {1: ("Twitter", "words here"), 2: ("reddit", "in brackets"),
                      4: ("reddit", "text")}


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("f", 1, "Twitter ;a\r\r"), ("f", 2, "Twitter ;a\r")], "file_name string, line_no long, value string")
    assert [r.text for r in read_tagged_lines(lines).orderBy("line_no").collect()] == ["a\r", "a"]


def test_vector_components_are_finite(spark):
    lines = spark.createDataFrame([("f", 1, "reddit,1e400,-1e999,2.5,NaN,1e-400")], "file_name string, line_no long, value string")
    assert list(read_vector_lines(lines).first().vector) == [None, None, 2.5, None, 0.0]


def test_normalized_text_keeps_letters_and_sentence_marks(spark):
    # Made-up text from all ASCII characters, half of it with others in between.
    pick = random.Random(5)
    plain = [chr(k) for k in range(128)] + list("  aZ.'?!") * 4
    texts = ["".join(pick.choices(plain + ["é", "\u00a0", "🎬"] * (k % 2), k=pick.randrange(12))) for k in range(2000)]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for row in df.select("text", normalize_text("text").alias("got")).collect():
        assert row.got == (None if row.text is None else re.sub("[^A-Za-z.'?!]+", " ", row.text).strip(" "))
