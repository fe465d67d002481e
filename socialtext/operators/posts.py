"""Topic posts: search, the crawler's cursor pages and its word-list lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOPIC_TAG = "#harborlights2"


def first_delivery(posts: DataFrame, key: str = "id", order: str = "batch_id") -> DataFrame:
    """One row per post id: the copy from the earliest batch."""
    cols = posts.columns
    return (posts.groupBy(key)
            .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*[F.col("_r")[c].alias(c) for c in cols]))


def has_tag(text: Column, tag: str) -> Column:
    """``tag`` in any case, not followed by a letter, digit or underscore."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in tag.lower())
    return F.lower(text).rlike(f"{escaped}(?![\\p{{L}}\\p{{N}}_])")


def search_posts(posts: DataFrame, tag: str = TOPIC_TAG, lang: str = "en",
                 retweets: bool = False) -> DataFrame:
    """Original posts in one language carrying the tag."""
    cond = (F.col("lang") == lang) & has_tag(F.col("full_text"), tag)
    if not retweets:
        cond = cond & (~F.col("is_retweet"))
    return first_delivery(posts).filter(cond).select("id", "created_at", "full_text", "batch_id")


def newest(posts: DataFrame, n: int) -> DataFrame:
    """The ``n`` posts with the largest ids (a bounded global top-n)."""
    return posts.orderBy(F.desc("id")).limit(n)


def cursor_pages(posts: DataFrame, page_size: int = 100, max_posts: int = 20_000) -> DataFrame:
    """Pages of ``page_size`` newest first; each page's cursor is the
    smallest id of the page before. Only the newest ``max_posts`` are paged,
    so the ordering runs over a bounded set."""
    top = newest(posts.select("id"), max_posts)
    pos = F.row_number().over(Window.orderBy(F.desc("id"))) - 1
    paged = top.select("id", (F.floor(pos / page_size) + 1).cast("int").alias("page"))
    mins = paged.groupBy("page").agg(F.min("id").alias("cursor")) \
        .select((F.col("page") + 1).alias("page"), "cursor")
    return paged.join(mins, "page", "left").select("id", "page", "cursor")


# Characters escaped in a printed word-list item besides the quote and the
# backslash: C0 controls, DEL, NEL and the Unicode line and paragraph
# separators, so every printed line stays one line.
_CONTROL = "[\\x00-\\x1f\\x7f\\x{85}\\x{2028}\\x{2029}]"


def _escape_controls(s: Column) -> Column:
    pieces = F.regexp_extract_all(s, F.lit(f"{_CONTROL}|(?:(?!{_CONTROL}).)+"), 0)

    def one(p: Column) -> Column:
        code = F.lower(F.hex(F.encode(p, "UTF-32")))
        return (F.when(~p.rlike(f"^{_CONTROL}$"), p)
                .when(p == "\n", F.lit("\\n")).when(p == "\r", F.lit("\\r"))
                .when(p == "\t", F.lit("\\t"))
                .when(F.substring(code, 1, 6) == "000000", F.concat(F.lit("\\x"), F.substring(code, 7, 2)))
                .otherwise(F.concat(F.lit("\\u"), F.substring(code, 5, 4))))
    return F.array_join(F.transform(pieces, one), "")


def quote_item(s: Column) -> Column:
    """Print one word the way a Python list prints it: double quotes when it
    holds a single quote and no double quote, else single quotes with ``\\'``;
    backslashes and control characters escaped."""
    body = _escape_controls(F.replace(s, F.lit("\\"), F.lit("\\\\")))
    double = s.contains("'") & ~s.contains('"')
    return F.when(double, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'")))


def post_line(text: Column, tag: str = "Twitter") -> Column:
    """``<tag> ;[...]``: the text with newlines made spaces, split on single
    spaces (empty items kept) and printed as a list literal."""
    items = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ", -1)
    return F.concat(F.lit(f"{tag} ;["), F.array_join(F.transform(items, quote_item), ", "),
                    F.lit("]"))
