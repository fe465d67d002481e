"""Conversations in reply order, rebuilt from what messages quote.

Lines that begin with ``>`` quote an earlier message, ``> >`` what that one
quoted, and so on. Neighbouring lines with equally many marks form a passage.
Its runs of a few words are hashed, wherever its lines break, so that quotes
match which a mail program wrapped anew or which cite only a part. A quoted run
belongs to the message of the thread that first said it in its own words. So
every message finds the one it replies to, and replies form conversations, from
which the quotes can then be left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.llm.tables import saved

QUOTE = r"^\s*>[\s>]*"
# Lines with which mail programs announce a quote, in four languages.
ANNOUNCEMENT = r"(?i)\b(wrote|schrieb|a écrit|escribió)\b[^:]*:\s*$"

#: Words in a run. Shorter quotes match if they are a whole sentence or line.
RUN = 5
SENTENCE_END = r"[.!?…]+(?=\s|$)|[。！？]+"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def quote_depth(line: Column) -> Column:
    """How many quote marks begin the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def normalised(text: Column, between: str = " ") -> Column:
    """Letters and digits in lower case, with ``between`` between words: what survives markup."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", between))


def passages(text: Column) -> Column:
    """Runs of lines with equally many quote marks; each line is its marks, ``\\x01`` and the rest, and ends in ``\\x02``."""
    marked = F.transform(_lines(F.translate(text, "\x01\x02", "  ")), lambda line: F.concat(
        F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""), F.lit("\x01"), F.regexp_replace(line, QUOTE, "")))
    return F.split(F.regexp_replace(F.concat_ws("\n", marked), r"(?m)^(>*+)(\x01[^\n]*+)\n(?=\1\x01)", "$1$2\x02"), "\n")


def said_in(passage: Column) -> Column:
    """Hashes of what a passage says: its runs of words (``run`` is true), and its sentences and lines."""
    lines = F.regexp_replace(passage, r"(^|\x02)>*+\x01", "\x02")
    whole = F.array_union(F.split(lines, "\x02"), F.split(F.translate(lines, "\x02", " "), SENTENCE_END))
    whole = F.filter(F.transform(whole, lambda part: normalised(part, "")), lambda part: part != "")
    # Bound to a name, the words are split once and not for every run.
    runs = F.transform(F.array(F.split(normalised(lines), " ")), lambda words: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(words) - (RUN - 1), F.lit(1))), lambda k: k + (RUN - 1) <= F.size(words)),
        lambda k: F.struct(F.lit(True).alias("run"), F.xxhash64(F.slice(words, k, RUN)).alias("hash"))))
    return F.concat(F.flatten(runs), F.transform(whole, lambda part: F.struct(
        F.lit(False).alias("run"), F.xxhash64(part).alias("hash"))))


def own_text(text: Column) -> Column:
    """The text without quoted lines and their announcements, trimmed."""
    lines = _lines(text)
    announces = lambda line, k: line.rlike(ANNOUNCEMENT) & F.coalesce(F.get(lines, k + 1).rlike(QUOTE), F.lit(False))
    return F.trim(F.concat_ws("\n", F.filter(lines, lambda line, k: ~line.rlike(QUOTE) & ~announces(line, k))),
                  F.lit(" \t\r\n"))


def replies(messages: DataFrame) -> DataFrame:
    """Which message each message replies to: ``thread``, ``turn`` and ``reply_to``.

    Of the quotes with the fewest marks whose origin is found, runs of words
    count before short sentences and lines, and then the latest origin counts.
    Messages without such a quote are left out.
    """
    said = (messages.select("thread", "turn", F.explode(passages(F.col("text"))).alias("passage"))
            .select("thread", "turn", quote_depth(F.col("passage")).alias("depth"),
                    F.explode(said_in(F.col("passage"))).alias("said")))
    said = saved(said.distinct(), "said")
    origins = said.where("depth = 0").groupBy("thread", "said").agg(F.min("turn").alias("origin"))
    return (said.where("depth > 0").join(origins, ["thread", "said"]).where("origin < turn")
            .groupBy("thread", "turn")
            .agg(F.max(F.struct((-F.col("depth")).alias("d"), "said.run", "origin")).alias("best"))
            .select("thread", "turn", F.col("best.origin").alias("reply_to")))


def _first_messages(links: DataFrame) -> DataFrame:
    """Follow replies to the message that began it all; each round doubles the steps taken at once."""
    ways = saved(links.select("thread", "turn", F.col("reply_to").alias("start"), F.lit(1).cast("long").alias("depth")),
                 "reply-ways")
    while True:
        further = ways.select("thread", F.col("turn").alias("start"), F.col("start").alias("next"),
                              F.col("depth").alias("more"))
        ways = saved(ways.join(further, ["thread", "start"], "left").select(
            "thread", "turn", F.coalesce("next", "start").alias("start"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")),
            "reply-ways")
        if ways.where("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, sorted so that each conversation is in reply order.

    ``messages`` has ``conv_id`` (the thread), ``turn`` (its order there),
    ``role`` and ``text``; other columns are not read. Returns one row per
    message: ``conv_id``, ``start_turn`` (the message that began the
    conversation), ``turn``, ``reply_to``, ``depth``, ``role`` and ``text``. A
    message that replies to none begins a conversation. Messages without a
    thread count as one thread; without a turn, a message neither replies nor
    is replied to. Rows that repeat a turn share its links. A null text is empty.
    """
    rows = messages.select(F.struct("conv_id").alias("thread"), "turn", "role", "text")
    links = saved(replies(rows), "replies")
    ways = _first_messages(links)
    return (rows.join(links, ["thread", "turn"], "left").join(ways, ["thread", "turn"], "left")
            .select("thread.conv_id", F.coalesce("start", "turn").alias("start_turn"), "turn", "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "role", own_text(F.col("text")).alias("text"))
            .orderBy("conv_id", "start_turn", "turn"))
