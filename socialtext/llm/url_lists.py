"""Judge web captures by the URL lists that were in force when they were fetched.

A list is a history: dated entries block a pattern, allow it or take it off.
Each entry holds until the pattern's next one, so the history becomes
validity intervals. An as-of join then evaluates every capture against the
entries active at its fetch time; the most specific pattern decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialtext.llm.tables import offered, saved

#: Intervals are joined by the periods of this many days that they touch.
PERIOD_DAYS = 30
VERDICTS = ("off", "allow", "block")


def _place(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL or a pattern, in lower case and without scheme, user, port and query."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?#].*$", ""), r"^[^/@]*@", "")
    return F.rtrim(F.regexp_extract(bare, r"^([^/:]+)", 1), F.lit(".")), F.regexp_extract(bare, r"^[^/]*(/.*?)/*$", 1)


def patterns_of(url: Column) -> Column:
    """Every pattern that covers the URL: its host and parent domains, and the host with each leading path."""
    host, path = _place(url)
    labels, steps = F.split(host, r"\."), F.split(F.substring(path, 2, 1 << 30), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))
    paths = F.when(path != "", F.transform(F.sequence(F.lit(1), F.size(steps)),
                                           lambda k: F.concat(host, F.lit("/"), F.concat_ws("/", F.slice(steps, F.lit(1), k)))))
    return F.when(host != "", F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def _period(at: Column) -> Column:
    return F.floor(F.unix_timestamp(at) / (86_400 * PERIOD_DAYS))


def intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals of dated list entries (``pattern``, ``verdict``, ``listed_at``).

    Returns ``pattern``, ``verdict`` ("block" or "allow"), ``listed_at`` and
    ``until`` (excluded; null while in force). Of entries for one pattern at
    one time, "block" counts before "allow" and that before "off". Entries
    without a pattern, a date or a known verdict are ignored.
    """
    host, path = _place(F.col("pattern"))
    rank = F.array_position(F.array(*map(F.lit, VERDICTS)), F.col("verdict"))
    changes = (entries.select(F.concat(host, path).alias("pattern"), rank.alias("rank"), "listed_at")
               .where("pattern != '' and rank > 0 and listed_at is not null")
               .groupBy("pattern", "listed_at").agg(F.max("rank").alias("rank")))
    until = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return (changes.withColumn("until", until).where("rank > 1")
            .select("pattern", F.when(F.col("rank") == 3, "block").otherwise("allow").alias("verdict"),
                    "listed_at", "until"))


def judged(captures: DataFrame, entries: DataFrame, id_col: str) -> DataFrame:
    """Each capture with the entry that decided about it at fetch time.

    ``captures`` has an id, ``url`` and ``fetched_at``; other columns are not
    read. Returns one row per capture: these three, ``blocked``, and the
    deciding entry's ``pattern``, ``verdict`` and ``listed_at`` (null if none
    was active). A longer pattern is more specific. A capture without a URL or
    a fetch time is not blocked. Repeated captures are judged each.
    """
    rows = captures.select(id_col, "url", "fetched_at")
    # What is decided depends on the URL and the time only, and is decided once for each.
    asked = saved(rows.select("url", "fetched_at").distinct()
                  .select("url", "fetched_at", _period(F.col("fetched_at")).alias("period"),
                          F.explode(patterns_of(F.col("url"))).alias("pattern"))
                  .where("period is not null"), "url-patterns")
    first, last = asked.agg(F.min("period"), F.max("period")).first()
    begins = F.greatest(_period(F.col("listed_at")), F.lit(first))
    ends = F.least(F.coalesce(_period(F.col("until")), F.lit(last)), F.lit(last))
    active = intervals(entries)
    active = saved(active.withColumn("period", F.explode(F.when(begins <= ends, F.sequence(begins, ends)))),
                   "list-intervals")
    decided = (asked.join(offered(active), ["pattern", "period"])
               .where("fetched_at >= listed_at and (until is null or fetched_at < until)")
               .groupBy("url", "fetched_at")
               .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "verdict", "listed_at")).alias("by")))
    return (rows.join(decided, ["url", "fetched_at"], "left")
            .select(id_col, "url", "fetched_at", F.coalesce(F.col("by.verdict") == "block", F.lit(False)).alias("blocked"),
                    "by.pattern", "by.verdict", "by.listed_at"))
