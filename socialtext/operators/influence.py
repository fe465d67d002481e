"""Who is influential in a network of replies.

An author's influence is what those who reply to them pass on: each shares 0.85
of their own among the authors they reply to. The sum over ever longer chains of
replies is built round by round; every round is one join and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.operators.sizing import RoundStore

PASSED_ON = 0.85
#: How far an influence may be off, as a share of itself, before all are scaled to a sum of one.
ACCURACY = 2e-4


def author_influence(authors: DataFrame, replies: DataFrame) -> DataFrame:
    """``author_id``, ``replies_received`` and ``influence`` of every author.

    ``authors`` has a distinct ``author_id``; ``replies`` has one row per reply, ``author_id``
    and ``to_author``, both among the authors and different. The influences sum to one;
    authors who reply to nobody pass theirs on to everybody alike.

    What later rounds add is bounded by how much each author's gain grew or shrank
    within two rounds, so the rounds end once that is known well enough. Two rounds,
    because the gains of two authors who only answer each other swing to and fro. Longer
    rings of that kind take more rounds, until all gains together are too small to matter.
    """
    store = RoundStore(authors.sparkSession, "influence")
    pairs = replies.groupBy("author_id", "to_author").agg(F.count(F.lit(1)).alias("n"))
    written = replies.groupBy("author_id").agg(F.count(F.lit(1)).alias("written"))
    links = store.save(pairs.join(written, "author_id").select(
        "author_id", "to_author", "n", (PASSED_ON * F.col("n") / F.col("written")).alias("share")))
    one, none = F.lit(1.0), F.lit(0.0)
    state = store.save(authors.select("author_id", one.alias("total"), one.alias("last"), none.alias("before")))
    while True:
        passed = (state.where("last > 0").join(links, "author_id").groupBy(F.col("to_author").alias("author_id"))
                  .agg(F.sum(F.col("last") * F.col("share")).alias("gain")))
        gain = F.coalesce("gain", none)
        state = store.save(state.join(passed, "author_id", "left").select(
            "author_id", (F.col("total") + gain).alias("total"), gain.alias("last"), F.col("last").alias("before"),
            F.col("before").alias("earlier")))
        growth = F.when(F.col("earlier") > 0, F.col("last") / F.col("earlier")).otherwise(F.lit(float("inf")))
        least, most, weight, passing = state.where("last > 0 or earlier > 0").agg(
            F.min(growth), F.max(growth), F.max((F.col("last") + F.col("before")) / F.col("total")), F.sum("last")).first()
        if not passing or passing * PASSED_ON / (1 - PASSED_ON) <= ACCURACY:
            to_come = 0.0
            break
        if most < 1:
            low, high = least / (1 - least), most / (1 - most)
            if (high - low) / 2 * weight <= ACCURACY:
                to_come = (low + high) / 2
                break
    whole = F.col("total") + to_come * (F.col("last") + F.col("before"))
    received = links.groupBy(F.col("to_author").alias("author_id")).agg(F.sum("n").alias("replies_received"))
    return (state.crossJoin(F.broadcast(state.agg(F.sum(whole).alias("all")))).join(received, "author_id", "left")
            .select("author_id", F.coalesce("replies_received", F.lit(0)).alias("replies_received"),
                    (whole / F.col("all")).alias("influence")))
