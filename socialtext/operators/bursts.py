"""Bursts: weeks in which a word is suddenly used far more than usual.

Each word is calm or bursting in each week. While calm, it makes up its usual
share of all words; while bursting, twice that. The states that explain the
counts at least cost are found by dynamic programming, where each start of a
burst costs the logarithm of the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.operators.sizing import broadcast_if_small, materialize


def burst_states(gains: Column, start: Column) -> Column:
    """An array with 1 for each bursting week and 0 for each calm one.

    ``gains`` holds what bursting saves in each week, in order, and ``start``
    what each start of a burst costs.
    """
    # The most that can be saved so far if the last week is calm or bursting, and the states that do so.
    none = F.array().cast("array<int>")
    zero = F.struct(F.lit(0.0).alias("calm"), F.lit(float("-inf")).alias("burst"), none.alias("calm_states"), none.alias("burst_states"))

    def week(best: Column, gain: Column) -> Column:
        stop, begin = best.burst > best.calm, best.calm - start > best.burst
        return F.struct(
            F.greatest(best.calm, best.burst).alias("calm"),
            (gain + F.greatest(best.burst, best.calm - start)).alias("burst"),
            F.concat(F.when(stop, best.burst_states).otherwise(best.calm_states), F.array(F.lit(0))).alias("calm_states"),
            F.concat(F.when(begin, best.calm_states).otherwise(best.burst_states), F.array(F.lit(1))).alias("burst_states"))

    return F.aggregate(gains, zero, week, lambda best: F.when(best.burst > best.calm, best.burst_states).otherwise(best.calm_states))


def _runs(states: Column) -> Column:
    """The first and last place (from 1) of every run of ones."""
    places = F.sequence(F.lit(1), F.size(states))
    at = lambda place: F.coalesce(F.get(states, place - 1), F.lit(0))
    firsts = F.filter(places, lambda p: (at(p) == 1) & (at(p - 1) == 0))
    lasts = F.filter(places, lambda p: (at(p) == 1) & (at(p + 1) == 0))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def word_bursts(counts: DataFrame) -> DataFrame:
    """Every burst of every word, from ``platform``, ``week``, ``word`` and ``count``.

    ``weight`` is what the burst's weeks save by bursting, without the cost of
    its start. ``other_first_week`` is when the word first bursts on another
    platform. Words that make up half of a platform's words or more never burst.
    """
    counts = materialize(counts)
    totals = counts.groupBy("platform", "week").agg(F.sum("count").alias("total"))
    weeks = broadcast_if_small(totals.groupBy("platform").agg(
        F.sort_array(F.collect_list(F.struct("week", "total"))).alias("weeks"), F.sum("total").alias("words")))
    used = counts.groupBy("platform", "word").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("used"), F.sum("count").alias("uses"))
    share = F.col("uses") / F.col("words")
    # Bursting multiplies the chance of the word by 2, and that of all others by this.
    others = F.log((1 - 2 * share) / (1 - share))
    series = (used.join(weeks, "platform").where(share < 0.5)
              .withColumn("others", others).withColumn("start", F.log(F.size("weeks").cast("double")))
              .withColumn("series", F.transform("weeks", lambda w: F.coalesce(F.try_element_at("used", w.week), F.lit(0))))
              .withColumn("gains", F.zip_with("series", "weeks", lambda r, w: r * F.log(F.lit(2.0)) + (w.total - r) * F.col("others")))
              # Most words are too rare to burst at all.
              .where(F.aggregate("gains", F.lit(0.0), lambda sum, g: sum + F.greatest(g, F.lit(0.0))) > F.col("start"))
              .withColumn("states", burst_states(F.col("gains"), F.col("start"))))
    within = lambda column: F.slice(column, F.col("run.first"), F.col("run.last") - F.col("run.first") + 1)
    bursts = materialize(series.select("*", F.explode(_runs(F.col("states"))).alias("run")).select(
        "platform", "word", F.element_at("weeks", F.col("run.first")).week.alias("first_week"),
        F.element_at("weeks", F.col("run.last")).week.alias("last_week"),
        F.aggregate(within("series"), F.lit(0).cast("long"), lambda sum, r: sum + r).alias("count"),
        F.aggregate(within("gains"), F.lit(0.0), lambda sum, g: sum + g).alias("weight")))
    first = bursts.groupBy("platform", "word").agg(F.min("first_week").alias("began"))
    elsewhere = (first.alias("a").join(first.alias("b"), "word").where("a.platform != b.platform")
                 .groupBy("a.platform", "word").agg(F.min("b.began").alias("other_first_week")))
    return bursts.join(elsewhere, ["platform", "word"], "left").select(
        "platform", "word", "first_week", "last_week", "count", "weight", "other_first_week")
