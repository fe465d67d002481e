"""Telling posts from comments by their words alone, with multinomial naive Bayes.

The documents are dealt into folds, and each is judged by a model of the other
folds. No fold needs a training run of its own: words are counted per fold
once, and a fold's counts are taken off the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialtext.operators.sizing import broadcast_if_small

#: Fold number that no document has; leaving it out keeps every document.
NO_FOLD = -1


def word_weights(docs: DataFrame, left_out: Sequence[int]) -> DataFrame:
    """``fold``, ``word`` and ``weight``: how much the word speaks for a post, learned outside the fold.

    ``docs`` has ``fold``, ``is_post`` and ``tokens``. A weight is the logarithm of
    how much more often posts use the word than comments, with one added to every
    count. Words that only the fold itself has are left out.
    """
    said = docs.select("fold", "is_post", F.explode("tokens").alias("word"))
    sides = {"posts": F.col("is_post"), "comments": ~F.col("is_post")}
    counts = said.groupBy("word").agg(*[F.count_if(of).alias(side) for side, of in sides.items()], *[
        F.count_if(of & (F.col("fold") == k)).alias(f"{side}_{k}") for side, of in sides.items() for k in left_out])
    outside = counts.select("word", F.explode(F.array(*[F.struct(F.lit(k).alias("fold"), *[
        (F.col(side) - F.col(f"{side}_{k}")).alias(side) for side in sides]) for k in left_out])).alias("of")).select(
            "word", "of.*").where("posts + comments > 0")
    sums = outside.groupBy("fold").agg(F.count(F.lit(1)).alias("words"), *[F.sum(side).alias(f"all_{side}") for side in sides])
    share = lambda side: (F.col(side) + 1) / (F.col(f"all_{side}") + F.col("words"))
    return outside.join(F.broadcast(sums), "fold").select("fold", "word", F.log(share("posts") / share("comments")).alias("weight"))


def held_out_odds(docs: DataFrame, folds: int) -> DataFrame:
    """``doc_ref``, ``log_odds`` and ``post_probability`` of every document, by a model that has not seen its fold.

    ``docs`` has a distinct ``doc_ref``, ``fold`` (from 0), ``is_post`` and ``tokens``. A document
    without a known word gets the share of posts in the other folds.
    """
    weights = broadcast_if_small(word_weights(docs, range(folds)))
    said = (docs.select("doc_ref", "fold", F.explode("tokens").alias("word")).join(weights, ["fold", "word"])
            .groupBy("doc_ref").agg(F.sum("weight").alias("said")))
    sizes = docs.groupBy("fold").agg(F.count_if("is_post").alias("p"), F.count_if(~F.col("is_post")).alias("c"))
    # One row per fold, so the window over all of them is small.
    every = Window.partitionBy()
    prior = sizes.select("fold", F.log((F.sum("p").over(every) - F.col("p") + 1) / (F.sum("c").over(every) - F.col("c") + 1)).alias("prior"))
    odds = F.col("prior") + F.coalesce("said", F.lit(0.0))
    return (docs.select("doc_ref", "fold").join(F.broadcast(prior), "fold").join(said, "doc_ref", "left")
            .select("doc_ref", odds.alias("log_odds"), (1 / (1 + F.exp(-odds))).alias("post_probability")))


def roc_curve(scored: DataFrame, step: float = 0.1, most: float = 100.0) -> DataFrame:
    """``log_odds`` from high to low, with the shares of comments and posts at or above it and the area up to there.

    ``scored`` has ``log_odds`` and ``is_post``. Odds are rounded to ``step`` and kept within
    ``most``, so the curve has a bounded number of points; the last area is that of the curve.
    """
    level = F.round(F.greatest(F.least("log_odds", F.lit(most)), F.lit(-most)) / step)
    levels = scored.groupBy(level.alias("level")).agg(F.count_if("is_post").alias("p"), F.count_if(~F.col("is_post")).alias("c"))
    down, every = Window.orderBy(F.desc("level")), Window.partitionBy()
    so_far = {side: F.try_divide(F.sum(side).over(down), F.sum(side).over(every)) for side in "pc"}
    points = levels.select("level", so_far["c"].alias("comments"), so_far["p"].alias("posts"))
    width = F.col("comments") - F.lag("comments", 1, 0.0).over(down)
    strip = width * (F.col("posts") + F.lag("posts", 1, 0.0).over(down)) / 2
    return (points.withColumn("strip", strip)
            .select((F.col("level") * step).alias("log_odds"), "comments", "posts", F.sum("strip").over(down).alias("area")))


def telling_words(docs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` words that speak most for each platform, learned from all documents: ``is_post``, ``word``, ``weight``."""
    weights = word_weights(docs, [NO_FOLD])
    sides = [weights.where(F.col("weight") * sign > 0).orderBy(F.desc(F.col("weight") * sign), "word").limit(n) for sign in (1, -1)]
    return sides[0].unionByName(sides[1]).select((F.col("weight") > 0).alias("is_post"), "word", "weight")
