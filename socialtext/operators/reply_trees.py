"""The shape of discussions: depths and sizes in a forest of replies.

Every reply knows its parent. In each round, it learns who stands twice as far
above it, so a chain of n replies takes log2(n) rounds, and each round is one
aggregate and two joins over all replies at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialtext.operators.sizing import RoundStore


def _climbed(replies: DataFrame, store: RoundStore) -> DataFrame:
    """Climb from every reply until no further chain ends.

    ``replies`` has ``id``, ``up`` (the parent; null where the chain ends) and ``top`` (whether
    it ends as it should). Returns ``id``, ``up`` (still set for those that lead into a
    circle), ``top`` and ``steps`` (of the end of the chain, and the replies on it), and
    ``below``: the replies in the tree under each, itself included.
    """
    state = store.save(replies.select("id", "up", "top", F.lit(1).cast("long").alias("steps"), F.lit(1).cast("long").alias("below")))
    climbing = state.where("up is not null").count()
    while climbing:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("end"), F.col("steps").alias("more"))
        gained = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("below").alias("gained"))
        state = store.save(state.join(above, "up", "left").join(gained, "id", "left").select(
            "id", F.col("next").alias("up"), F.coalesce("end", "top").alias("top"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("below") + F.coalesce("gained", F.lit(0))).alias("below")))
        left = state.where("up is not null").count()
        if left == climbing:
            break
        climbing = left
    return state


def _circles(replies: DataFrame, size: int, store: RoundStore) -> DataFrame:
    """``id`` and ``circle`` (its least id) of the replies on a circle; every chain in ``replies`` leads into one.

    After as many steps up as there are replies, each stands on a circle, and
    every place of a circle is taken.
    """
    state = store.save(replies.select("id", "up", F.col("id").alias("circle")))
    for _ in range(size.bit_length()):
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("circle").alias("other"))
        state = store.save(state.join(above, "up").select("id", F.col("next").alias("up"), F.least("circle", "other").alias("circle")))
    return state.join(state.select(F.col("up").alias("id")).distinct(), "id", "left_semi").select("id", "circle")


def reply_trees(comments: DataFrame) -> DataFrame:
    """``id``, ``depth``, ``n_replies`` and ``n_descendants`` of every comment.

    ``comments`` has a distinct ``id`` and a ``parent_id``: ``t1_`` and the id of a comment, or
    ``t3_`` and that of the submission for a top-level comment, whose depth is 1.
    The depth is null if the parents never lead to a top-level comment: because
    one is absent, or because they run in a circle. On a circle, each comment is
    below all others.
    """
    store = RoundStore(comments.sparkSession, "reply-trees")
    parent = F.when(F.col("parent_id").startswith("t1_"), F.expr("substring(parent_id, 4)"))
    named = store.save(comments.select("id", parent.alias("parent"), F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).alias("top")))
    known = named.select(F.col("id").alias("up"))
    links = store.save(named.join(known, F.col("parent") == F.col("up"), "left").select("id", "up", "top"))
    replies = links.where("id != up").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("n_replies"))
    state = _climbed(links, store)
    sizes = state.where("up is null").select("id", F.when(F.col("top"), F.col("steps")).cast("int").alias("depth"),
                                             (F.col("below") - 1).alias("n_descendants"))
    turning = store.save(links.join(state.where("up is not null").select("id"), "id", "left_semi"))
    if size := turning.count():
        circles = store.save(_circles(turning, size, store))
        trees = _climbed(turning.join(circles, "id", "left").select(
            "id", F.when(F.col("circle").isNull(), F.col("up")).alias("up"), "top"), store).join(circles, "id", "left")
        whole = trees.where("circle is not null").groupBy("circle").agg(F.sum("below").alias("whole"))
        sizes = sizes.unionByName(trees.join(whole, "circle", "left").select(
            "id", F.lit(None).cast("int").alias("depth"), (F.coalesce("whole", "below") - 1).alias("n_descendants")))
    return sizes.join(replies, "id", "left").select("id", "depth", F.coalesce("n_replies", F.lit(0)).alias("n_replies"), "n_descendants")
