"""TF-IDF fitted separately for each community, and cosine similarity.

For community ``g`` the corpus is every post plus the community's kept top
comments, ``N_g`` documents in all (documents without tokens count too), and

    weight(t, d) = tf(t, d) * ln((N_g + 1) / (df_g(t) + 1)).

A post's weights therefore differ between communities. The similarity job
never materialises them per community: over the ``P`` posts alone a term has
the weight ``u(t) = ln((P + 1) / (df_posts(t) + 1))``, and a community adds
``d_g = ln((N_g + 1) / (P + 1))``. A post's squared norm in ``g`` is then

    s2 + 2 d_g s1 + d_g^2 s0 + sum over t shared with g's comments of
                              tf^2 (idf_g(t)^2 - (u(t) + d_g)^2)

where ``s0, s1, s2`` are sums of ``tf^2``, ``tf^2 u`` and ``tf^2 u^2`` computed
once per post. All of these are small where weights are small, so terms that
are in nearly every document cost no precision. Only the terms a post shares with a community's comments need
per-community work, which is done where blocks of both meet.

Terms may be strings (exact terms) or integers (hash buckets).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialtext.operators.block_cosines import block_cosines, packed
from socialtext.operators.sizing import BROADCAST_ROWS, materialize


def term_counts(docs: DataFrame, doc_col: str = "doc_ref", tokens_col: str = "tokens",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc, term, tf)`` for every term occurring in a document.

    The explode keeps a document's tokens in one task, so the partial
    aggregate collapses repeats before the shuffle.
    """
    return (docs.select(doc_col, *keep, F.explode(tokens_col).alias("term"))
            .groupBy(doc_col, *keep, "term")
            .agg(F.count(F.lit(1)).alias("tf")))


@dataclass
class CommunityCorpus:
    """Inputs of a per-community TF-IDF fit.

    * ``post_tf``: ``doc_ref, platform, term, tf`` over all posts.
    * ``n_posts``: one row, column ``n_posts`` (posts without tokens count).
    * ``comment_tf``: ``community, doc_ref, term, tf`` of the kept comments
      (at most the top-n comments of each community).
    * ``communities``: ``community, n_comments`` for every community, those
      without kept comments included.
    * ``small``: whether the last two were counted and may be copied to every
      task; otherwise Spark chooses how to join what is derived from them.
    """

    post_tf: DataFrame
    n_posts: DataFrame
    comment_tf: DataFrame
    communities: DataFrame
    small: bool

    def offered(self, df: DataFrame) -> DataFrame:
        """A table with at most as many rows as the comments have terms, marked for broadcasting if small."""
        return F.broadcast(df) if self.small else df

    @classmethod
    def build(cls, post_docs: DataFrame, kept_comments: DataFrame, communities: DataFrame,
              term_fn=None, max_broadcast_rows: int = BROADCAST_ROWS) -> "CommunityCorpus":
        """From ``post_docs(doc_ref, platform, tokens)``, ``kept_comments(community,
        doc_ref, tokens)`` and ``communities(community)``.

        ``term_fn`` turns a document table into ``(doc_ref, ..., term, tf)``;
        exact term counts by default.
        """
        term_fn = term_fn or term_counts
        post_tf = term_fn(post_docs.select("doc_ref", "platform", "tokens"), keep=("platform",))
        n_posts = post_docs.agg(F.count(F.lit(1)).alias("n_posts"))
        kept = kept_comments.select("community", "doc_ref", "tokens")
        comment_tf = materialize(term_fn(kept, keep=("community",)))
        per_comm = kept.groupBy("community").agg(F.count(F.lit(1)).alias("n_comments"))
        comms = materialize(
            communities.select("community").distinct()
            .join(per_comm, "community", "left")
            .select("community", F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments")))
        small = all(t.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows for t in (comment_tf, comms))
        return cls(post_tf, n_posts, comment_tf, comms, small)

    # -- shared pieces -------------------------------------------------------
    def sizes(self) -> DataFrame:
        """``community, n_docs, d`` with ``d = ln((N_g + 1) / (P + 1))``."""
        return (self.communities.crossJoin(F.broadcast(self.n_posts))
                .select("community", (F.col("n_posts") + F.col("n_comments")).alias("n_docs"),
                        F.log1p(F.col("n_comments") / (F.col("n_posts") + 1)).alias("d")))

    def post_df(self) -> DataFrame:
        return self.post_tf.groupBy("term").agg(F.count(F.lit(1)).alias("df_p"))

    def comment_df(self) -> DataFrame:
        return self.comment_tf.groupBy("community", "term").agg(F.count(F.lit(1)).alias("df_c"))


def idf(n_docs: Column, df: Column) -> Column:
    """``ln((n_docs + 1) / (df + 1))``, exact also where the two are nearly equal."""
    return F.log1p((n_docs - df) / (df + 1))


def community_weights(corpus: CommunityCorpus) -> DataFrame:
    """Every ``(community, doc_ref, term)`` weight of every community's fit.

    Posts appear once per community, which is what this table is for; the
    similarity job avoids it.
    """
    sizes = corpus.offered(corpus.sizes())
    df_p = corpus.post_df()
    df_c = corpus.offered(corpus.comment_df())
    posts = (corpus.post_tf.join(df_p, "term")
             .crossJoin(sizes)
             .join(df_c, ["community", "term"], "left")
             .select("community", "doc_ref", "platform", "term", "tf",
                     (F.col("tf") * idf(F.col("n_docs"),
                                         F.col("df_p") + F.coalesce("df_c", F.lit(0))))
                     .alias("weight")))
    comments = (corpus.comment_tf.join(df_c, ["community", "term"])
                .join(df_p, "term", "left")
                .join(sizes, "community")
                .select("community", "doc_ref", F.lit("reddit").alias("platform"), "term", "tf",
                        (F.col("tf") * idf(F.col("n_docs"),
                                            F.col("df_c") + F.coalesce("df_p", F.lit(0))))
                        .alias("weight")))
    return posts.unionByName(comments)


def comment_weights(corpus: CommunityCorpus) -> DataFrame:
    """``community, doc_ref, term, weight`` of the kept comments (small)."""
    df_p = corpus.post_df()
    df_c = corpus.offered(corpus.comment_df())
    return (corpus.comment_tf.join(df_c, ["community", "term"])
            .join(df_p, "term", "left")
            .join(corpus.offered(corpus.sizes()), "community")
            .select("community", "doc_ref", "term",
                    (F.col("tf") * idf(F.col("n_docs"),
                                        F.col("df_c") + F.coalesce("df_p", F.lit(0))))
                    .alias("weight")))


def _post_terms(corpus: CommunityCorpus) -> DataFrame:
    return (corpus.post_tf.join(corpus.post_df(), "term").crossJoin(F.broadcast(corpus.n_posts))
            .select("doc_ref", "term", "tf", "df_p", idf(F.col("n_posts"), F.col("df_p")).alias("u")))


def _packed_posts(corpus: CommunityCorpus, block_posts: int = 512) -> DataFrame:
    """Blocks of posts with their terms and the sums that their norms are made of."""
    square = F.col("tf") * F.col("tf")
    docs = _post_terms(corpus).where("doc_ref is not null").groupBy("doc_ref").agg(
        F.sum(square).cast("double").alias("s0"), F.sum(square * F.col("u")).alias("s1"),
        F.sum(square * F.col("u") * F.col("u")).alias("s2"), F.collect_list(F.struct("term", "tf")).alias("terms"))
    return packed(docs, "doc_ref", math.ceil((corpus.n_posts.first()[0] + 1) / block_posts), "posts")


def _packed_communities(corpus: CommunityCorpus, second: Column, block_comments: int = 1024) -> DataFrame:
    """Blocks of communities, each with all its kept comments.

    An entry holds what a comment's term adds to the dot product per occurrence in
    a post (``value``), and to the squared norm of a post (``change``). ``second``
    says which comments are of the second side of a community.
    """
    own = idf(F.col("n_docs"), F.col("df_c") + F.coalesce("df_p", F.lit(0)))
    u = idf(F.col("n_posts"), F.col("df_p"))
    weight = F.col("tf") * F.col("own")
    entry = F.when(F.col("df_p").isNotNull(), F.struct("term", (weight * F.col("own")).alias("value"),
                                                       (F.col("own") * F.col("own") - (u + F.col("d")) ** 2).alias("change")))
    comments = (corpus.comment_tf.where("doc_ref is not null")
                .join(corpus.offered(corpus.comment_df()), ["community", "term"]).join(corpus.post_df(), "term", "left")
                .join(corpus.offered(corpus.sizes()), "community").crossJoin(F.broadcast(corpus.n_posts)).withColumn("own", own)
                .groupBy("community", "d", "doc_ref")
                .agg(F.sqrt(F.sum(weight * weight)).alias("norm"), F.collect_list(entry).alias("entries")))
    groups = comments.groupBy("community", "d").agg(
        F.collect_list(F.struct("doc_ref", "norm", "entries", second.alias("second"))).alias("comments"))
    n = corpus.communities.agg(F.sum("n_comments")).first()[0] or 0
    return packed(groups, "community", math.ceil((n + 1) / block_comments), "groups")


def cosine_pairs(corpus: CommunityCorpus) -> DataFrame:
    """``community, post_id, comment_id, similarity`` for every positive cosine."""
    return block_cosines(_packed_posts(corpus), _packed_communities(corpus, F.lit(False)))


def paired_communities(corpus: CommunityCorpus, max_broadcast_rows: int = BROADCAST_ROWS) -> CommunityCorpus:
    """The corpus of every two communities together, under the struct ``(a, b)`` of their names, ``a < b``.

    A comment's ``doc_ref`` becomes a struct of its ``community`` and itself, so
    that its side of the pair stays known.
    """
    a, b = (corpus.communities.select(F.col("community").alias(side), F.col("n_comments").alias(f"n_{side}")) for side in "ab")
    both = corpus.offered(a).join(corpus.offered(b), F.col("a") < F.col("b"))
    pairs = materialize(both.select(F.struct("a", "b").alias("pair"), (F.col("n_a") + F.col("n_b")).alias("n_comments")))
    sides = pairs.select("pair", F.explode(F.array("pair.a", "pair.b")).alias("community"))
    comment_tf = materialize(corpus.comment_tf.join(sides, "community").select(
        F.col("pair").alias("community"), F.struct("community", "doc_ref").alias("doc_ref"), "term", "tf"))
    communities = pairs.withColumnRenamed("pair", "community")
    small = all(t.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows for t in (comment_tf, communities))
    return CommunityCorpus(corpus.post_tf, corpus.n_posts, comment_tf, communities, small)


def closer_communities(pairs: CommunityCorpus) -> DataFrame:
    """Which of two communities each post is closer to, from the corpus of ``paired_communities``.

    A post is as similar to a community as to the nearest of its comments; the
    sides are compared after rounding to 9 decimals, and ``closer`` is null if they are equal.
    """
    second = F.col("doc_ref.community") == F.col("community.b")
    best = block_cosines(_packed_posts(pairs), _packed_communities(pairs, second), nearest=True)
    lead = F.round("similarity_a", 9) - F.round("similarity_b", 9)
    return best.select(F.col("community.a").alias("community_a"), F.col("community.b").alias("community_b"), "post_id",
                       "similarity_a", "similarity_b",
                       F.when(lead > 0, F.col("community.a")).when(lead < 0, F.col("community.b")).alias("closer"))


def _merge_zeros(n: Column) -> list[Column]:
    """Statistics over ``n`` partners from those of the ``k`` positive ones.

    The missing ``n - k`` similarities are zeros; the spread merges the
    positives' second moment with the zero group's (Chan's pairwise update),
    so no sum of squares is differenced.
    """
    k, mean_pos, m2 = F.col("k"), F.col("mean_pos"), F.col("m2")
    kk = F.coalesce(k, F.lit(0))
    mean = F.coalesce(mean_pos * kk / n, F.lit(0.0))
    total_m2 = F.coalesce(m2 + mean_pos * mean_pos * kk * (n - kk) / n, F.lit(0.0))
    return [
        n.alias("n_pairs"),
        F.when(kk > 0, F.col("max_pos")).otherwise(F.lit(0.0)).alias("max"),
        F.when(kk == n, F.col("min_pos")).otherwise(F.lit(0.0)).alias("min"),
        mean.alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(total_m2, F.lit(0.0)) / (n - 1))).alias("stddev"),
    ]


def _positive_stats(sims: DataFrame, by: list[str]) -> DataFrame:
    s = F.col("similarity")
    return sims.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.avg(s).alias("mean_pos"),
        (F.var_pop(s) * F.count(F.lit(1))).alias("m2"),
        F.max(s).alias("max_pos"), F.min(s).alias("min_pos"))


def similarity_summary(corpus: CommunityCorpus) -> DataFrame:
    """Per community and document, the spread of its similarity to every
    document of the other platform, zero similarities included.

    Only documents with a non-zero vector take part. A post's vector is zero
    in a community when it has no terms, or when every one of its terms is in
    every post and in every kept comment of that community; that case is
    detected exactly instead of testing a computed norm against zero.
    """
    post_terms = _post_terms(corpus)
    sizes = corpus.sizes()
    n_posts = F.broadcast(corpus.n_posts)
    sims = cosine_pairs(corpus)

    # Comments with a non-zero vector, per community.
    cw = comment_weights(corpus)
    c_nonzero = (cw.groupBy("community", "doc_ref")
                 .agg(F.max("weight").alias("mx")).filter(F.col("mx") > 0)
                 .select("community", "doc_ref"))
    n_c = c_nonzero.groupBy("community").agg(F.count(F.lit(1)).alias("n_c"))

    # Posts with a zero vector, per community.
    per_post = (post_terms.crossJoin(n_posts)
                .groupBy("doc_ref")
                .agg(F.count(F.lit(1)).alias("n_t"),
                     F.sum(F.when(F.col("df_p") == F.col("n_posts"), 1).otherwise(0)).alias("n_u")))
    n_with_terms = per_post.agg(F.count(F.lit(1)).alias("n_with_terms"))
    all_universal = per_post.filter(F.col("n_t") == F.col("n_u")).select("doc_ref", "n_t")
    full_terms = (corpus.offered(corpus.comment_df()).join(corpus.offered(corpus.communities), "community")
                  .filter(F.col("df_c") == F.col("n_comments")).select("community", "term"))
    zero_with_comments = (post_terms.join(all_universal, "doc_ref")
                          .join(full_terms, "term")
                          .groupBy("community", "doc_ref", "n_t")
                          .agg(F.count(F.lit(1)).alias("n_full"))
                          .filter(F.col("n_full") == F.col("n_t"))
                          .select("community", "doc_ref"))
    zero_without_comments = (all_universal.select("doc_ref")
                             .crossJoin(corpus.offered(corpus.communities
                                                    .filter(F.col("n_comments") == 0)
                                                    .select("community"))))
    zero_posts = zero_with_comments.unionByName(zero_without_comments)
    n_zero = zero_posts.groupBy("community").agg(F.count(F.lit(1)).alias("n_zero_k"))
    n_p = (corpus.offered(sizes).crossJoin(n_posts).crossJoin(n_with_terms)
           .join(n_zero, "community", "left")
           .select("community",
                   (F.col("n_with_terms") - F.coalesce("n_zero_k", F.lit(0))).alias("n_p")))

    post_rows = (per_post.select("doc_ref")
                 .crossJoin(corpus.offered(n_c.filter(F.col("n_c") > 0)))
                 .join(zero_posts, ["community", "doc_ref"], "left_anti")
                 .join(_positive_stats(sims.withColumnRenamed("post_id", "doc_ref"),
                                       ["community", "doc_ref"]),
                       ["community", "doc_ref"], "left")
                 .select("community", F.lit("post").alias("side"), "doc_ref",
                         *_merge_zeros(F.col("n_c"))))
    comment_rows = (c_nonzero
                    .join(corpus.offered(n_p.filter(F.col("n_p") > 0)), "community")
                    .join(_positive_stats(sims.withColumnRenamed("comment_id", "doc_ref"),
                                          ["community", "doc_ref"]),
                          ["community", "doc_ref"], "left")
                    .select("community", F.lit("comment").alias("side"), "doc_ref",
                            *_merge_zeros(F.col("n_p"))))
    return post_rows.unionByName(comment_rows)
