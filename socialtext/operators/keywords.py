"""Top terms, keyword rankings and match rankings.

Weights are compared after rounding to 9 decimals, so two engines that sum
the same numbers in a different order still agree on ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialtext.operators.sizing import materialize
from socialtext.operators.tfidf import CommunityCorpus, comment_weights, idf

ROUND = 9


def _first_term(weight: Column) -> Column:
    """Orders a document's terms by falling weight, then by term; null unless the weight is positive."""
    return F.when(weight > 0, F.struct((-F.round(weight, ROUND)).alias("k"), "term", weight.alias("weight"), "platform"))


def top_terms(weights: DataFrame, by: tuple[str, ...] = ("community", "doc_ref")) -> DataFrame:
    """Each document's highest-weighted term; ties go to the smallest term.

    Documents with no positive weight have no top term. The arg-max is a
    ``min`` over ``(-rounded weight, term)`` structs, a plain aggregate with a
    map-side partial step.
    """
    best = (weights.filter(F.col("weight") > 0)
            .groupBy(*by).agg(F.min(_first_term(F.col("weight"))).alias("best")))
    return best.select(*by, F.col("best.platform").alias("platform"),
                       F.col("best.term").alias("term"), F.col("best.weight").alias("weight"))


def ranked(df: DataFrame, by: tuple[str, ...], value: str, limit: int, name: str = "rank") -> DataFrame:
    """Keep rows whose ``rank()`` by rounded ``value`` (descending) is at most
    ``limit``; ties at the limit are all kept.

    The literal bound lets Spark apply a partial top-k before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(F.round(value, ROUND)))
    return df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= limit)


def keyword_weights(tops: DataFrame) -> DataFrame:
    """Sum of top-term weights per ``(community, platform, term)``."""
    return tops.groupBy("community", "platform", "term").agg(F.sum("weight").alias("weight"))


def keyword_sums(corpus: CommunityCorpus) -> DataFrame:
    """``keyword_weights`` of every document's top term, without listing posts per community.

    Without its comments, a community changes a post's weights only through
    the number of documents, which takes few values: one per number of kept
    comments. Sharing a term with the comments only lowers its weight, so a
    post's top term stays on top wherever the comments lack it. Only posts whose
    top term a community's comments have are looked at again for it.
    """
    terms = materialize(corpus.post_tf.join(corpus.post_df(), "term"))
    sizes, shared = corpus.sizes().select("community", "n_docs"), corpus.comment_df()
    # At most one more value than comments are kept per community.
    counts = [r["n_docs"] for r in sizes.select("n_docs").distinct().collect()]
    best = terms.groupBy("doc_ref").agg(*[
        F.min(_first_term(F.col("tf") * idf(F.lit(n), F.col("df_p")))).alias(f"best_{n}") for n in counts])
    tops = materialize(best.select("doc_ref", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n_docs"), F.col(f"best_{n}").alias("best")) for n in counts])).alias("top"))
        .where("top.best is not null").select("doc_ref", "top.n_docs", "top.best.*"))
    untouched = (tops.groupBy("n_docs", "platform", "term").agg(F.sum("weight").alias("weight"))
                 .join(corpus.offered(sizes), "n_docs")
                 .join(corpus.offered(shared), ["community", "term"], "left_anti"))
    lowered = (tops.join(corpus.offered(shared.join(sizes, "community")), ["term", "n_docs"])
               .select("community", "n_docs", "doc_ref").join(terms, "doc_ref")
               .join(corpus.offered(shared), ["community", "term"], "left")
               .withColumn("weight", F.col("tf") * idf(F.col("n_docs"), F.col("df_p") + F.coalesce("df_c", F.lit(0)))))
    comments = comment_weights(corpus).withColumn("platform", F.lit("reddit"))
    columns = ["community", "platform", "term", "weight"]
    return keyword_weights(untouched.select(*columns).unionByName(top_terms(lowered).select(*columns))
                           .unionByName(top_terms(comments).select(*columns)))


def platform_keywords(sums: DataFrame, comment_limit: int = 20, post_limit: int = 2000,
                      comment_platform: str = "reddit") -> DataFrame:
    """Keywords ranked by their summed weights per community and platform, top
    20 for comments and 2000 for posts, ties kept."""
    by = ("community", "platform")
    comments = ranked(sums.filter(F.col("platform") == comment_platform), by, "weight", comment_limit)
    posts = ranked(sums.filter(F.col("platform") != comment_platform), by, "weight", post_limit)
    return comments.unionByName(posts).select(
        "community", "platform", "term", "weight", F.col("rank").cast("int").alias("rank"))


def keyword_overlap(keywords: DataFrame, comment_platform: str = "reddit") -> DataFrame:
    """Keywords a community's comments share with its posts, with both sides'
    weight and rank."""
    c = keywords.filter(F.col("platform") == comment_platform).select(
        "community", "term", F.col("weight").alias("comment_weight"),
        F.col("rank").alias("comment_rank"))
    p = keywords.filter(F.col("platform") != comment_platform).select(
        "community", "term", F.col("weight").alias("post_weight"),
        F.col("rank").alias("post_rank"))
    return c.join(p, ["community", "term"]).select(
        "community", "term", "comment_weight", "comment_rank", "post_weight", "post_rank")


def top_matches(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Each post's ``k`` most similar comments per community, ties kept."""
    return ranked(pairs, ("community", "post_id"), "similarity", k).select(
        "community", "post_id", "comment_id", "similarity", F.col("rank").cast("int").alias("rank"))


def similarity_profile(pairs: DataFrame) -> DataFrame:
    """Per community: how many posts resemble its top comments and how closely.

    ``best`` is each post's highest similarity in the community; the profile
    reports the number of matched posts and pairs, the mean similarity over
    pairs, the mean and maximum of the posts' best similarities.
    """
    per_post = pairs.groupBy("community", "post_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("similarity").alias("_s"),
        F.max("similarity").alias("best"))
    return per_post.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts_matched"), F.sum("_n").alias("n_pairs"),
        (F.sum("_s") / F.sum("_n")).alias("mean_similarity"),
        F.avg("best").alias("mean_best_similarity"), F.max("best").alias("max_similarity"))
