"""Command-line entry points: ``python -m socialtext.plans.cli JOB INPUT OUTPUT``.

INPUT is the folder holding the raw tables (``<name>.parquet``); OUTPUT is
the folder the job writes. Every job overwrites its own outputs, so a rerun
replaces rather than appends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from socialtext.session import build_session


def similarity(spark, src, out, exclude=()):
    from socialtext.plans.terms import cross_platform_similarity
    from socialtext.sources.archive import exclude_groups
    from socialtext.sources.sinks import write_grouped_json
    # Communities are fitted apart, so leaving some out changes no other.
    pairs = exclude_groups(cross_platform_similarity(spark, src), exclude)
    write_grouped_json(pairs, f"{out}/similarity", ["community"])


def keywords(spark, src, out):
    from socialtext.plans.terms import platform_keywords
    from socialtext.sources.sinks import write_grouped_json
    write_grouped_json(platform_keywords(spark, src), f"{out}/keywords", ["community", "platform"])


def word_frequencies(spark, src, out):
    from socialtext.plans.reports import word_frequencies as wf
    counts = wf(spark, src).persist()
    comments = counts.filter(F.col("community").isNotNull())
    # One delimited report per community, and one for the posts.
    comments.select("community", "word", "count").repartition("community") \
        .write.mode("overwrite").partitionBy("community").csv(f"{out}/word_counts")
    counts.filter(F.col("community").isNull()).select("platform", "word", "count") \
        .coalesce(1).write.mode("overwrite").csv(f"{out}/post_word_counts")
    counts.unpersist()


def score_report(spark, src, out):
    from socialtext.plans.reports import score_report as sr
    from socialtext.operators.stats import score_series
    from socialtext.sources.sinks import write_grouped_json, write_report
    write_grouped_json(sr(spark, src), f"{out}/scores", ["community"])
    # Gather every written part back into one table, then the chart table.
    gathered = spark.read.schema("n long, mean double, stddev double, min long, max long, "
                                 "community string").json(f"{out}/scores")
    write_report(score_series(gathered), f"{out}/score_chart", header=True)


def flatten_comments(spark, src, out):
    from socialtext.plans.documents import flatten_comments_text
    from socialtext.sources.sinks import write_lines
    write_lines(flatten_comments_text(spark, src), "line", f"{out}/comments_flat")


def export_corpus(spark, src, out):
    from socialtext.plans.documents import export_tagged_corpus
    from socialtext.sources.sinks import write_lines
    write_lines(export_tagged_corpus(spark, src), "line", f"{out}/tagged_corpus")


def filtered_similarity(spark, src, out):
    from socialtext.plans.terms import score_filtered_similarity
    from socialtext.sources.sinks import write_grouped_json
    write_grouped_json(score_filtered_similarity(spark, src), f"{out}/filtered_similarity", ["community"])


def clean_posts(spark, src, out):
    from socialtext.plans.vectors import clean_tagged_posts
    from socialtext.sources.sinks import write_lines
    write_lines(clean_tagged_posts(spark, src), "line", f"{out}/posts_clean", line_sep="\r\n",
                order=["file_name", "line_no"])


def collect_posts(spark, src, out):
    from socialtext.plans.topic_posts import collect_topic_posts
    from socialtext.sources.sinks import write_lines
    write_lines(collect_topic_posts(spark, src), "line", f"{out}/topic_posts",
                order=[F.desc("post_id")])


def embed_corpus(spark, src, out):
    from socialtext.plans.documents import flatten_comments_text
    from socialtext.plans.embeddings import embed_corpus as ec
    from socialtext.plans.embedding_inputs import embedding_corpus
    from socialtext.sources.sinks import write_lines, write_vectors
    write_lines(flatten_comments_text(spark, src), "line", f"{out}/comments_flat")
    corpus = embedding_corpus(spark, src, 1.0)
    line = F.concat(F.col("platform"), F.lit(";"), F.array_join("tokens", " "))
    write_lines(corpus.filter("is_train"), line, f"{out}/train", order=["position"])
    write_lines(corpus.filter(~F.col("is_train")), line, f"{out}/test", order=["position"])
    write_vectors(ec(spark, src), "vector", f"{out}/vectors", label="platform")


def train_test(spark, src, out):
    from socialtext.plans.embedding_inputs import train_test_split
    from socialtext.sources.sinks import write_lines
    split = train_test_split(spark, src)
    write_lines(split.filter("is_train"), "doc_ref", f"{out}/train", order=["position"])
    write_lines(split.filter(~F.col("is_train")), "doc_ref", f"{out}/test", order=["position"])


def post_word_vectors(spark, src, out):
    from socialtext.plans.embeddings import embed_posts_word_vectors
    from socialtext.sources.sinks import write_vectors
    write_vectors(embed_posts_word_vectors(spark, src), "vector", f"{out}/word_vectors",
                  label="word")


def cluster_report(spark, src, out):
    from socialtext.operators.vectors import composition
    from socialtext.plans import clustering
    from socialtext.plans.layout import tsne_layout_3d
    from socialtext.sources.sinks import write_report, write_vectors
    curve = clustering.kmeans_elbow_curve(spark, src)
    write_report(curve.select("k", "cost").orderBy("k"), f"{out}/cost_curve")
    labelled = clustering.cluster_report(spark, src).persist()
    write_report(composition(labelled, "cluster"), f"{out}/composition", header=True)
    vectors = clustering.imputed_vectors(spark, src).join(labelled.drop("platform"),
                                                          ["file_name", "line_no"])
    write_vectors(vectors, "vector", f"{out}/clustered_vectors", label="cluster", label_last=True)
    layout = tsne_layout_3d(spark, src)
    write_vectors(layout.orderBy("file_name", "line_no"), "coords", f"{out}/layout_3d", sep="   ")
    labelled.unpersist()


def cluster_corpus(spark, src, out):
    from socialtext.operators.vectors import composition
    from socialtext.operators.words import word_counts
    from socialtext.plans.clustering import cluster_embedded_corpus
    from socialtext.plans.embedding_inputs import embedding_corpus
    from socialtext.sources.sinks import write_grouped_json, write_report
    cluster_embedded_corpus(spark, src).write.mode("overwrite").parquet(f"{out}/clustered_documents")
    labelled = spark.read.parquet(f"{out}/clustered_documents")
    write_report(composition(labelled, "cluster"), f"{out}/platforms", header=True)
    texts = embedding_corpus(spark, src, 1.0).select("doc_ref", "tokens").join(labelled.select("doc_ref", "cluster"), "doc_ref")
    write_grouped_json(word_counts(texts, ["cluster"]), f"{out}/cluster_words", ["cluster"])


def relabel_vectors(spark, src, out):
    from socialtext.plans.vectors import relabel_vector_lines
    from socialtext.sources.sinks import write_lines
    r = relabel_vector_lines(spark, src)
    write_lines(r, "labelled", f"{out}/labelled", order=["file_name", "line_no"])
    write_lines(r, "bare", f"{out}/bare", order=["file_name", "line_no"])


def validate_lines(spark, src, out):
    from socialtext.plans.documents import invalid_post_lines
    from socialtext.plans.vectors import invalid_vector_lines
    invalid_post_lines(spark, src).write.mode("overwrite").parquet(f"{out}/post_line_quarantine")
    invalid_vector_lines(spark, src).write.mode("overwrite").parquet(f"{out}/vector_line_report")


def ingest_posts(spark, src, out):
    from socialtext.streaming import ingest
    ingest.ingest_posts(spark, src, f"{out}/archive", f"{out}/checkpoint")


def ingest_threads(spark, src, out, seen=None):
    from socialtext.sources.tables import read_table
    from socialtext.streaming import ingest
    seen_ids = read_table(spark, seen, "submissions").select("id") if seen else \
        spark.createDataFrame([], "id string")
    ingest.ingest_threads(spark, src, out, f"{out}/checkpoint", seen_ids)


def comment_upserts(spark, src, out):
    from socialtext.streaming import ingest
    ingest.stream_comment_upserts(spark, src, f"{out}/log", f"{out}/checkpoint")
    ingest.current_comments_view(spark, f"{out}/log").write.mode("overwrite").parquet(f"{out}/current")


def refresh_archive(spark, src, out):
    from socialtext.plans import refresh
    refresh.refresh_archive(spark, src, out)


def thread_similarity(spark, src, out, exclude=()):
    from socialtext.plans.crawled_threads import archive_crawled_threads, similar_posts
    from socialtext.sources.sinks import write_grouped_json
    archive_crawled_threads(spark, src, f"{out}/archive")
    write_grouped_json(similar_posts(spark, src, f"{out}/archive", exclude), f"{out}/thread_similarity", ["community"])


def topic_word_counts(spark, src, out):
    from socialtext.plans.inputs import load_stop_words
    from socialtext.streaming.topic_words import stream_topic_words
    stream_topic_words(spark, f"{src}/posts*.parquet", out, f"{out}/checkpoint", load_stop_words(spark, src))


def tell_platforms_apart(spark, src, out):
    from socialtext.operators.platform_words import roc_curve, telling_words
    from socialtext.plans.classification import dealt_corpus, scored_corpus
    from socialtext.sources.sinks import write_report
    docs = dealt_corpus(spark, src)
    scored_corpus(docs).select("doc_ref", "platform", "fold", "is_post", "log_odds", "post_probability") \
        .write.mode("overwrite").parquet(f"{out}/predictions")
    curve = roc_curve(spark.read.parquet(f"{out}/predictions")).persist()
    write_report(curve, f"{out}/roc_curve", header=True)
    write_report(curve.agg(F.max("area").alias("area")), f"{out}/area_under_curve", header=True)
    curve.unpersist()
    write_report(telling_words(docs), f"{out}/telling_words", header=True)


JOBS = {
    "similarity": similarity, "keywords": keywords, "word-frequencies": word_frequencies,
    "export-corpus": export_corpus, "filtered-similarity": filtered_similarity,
    "score-report": score_report, "flatten-comments": flatten_comments,
    "clean-posts": clean_posts, "collect-posts": collect_posts, "embed-corpus": embed_corpus,
    "train-test": train_test, "post-word-vectors": post_word_vectors,
    "cluster-report": cluster_report, "relabel-vectors": relabel_vectors,
    "validate-lines": validate_lines, "ingest-posts": ingest_posts,
    "ingest-threads": ingest_threads, "comment-upserts": comment_upserts,
    "refresh-archive": refresh_archive, "cluster-corpus": cluster_corpus,
    "thread-similarity": thread_similarity, "topic-word-counts": topic_word_counts,
    "tell-platforms-apart": tell_platforms_apart,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="socialtext", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of raw tables, or a landing folder for ingest jobs")
    parser.add_argument("output", help="folder the job writes")
    parser.add_argument("--seen", help="raw-table folder whose submissions count as archived")
    parser.add_argument("--exclude", action="append", default=[], metavar="COMMUNITY",
                        help="community that the similarity jobs leave out; may be repeated")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark: SparkSession = build_session(f"socialtext-{args.job}", master=args.master)
    if args.job == "ingest-threads":
        JOBS[args.job](spark, args.input, args.output, args.seen)
    elif args.job in ("similarity", "thread-similarity"):
        JOBS[args.job](spark, args.input, args.output, args.exclude)
    else:
        JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
