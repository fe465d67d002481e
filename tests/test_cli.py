"""Command-line jobs write their outputs, and reruns replace them."""

import glob
import os
import tempfile

import numpy as np
import pytest

from socialtext.plans import cli


def _lines(pattern):
    out = []
    for path in sorted(glob.glob(pattern, recursive=True)):
        if os.path.basename(path).startswith(("_", ".")):
            continue
        with open(path, "rb") as f:
            out += f.read().splitlines(keepends=True)
    return out


def test_similarity_and_scores(spark, sf01):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.main(["similarity", sf01, out])
    communities = {r.community for r in spark.read.json(f"{out}/similarity").select("community").distinct().collect()}
    first = min(communities)
    cli.main(["similarity", sf01, out, "--exclude", first])
    left = {r.community for r in spark.read.json(f"{out}/similarity").select("community").distinct().collect()}
    assert left == communities - {first} and left
    for _ in range(2):
        cli.main(["score-report", sf01, out])
    rows = _lines(f"{out}/similarity/**/*.json")
    assert len(rows) == spark.read.json(f"{out}/similarity").count()
    chart = spark.read.option("header", True).csv(f"{out}/score_chart")
    scores = spark.read.json(f"{out}/scores")
    assert chart.count() == 3 * scores.count()


def test_clean_posts_crlf_and_relabel(spark, sf01):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.main(["clean-posts", sf01, out])
    cli.main(["clean-posts", sf01, out])
    lines = _lines(f"{out}/posts_clean/*")
    assert lines and all(x.endswith(b"\r\n") for x in lines)
    cli.main(["relabel-vectors", sf01, out])
    labelled = _lines(f"{out}/labelled/*")
    assert labelled and all(x.rstrip(b"\n").endswith((b",Twitter", b",Reddit")) for x in labelled)


def test_current_comments_are_merged_once(spark, sf01):
    out, landing = tempfile.mkdtemp(prefix="cli-"), tempfile.mkdtemp(prefix="landing-")
    comments = spark.read.parquet(f"{sf01}/comments.parquet")
    comments.write.parquet(f"{landing}/day=1")
    for _ in range(2):
        cli.main(["comment-upserts", landing, out])
        assert spark.read.parquet(f"{out}/current").count() == comments.select("id").distinct().count()


@pytest.mark.parametrize("job,folder", [
    ("export-corpus", "tagged_corpus"), ("flatten-comments", "comments_flat"), ("collect-posts", "topic_posts"),
    ("train-test", "train"), ("validate-lines", "post_line_quarantine")])
def test_jobs_replace_their_output(spark, sf01, job, folder):
    out, sizes = tempfile.mkdtemp(prefix="cli-"), []
    for _ in range(2):
        cli.main([job, sf01, out])
        sizes.append(sum(os.path.getsize(f) for f in glob.glob(f"{out}/{folder}/part-*")))
    assert sizes[0] == sizes[1] > 0


def test_clustered_corpus_reports_platforms_and_words(spark, data_dir):
    """Clusters are those of their own mean vectors, and every document's words are counted."""
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="cli-")
    cli.main(["cluster-corpus", root, out])
    rows = spark.read.parquet(f"{out}/clustered_documents").collect()
    vectors, labels = np.array([r.vector for r in rows]), np.array([r.cluster for r in rows])
    assert set(labels) == {0, 1, 2, 3} and len({r.doc_ref for r in rows}) == len(rows)
    means = np.array([vectors[labels == c].mean(axis=0) for c in range(4)])
    nearest = ((vectors[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99
    platforms = spark.read.option("header", True).csv(f"{out}/platforms")
    assert {int(r.cluster) for r in platforms.select("cluster").collect()} == {0, 1, 2, 3}
    assert {r.cluster for r in spark.read.json(f"{out}/cluster_words").select("cluster").distinct().collect()} == {0, 1, 2, 3}


def test_thread_similarity_leaves_out_communities(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="cli-")
    cli.main(["thread-similarity", root, out])
    found = {r.community for r in spark.read.json(f"{out}/thread_similarity").select("community").distinct().collect()}
    cli.main(["thread-similarity", root, out, "--exclude", min(found)])
    left = {r.community for r in spark.read.json(f"{out}/thread_similarity").select("community").distinct().collect()}
    assert left == found - {min(found)}


def test_how_well_words_tell_platforms_apart(spark, sf01):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.main(["tell-platforms-apart", sf01, out])
    read = lambda name: spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/{name}")
    scored = spark.read.parquet(f"{out}/predictions").toPandas()
    ranks, posts = scored.log_odds.rank(), scored.is_post.sum()
    area = (ranks[scored.is_post].sum() - posts * (posts + 1) / 2) / posts / (len(scored) - posts)
    assert abs(read("area_under_curve").first().area - area) < 0.01 and area > 0.6
    assert read("roc_curve").count() > 10 and read("telling_words").groupBy("is_post").count().count() == 2
