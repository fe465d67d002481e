"""Bursts against a search of all state sequences, and daily counts of a stream in pieces."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from socialtext.operators.bursts import burst_states, word_bursts
from socialtext.sources.tables import POSTS
from socialtext.streaming.topic_words import stream_topic_words, topic_words


def _cost(states, used, totals, p):
    cost = 0.0
    for k, (burst, r, d) in enumerate(zip(states, used, totals)):
        q = 2 * p if burst else p
        cost -= r * math.log(q) + (d - r) * math.log(1 - q)
        cost += math.log(len(states)) if burst and not (k and states[k - 1]) else 0
    return cost


def test_bursts_cost_least_of_all_sequences(spark):
    pick, rows = random.Random(5), []
    # Made-up counts: on each platform, some words are used in spells.
    for platform in ("a", "b"):
        for week, word in itertools.product(range(9), range(12)):
            n = pick.choice([0, 0, 1, 2]) + (pick.randrange(8, 30) if word and (week // 3 + word) % 5 == 0 else 0) + (200 if word == 0 else 0)
            rows += [(platform, dt.date(2026, 1, 5) + dt.timedelta(7 * week), f"w{word}", n)] * (n > 0)
    counts = spark.createDataFrame(rows, "platform string, week date, word string, count long")
    got = {}
    for r in word_bursts(counts).collect():
        got.setdefault((r.platform, r.word), []).append(r)
    assert len(got) > 5
    firsts = {key: min(r.first_week for r in found) for key, found in got.items()}
    for platform, word in itertools.product("ab", [f"w{k}" for k in range(12)]):
        weeks = sorted({w for p, w, _, _ in rows if p == platform})
        totals = [sum(n for p, w, _, n in rows if (p, w) == (platform, week)) for week in weeks]
        used = [sum(n for p, w, x, n in rows if (p, w, x) == (platform, week, word)) for week in weeks]
        share = sum(used) / sum(totals)
        found = got.get((platform, word), [])
        if share >= 0.5:
            assert not found
            continue
        states = [any(r.first_week <= week <= r.last_week for r in found) for week in weeks]
        least = min(_cost(s, used, totals, share) for s in itertools.product([False, True], repeat=len(weeks)))
        assert math.isclose(_cost(states, used, totals, share), least, abs_tol=1e-6)
        for r in found:
            inside = [k for k, week in enumerate(weeks) if r.first_week <= week <= r.last_week]
            assert r["count"] == sum(used[k] for k in inside)
            saved = sum(used[k] * math.log(2) + (totals[k] - used[k]) * math.log((1 - 2 * share) / (1 - share)) for k in inside)
            assert math.isclose(r.weight, saved, abs_tol=1e-6)
            assert r.other_first_week == firsts.get(("b" if platform == "a" else "a", word))


@pytest.mark.parametrize("gains,want", [([], []), ([-1.0], [0]), ([3.0, -0.5, 3.0], [1, 1, 1]), ([3.0, -9.0, 0.5, 3.0], [1, 0, 1, 1])])
def test_burst_states_of_short_series(spark, gains, want):
    row = spark.createDataFrame([(gains,)], "gains array<double>").select(burst_states(F.col("gains"), F.lit(1.0)).alias("s")).first()
    assert row.s == want


def test_daily_counts_follow_late_and_repeated_posts(spark):
    base = tempfile.mkdtemp(prefix="topic-words-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")

    def post(ident, day, text, batch):
        # Made-up posts of the topic.
        at = dt.datetime(2026, 3, day, 12)
        return ident, at, f"{text} #harborlights2", "en", False, batch, at

    batches = [[post(9, 5, "Boats boats", 1), post(8, 5, "boats", 1)],
               [post(9, 5, "changed", 2), post(7, 4, "the boats", 2), post(7, 4, "the boats", 2)],
               [post(6, 5, "boats", 3)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, POSTS).coalesce(1).write.parquet(f"{landing}/p={n}")
        stream_topic_words(spark, landing, out, os.path.join(base, "ckpt"), ["the"], max_files=1)
    tag = "#harborlights2"
    want = {(4, "boats", 1, 1), (4, tag, 1, 1), (5, "boats", 3, 4), (5, tag, 3, 3)}
    assert {(r.day.day, r.word, r.n_posts, r["count"]) for r in topic_words(spark, out).collect()} == want
    stream_topic_words(spark, landing, out, os.path.join(base, "ckpt-replay"), ["the"])
    assert {(r.day.day, r.word, r.n_posts, r["count"]) for r in topic_words(spark, out).collect()} == want
