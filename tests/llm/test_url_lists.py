"""URL lists against a brute-force look at every entry."""

import random
from datetime import datetime, timedelta

import pytest

from socialtext.llm.url_lists import judged

START = datetime(2026, 1, 1)
CAPTURES = "id long, url string, fetched_at timestamp, pattern int"
ENTRIES = "pattern string, verdict string, listed_at timestamp"


def plain(url, at, entries):
    """(blocked, pattern): the longest pattern with an entry in force."""
    if not url or at is None:
        return False, None
    host, _, path = url.lower().split("//")[1].split("?")[0].partition("/")
    host, path, best = host.split(":")[0], path.rstrip("/"), (0, None, None)
    for pattern in {p for p, *_ in entries}:
        domain, _, below = pattern.partition("/")
        covered = f"/{path}/".startswith(f"/{below}/") and host == domain if below else f".{host}".endswith(f".{domain}")
        past = [(t, ("off", "allow", "block").index(v)) for p, v, t in entries if p == pattern and t <= at]
        if covered and past and max(past)[1]:
            best = max(best, (len(pattern), pattern, max(past)[1]))
    return best[2] == 2, best[1]


def test_judged_matches_brute_force(spark):
    """Made-up hosts and list histories; one host has a third of all captures."""
    pick = random.Random(5)
    hosts = ["a.org", "m.a.org", "x.m.a.org", "ba.org", "b.net", "hot.com"]
    at = lambda: START + timedelta(hours=pick.randrange(9_000))
    entries = [(pick.choice([*hosts, "org", "a.org/p", "a.org/p/q", "hot.com/p"]),
                pick.choice(["block", "block", "allow", "off"]), at()) for _ in range(120)]
    entries += [(p, "block", t) for p, _, t in entries[:9]]
    urls = [f"https://{h}{port}{path}" for h in hosts for port in ("", ":80")
            for path in ("", "/", "/p", "/p/", "/p/q?r=/z", "/pq", "/P/q/r")]
    captures = [(k, pick.choice(urls + [u for u in urls if "hot" in u] * 3), at(), k) for k in range(900)]
    captures += [(k, None, START, k) for k in range(3)] + [(7, urls[0], None, 1), captures[3], (None, *captures[4][1:])]
    got = judged(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES), "id").collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.id, r.url, r.fetched_at, r.blocked, r.pattern) for r in got) == order(
        (k, u, t, *plain(u, t, entries)) for k, u, t, _ in captures)


@pytest.mark.parametrize("captures,entries", [
    ([], [("a.org", "block", START)]), ([(1, "http://a.org", START, 1)], []),
    ([(1, "not a url", START, 1), (2, "", START, 1)], [(None, "block", START), ("", "block", START), ("x", "what", START), ("x", "block", None)])])
def test_nothing_to_match(spark, captures, entries):
    got = judged(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES), "id").collect()
    assert [r.blocked for r in got] == [False] * len(captures)
