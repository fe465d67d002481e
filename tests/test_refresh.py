"""Current tables that are merged bucket by bucket."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialtext.plans import cli, refresh
from socialtext.sources import current_table
from socialtext.sources.current_table import CurrentTable

FIELDS = T.StructType().add("id", "string").add("score", "long")
ORDER = T.StructType().add("day", "integer")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id string, score bigint, day int").select("id", "score", F.struct("day").alias("_order"))


def _files(table):
    return {os.path.join(d, f) for d, _, files in os.walk(f"{table.path}/rows") for f in files if f.startswith("part-")}


def test_a_merge_rewrites_only_buckets_that_change(spark):
    table = CurrentTable(tempfile.mkdtemp(prefix="current-"), FIELDS, ORDER, buckets=8)
    table.merge(_rows(spark, *[(f"t{k}", k, 1) for k in range(100)]))
    before = _files(table)
    assert table.merge(_rows(spark, ("t7", 70, 2), ("t7", 60, 1), ("t8", 0, 0))) == 1
    assert len(before - _files(table)) == 1
    after = _files(table)
    assert table.merge(_rows(spark, ("t7", 70, 2), ("t8", 0, 0))) == 0 and _files(table) == after
    assert {r.id: r.score for r in table.read(spark).collect()} == {f"t{k}": k for k in range(100)} | {"t7": 70}
    assert table.merge(_rows(spark)) == 0


def test_a_stopped_merge_is_finished_by_the_next(spark, monkeypatch):
    table = CurrentTable(tempfile.mkdtemp(prefix="current-"), FIELDS, ORDER, buckets=2)
    table.merge(_rows(spark, ("a", 1, 1), ("b", 1, 1)))
    write = current_table._write_buckets

    def stop(rows, path, replace):
        if replace == "dynamic":
            raise RuntimeError("stopped while buckets are put in place")
        write(rows, path, replace)

    monkeypatch.setattr(current_table, "_write_buckets", stop)
    with pytest.raises(RuntimeError):
        table.merge(_rows(spark, ("a", 2, 2), ("c", 2, 2)))
    monkeypatch.setattr(current_table, "_write_buckets", write)
    table.merge(_rows(spark, ("b", 0, 0)))
    assert {r.id: r.score for r in table.read(spark).collect()} == {"a": 2, "b": 1, "c": 2}


def test_refreshing_again_changes_nothing(spark, data_dir):
    root, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="refresh-")
    states = []
    for _ in range(2):
        cli.main(["refresh-archive", root, out])
        states.append([sorted(map(str, t.read(spark).collect())) for t in
                       (refresh.current_submissions(f"{out}/submissions"), refresh.current_comments(f"{out}/comments"))]
                      + [spark.read.parquet(f"{out}/quarantine").count()])
    assert states[0] == states[1] and all(states[0])
