"""Stages of the corpus pipeline on made-up documents."""

import random

import pytest

from corpus_pipeline import STAGES, in_a_language, run
from socialtext.llm.tables import saved


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_language_labels_stay(spark, label):
    rows = [(k, text, label) for k, text in enumerate(["the cat and the dog", "语言", "é", None, "", "12 % 3"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = in_a_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in got) == [k for k in range(18) if k % 6 < 3]


def test_labelled_documents_are_told_by_their_letters(spark):
    rows = [(k, text, "en") for k, text in enumerate(["the cat and the dog", None, "", "12 % 3"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in in_a_language(spark, docs, "").collect()) == [0, 4, 8, 12, 16]


def test_every_stage_takes_effect(spark, tmp_path):
    """Made-up documents: exact and near copies, a benchmark item, repeated rows, no text, no id, clashing columns."""
    pick = random.Random(1)
    prose = lambda n: " ".join(pick.choice(["river", "stone", "cloud", "walks", "under", "green", "seven", "lamps"]) + str(pick.randrange(50))
                               for _ in range(n))
    texts = [prose(60) for _ in range(12)]
    item = prose(20)
    rows = [(k, text) for k, text in enumerate(texts)]
    rows += [(20, texts[0]), (21, texts[1] + "\n"), (22, texts[2] + " end"), (23, f"{prose(40)} {item} {prose(40)}"), (24, None), (25, "12 + 3")]
    rows += [(30, texts[11] + " twice " * 30)] * 3 + [(None, prose(70))] * 2
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string, id int, row int, digest int, _key int, _leaving int"
    docs = spark.createDataFrame([(k, t, "en", "s", 1, "x", 1, 2, 3, 4, 5) for k, t in rows], schema)
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [f.split()[0] for f in schema.split(", ")]
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda x: (x is None, x)))
    everything = [*range(12), 20, 21, 22, 23, 30, 30, 30, None, None]
    # The longer of two equal texts stays, whatever its id.
    distinct = [0, *range(2, 12), 21, 22, 23, 30, None]
    assert kept == [everything, distinct, [x for x in distinct if x != 22], [x for x in distinct if x not in (22, 23)]]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[-1])
    assert {sum(r.length for r in packed if r.doc_id == 0)} == {r.doc_tokens for r in packed if r.doc_id == 0}


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).collect() == []
