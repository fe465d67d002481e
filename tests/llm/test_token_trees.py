"""Token counts after edits against encoding the edited text anew."""

import random

from pyspark.sql import functions as F

from socialtext.llm.token_trees import TokenTree, edited_counts, leaves
from socialtext.llm.tokens import encoder, vocabulary_file

# Made-up pieces that edits insert: white space, marks, joined and foreign letters.
INSERTED = ["", " ", "  ", "\n", "x", " word", "word ", "'s", "!?", "é ", " 12", "<|endoftext|>", "a b c " * 900, "-" * 700]


def test_leaves_encode_as_the_whole(sf01, spark):
    encode = encoder(vocabulary_file())
    for (text,) in spark.read.parquet(f"{sf01}/documents.parquet").select("text").limit(150).collect():
        assert "".join(leaves(text)) == text
        assert sum(len(encode(p)) for p in leaves(text)) == len(encode(text))


def test_random_edits_match_a_fresh_count():
    encode, pick = encoder(vocabulary_file()), random.Random(2)
    for size in (0, 1, 40, 700, 5_000):
        text = " ".join(pick.choice(["the", "a,", "Über", "12", "x-y", "don't", "(see)"]) for _ in range(size))
        tree = TokenTree(text, encode)
        for _ in range(60):
            cuts = [0, len(text), *[sum(map(len, tree.parts[:k])) for k in range(len(tree.parts))]]
            start = pick.choice([pick.randrange(len(text) + 1), max(0, pick.choice(cuts) + pick.randrange(-2, 3))])
            start, removed = min(start, len(text)), pick.choice([0, 1, 2, 5, 600, 3_000])
            inserted = pick.choice(INSERTED)
            text = text[:start] + inserted + text[start + removed:]
            tree.replace(start, removed, inserted)
            assert tree.text == text
            assert tree.tokens == len(encode(text))


def test_small_edits_encode_little():
    text = "some words that go on " * 5_000
    tree = TokenTree(text, encoder(vocabulary_file()))
    tree.encoded = 0
    tree.replace(50_000, 3, "new")
    assert 0 < tree.encoded < 3_000


def test_edited_counts_of_odd_rows(spark):
    """Null, empty and repeated rows, null edits and edits beyond the text."""
    rows = [(1, None, None), (2, "", []), (3, "a b", [(0, 1, "xx"), (9, 9, " c")]), (3, "a b", [(0, 1, "xx"), (9, 9, " c")]),
            (None, "a b", [(None, None, None), None, (-4, 2, "")])]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n array<struct<start: long, removed: long, inserted: string>>")
    got = edited_counts(docs, F.col("n"), vocabulary_file()).collect()
    encode = encoder(vocabulary_file())
    after = {1: "", 2: "", 3: "xx b c", None: "b"}
    assert {(r.doc_id, r.tokens_after, r.chars_after) for r in got} == {
        (k, len(encode(t)), len(t)) for k, t in after.items()}
    assert edited_counts(docs.limit(0), F.col("n"), vocabulary_file()).count() == 0
