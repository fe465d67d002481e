"""Made-up threads in which messages quote each other."""

import random

from socialtext.llm.quotations import conversations

SCHEMA = "conv_id long, turn long, role string, text string, start_turn string"


def test_a_thread_with_nested_quotes(spark):
    thread = [
        "Shall we meet on Monday?\nI have time.",
        "On Friday Ann wrote:\n> Shall we meet  on *Monday*?\nYes.",
        "Something else.\nWho has the key?",
        "> > Shall we meet on Monday?\n> Yes.\nAt nine, then.",
        ">who has the key?\r\nI do.",
        "> never said\nHello",
        ">> I have time.\n> not found\nGood",
    ]
    rows = [(1, k, "user", t, "x") for k, t in enumerate(thread)]
    got = conversations(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert [tuple(r)[1:5] + (r.text,) for r in got] == [
        (0, 0, None, 0, "Shall we meet on Monday?\nI have time."), (0, 1, 0, 1, "Yes."),
        (0, 3, 1, 2, "At nine, then."), (0, 6, 0, 1, "Good"),
        (2, 2, None, 0, "Something else.\nWho has the key?"), (2, 4, 2, 1, "I do."), (5, 5, None, 0, "Hello")]


def test_wrapped_and_partial_quotes(spark):
    thread = [
        "The old bridge carried its first cars again on Monday. Workers replaced forty beams! The town paid half of it.",
        "Nobody told me about any of this.\nWhere can I read more about the works\nand about what they cost us?",
        "> The old bridge carried its first\n> cars again on Monday. Workers\n> replaced forty beams!\nGood.",
        "> Workers replaced forty beams!\nOnly forty?",
        "> > The old bridge carried\n> > its first cars again on\n> > Monday.\n> Good.\nIndeed.",
        "> read more about the\n> works and about\nIn the paper.",
        "> ... town paid half of it.\nToo much.",
    ]
    rows = [(1, k, "user", t, None) for k, t in enumerate(thread)]
    got = {r.turn: (r.reply_to, r.text) for r in conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (None, thread[0]), 1: (None, thread[1]), 2: (0, "Good."), 3: (0, "Only forty?"), 4: (2, "Indeed."),
                   5: (1, "In the paper."), 6: (0, "Too much.")}


def test_random_threads_are_recovered(spark):
    """Each message quotes its parent with all that one quoted; long chains and one large thread."""
    pick, rows, want = random.Random(1), [], {}
    for conv, size in enumerate([1, 2, 30, 400]):
        texts, parents = [], []
        for turn in range(size):
            parent = None if not turn or pick.random() < 0.05 else max(0, turn - pick.choice([1, 1, 1, 2, 9]))
            quote = "" if parent is None else "".join(f"> {x}\n" for x in texts[parent].split("\n")[-6:])
            texts.append(f"{quote}message {turn} of {conv}")
            parents.append(parent)
            start, depth = (turn, 0) if parent is None else (want[conv, parent][0], want[conv, parent][2] + 1)
            want[conv, turn] = start, parent, depth, f"message {turn} of {conv}"
            rows.append((conv, turn, "user", texts[-1], None))
    got = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.turn): (r.start_turn, r.reply_to, r.depth, r.text) for r in got} == want
    assert [(r.conv_id, r.start_turn, r.turn) for r in got] == sorted((r.conv_id, r.start_turn, r.turn) for r in got)


def test_odd_rows(spark):
    """Nulls in every column, empty, repeated and very long messages."""
    rows = [(None, 0, None, "hi there", None), (None, 1, None, "> hi there\nyes", None), (1, None, "u", "> hi there", None),
            (1, 3, "u", None, None), (1, 3, "u", None, None), (1, 4, "u", "", None), (1, 5, "u", "> " * 20_000 + "x", None),
            (1, 6, "u", "word " * 50_000, None)]
    got = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert [(r.reply_to, r.text) for r in got if r.conv_id is None] == [(None, "hi there"), (0, "yes")]
    assert all(r.reply_to is None for r in got if r.conv_id == 1)
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0
