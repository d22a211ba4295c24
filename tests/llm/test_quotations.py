"""All messages in this file are synthetic test data."""

import random

from pyspark.sql import functions as F

from quarterbook.distributed import numbering
from quarterbook.llm.jobs import thread_conversations
from quarterbook.llm.quotations import format_conversations, link_quotations
from quarterbook.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import create_df, generate_text

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


def test_links_quotations_to_source_messages_with_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed, 8) for seed in range(5000))
    messages = [
        (1, 0, "user", "Hello all. Which oven do\nyou use?"),
        (1, 1, "assistant", "> which  OVEN do you use?\n\nA gas one."),
        (1, 2, "user", "Kim wrote:\r\n> Hello all.\r\nHello Kim."),
        (1, 3, "user", "Why gas?\n\n> > Which oven\n>> do you use?\n> A gas one."),
        (1, 4, "assistant", "It was there. 2 > 1"),
        (1, 5, "user", "> Nobody said this.\n>\n> Said later."),
        (1, None, None, "Said later."),
        (2, 0, "user", "> A gas one.\nThat was elsewhere."),
        (None, 0, "user", None),
        *[(None, 1, "user", "")] * 2,
        (3, 0, "user", long_text),
        (3, 1, "user", "> " + long_text.replace("\n", "\n> ") + "\nYes."),
    ]
    linked_df = link_quotations(
        create_df(spark, messages, CONVERSATIONS_SCHEMA).withColumns(
            {"place": F.lit(1), "thread": F.lit(2)}
        )
    )
    assert "Python" not in get_physical_plan(
        linked_df
    ) and "Arrow" not in get_physical_plan(linked_df)
    expected = [
        (1, 1, 0, 0, None, "user", "Hello all. Which oven do\nyou use?", []),
        (1, 2, 1, 1, 0, "assistant", "A gas one.", [(1, 0)]),
        (1, 3, 2, 3, 1, "user", "Why gas?", [(2, 0), (1, 1)]),
        (1, 4, 3, 4, 3, "assistant", "It was there. 2 > 1", []),
        (1, 5, 4, 5, 4, "user", "", [(1, None), (1, None)]),
        (1, 6, 5, None, 5, None, "Said later.", []),
        (1, 7, 1, 2, 0, "user", "Hello Kim.", [(1, 0)]),
        (2, 1, 0, 0, None, "user", "That was elsewhere.", [(1, None)]),
        (None, 1, 0, 0, None, "user", None, []),
        (None, 2, 1, 1, 0, "user", "", []),
        (None, 3, 2, 1, 1, "user", "", []),
        (3, 1, 0, 0, None, "user", long_text, []),
        (3, 2, 1, 1, 0, "user", "Yes.", [(1, 0)]),
    ]
    assert_same_rows(linked_df, expected)


def test_large_reply_tree_is_traversed_depth_first_and_split_into_parts(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "SMALL_GROUP_ROWS", 3)
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 120)
    }
    messages = [(1, 0, "user", "Thanks. Note 0.")]
    messages += [
        (1, turn, "user", f"> Thanks. Note {parents[turn]}.\nThanks. Note {turn}.")
        for turn in parents
    ]

    def walk(turn, depth):
        yield depth, turn, parents.get(turn), f"Thanks. Note {turn}."
        for child in (child for child, parent in parents.items() if parent == turn):
            yield from walk(child, depth + 1)

    parts = sorted(
        format_conversations(
            link_quotations(create_df(spark, messages, CONVERSATIONS_SCHEMA)), 50
        ).collect()
    )
    assert [len(part.messages) for part in parts] == [50, 50, 20]
    actual = [
        (message.reply_depth, message.turn, message.reply_to, message.text)
        for part in parts
        for message in part.messages
    ]
    assert actual == list(walk(0, 0))


def test_empty_input_returns_no_conversations(spark, tmp_path):
    create_df(spark, [], CONVERSATIONS_SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert thread_conversations(spark, str(tmp_path)).collect() == []
