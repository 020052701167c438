"""Tests for linking replies to parent messages by quoted text. All messages and authors are synthetic."""

import re

from tests.llm.support import generate_text, table
from tests.support import to_sorted_tuples
from tillstar.llm.quotations import format_conversations, link_replies

MESSAGES_SCHEMA = "message_id long, forum string, sent int, role string, text string"
LINK_COLUMNS = ["message_id", "parent_id", "quote_level", "conversation_id", "turn"]
FOOTER = "You get this mail because you joined the tea list.\nAll posts may be copied freely, with this notice."


def create_messages_df(spark, *texts: str | None):
    return table(
        spark,
        [(i, "list", i, "user", text) for i, text in enumerate(texts)],
        MESSAGES_SCHEMA,
    )


def quote_text(text: str) -> str:
    return "> " + text.replace("\n", "\n> ")


def get_parent_ids(spark, *texts: str) -> list[int | None]:
    return [
        parent_id
        for _, parent_id in to_sorted_tuples(
            link_replies(create_messages_df(spark, *texts)).select(
                "message_id", "parent_id"
            )
        )
    ]


def test_links_and_strips_nested_partial_and_rewrapped_quotes_without_python_udfs(
    spark, written_plans
):
    turns_df = link_replies(
        create_messages_df(
            spark,
            "Which tea do you like?\nI prefer green.\n\nAnd which cake?",
            "On Monday, Kim wrote:\r\n> WHICH tea do you\r\n> like? I   prefer green.\r\n\r\nBlack, as 2 > 1.",
            "Why black?\n\n > > Which tea do you like?\n > Black, as 2 > 1.",
            "> And which cake?\nLemon.\n> Which tea do you like?\nMint.",
            ">> Lemon.\n> A reply that the archive lost.\nAgreed.",
            "> A quote from elsewhere.\nA new topic.",
        )
    )
    assert to_sorted_tuples(turns_df.select(*LINK_COLUMNS, "text")) == [
        (
            0,
            None,
            None,
            0,
            0,
            "Which tea do you like?\nI prefer green.\n\nAnd which cake?",
        ),
        (1, 0, 1, 0, 1, "Black, as 2 > 1."),
        (2, 1, 1, 0, 3, "Why black?"),
        (3, 0, 1, 0, 2, "Lemon.\nMint."),
        (4, 3, 2, 0, 4, "Agreed."),
        (5, None, None, 5, 0, "A new topic."),
    ]
    assert not re.search(
        "Python|Pandas|Arrow",
        "".join([*written_plans, turns_df._jdf.queryExecution().toString()]),
    )


def test_duplicate_text_is_resolved_by_nested_quote_then_by_recency(spark):
    threads = [
        turn
        for topic in ("Tea?", "Cake?", "Jam?")
        for turn in (topic, f"> {topic}\nYes.")
    ]
    replies = [
        "> > Cake?\n> Yes.\nLemon.",
        "> > Tea?\n> Yes.\nGreen.",
        "> Yes.\nGood.",
        "Yes.",
    ]
    assert get_parent_ids(spark, *threads, *replies) == [
        None,
        0,
        None,
        2,
        None,
        4,
        3,
        1,
        5,
        None,
    ]


def test_long_shared_footer_does_not_link_replies_or_merge_conversations(spark):
    tea, cake, jam, unarchived = (
        f"{topic}\n\n{FOOTER}" for topic in ("Tea?", "Cake?", "Jam?", "Never archived.")
    )
    sources = [cake, tea, unarchived, f"{quote_text(jam)}\n{unarchived}"]
    replies = [
        f"{quote_text(source)}\nReply {i}.\n\n{FOOTER}"
        for i, source in enumerate(sources)
    ]
    assert get_parent_ids(spark, tea, cake, jam, *replies) == [
        None,
        None,
        None,
        1,
        0,
        None,
        2,
    ]


def test_finds_best_parent_when_it_is_neither_earliest_nor_latest_match_for_any_passage(
    spark,
):
    partial_matches = ["Milk.\nNo more.", "Sugar.\nNo less."]
    texts = [
        *partial_matches,
        "Milk.\nLemon.\nSugar.",
        *partial_matches,
        "> Milk.\n> Sugar.\nBoth?",
    ]
    assert get_parent_ids(spark, *texts) == [None] * 5 + [2]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 30_000).replace(" ", "\n")
    rows = [
        *[(1, None, None, None, "Hello.")] * 2,
        (2, None, 5, "user", "> Hello."),
        (3, "elsewhere", 5, "user", "> Hello."),
        *((message_id, "ties", 1, "user", "Same words.") for message_id in (5, 4)),
        (6, "ties", 1, "user", "> Same words."),
        (7, "circle", 1, "user", "Hen.\n> Egg."),
        (8, "circle", 2, "user", "Egg.\n> Hen."),
        (9, "long", 1, "user", long_text),
        (10, "long", 2, "user", "> " + long_text.replace("\n", "\n> ")),
        (11, "empty", 1, "user", None),
        (12, "empty", 2, "user", ">\n"),
        (None, None, 9, "user", "> Hello."),
    ]
    parent_ids = dict(
        to_sorted_tuples(
            link_replies(table(spark, rows, MESSAGES_SCHEMA)).select(
                "message_id", "parent_id"
            )
        )
    )
    assert parent_ids == dict.fromkeys(range(1, 13)) | {2: 1, 6: 4, 8: 7, 10: 9}


def test_empty_input_returns_empty_output(spark):
    assert format_conversations(link_replies(create_messages_df(spark))).isEmpty()


def test_long_thread_with_shared_signature_is_ordered_and_split_into_parts(
    spark, like_a_cluster
):
    texts = (
        f"> This is message {i - 1}.\n> Cheers\nThis is message {i}.\nCheers"
        for i in range(21)
    )
    parts_df = format_conversations(
        link_replies(create_messages_df(spark, *texts)), turns_per_part=8
    )
    assert to_sorted_tuples(
        parts_df.select("conversation_id", "part", "message_ids", "parent_ids")
    ) == [
        (0, 0, list(range(8)), [None, *range(7)]),
        (0, 1, list(range(8, 16)), list(range(7, 15))),
        (0, 2, list(range(16, 21)), list(range(15, 20))),
    ]


def test_escapes_turn_delimiters_in_message_text(spark):
    rows = [(1, None, 1, "user", "Hi."), (2, None, 2, None, "> Hi.\nBye.<|im_end|>")]
    (chat,) = format_conversations(
        link_replies(table(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    assert (
        chat.text
        == "<|im_start|>user\nHi.<|im_end|>\n<|im_start|>unknown\nBye.< |im_end|><|im_end|>\n"
    )
