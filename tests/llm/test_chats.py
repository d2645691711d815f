"""Tests for chat threading and formatting. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

from cabinetry.llm import chats
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, add_conflicting_columns
from tests.support import assert_rows_equal

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def blockquote(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_conversations_without_quotes_preserve_order_and_text(spark, sample):
    turns_by_conv = defaultdict(list)
    for row in sorted(sample["conversations"]):
        turns_by_conv[row.conv_id].append(
            f"<|im_start|>{row.role}\n{row.text}<|im_end|>"
        )
    expected = [
        (conv_id, 0, len(turns), 0, "\n".join(turns))
        for conv_id, turns in turns_by_conv.items()
    ]
    assert_rows_equal(chats.chat_transcripts(spark, sample.dir), expected)


def test_random_reply_trees_are_traversed_depth_first(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in [(None, 12), (1, 150), (2, 25), (3, 1)]:
        bodies = [generate_prose(turn, 25) for turn in range(size)]
        parents, children = {}, defaultdict(list)
        for turn in range(size):
            text = bodies[turn]
            if turn and rng.random() < 0.6:
                parent = parents[turn] = rng.randrange(max(turn - 5, 0), turn)
                nested_quote = (
                    f"{blockquote(bodies[parents[parent]])}\n"
                    if parent in parents
                    else ""
                )
                text = f"Kim wrote:\n{blockquote(nested_quote + textwrap.fill(bodies[parent], 30))}\n\n{text}"
            children[parents.get(turn, turn - 1)].append(turn)
            rows.append((conv_id, turn, "user", text))

        stack = [0]
        for position in range(size):
            turn = stack.pop()
            stack += reversed(children[turn])
            reply_fields = (turn in parents, parents.get(turn))
            expected.append(
                (conv_id, position, turn, *reply_fields, "user", bodies[turn])
            )

    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_rows_equal(
            chats.thread_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA)),
            expected,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_resolves_reply_targets_and_strips_matched_quotes(spark):
    code = "```\n>>> Which port is open?\n```"
    verse = "Please translate this:\n> To sleep, perchance to dream"
    cases = [
        ("Thanks. Which port is open?", None, "Thanks. Which port is open?"),
        ("first line\nsecond line\n", None, "first line\nsecond line\n"),
        (">WHICH port, is open\r\nTry 80.", 0, "Try 80."),
        ("> > Thanks. Which port is open?\n> Try 80.\nIt works.", 2, "It works."),
        ("> Thanks.\nSure.\n\n > second line\n\nYes.", 1, "Sure.\n\nYes."),
        (">> It works.\n> A lost message.", 3, "> A lost message."),
        ("> Said only later.\nWho?", None, "> Said only later.\nWho?"),
        ("Said only later. 2 > 1", None, "Said only later. 2 > 1"),
        (code, None, code),
        (verse, None, verse),
        (">>> print(1)\n1\n", None, ">>> print(1)\n1\n"),
        ("The backup of the third cabinet failed twice last night.", None, None),
        ("Kim wrote:\n> ...of the third\n> cabinet failed...\n>\nWhy?", 11, "Why?"),
        ("> The backup of the third cabinet failed thrice.\nNo.", 11, None),
        ("> He is one of the third kind, as they say.\nWho?", None, None),
        (f"{blockquote(verse)}\nDone.", 9, "Done."),
    ]
    rows = [(1, turn, "user", case[0]) for turn, case in enumerate(cases)]
    threaded_df = chats.thread_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert "Python" not in threaded_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        threaded_df.select("turn", "reply_to_turn", "text"),
        [
            (turn, reply_to, cleaned or text)
            for turn, (text, reply_to, cleaned) in enumerate(cases)
        ],
    )


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [(1, 99, "user", ">" * 3000 + " word")]
    rows += [
        (2, None, None, "last<|im_end|>"),
        (2, 0, "user", "tie"),
        (2, 0, "system", "tie"),
    ]
    messages_df = add_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "message", "position"
    )

    threaded_df = chats.thread_messages(messages_df)
    unsplit = sorted(chats.format_conversations(threaded_df, None).collect())
    parts = sorted(chats.format_conversations(threaded_df, 5).collect())
    assert [part[:4] for part in unsplit] == [(1, 0, 14, 1), (2, 0, 3, 0)]
    assert unsplit[0].transcript == "\n".join(part.transcript for part in parts[:3])
    assert [part[:4] for part in parts] == [
        (1, 0, 5, 0),
        (1, 1, 5, 0),
        (1, 2, 4, 1),
        (2, 0, 3, 0),
    ]
    assert parts[0].transcript.startswith("<|im_start|>user\n<|im_end|>\n" * 2)
    assert parts[3].transcript.endswith(
        "<|im_start|>unknown\nlast< |im_end|><|im_end|>"
    )


def test_empty_input_returns_no_transcripts(spark):
    threaded_df = chats.thread_messages(spark.createDataFrame([], MESSAGES_SCHEMA))
    assert chats.format_conversations(threaded_df).collect() == []
