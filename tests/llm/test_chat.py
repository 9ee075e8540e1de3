"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import rows
from vulnscope.llm.chat import CHATML, ChatTemplate, compute_chat_digests, format_chats

UNICODE_ESCAPE_PREFIX = "\\" + "u00"


def make_turns_df(spark, turns):
    return spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )


def expected_digest(turns):
    """Compute the expected round-trip digest for a list of (role, text) pairs."""
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_hash, len(loss_text), loss_hash


def collect_digests(parts_df, template=ChatTemplate()):
    return {
        conv_id: tuple(fields[:4])
        for conv_id, *fields in rows(compute_chat_digests(parts_df, template))
    }


def test_formats_conversation_with_loss_mask(spark):
    answer = "\U0001f433 # C:\\dir"
    turns = [(1, 1, "assistant", answer), (1, 0, "user", "a < b: yes")]
    (chat,) = format_chats(make_turns_df(spark, turns)).collect()
    assert (
        chat.formatted
        == f"### user: a < b: yes</turn>\n### assistant: {answer}</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [answer]
    assert (chat.n_escaped, chat.round_trip) == (0, True)


@pytest.mark.parametrize(
    ("template", "text", "written"),
    [
        (ChatTemplate(), "# a\\b </turn>", f"# a\\b {UNICODE_ESCAPE_PREFIX}3c/turn>"),
        (
            ChatTemplate(),
            f"# a\\b {UNICODE_ESCAPE_PREFIX}23",
            f"# a\\b {UNICODE_ESCAPE_PREFIX}5cu0023",
        ),
        (
            ChatTemplate(closing="||"),
            "a\\b|",
            f"a{UNICODE_ESCAPE_PREFIX}5cb{UNICODE_ESCAPE_PREFIX}7c",
        ),
    ],
)
def test_escapes_content_only_where_needed(spark, template, text, written):
    (chat,) = format_chats(
        make_turns_df(spark, [(1, 0, "user", text)]), template
    ).collect()
    assert chat.formatted == f"### user: {written}{template.closing}\n"
    assert (chat.n_escaped, chat.round_trip) == (1, True)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML, ChatTemplate("[[", "]]", "\n\n", "")]
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *"".join(markers), "\U0001f433", "$1"]
    fragments += [
        "\\",
        f"{UNICODE_ESCAPE_PREFIX}5c",
        f"{UNICODE_ESCAPE_PREFIX}3c",
        "u0023",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", "user", random_text()]), random_text())
            for _ in range(5)
        ]
        for conv_id in range(300)
    }
    turns = [
        (conv_id, index, *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    parts_df = format_chats(make_turns_df(spark, turns), template)
    assert collect_digests(parts_df, template) == {
        conv_id: expected_digest(chat) for conv_id, chat in chats.items()
    }
    assert parts_df.where("NOT round_trip").isEmpty()


def test_escaped_role_preserves_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "ask"), (1, 1, "tool: search", "found")]
    )
    (chat,) = format_chats(turns_df, loss_roles=["tool: search"]).collect()
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["found"]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    turns = [(1, None, "user", "last"), (1, 0, None, None), (None, 3, "assistant", "")]
    turns += [(1, 2, "user", "b"), (1, 2, "assistant", "z"), (1, 2, "assistant", "z")]
    expected_turns = [
        ("", ""),
        ("assistant", "z"),
        ("assistant", "z"),
        ("user", "b"),
        ("user", "last"),
    ]
    parts_df = format_chats(with_conflicting_columns(make_turns_df(spark, turns)))
    assert collect_digests(parts_df) == {
        1: expected_digest(expected_turns),
        None: expected_digest([("assistant", "")]),
    }
    assert collect_digests(format_chats(make_turns_df(spark, []))) == {}


def test_splits_long_conversation_into_parts(spark):
    chat = [(("user", "assistant")[n % 2], f"é {n} ### ") for n in range(3000)]
    chat.append(("assistant", "long </turn> " * 100_000))
    parts_df = format_chats(
        make_turns_df(spark, [(None, n, *turn) for n, turn in enumerate(chat)])
    )
    assert parts_df.count() == 12
    assert collect_digests(parts_df) == {None: expected_digest(chat)}


def test_splits_conversation_with_tied_and_null_turn_numbers(spark, many_tasks):
    tied_turns = sorted(
        (("user", "assistant")[n % 2], f"line {n % 700}") for n in range(1000)
    )
    duplicate_turns = [("assistant", "again")] * 600
    turns = [(None, 4, *turn) for turn in tied_turns[::-1]] + [
        (None, None, *turn) for turn in duplicate_turns
    ]
    parts_df = format_chats(make_turns_df(spark, [*turns, (1, 0, "user", "hi")]))
    sizes = rows(parts_df.select(F.size(ChatTemplate().parse(col("formatted")))))
    assert sorted(size for (size,) in sizes) == [1, 88, 232, *[256] * 5]
    assert collect_digests(parts_df) == {
        None: expected_digest(tied_turns + duplicate_turns),
        1: expected_digest([("user", "hi")]),
    }


@pytest.mark.parametrize("opening", ["", "\\begin", "user"])
def test_rejects_marker_that_conflicts_with_escape_sequences(opening):
    with pytest.raises(ValueError):
        ChatTemplate(opening)
