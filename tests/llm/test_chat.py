"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.chat import digest_conversations, format_conversations
from orderloom.llm.chat_template import ChatTemplate, Turn
from tests.llm.texts import make_documents
from tests.support import assert_same_rows

TEMPLATE = ChatTemplate()
MARKER_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[OUT]",
    "[SAYS]",
    "INST]",
    "/s>",
    *"[<\\ \na😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(MARKER_FRAGMENTS), max_size=8).map("".join)


def make_conversations(spark, rows):
    return make_documents(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def digest(conv_id, *turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_hash, len(loss_text), loss_hash


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_turns_round_trip_without_marker_injection(turns):
    rendered, spans, _ = TEMPLATE.render_checked(turns)
    assert [turn for turn, _, _ in TEMPLATE.parse(rendered)] == turns
    assert not any(
        marker in rendered[start:end]
        for start, end in spans
        for marker in MARKER_FRAGMENTS[:6]
    )


def test_only_conflicting_turns_are_escaped():
    turns = [Turn("user", r"a\b [x]"), Turn("assistant", "</s>[INST] ok")]
    rendered, _, n_escaped = TEMPLATE.render_checked(turns)
    assert (rendered, n_escaped) == (
        r"<s>[INST] a\b [x] [/INST][OUT] <\/s>[\INST] ok </s>",
        1,
    )


@pytest.mark.parametrize(
    "broken", ["", "<s>x", "<s>[INST] a", "<s>[INST] a </s>", "<s>[OUT] </s>"]
)
def test_parser_rejects_malformed_text(broken):
    with pytest.raises(ValueError, match="Expected"):
        list(TEMPLATE.parse(broken))


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("<u>", "<e>"), "assistant": ("<u>x", "<e>")})


def test_edge_case_and_long_conversations_round_trip(spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"turn {turn} </s>") for turn in range(50)
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(long_conversation)][
        ::-1
    ] + [
        (1, None, "user", "late"),
        (2, None, "assistant", "😀" * 300_000),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 1, None, None),
        (None, 2, "tool", ""),
        (None, 3, "assistant", None),
    ]
    formatted = format_conversations(make_conversations(spark, rows), part_turns=8)
    expected = [
        digest(1, *long_conversation, ("user", "late")),
        digest(
            2,
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", "😀" * 300_000),
        ),
        digest(None, ("", ""), ("tool", ""), ("assistant", "")),
    ]
    assert_same_rows(digest_conversations(formatted).drop("formatted_chars"), expected)
    assert formatted.filter("conv_id = 1").selectExpr(
        "count(*)", "max(n_turns)"
    ).first() == (7, 8)


def test_splits_long_conversations_evenly_regardless_of_turn_numbers(spark):
    turns = [("assistant", f"answer {i:02}") for i in range(40)]
    rows = [(None, 0, "user", "the same")] * 40
    rows += [(1, None, *turn) for turn in turns[::-1]]
    rows += [(2, 10**9 * i - 5, *turn) for i, turn in enumerate(turns)]
    formatted = format_conversations(make_conversations(spark, rows), part_turns=8)
    expected = [
        digest(None, *[("user", "the same")] * 40),
        digest(1, *turns),
        digest(2, *turns),
    ]
    assert_same_rows(digest_conversations(formatted).drop("formatted_chars"), expected)
    sections = [
        (conv_id, section, 8) for conv_id in (None, 1, 2) for section in range(5)
    ]
    assert_same_rows(formatted.select("conv_id", "section", "n_turns"), sections)


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(make_conversations(spark, []))
        ).collect()
        == []
    )
