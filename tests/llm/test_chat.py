"""Round-trip tests for chat formatting. All turns are synthetic, and many contain template control strings."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import format_conversations, compute_round_trip_digests
from tallyhouse.llm.chat_template import Template, TemplateSyntaxError
from tests.llm.corpus import generate_text, read_sample_rows, make_df
from tests.support import values

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TEMPLATES = [
    Template(),
    Template("<|start|>", "\n", "<|end|>", "", "~"),
    Template("[[", "::", "]]", " ", "^"),
]
FRAGMENTS = [
    "### ",
    "#",
    ": ",
    ":",
    "</turn>",
    "</turn",
    "<|start|>",
    "<|end|>",
    *"\\~^[]\n a😀",
]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, rows: list[tuple]):
    return make_df(
        spark, [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )


def digests(turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@settings(max_examples=600, deadline=None, database=None)
@given(st.sampled_from(TEMPLATES), st.lists(st.tuples(CONTENT, CONTENT), max_size=4))
def test_render_and_parse_round_trip(template, turns):
    formatted = "".join(template.render(role, text)[0] for role, text in turns)
    assert [(turn.role, turn.text) for turn in template.parse(formatted)] == turns


def test_only_conflicting_content_is_escaped():
    assert (
        Template().render("user", "note: # <b> ok")[0]
        == "### user: note: # <b> ok</turn>\n"
    )
    assert (
        Template().render("user", r"\### bot: </turn> ok")[0]
        == r"### user: \\\### bot: \</turn> ok</turn>" + "\n"
    )


@pytest.mark.parametrize(
    "broken",
    ["hello", "### user: open", "### user: a ### bot: b</turn>\n", "### user</turn>\n"],
)
def test_parser_rejects_malformed_input(broken):
    with pytest.raises(TemplateSyntaxError):
        Template().parse(broken)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="control string"):
        Template(opener="<", closer="</turn>")


def test_loss_mask_covers_only_assistant_content(spark):
    rows = [
        (1, 1, "assistant", "😀 </turn>"),
        (1, 0, "user", "hi"),
        (1, 2, "Assistant", "no"),
    ]
    [(text, spans)] = values(
        format_conversations(make_turns_df(spark, rows)), "text", "loss_spans"
    )
    assert (
        text
        == "### user: hi</turn>\n### assistant: 😀 \\</turn></turn>\n### Assistant: no</turn>\n"
    )
    assert [text[start:end] for start, end in spans] == ["😀 \\</turn>"]


def test_sample_and_edge_case_conversations_round_trip(spark):
    long_text = generate_text("long", 50_000)
    conversations = {
        -1: [(-5, "", ""), (0, "assistant", ""), (None, "user", "last")],
        -2: [
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (1, "user", "a"),
        ],
        -3: [(0, "odd: role\n", "\\"), (1, "assistant", long_text)],
        None: [(0, "user", "no id"), (1, "assistant", "none either")],
    }
    for row in sorted(read_sample_rows("conversations"), key=lambda row: row["turn"]):
        conversations.setdefault(row["conv_id"], []).append(
            (row["turn"], row["role"], row["text"])
        )
    rows = [
        (conv_id, turn, role or None, text or None)
        for conv_id, turns in conversations.items()
        for turn, role, text in turns
    ]
    result_df = compute_round_trip_digests(
        format_conversations(make_turns_df(spark, rows[::-1]))
    ).drop("formatted_chars")
    assert set(values(result_df)) == {
        (conv_id, *digests([turn[1:] for turn in turns]))
        for conv_id, turns in conversations.items()
    }


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [(("user", "assistant")[i % 2], generate_text(i, 10)) for i in range(600)]
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    formatted_df = format_conversations(turns_df, segment_turns=50, part_chars=1000)
    assert values(
        formatted_df, "count(DISTINCT segment)", "max(length(text)) < 1200"
    ) == [(12, True)]
    expected_length = sum(len(f"### {role}: {text}</turn>\n") for role, text in turns)
    assert values(compute_round_trip_digests(formatted_df)) == [
        (1, *digests(turns), expected_length)
    ]
