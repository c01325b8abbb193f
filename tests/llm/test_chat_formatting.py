"""Round-trip tests for conversation formatting. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tastegrid.llm import queries, tables
from tastegrid.llm.chat_formatting import (
    PLACEHOLDER_CHARS,
    SegmentLimits,
    format_conversations,
    find_history_rewrites,
    locate_turns,
)
from tastegrid.llm.chat_templates import (
    BRACKET_TEMPLATE,
    ChatTemplate,
    Turn,
    parse_brackets,
)
from tests.support import assert_same_rows, collect_rows, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 1, "user", r"<\/s> and <\\/s> [REPLY"),
    (1, 0, "system", "😀 é\x00\n"),
    *[(2, 0, "assistant", "again")] * 3,
    (2, 0, "assistant", "a tie"),
    (2, None, "user", "last"),
    (2, -4, None, None),
    (2, 7, "[SAYS]tool", "]"),
    (3, 0, "assistant", ""),
    (3, 1, "assistant", PLACEHOLDER_CHARS[:2]),
    (None, 0, "user", "whose?"),
    (None, 1, "assistant", "nobody's"),
    (2**62, 0, "assistant", "long </s> " * 400_000),
    (2**62, 1, "assistant", "short"),
]
FRAGMENTS = st.sampled_from(
    [*BRACKET_TEMPLATE.controls, *"\\<[/s>]\n😀", "INST", *PLACEHOLDER_CHARS]
)
TEXTS = st.lists(FRAGMENTS, max_size=12).map("".join)


def group_conversations(rows: list[tuple]) -> dict[int | None, list[Turn]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is None, turn or 0, Turn(role or "", text or ""))
        )
    return {
        conv_id: [row[-1] for row in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def render_escaped_turns(turns: list[Turn]) -> str:
    return BRACKET_TEMPLATE.render(
        [Turn(*map(BRACKET_TEMPLATE.escape, turn)) for turn in turns]
    )


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, turns in group_conversations(rows).items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash,
                len(loss_text),
                loss_hash,
                len(render_escaped_turns(turns)),
            )
        )
    return expected


def test_digests_match_reference_on_sample_data(spark, data_dir):
    turns_df = tables.read(spark, data_dir, "conversations")
    assert_same_rows(
        queries.conversation_digests(turns_df),
        compute_expected_digests(collect_rows(turns_df)),
    )


def test_empty_input_returns_no_digests(spark):
    assert (
        queries.conversation_digests(create_df(spark, [], TURNS_SCHEMA)).collect() == []
    )


def test_span_offsets_for_short_conversation(spark):
    turns_df = create_df(
        spark, [(1, 5, "user", "é?"), (1, 6, "assistant", "</s>")], TURNS_SCHEMA
    )
    (sample,) = format_conversations(turns_df).collect()
    assert sample.whole and sample.text == r"<s>[INST]é?[/INST][REPLY]<\/s></s>"
    question = (5, "user", 0, 18, 9, 11, False)
    answer = (6, "assistant", 18, 34, 25, 30, True)
    assert sample.spans == [question, answer]


def test_long_conversation_is_split_into_contiguous_segments(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 0)
    rows = [
        (7, turn, ("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(3_000)
    ]
    rows += [(7, 50, "user", "echo")] * 2_000 + [(8, 0, "user", "alone")]
    samples = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).filter(
        "conv_id = 7"
    )
    samples = samples.orderBy("segment").collect()
    assert max(len(sample.spans) for sample in samples) == SegmentLimits().turns
    assert "".join(sample.text for sample in samples) == render_escaped_turns(
        group_conversations(rows)[7]
    )


def test_position_dependent_template_raises_only_when_segmented(spark):
    numbered_template = ChatTemplate(
        lambda turns: "".join(f"{n}. {t.text}" for n, t in enumerate(turns))
    )
    turns_df = create_df(
        spark, [(1, turn, "user", "hi") for turn in range(8)], TURNS_SCHEMA
    )
    assert (
        format_conversations(turns_df, numbered_template).first().text.endswith("7. hi")
    )
    with pytest.raises(PythonException, match="too far back"):
        format_conversations(
            turns_df, numbered_template, limits=SegmentLimits(turns=4)
        ).collect()


def test_history_rewrite_starts_new_sample(spark):
    def hide_reasoning(turns):
        *history, last = turns
        stripped = [(role, text.rpartition("|")[2]) for role, text in history]
        return "".join(f"{role}: {text}\n" for role, text in [*stripped, last])

    messages = [
        ("user", "a"),
        ("assistant", "hm|b"),
        ("user", "c"),
        ("assistant", "so|d"),
    ]
    turns_df = create_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    samples_df = format_conversations(turns_df, ChatTemplate(hide_reasoning))
    assert collect_rows(find_history_rewrites(samples_df)) == [(1, 2)]
    first, second = samples_df.orderBy("n_rewrites").collect()
    assert first.text == "user: a\nassistant: hm|b\n" and not first.whole
    assert second.text == "user: a\nassistant: b\nuser: c\nassistant: so|d\n"
    extracted = [
        (span.role, sample.text[span.text_start : span.text_end])
        for sample in (first, second)
        for span in sample.spans
    ]
    assert extracted == messages


def test_locate_turns_handles_modified_and_omitted_text():
    def render(turns):
        return "".join(
            f"<{ascii(text.strip())}>" for role, text in turns if role != "system"
        )

    turns = [Turn("system", "unsaid"), Turn("user", "  hi "), Turn("assistant", "<")]
    ((text, spans),) = locate_turns(render, turns)
    assert [text[start:end] for start, end, *_ in spans] == ["", "<'hi'>", "<'<'>"]
    assert [text[start:end] for *_, start, end in spans] == ["", "hi", "<"]


@given(
    st.lists(
        st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS),
        min_size=1,
    )
)
def test_turns_round_trip_through_text_and_spans(turns):
    escaped = [Turn(*map(BRACKET_TEMPLATE.escape, turn)) for turn in turns]
    ((text, spans),) = locate_turns(BRACKET_TEMPLATE.render, escaped)
    assert [
        Turn(*map(BRACKET_TEMPLATE.unescape, turn)) for turn in parse_brackets(text)
    ] == turns
    assert [text[start:end] for *_, start, end in spans] == [
        turn.text for turn in escaped
    ]


def test_omitted_turn_does_not_match_placeholder_in_earlier_text():
    def render(turns):
        return "".join(f"<{text}>" for role, text in turns if role != "tool")

    ((text, spans),) = locate_turns(
        render, [Turn("user", PLACEHOLDER_CHARS), Turn("tool", "unsaid")]
    )
    assert text == f"<{PLACEHOLDER_CHARS}>" and spans == [(0, 5, 1, 4), (5, 5, 5, 5)]


@given(st.text("<>a\\"))
def test_escaping_round_trips_with_overlapping_control_tokens(text):
    template = ChatTemplate(str, ("<<a>>", "<a>", "aa"))
    assert not any(control in template.escape(text) for control in template.controls)
    assert template.unescape(template.escape(text)) == text


@pytest.mark.parametrize(
    "text", ["loose", "[INST]open", "[INST]crossed</s>", "[SAYS]x[/ROLE]"]
)
def test_parse_brackets_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        parse_brackets(text)
