"""Tests for chat layout detection, formatting and auditing. All conversations are synthetic."""

import json
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.chat.formatting import (
    RECORDS_PER_PART,
    audit_conversations,
    format_conversations,
    turns_to_records,
)
from lakemirror.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    LayoutSelector,
    FixedRoleStep,
    Turn,
    field_paths,
    fingerprint,
)
from lakemirror.llm.chat.template import parse, render, unescape
from tests.comparing import rows_of
from tests.llm.corpora import collect_by_id, with_clashing_columns

EXCHANGE = [Turn("user", "Hi"), Turn("assistant", "Hello")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": "Hi"},
            {"role": "bot", "content": [{"text": "Hello"}]},
        ]
    },
    "authored_messages": {
        "messages": [
            {"author": {"role": r}, "content": {"parts": [t]}} for r, t in EXCHANGE
        ]
    },
    "conversations": {
        "id": 4,
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ],
    },
    "contents": {
        "contents": [
            {"role": r, "parts": [{"text": t}]}
            for r, t in (("user", "Hi"), ("model", "Hello"))
        ]
    },
    "dialogue": {
        "dialogue": [
            {"speaker": "Customer", "text": "Hi"},
            {"speaker": "Agent", "utterance": "Hello"},
        ]
    },
    "message_list": [{"role": role, "content": text} for role, text in EXCHANGE],
    "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
    "instruction_response": {"instruction": "Hi", "context": None, "response": "Hello"},
    "prompt_completion": {"prompt": "Hi", "completion": "Hello"},
    "prompt_response": {"prompt": "Hi", "response": "Hello"},
    "preference": {"prompt": "Hi", "chosen": "Hello", "rejected": "Go away"},
    "question_answer": {"question": "Hi", "answer": "Hello"},
    "question_response": {"question": "Hi", "response": "Hello"},
    "inputs_targets": {"inputs": "Hi", "targets": "Hello"},
}
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            "#",
            "### ",
            "Assistant",
            "assistant",
            ": ",
            "</turn>",
            "<",
            "\\",
            "\n",
            "@",
            "🌿",
        ]
    )
)


@pytest.mark.parametrize("name", RECORDS)
def test_all_layouts_normalize_to_same_turns(name):
    layout = LayoutSelector().select(RECORDS[name])
    assert (layout.name, layout.turns(RECORDS[name])) == (name, EXCHANGE)


def test_system_prompt_history_and_input_map_to_ordered_turns():
    record = {"output": 4, "input": "2+2", "instruction": "Add", "system": "Be brief"}
    record["history"] = [{"instruction": "Hi", "output": "Hello"}]
    expected = [
        ("system", "Be brief"),
        *EXCHANGE,
        ("user", "Add\n\n2+2"),
        ("assistant", "4"),
    ]
    assert LayoutSelector().select(record).turns(record) == expected


def test_fingerprint_depends_on_nesting_not_values_order_or_length():
    record = {"a": [{"b": 1}], "c": 2}
    same_shape = {"c": None, "a": [{"b": "x"}, {"b": 3}]}
    other_shape = {"a": {"b": 1}, "c": 2}
    assert (
        fingerprint(field_paths(record))
        == fingerprint(field_paths(same_shape))
        != fingerprint(field_paths(other_shape))
    )


@given(
    st.lists(
        st.builds(
            Turn,
            st.just("assistant") | EDGE_CASE_FRAGMENTS.map("".join),
            EDGE_CASE_FRAGMENTS.map("".join),
        )
    )
)
def test_template_round_trips_turns_and_escapes_markers(turns):
    text, loss_mask = render(turns)
    assert parse(text) == turns
    assert text.count("###") == text.count("</turn>") == len(turns)
    assert [unescape(text[start:end]) for start, end in loss_mask] == [
        content for role, content in turns if role == "assistant"
    ]


def test_formats_mixed_layouts_and_rejects_unrecognized_records(frame):
    custom_layout = Layout(
        "ticket",
        ("ticket.body",),
        (
            FixedRoleStep("user", ("ticket.body",)),
            FixedRoleStep("assistant", ("reply",)),
        ),
    )
    records = [
        *map(json.dumps, RECORDS.values()),
        '{"ticket": {"body": "Hi"}, "reply": "Hello"}',
    ]
    invalid_records = [None, "{cut", '{"other": 1}', "[" * 100_000]
    rows = [
        (conv_id, 0, record) for conv_id, record in enumerate(records + invalid_records)
    ]
    input_df = with_clashing_columns(
        frame(rows, "conv_id bigint, position int, record string")
    )
    actual = collect_by_id(
        format_conversations(input_df, (*LAYOUTS, custom_layout)), "conv_id"
    )
    assert {actual[conv_id]["text"] for conv_id in range(len(records))} == {
        render(EXCHANGE)[0]
    }
    assert [actual[conv_id]["layouts"] for conv_id in range(len(records))] == [
        [name] for name in [*RECORDS, "ticket"]
    ]
    assert [actual[conv_id]["rejected"] for conv_id, _, _ in rows[len(records) :]] == [
        [record] for record in invalid_records
    ]


def test_audit_round_trips_edge_case_and_long_conversations(frame):
    roles = ("user", "assistant")
    conversations = {
        1: [
            (-1, "tool", "x"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, None, None),
        ],
        2: [
            (turn, roles[turn % 2], f"### {turn}")
            for turn in range(3 * RECORDS_PER_PART)
        ],
        3: [(0, "assistant", "same")] * (2 * RECORDS_PER_PART + 1),
        4: [(0, "assistant", "\\</turn>\n🌿" * 100_000)],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = with_clashing_columns(
        frame(rows, "conv_id bigint, turn bigint, role string, text string")
    )

    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            *(sha256(text.encode()).hexdigest() for text in (full_text, loss_text)),
            len(loss_text),
        )

    audit_df = audit_conversations(turns_to_records(turns_df))
    assert set(
        rows_of(
            audit_df, "conv_id", "n_turns", "turns_sha256", "loss_sha256", "loss_chars"
        )
    ) == {build_expected_row(*conversation) for conversation in conversations.items()}
