"""Test that conversations round-trip and the state machine matches a sequential reference. All turns are synthetic."""

import random
from dataclasses import replace
from itertools import groupby

import pytest

from shelfcast.llm.chat import format_conversations, format_turns
from shelfcast.llm.chat_template import INSTRUCTION_TEMPLATE as TEMPLATE
from shelfcast.llm.chat_template import RoleFormat
from shelfcast.llm.queries import chat_round_trip
from shelfcast.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    sha256,
    with_clashing_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *TEMPLATE.markers,
    "\\",
    "\\\\",
    "[",
    "INST]",
    "<",
    "/s>",
    "<\\/s>",
    "$0",
    "\n",
    " ",
    "é😀",
]


def turns(spark, records):
    return create_small_table(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def make_adversarial_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "[/ROLE]\\"]
    records = [
        (-1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    records += [
        (-2, turn, ("user", "assistant")[(turn + (turn > 700)) % 2], "long")
        for turn in range(900)
    ]
    for conv_id in [None, *range(150)]:
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(roles) if rng.random() < 0.2 else roles[turn]
            text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))
            records += [
                (conv_id, rng.choice([turn] * 12 + [None, 0]), role, text)
            ] * rng.choice([1] * 15 + [2])
    return records


def group_by_conversation(records):
    """Return each conversation's ``(role, text)`` pairs in turn order."""
    normalised = [
        (str(conv_id), turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in records
    ]
    return {
        conv_key: [row[3:] for row in conv_turns]
        for conv_key, conv_turns in groupby(sorted(normalised), lambda row: row[0])
    }


def test_formats_conversations_with_loss_on_assistant_text_only(spark):
    records = [
        (1, 2, "assistant", "a </s>"),
        (1, 0, "system", "s"),
        (1, 1, "user", "u\\"),
        (2, 0, "user", ""),
    ]
    examples_df = format_conversations(
        with_clashing_columns(turns(spark, [*records, (3, 0, "assistant", "a")]))
    )
    assert rows(examples_df, "formatted", "valid", "complete") == [
        ("<s>[ANSWER]a</s>", False, False),
        ("<s>[INST][/INST]", True, False),
        ("<s>[SYS]s[/SYS][INST]u\\\\[/INST][ANSWER]a <\\/s></s>", True, True),
    ]
    segments = examples_df.filter("conv_id = 1").first().segments
    assert [segment.text for segment in segments if segment.loss] == ["a <\\/s>"]
    assert_native_plan(examples_df)


def test_turns_and_loss_text_round_trip(spark):
    records = make_adversarial_turns()
    expected = group_by_conversation(records)
    digests = chat_round_trip(turns(spark, records)).collect()
    assert len(digests) == len(expected)
    for row in digests:
        conv_turns = expected[str(row.conv_id)]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(conv_turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in conv_turns)),
        )
        assert (row.loss_chars, row.loss_sha256) == (len(loss_text), sha256(loss_text))


@pytest.mark.parametrize("chunk_turns", [1, 3, 256])
def test_states_match_sequential_reference_for_any_chunk_size(
    spark, as_if_large, chunk_turns
):
    records, expected = make_adversarial_turns(), []
    for conv_key, conv_turns in group_by_conversation(records).items():
        state = "new"
        for position, (role, _) in enumerate(conv_turns):
            state = TEMPLATE.transitions.get(state, {}).get(role, "invalid")
            expected.append((conv_key, position, state, state != "invalid"))
    actual = rows(
        format_turns(turns(spark, records), chunk_turns=chunk_turns),
        "conv_id",
        "place",
        "state",
        "in_order",
    )
    assert sorted((str(conv_id), *rest) for conv_id, *rest in actual) == expected


def test_custom_template_defines_roles_transitions_and_loss_mask(spark):
    roles = {
        "ask": RoleFormat("<|ask|>", "<|end|>"),
        "tool": RoleFormat("<|tool|>", "<|end|>", True, True),
    }
    transitions = {"new": {"ask": "busy"}, "busy": {"tool": "busy"}}
    template = replace(
        TEMPLATE, roles=roles, transitions=transitions, complete=frozenset({"busy"})
    )
    records = [(1, 0, "ask", "q"), (1, 1, "tool", "<|end|>"), (1, 2, "tool", "r")]
    (example,) = format_conversations(turns(spark, records), template).collect()
    assert example.complete
    assert [segment.text for segment in example.segments if segment.loss] == [
        "<\\|end|>",
        "<|end|>",
        "r",
        "<|end|>",
    ]


@pytest.mark.parametrize(
    "change",
    [
        *({"begin": marker} for marker in ("x", "<<s>", "[IN", "[SYS]")),
        {"transitions": {"new": {"user": "lost"}}},
    ],
)
def test_rejects_template_with_invalid_markers_or_transitions(change):
    with pytest.raises(ValueError):
        replace(TEMPLATE, **change)
