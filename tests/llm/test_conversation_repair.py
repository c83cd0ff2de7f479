"""Test conversation repair against reference minimum-cost edit searches. All chat turns are synthetic."""

import hashlib
from collections import Counter
from itertools import pairwise, product

import pytest

from recordloom.llm import turn_grammar
from recordloom.llm.conversation_repair import repair_conversations, summarize_repairs
from recordloom.llm.turn_grammar import (
    ASSISTANT,
    EMPTY,
    END,
    USER,
    EditCosts,
    TurnGrammar,
)
from tests.llm import repair_model
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.conditions import losing_executors
from tests.support.tables import assert_same_rows, frame, collect_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool"]


def repair_and_summarize(messages):
    return collect_tuples(
        summarize_repairs(repair_conversations(frame(SCHEMA, messages)))
    )


def generate_conversation(rng, conv_id, length):
    for turn in range(length):
        role = (
            ROLES[turn % 2]
            if rng.random() < 0.7
            else rng.choice([*ROLES, "", None, "unknown"])
        )
        text = rng.choice(
            [
                f"Turn {turn}.",
                f"Turn {turn}?\n",
                f"Turn {turn}!",
                f"Turn {turn}",
                "Again.",
                " \t",
                None,
            ]
        )
        yield from [
            (conv_id, rng.choice([2 * turn] * 8 + [None, 0]), role, text)
        ] * rng.choice([1] * 9 + [2])


def test_short_conversations_match_brute_force_cost_and_tie_breaking():
    templates = [*product(ROLES, ["Whole {}.", "Cut {}"]), ("user", "")]
    conversations = [
        conversation
        for length in (1, 2)
        for conversation in product(templates, repeat=length)
    ]
    messages = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    expected = list(
        repair_model.expected_summaries(messages, repair_model.by_trying_all)
    )
    assert (
        list(repair_model.expected_summaries(messages, repair_model.row_by_row))
        == expected
    )
    assert_same_rows(repair_and_summarize(messages), expected)


def test_repairs_example_with_default_and_custom_costs():
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And then"),
    ]
    messages_df = frame(SCHEMA, [(1, 2 * turn, *row) for turn, row in enumerate(turns)])
    digest = hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert collect_tuples(summarize_repairs(repair_conversations(messages_df))) == [
        (1, 4, 0, 1, 1, 3, 5, "KKDRD", digest)
    ]

    edits_df = repair_conversations(
        messages_df, EditCosts(delete=9, insert=1, truncated=3)
    ).orderBy("step")
    assert collect_tuples(
        edits_df.select("edit", "cost", "role", "text", "turn", "old_role", "fault")
    )[2:] == [
        ("D", 9, None, None, 4, "user", "duplicate"),
        ("I", 1, "assistant", "", None, None, None),
        ("K", 0, "user", "Hello.", 6, "user", None),
        ("R", 4, "assistant", "And then", 8, "user", "truncated"),
    ]


def test_edge_case_rows_and_long_texts_match_reference(rng):
    messages = [
        row
        for conv_id in [None, 2**62 + 1, *range(300)]
        for row in generate_conversation(rng, conv_id, rng.randint(1, 25))
    ]
    messages += [
        (-1, turn, ROLES[turn % 2], text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "Long. " * 500_000])
    ]
    summaries_df = summarize_repairs(
        repair_conversations(with_clashing_columns(frame(SCHEMA, messages)))
    )
    assert_same_rows(
        collect_tuples(summaries_df),
        repair_model.expected_summaries(messages, repair_model.row_by_row),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_conversations_are_sliced_and_survive_executor_loss(spark, rng):
    lengths = {None: 400, 7: 1500, 8: 300} | dict.fromkeys(range(10, 60), 6)
    messages = [
        row
        for conv_id, length in lengths.items()
        for row in generate_conversation(rng, conv_id, length)
    ]
    messages += [(9, 0, "user", "The same row.")] * 500 + [(9, 1, "assistant", "Yes.")]
    with losing_executors(spark, every=5):
        edits_df = repair_conversations(frame(SCHEMA, messages))
        assert_same_rows(
            collect_tuples(summarize_repairs(edits_df)),
            repair_model.expected_summaries(messages, repair_model.row_by_row),
        )
    slice_counts = Counter(
        conv_id
        for conv_id, _ in collect_tuples(
            edits_df.selectExpr("conv_id", "shiftright(step, 40)").distinct()
        )
    )
    assert slice_counts[7] > 8 and slice_counts[9] > 2 and slice_counts[10] == 1


def test_empty_conversation_has_empty_summary():
    edits_df = repair_conversations(frame(SCHEMA, []))
    assert collect_tuples(summarize_repairs(edits_df)) == []
    conv_ids_df = frame("conv_id bigint", [(3,), (3,)])
    assert collect_tuples(summarize_repairs(edits_df, conv_ids_df)) == [
        (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]


def test_re_pair_compression_round_trips_and_leaves_no_repeated_pairs(rng):
    sequences = [
        bytes(rng.choices(range(4), [1, 9, 4, 1], k=rng.randint(0, 200)))
        for _ in range(200)
    ]
    rules, compressed = turn_grammar.re_pair(sequences)
    expansions = [bytes([symbol]) for symbol in range(END + 1)]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [
        b"".join(expansions[symbol] for symbol in symbols) for symbols in compressed
    ] == sequences
    assert set(
        Counter(
            pair
            for symbols in compressed
            for pair in pairwise(symbols)
            if pair[0] != pair[1]
        ).values()
    ) == {1}


def test_alternating_conversation_has_logarithmic_grammar_size():
    sequence = bytes([USER, ASSISTANT] * 100_000 + [END])
    grammar = TurnGrammar([sequence, sequence[100:]], EditCosts())
    cost, _, rope = grammar.row(sequence, EMPTY)[EMPTY]
    assert len(grammar.rules) < 30 and (cost, turn_grammar.rope_to_string(rope)) == (
        0,
        "K" * 200_000,
    )
