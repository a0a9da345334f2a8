"""Tests for conversation repair against an exhaustive search of edit sequences. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from claimloom.llm import queries
from claimloom.llm.alignment import EditCosts, cheapest_repair
from claimloom.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from tests.llm.corpus import as_table, random_text, sample_rows

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CHEAP_INSERTS = EditCosts(rerole=3, delete=4, insert=1, truncated=3)
GRAMMAR = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
ROLES = {"u": "user", "a": "assistant"}


def enumerate_repairs(turns, costs, cost=0, edits="", roles=""):
    if not VALID_PREFIX_PATTERN.fullmatch(roles) or edits.endswith("III"):
        return
    if not turns and GRAMMAR.fullmatch(roles):
        yield cost, edits, roles
    for role in "ua":
        yield from enumerate_repairs(
            turns, costs, cost + costs.insert, edits + "I", roles + role
        )
    if turns:
        yield from enumerate_repairs(
            turns[1:], costs, cost + costs.delete, edits + "D", roles
        )
    if turns and turns[0] != "-":
        cost += costs.truncated * turns[0].isupper()
        yield from enumerate_repairs(
            turns[1:], costs, cost, edits + "K", roles + turns[0].lower()
        )
        for role in "ua":
            yield from enumerate_repairs(
                turns[1:], costs, cost + costs.rerole, edits + "R", roles + role
            )


def reference_summary(rows, costs=EditCosts()):
    """Compute one conversation's repair summary by backward dynamic programming, keeping the cheapest suffix after each role."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defects = []
    for i, (_, role, text) in enumerate(rows):
        content = text.strip(" \t\n\v\f\r")
        seen = any(row[1:] == (role, text) for row in rows[:i])
        defects.append(
            "blank"
            if not content
            else "duplicate" if seen else "" if content[-1] in ".!?" else "truncated"
        )

    def with_inserts(best):
        for prev_role in "usa^usa^":
            next_role = "a" if prev_role == "u" else "u"
            if next_role in best:
                cost, edits, lines = best[next_role]
                candidate = (
                    cost + costs.insert,
                    "I" + edits,
                    [f"{ROLES[next_role]}:", *lines],
                )
                best[prev_role] = min(best.get(prev_role, candidate), candidate)
        return best

    best = with_inserts({"^": (0, "", []), "a": (0, "", [])})
    for (_, role, text), defect in zip(reversed(rows), reversed(defects)):
        candidates, penalty = defaultdict(list), costs.truncated * (
            defect == "truncated"
        )
        for prev_role in "^sua":
            next_role = "a" if prev_role == "u" else "u"
            transitions = [(costs.delete, "D", prev_role, [])]
            if defect in ("", "truncated"):
                transitions.append(
                    (
                        penalty + costs.rerole,
                        "R",
                        next_role,
                        [f"{ROLES[next_role]}:{text}"],
                    )
                )
                if role[:1] == next_role or (prev_role, role[:1]) == ("^", "s"):
                    transitions.append((penalty, "K", role[0], [f"{role}:{text}"]))
            candidates[prev_role] = [
                (edit_cost + best[dst][0], edit + best[dst][1], line + best[dst][2])
                for edit_cost, edit, dst, line in transitions
            ]
        best = with_inserts(
            {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
        )

    cost, edits, lines = best["^"]
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    counts = [defects.count(defect) for defect in ("blank", "duplicate", "truncated")]
    return (
        gaps,
        *counts,
        illegal_transitions,
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_turns_df(spark, rows):
    conflicting_cols = (
        lit(name).alias(name)
        for name in ("stretch", "conversation", "size", "rows", "cost", "a.b")
    )
    return (
        spark.createDataFrame(as_table(rows, TURNS))
        .repartition(3)
        .select("*", *conflicting_cols)
    )


def assert_repairs_match_reference(spark, rows, costs=EditCosts(), **options):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    actual = summarise_repairs(
        repair_conversations(make_turns_df(spark, rows), costs, **options)
    ).collect()
    assert len(actual) == len(conversations)
    assert {row[0]: row[1:] for row in actual} == {
        key: reference_summary(turns, costs) for key, turns in conversations.items()
    }


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(1, 1, 1, 0)])
def test_alignment_finds_minimum_cost_repair(costs):
    rng = Random(1)
    short_sequences = [
        "".join(turns)
        for length in range(4)
        for turns in product("suaxUA-", repeat=length)
    ]
    for turns in [
        *short_sequences,
        *("".join(rng.choices("suuaaxSUA-", k=4)) for _ in range(40)),
    ]:
        assert cheapest_repair(costs, turns) == min(
            enumerate_repairs(turns, costs)
        ), turns


@pytest.mark.parametrize(
    ("costs", "stretch_turns"),
    [(EditCosts(), 64), (EditCosts(), 3), (CHEAP_INSERTS, 5)],
)
def test_repairs_malformed_conversations_of_varying_length(
    spark, many_tasks, costs, stretch_turns
):
    rng = Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
    texts = [
        "Fine.",
        "Why? \n",
        "cut off",
        "Ünï \U0001f600!",
        "wait.\xa0",
        " \t\v",
        "",
        None,
    ]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2 * turn, None]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn}.",
        )
        for conv_id, length in [
            *((i, 1 + i % 12) for i in range(90)),
            (None, 70),
            (500, 200),
        ]
        for turn in range(length)
    ]
    rows += [*rows[:20], *[(600, 0, "user", "Again.")] * 70]
    rows += [
        *((700, turn, "user", " ") for turn in range(70)),
        (700, 70, "system", "Late."),
        (700, 71, "user", "Hi."),
    ]
    assert_repairs_match_reference(spark, rows, costs, stretch_turns=stretch_turns)


def test_repairs_sample_conversations(spark, sample_dir):
    rows = sample_rows(sample_dir, "conversations")
    assert_repairs_match_reference(spark, rows)
    role_sequences = defaultdict(str)
    for turn in (
        queries.repaired_conversations(spark, sample_dir)
        .sort("stretch", "place")
        .collect()
    ):
        role_sequences[turn.conv_id] += turn.role[0]
    assert role_sequences and all(map(GRAMMAR.fullmatch, role_sequences.values()))


def test_repaired_turns_preserve_full_text(spark):
    question = random_text(1, 400_000) + "?"
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", question),
        (1, 2, "user", question),
        (1, 4, "user", "More?"),
    ]

    def collect_repaired_turns(costs):
        turns = explode_repaired_turns(
            repair_conversations(make_turns_df(spark, rows), costs)
        )
        return [(row.turn, row.role, row.text) for row in turns.sort("place").collect()]

    opening_turns = [(0, "system", "Be brief."), (1, "user", question)]
    placeholder = (None, "assistant", "")
    assert collect_repaired_turns(EditCosts()) == [
        *opening_turns,
        (4, "assistant", "More?"),
    ]
    assert collect_repaired_turns(CHEAP_INSERTS) == [
        *opening_turns,
        placeholder,
        (4, "user", "More?"),
        placeholder,
    ]


def test_empty_table(spark):
    assert (
        summarise_repairs(repair_conversations(make_turns_df(spark, []))).collect()
        == []
    )
