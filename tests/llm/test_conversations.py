"""Test conversation repair against exhaustive search. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from tablewright.llm.conversations import (
    summarize_repairs,
    repair_conversations,
    build_repaired_table,
    explode_repaired_turns,
)
from tablewright.llm.lattice import Edge, find_shortest_path
from tablewright.llm.turn_edits import EditCosts
from tablewright.runtime import materialize, create_local_df
from tests.llm.chats import TURNS_SCHEMA, random_turns, reference_repair
from tests.llm.corpus import sort_rows, with_conflicting_columns


def test_shortest_path_minimizes_cost_and_breaks_ties_lexicographically():
    rng = random.Random(1)
    for _ in range(1500):
        layers = [
            [
                Edge(rng.random(), source, target, rng.choice([0, 0, 1, 2]))
                for source, target in product(range(3), repeat=2)
                if rng.random() < 0.6
            ]
            for _ in range(rng.randint(1, 6))
        ]
        paths = [[edge] for edge in layers[0] if edge.source == 0]
        for layer in layers[1:]:
            paths = [
                [*path, e]
                for path in paths
                for e in layer
                if e.source == path[-1].target
            ]
        candidates = [
            (sum(e.cost for e in path), path) for path in paths if path[-1].target == 2
        ]
        assert find_shortest_path(layers, 0, 2) == min(candidates, default=(0, None))[1]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 1, 0), EditCosts(1, 1, 1, 1)]
)
def test_cost_and_audit_match_reference_for_all_short_conversations(costs):
    templates = {".": "{}.", "~": "{}", "x": ""}
    for n_turns in range(1, 5):
        for turn_codes in product(
            ["s.", "u.", "a.", "?.", "s~", "u~", "a~", "ux"], repeat=n_turns
        ):
            rows = [
                (1, n, role, templates[end].format(n))
                for n, (role, end) in enumerate(turn_codes)
            ]
            assert (
                costs.plan("".join(turn_codes))[:2]
                == reference_repair(rows, costs)[0][-2:]
            )


def test_plan_scales_to_many_tied_paths():
    assert EditCosts().plan("u." * 20_001)[:2] == (10_002, "D" + "KR" * 10_000)


@pytest.mark.parametrize("part_turns", [1024, 7, 1])
def test_repair_matches_reference_for_any_part_size(spark, request, part_turns):
    if part_turns == 1:
        request.getfixturevalue("without_broadcasts")
    chats = {n: random_turns(n, n % 14 + 1, n) for n in range(120)}
    chats[None], chats[-1] = random_turns(None, 20, -2), random_turns(-1, 600, -1)
    chats[-2] = [
        (-2, None, "user", "Long " * 200_000 + "."),
        (-2, None, "assistant", "Yes."),
    ]
    input_df = create_local_df(
        spark, [row for rows in chats.values() for row in rows], TURNS_SCHEMA
    )
    parts = repair_conversations(
        with_conflicting_columns(input_df.repartition(3)), part_turns=part_turns
    )
    parts = materialize(parts)
    assert parts.filter(f"length(replace(audit, 'I')) > {part_turns}").isEmpty()

    summaries = {row[0]: tuple(row[1:]) for row in summarize_repairs(parts).collect()}
    turns = defaultdict(list)
    for row in explode_repaired_turns(parts).sort("part", "place").collect():
        turns[row.conv_id].append((row.role, row.text))
    assert summaries.keys() == chats.keys()
    for conv_id, rows in chats.items():
        assert (summaries[conv_id], turns[conv_id]) == reference_repair(rows)
        assert re.fullmatch(
            "(s?(ua)+)?", "".join(role[0] for role, _ in turns[conv_id])
        )
    renumbered = [
        (key, n, *turn)
        for key, messages in turns.items()
        for n, turn in enumerate(messages)
    ]
    assert sort_rows(build_repaired_table(parts).collect()) == sort_rows(renumbered)


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    parts = repair_conversations(create_local_df(spark, [], TURNS_SCHEMA))
    assert summarize_repairs(parts).isEmpty() and build_repaired_table(parts).isEmpty()
    with pytest.raises(ValueError, match="out of range"):
        EditCosts(insert=0)
