"""Test preference pair formatting against a reference renderer, using synthetic chat turns."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm import support
from tests.llm.support import create_df, records
from tricorn.llm.preferences import ChatTemplate, format_preferences

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_conversation_turns(rows, conv_id):
    distinct_turns = {
        (turn, role or "unknown", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    }
    sorted_turns = sorted(
        distinct_turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    return [row[1:] for row in sorted_turns]


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_preference_pair(chosen, rejected):
    prefix_length = 0
    while (
        prefix_length < len(chosen)
        and chosen[: prefix_length + 1] == rejected[: prefix_length + 1]
    ):
        prefix_length += 1
    pair = {
        "prompt_turns": prefix_length,
        "prompt": render_chatml(chosen[:prefix_length]),
    }
    for side, turns in (
        ("chosen", chosen[prefix_length:]),
        ("rejected", rejected[prefix_length:]),
    ):
        pair[side] = render_chatml(turns)
        pair[f"{side}_mask"] = [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]
    return pair


def generate_edge_case_conversations(seed):
    rng = random.Random(seed)
    chosen = []
    rejected = []
    for conv_id in range(60):
        roles = ["user", "assistant", "assistant", None]
        texts = ["hi", "é😀", "", None, "a\nb"]
        for turn in [None, 0, *range(rng.choice([0, 1, 3, 9, 300]))]:
            row = (conv_id, turn, rng.choice(roles), rng.choice(texts))
            chosen += [row] * rng.choice([1, 1, 2])
            if rng.random() < 0.97:
                text = "other" if rng.random() < 0.05 else row[3]
                rejected.append((conv_id, turn and 10 * turn, row[2], text))
    chosen += [(None, 0, "user", "lost"), (70, 0, "assistant", "x" * 300_000)]
    return chosen, [*rejected, (71, 0, "user", "only here")]


def test_prompt_is_rendered_once_and_loss_mask_covers_only_responses(spark):
    prompt_rows = [(1, 0, "user", "Sum?"), (1, 1, "bot", "Of?"), (1, 2, "user", "2+2")]
    chosen_df = create_df(spark, [*prompt_rows, (1, 3, "bot", "4")], TURN_SCHEMA)
    rejected_df = create_df(
        spark, [*prompt_rows, (1, 3, "bot", "5"), (1, 4, "user", "No")], TURN_SCHEMA
    )
    pairs_df = format_preferences(
        chosen_df, rejected_df, ChatTemplate("[", "]", "$", " ", "bot")
    )
    assert records(pairs_df) == [
        {
            "conv_id": 1,
            "page": 0,
            "prompt_turns": 3,
            "prompt": "[user]Sum?$ [bot]Of?$ [user]2+2$ ",
            "chosen": "[bot]4$ ",
            "rejected": "[bot]5$ [user]No$ ",
            "chosen_mask": [{"start": 5, "end": 7}],
            "rejected_mask": [{"start": 5, "end": 7}],
        }
    ]
    plan = support.get_executed_plan(pairs_df.select("*"))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("page_turns", [2048, 4])
def test_edge_case_conversations_match_reference_across_page_sizes(cramped, page_turns):
    rows_per_side = generate_edge_case_conversations(seed=page_turns)
    input_dfs = [
        support.with_conflicting_columns(create_df(cramped, rows, TURN_SCHEMA))
        for rows in rows_per_side
    ]
    pages = records(format_preferences(*input_dfs, page_turns=page_turns))
    merged_pairs = defaultdict(lambda: reference_preference_pair([], []))
    for page in sorted(pages, key=lambda page: page["page"]):
        for side in ("chosen", "rejected"):
            assert (page["prompt"] + page[side]).count("<|im_start|>") <= page_turns
            page[f"{side}_mask"] = [
                page[side][s["start"] : s["end"]] for s in page[f"{side}_mask"]
            ]
        for column in merged_pairs[page["conv_id"]]:
            merged_pairs[page["conv_id"]][column] += page[column]
    assert merged_pairs == {
        conv_id: reference_preference_pair(
            *(get_conversation_turns(rows, conv_id) for rows in rows_per_side)
        )
        for conv_id in [*range(60), 70, 71]
    }


def test_empty_inputs_return_no_pairs(spark):
    assert not records(
        format_preferences(
            create_df(spark, [], TURN_SCHEMA), create_df(spark, [], TURN_SCHEMA)
        )
    )
