"""Test mixing targets, flows and sampling against reference results, using synthetic sources."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import create_df, records, collect_sorted_rows
from tricorn.llm import queries
from tricorn.llm.mixing import mix_sources, solve_min_cost_flow, compute_source_targets

MEMBERSHIP_SCHEMA = "doc_id bigint, sources array<string>, words bigint"


def reference_targets(sizes):
    names = sorted(name for name in sizes if name is not None) + [None] * (
        None in sizes
    )
    weights, capped = dict(zip(names, itertools.cycle((5, 2, 1)))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [name for name in uncapped if shares[name] > 2 * sizes[name]]
        ):
            return capped | shares
        capped |= {name: 2 * sizes[name] for name in over_cap}


def mixed(docs_df, weights, **options):
    return mix_sources(docs_df, F.col("sources"), F.col("words"), weights, **options)


def test_source_mix_meets_targets_within_half_a_document(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows_by_id = {
        row["doc_id"]: row for row in records(queries.source_mix(spark, str(data_dir)))
    }
    rows_by_source = defaultdict(list)
    for doc_id, source, text in support.read_table_rows(
        data_dir, "documents", "doc_id", "source", "text"
    ):
        assert rows_by_id[doc_id]["size"] == len(support.tokenize(text))
        rows_by_source[source].append(rows_by_id.pop(doc_id))
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert not rows_by_id
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] in (0, row["size"], 2 * row["size"])
        deviation = abs(sum(row["taken"] for row in source_rows) - target)
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    sizes = {
        None: 900,
        "a": 10,
        "B": 700,
        "": 300,
        "😀": 0,
        "～": 80,
        "a10": 40,
        "a2": 500,
    }
    targets = compute_source_targets(
        sizes, (5, 2, 1), Fraction(3, 2) * sum(sizes.values()), 2
    )
    assert {name: float(t) for name, t in targets.items()} == pytest.approx(
        reference_targets(sizes)
    )


@pytest.mark.parametrize("seed", range(20))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    capacities = {pattern: rng.choice([1, 2]) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        flow_by_pattern = Counter()
        flow_by_source = Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            flow_by_pattern[pattern] += amount
            flow_by_source[source] += amount
        if flow_by_source - Counter(quotas) or any(
            flow_by_pattern[p] > 2 * capacities[p] for p in patterns
        ):
            return -1, 0
        return flow_by_pattern.total(), -sum(
            n * (n + 1) / capacities[p] for p, n in flow_by_pattern.items()
        )

    flows = solve_min_cost_flow(capacities, quotas, 2)
    best_score = max(map(score_flow, itertools.product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flows[source][pattern] for pattern, source in arcs]) == best_score
    )


def test_multi_source_documents_are_assigned_to_minimise_repetition(cramped):
    patterns = [["web"]] * 600 + [["web", "maths", "web"]] * 200 + [["maths"]] * 100
    docs_df = create_df(
        cramped,
        [(n, sources, 10) for n, sources in enumerate(patterns)],
        MEMBERSHIP_SCHEMA,
    )
    weights = {"web": 1, "maths": 1}
    mix_df = mixed(docs_df, weights).repeated().select("doc_id", "copy", "taken_for")
    rows = collect_sorted_rows(mix_df)
    assert Counter(source for _, _, source in rows) == {"web": 450, "maths": 450}
    assert all(
        source == ("web" if doc_id < 600 else "maths") for doc_id, _, source in rows
    )
    assert all(copy_index <= (doc_id >= 600) for doc_id, copy_index, _ in rows)
    assert (
        collect_sorted_rows(
            mixed(docs_df.repartition(7), weights).repeated().select(*mix_df.columns)
        )
        == rows
    )
    assert (
        collect_sorted_rows(
            mixed(docs_df, weights, seed=1).repeated().select(*mix_df.columns)
        )
        != rows
    )


def test_handles_edge_case_rows(spark):
    unsampled_rows = [
        (1, None, 5),
        (2, [], 5),
        (3, ["a"], None),
        (4, ["a"], 0),
        (5, ["empty"], 0),
    ]
    upsampled_rows = [
        (None, ["a"], 7),
        (6, [None], 10**12),
        (7, ["a"], 3),
        (7, ["a"], 3),
    ]
    docs_df = support.with_conflicting_columns(
        create_df(spark, unsampled_rows + upsampled_rows, MEMBERSHIP_SCHEMA),
        "copies",
        "copy",
    )
    mixture = mixed(docs_df, [1], budget=5)
    expected = [(row[0], 0) for row in unsampled_rows] + [
        (row[0], 2) for row in upsampled_rows
    ]
    assert collect_sorted_rows(
        mixture.documents.select("doc_id", "copies")
    ) == support.sort_rows(expected)
    assert support.preserves_conflicting_columns(records(mixture.repeated()))
    assert ("empty", 0, 0.0, 0) in collect_sorted_rows(mixture.sources)
    with pytest.raises(ValueError, match="more than 2 patterns"):
        mixed(docs_df, [1], max_patterns=2)


def test_empty_input_returns_empty_mixture(spark):
    mixture = mixed(create_df(spark, [], MEMBERSHIP_SCHEMA), [1])
    assert not records(mixture.documents) and not records(mixture.sources)
