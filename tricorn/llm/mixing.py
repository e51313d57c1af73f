"""Mix overlapping sources to target weights by solving a minimum-cost flow problem.

Spark sums document sizes by *pattern*, the combination of sources that a document belongs to. The
solver allocates words from patterns to the quotas of their sources, at a cost that increases with
each repetition of a pattern. Allocations are sampled from the pattern's *sampling sequence*: its
documents in seeded order, repeated once per epoch. Spark computes each source's cutoff in that
sequence, and each row then derives its copies from the broadcast cutoffs, so no text is shuffled.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tricorn.functions.numbers import deterministic_uniform
from tricorn.llm.columns import let, unique_column_name
from tricorn.plans.ordering import with_running_total
from tricorn.plans.scratch import materialize, temporary_tables

Source = str | None
SourceCombination = tuple[Source, ...]

# Number of times the cost per word increases within an epoch, which spreads repetition evenly.
_COST_STEPS = 16

_CUTOFFS_TYPE = "array<struct<place: struct<epoch: int, draw: double>, source: string>>"


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``."""

    documents: DataFrame
    """The input rows with ``size``, ``copies`` and ``taken_for`` (the source of each copy)."""
    sources: DataFrame
    """``(source, source_size, target, routed)``. Overlap can leave ``routed`` below the target."""

    def repeated(self) -> DataFrame:
        """Explode to one row per copy, with a 0-based ``copy`` index and a ``taken_for`` source."""
        temp_name = unique_column_name(self.documents, "_copy")
        copies = F.transform(
            "taken_for", lambda s, i: F.struct(i.alias("at"), s.alias("source"))
        )
        fields = {
            "copy": F.col(temp_name)["at"],
            "taken_for": F.col(temp_name)["source"],
        }
        return (
            self.documents.withColumn(temp_name, F.explode(copies))
            .withColumns(fields)
            .drop(temp_name)
        )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mixture:
    """Sample whole documents so each source supplies its share of ``budget`` times the total size.

    ``sources`` is the array of a document's sources. ``weights`` is either a mapping from source to
    weight (default 0) or a sequence cycled over the sources in code point order, null last. No
    document is sampled more than ``max_repeats`` times. A source's sampled size differs from its
    allocation by at most one document per pattern it samples from, or by half a document if it
    overlaps with no other source. The flow is solved in memory on the driver, so more than
    ``max_patterns`` patterns raises ``ValueError``.

    Null is a valid source, but a null or empty array means no sources. Documents with no sources or
    with a null or zero size are never sampled. Rows with the same id, size and sources are sampled
    together; null ids compare equal. Input columns named ``size``, ``copies``, ``taken_for`` or (in
    ``Mixture.repeated``) ``copy`` are overwritten, and all others pass through. Empty input returns
    empty results.
    """
    spark = docs.sparkSession
    sampling_entry = _build_sampling_entry(sources, size, seed)
    with temporary_tables():
        entries_df = materialize(
            docs.select(sampling_entry.alias("own")).select("own.*")
        )
        totals = (
            entries_df.groupBy("pattern").sum("size").limit(max_patterns + 1).collect()
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"the sources overlap in more than {max_patterns} patterns"
            )
        capacities = dict(
            sorted(((tuple(pattern), n_words) for pattern, n_words in totals), key=repr)
        )
        source_sizes = Counter()
        for pattern, n_words in capacities.items():
            source_sizes.update(dict.fromkeys(pattern, n_words))
        word_budget = Fraction(budget) * sum(capacities.values())
        targets = compute_source_targets(
            source_sizes, weights, word_budget, max_repeats
        )
        flows = solve_min_cost_flow(
            capacities, {s: round(t) for s, t in targets.items()}, max_repeats
        )
        cutoffs_df = _compute_sampling_cutoffs(entries_df, capacities, flows)

    report = [
        (s, source_sizes[s], float(target), flows[s].total())
        for s, target in targets.items()
    ]
    schema = "source string, source_size bigint, target double, routed bigint"
    return Mixture(
        _with_sampled_copies(docs, sampling_entry, cutoffs_df, max_repeats),
        _create_df(spark, report, schema),
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float] | Sequence[float],
    word_budget: Fraction,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate ``word_budget`` across sources in proportion to their weights.

    Each source is capped at ``max_repeats`` times its size, and the excess is redistributed.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, itertools.cycle(weights)))
    shares = {
        source: Fraction(weights[source])
        for source in sources
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sources, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            word_budget * shares[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        word_budget = word_budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_min_cost_flow(
    capacities: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[Source, Counter[SourceCombination]]:
    """Return the number of words each source gets from each pattern in a minimum-cost maximum flow.

    Uses successive shortest paths. Only the edges into the patterns have costs, so they are added
    in order of increasing cost, and each is filled along augmenting paths with no additional cost.
    """
    flows = {source: Counter() for source in quotas}
    demand = dict(quotas)
    used, saturated = Counter(), set()
    for step in range(1, max_repeats * _COST_STEPS + 1):
        for pattern, capacity in capacities.items():
            while (residual := capacity * step // _COST_STEPS - used[pattern]) and (
                path := _find_augmenting_path(pattern, flows, demand, saturated)
            ):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in itertools.pairwise(path)
                ]
                bottleneck = min(
                    residual,
                    demand[path[-1][1]],
                    *(flows[s][p] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    flows[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flows[source][supplier] -= bottleneck
                used[pattern] += bottleneck
                demand[path[-1][1]] -= bottleneck
    return {source: +inflows for source, inflows in flows.items()}


def _find_augmenting_path(
    pattern: SourceCombination,
    flows: Mapping[Source, Counter[SourceCombination]],
    demand: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[SourceCombination, Source]]:
    """Find a path from ``pattern`` to a source with unmet demand by breadth-first search.

    The path can pass through a source whose quota is met by rerouting another pattern's flow.
    Sources with no such path can never gain one, so they are added to ``saturated``.
    """
    paths = {
        source: [(pattern, source)] for source in pattern if source not in saturated
    }
    queue = deque(sorted(paths, key=demand.get, reverse=True))
    while queue:
        if demand[source := queue.popleft()]:
            return paths[source]
        for supplier in (
            supplier for supplier, n_words in flows[source].items() if n_words
        ):
            for next_source in supplier:
                if next_source not in paths and next_source not in saturated:
                    paths[next_source] = [*paths[source], (supplier, next_source)]
                    queue.append(next_source)
    saturated.update(paths)
    return []


def _build_sampling_entry(sources: Column, size: Column, seed: int) -> Column:
    """Build a document's ``(pattern, draw, size)`` struct. ``draw`` is its sort key in an epoch."""
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    pattern = F.sort_array(F.array_distinct(source_names)).alias("pattern")

    def build_entry(n_words: Column) -> Column:
        return F.struct(
            pattern,
            deterministic_uniform(seed, "doc_id", n_words).alias("draw"),
            n_words.alias("size"),
        )

    return let(F.greatest(size.cast("bigint"), F.lit(0)), build_entry)


def _compute_sampling_cutoffs(
    entries_df: DataFrame,
    capacities: Mapping[SourceCombination, int],
    flows: Mapping[Source, Counter[SourceCombination]],
) -> DataFrame:
    """Return ``(pattern, stops)``: the last epoch and draw for each source, in sampling order."""
    spark = entries_df.sparkSession
    boundaries, allocated = [], Counter()
    for source, inflows in flows.items():
        for pattern, n_words in inflows.items():
            allocated[pattern] += n_words
            boundaries.append(
                (
                    len(boundaries),
                    pattern,
                    source,
                    *divmod(allocated[pattern], capacities[pattern]),
                )
            )
    schema = "stop int, pattern array<string>, source string, epoch int, words bigint"

    # Use one partitioned running total across all patterns, so a large pattern spans many tasks.
    offsets = itertools.accumulate(capacities.values(), initial=0)
    pattern_offsets = zip(capacities, itertools.count(), offsets)
    pattern_offsets = _create_df(
        spark, list(pattern_offsets), "pattern array<string>, tape int, origin bigint"
    )
    draw_sizes = entries_df.join(F.broadcast(pattern_offsets), "pattern").groupBy(
        *pattern_offsets.columns, "draw"
    )
    draw_sizes = draw_sizes.agg(F.sum("size").alias("size"))
    last_draws = dict(
        with_running_total(draw_sizes, F.col("size"), ["tape", "draw"], "so_far")
        .join(F.broadcast(_create_df(spark, boundaries, schema)), "pattern")
        .where("2 * (so_far - origin) - size <= 2 * words")
        .groupBy("stop")
        .max("draw")
        .collect()
    )
    cutoffs = defaultdict(list)
    for cutoff_id, pattern, source, epoch, _ in boundaries:
        cutoffs[pattern].append(((epoch, last_draws.get(cutoff_id, -1.0)), source))
    return _create_df(
        spark, list(cutoffs.items()), f"pattern array<string>, stops {_CUTOFFS_TYPE}"
    )


def _with_sampled_copies(
    docs: DataFrame, sampling_entry: Column, cutoffs_df: DataFrame, max_repeats: int
) -> DataFrame:
    temp_names = [
        unique_column_name(docs, name)
        for name in ("_own", "_pattern", "_stops", "_taken")
    ]
    entry, pattern, cutoffs, copy_sources = map(F.col, temp_names)

    def find_next_cutoff(epoch: Column) -> Column:
        position = F.struct(epoch.alias("epoch"), entry["draw"].alias("draw"))
        remaining_cutoffs = F.filter(
            cutoffs, lambda cutoff: position <= cutoff["place"]
        )
        return F.when(entry["size"] > 0, F.get(remaining_cutoffs, 0))

    epochs = F.sequence(F.lit(0), F.lit(max_repeats))
    matched_cutoffs = F.filter(
        F.transform(epochs, find_next_cutoff), lambda cutoff: cutoff.isNotNull()
    )
    return (
        docs.withColumn(temp_names[0], sampling_entry)
        .join(
            F.broadcast(cutoffs_df.toDF(*temp_names[1:3])),
            entry["pattern"] == pattern,
            "left",
        )
        .withColumn(temp_names[3], matched_cutoffs["source"])
        .withColumns(
            {
                "size": entry["size"],
                "copies": F.size(copy_sources),
                "taken_for": copy_sources,
            }
        )
        .drop(*temp_names)
    )


def _create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
