"""Maximal clique enumeration: find the complete subgraphs that no other vertex can extend.

Each clique is found from its lowest-ranked vertex by searching that vertex's forward (higher-ranked)
neighbors, of which there are at most ``sqrt(2m)`` for ``m`` edges (Eppstein, Löffler and Strash,
"Listing All Maximal Cliques in Sparse Graphs in Near-optimal Time", 2010). No task ever needs the
full neighborhood of a high-degree vertex.

- The edges among a vertex's forward neighbors are shuffled and searched as bitsets.
- A large neighborhood is split into *search partitions* (``parts``) by the next vertices of its
  cliques, so that each partition can run in a separate task.
- A vertex is *dominated* if a lower-ranked neighbor *covers* it, i.e. is adjacent to all of its
  forward neighbors. No maximal clique starts at a dominated vertex. Vertices covered by large
  neighborhoods are pruned in a separate pass, so only one member of a large clique is searched.
  Small neighborhoods flag the vertices they cover during the main pass.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.operators.graph import Graph
from tricorn.operators.triangles import intersect_with_neighbors, paired_fans
from tricorn.plans.scratch import materialize
from tricorn.plans.summaries import union_by_name
from tricorn.session import SHUFFLE_PARTITIONS, TILE_WIDTH

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLIQUES_PER_BATCH = 10_000
_BRANCHES_PER_PART = 8

# Bron-Kerbosch search state as bitsets: (current clique, candidate vertices, excluded vertices).
_Branch = tuple[int, int, int]


def maximal_cliques(graph: Graph) -> DataFrame:
    """Return each maximal clique of three or more vertices as an ascending ``members`` array.

    A clique that no higher-ranked vertex extends may still be extended by a lower-ranked one. It
    is then filtered out as the *tail* of another enumerated clique: the suffix starting at that
    clique's next vertex not known to be dominated. Searching a dominated vertex yields only tails.
    """
    neighborhoods = _build_forward_neighborhoods(graph)
    if neighborhoods.filter("parts > 1").count():
        neighborhoods = materialize(_find_undominated_neighborhoods(graph))
        links = graph.attach(
            _links(graph, neighborhoods), neighborhoods.select("vertex", "parts"), "b"
        )
        is_start = F.isnotnull("parts_b") & ~F.col("covers")
    else:
        links = _links(graph, neighborhoods)
        is_start = ~F.col("covers")
    link_rows = links.select(
        "vertex", "parts", "place", is_start.alias("is_start"), "bits"
    )
    return (
        union_by_name(neighborhoods.select("vertex", "above", "parts"), link_rows)
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .repartition(SHUFFLE_PARTITIONS.get(graph.spark), "vertex", "part")
        .sortWithinPartitions("vertex", "part", "place")
        .mapInArrow(
            _enumerate_cliques_and_tails, "members array<bigint>, is_tail boolean"
        )
        .groupBy(F.sort_array("members").alias("members"))
        .agg(F.bool_or("is_tail").alias("extends"))
        .filter("NOT extends")
        .select("members")
    )


def _build_forward_neighborhoods(graph: Graph) -> DataFrame:
    """Return ``(vertex, above, parts)`` for vertices with at least two forward neighbors."""
    parts_expr = f"ceil(size(above) / {TILE_WIDTH.get(graph.spark)}) AS parts"
    return graph.adjacency.filter("size(above) > 1").selectExpr("*", parts_expr)


def _find_undominated_neighborhoods(graph: Graph) -> DataFrame:
    """Return the forward neighborhoods, excluding vertices covered by a large neighborhood."""
    neighborhoods = _build_forward_neighborhoods(graph)
    is_covered = "size(rest) >= array_size(above_b) AND array_size(array_except(above_b, rest)) = 0"
    fans = paired_fans(graph, neighborhoods.filter("parts > 1").drop("parts"))
    dominated = fans.filter(is_covered).selectExpr("b AS vertex").distinct()
    return neighborhoods.join(dominated, "vertex", "left_anti")


def _links(graph: Graph, neighborhoods: DataFrame) -> DataFrame:
    """For each ``b`` in a neighborhood, return a bitset of the later members adjacent to it.

    A covered ``b`` also gets a marker row with ``vertex = b`` and null ``bits``.
    """
    fans = paired_fans(graph, neighborhoods).withColumn(
        "thirds", intersect_with_neighbors("rest", "b")
    )
    covers_expr = (
        "nvl(size(thirds) > 1 AND size(thirds) = size(above_b), false) AS covers"
    )
    return fans.selectExpr("a", "b", "parts", "rest", "thirds", covers_expr).mapInArrow(
        lambda batches: (
            output
            for batch in batches
            for output in _with_covered_vertices(_encode_fans_as_bitsets(batch))
        ),
        "vertex bigint, b bigint, parts bigint, place int, bits binary, covers boolean",
    )


def _with_covered_vertices(
    links: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return ``links`` and a batch of marker rows for its covered vertices.

    Markers are deduplicated per batch because a high-degree vertex may be covered by all of its
    lower-ranked neighbors.
    """
    covered = pc.unique(links["b"].filter(links["covers"])).to_pylist()
    markers = [
        {"vertex": b, "b": b, "parts": 1, "place": -1, "covers": True} for b in covered
    ]
    return links, pa.RecordBatch.from_pylist(markers, links.schema)


def _encode_fans_as_bitsets(fans: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each fan's ``thirds`` as a bitset, indexed from the end of the neighbor list."""
    rest, thirds = fans["rest"], fans["thirds"]
    encoded_ids = (
        pa.concat_arrays([rest.flatten(), thirds.flatten()]).dictionary_encode().indices
    )
    row_indices = np.concatenate(
        [rest.value_parent_indices(), thirds.value_parent_indices()]
    )
    sizes = rest.value_lengths().to_numpy()
    rest_keys, third_keys = np.split(
        row_indices << 32 | encoded_ids.to_numpy(), [sizes.sum()]
    )
    match_indices = np.flatnonzero(pc.is_in(rest_keys, pa.array(third_keys)))
    offsets = np.append(0, np.cumsum(sizes // 8 + 1))
    bits = np.zeros(8 * offsets[-1], dtype=bool)
    bits[
        (8 * offsets[:-1] + sizes.cumsum() - 1)[row_indices[match_indices]]
        - match_indices
    ] = True
    buffers = map(
        pa.py_buffer, [offsets.astype(np.int32), np.packbits(bits, bitorder="little")]
    )
    columns = {
        "vertex": fans["a"],
        "b": fans["b"],
        "parts": fans["parts"],
        "place": sizes,
    }
    columns["bits"] = pa.Array.from_buffers(pa.binary(), len(fans), [None, *buffers])
    columns["covers"] = fans["covers"]
    return pa.record_batch(columns).filter(pc.greater(thirds.value_lengths(), 0))


def _enumerate_cliques_and_tails(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, itemgetter("vertex", "part"))
    results = (
        result
        for _, (header, *fans) in groups
        if fans
        for result in _search_partition(header, fans)
    )
    while chunk := list(islice(results, _CLIQUES_PER_BATCH)):
        members, is_tail = zip(*chunk)
        yield pa.record_batch({"members": members, "is_tail": is_tail})


def _search_partition(
    header: dict, rows: Sequence[dict]
) -> Iterator[tuple[list[int], bool]]:
    if not (fans := [row for row in rows if row["bits"] is not None]):
        return
    neighbors = header["above"][::-1]
    is_dominated = len(fans) < len(rows)
    start_mask = sum(fan["is_start"] << fan["place"] for fan in fans)
    for clique in _enumerate_maximal_cliques(
        _build_adjacency_bitsets(fans, len(neighbors)), header["part"], header["parts"]
    ):
        if not is_dominated:
            yield [
                header["vertex"],
                *(neighbors[index] for index in _iter_set_bits(clique)),
            ], False
        tail = clique & (1 << (clique & start_mask).bit_length()) - 1
        if tail.bit_count() >= 3:
            yield [neighbors[index] for index in _iter_set_bits(tail)], True


def _build_adjacency_bitsets(fans: Sequence[dict], size: int) -> list[int]:
    """Build the neighborhood's symmetric adjacency matrix as one bitset per vertex index."""
    matrix = np.zeros((size, size // 8 + 1), dtype=np.uint8)
    for fan in fans:
        bits = np.frombuffer(fan["bits"], np.uint8)
        index = fan["place"]
        matrix[index, : len(bits)] |= bits
        matrix[:index, index // 8] |= (
            np.unpackbits(bits, None, index, "little") << index % 8
        )
    return [int.from_bytes(row.tobytes(), "little") for row in matrix]


def _enumerate_maximal_cliques(
    adjacency: Sequence[int], part: int, parts: int
) -> Iterator[int]:
    """Yield the maximal cliques of one search partition as bitsets.

    All partitions expand the same initial branches, then divide them round-robin.
    """
    pending = deque(
        [(0, sum(1 << index for index, bits in enumerate(adjacency) if bits), 0)]
    )
    is_partitioned = parts == 1
    while pending:
        if not is_partitioned and len(pending) >= _BRANCHES_PER_PART * parts:
            pending = deque(islice(pending, part, None, parts))
            is_partitioned = True
        clique, candidates, excluded = (
            pending.pop() if is_partitioned else pending.popleft()
        )
        if candidates:
            pending.extend(_expand_branches(adjacency, clique, candidates, excluded))
        elif not excluded and (is_partitioned or part == 0):
            yield clique


def _expand_branches(
    adjacency: Sequence[int], clique: int, candidates: int, excluded: int
) -> Iterator[_Branch]:
    """Yield the child branches for one step of Bron-Kerbosch with pivoting.

    Candidates adjacent to all other candidates are added to the clique in a single step.
    """
    degrees = {
        index: (adjacency[index] & candidates).bit_count()
        for index in _iter_set_bits(candidates | excluded)
    }
    num_candidates = candidates.bit_count()
    pivot = max(degrees, key=degrees.get)
    universal_vertices = [
        index
        for index in _iter_set_bits(candidates)
        if degrees[index] == num_candidates - 1
    ]
    if universal_vertices and degrees[pivot] < num_candidates:
        for index in universal_vertices:
            clique, excluded = clique | 1 << index, excluded & adjacency[index]
        yield clique, candidates & ~clique, excluded
        return
    for index in _iter_set_bits(candidates & ~adjacency[pivot]):
        yield clique | 1 << index, candidates & adjacency[index], excluded & adjacency[
            index
        ]
        candidates, excluded = candidates ^ 1 << index, excluded | 1 << index


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (index := bits.bit_length() - 1)
        bits ^= 1 << index
