"""Data quality checks on input files and stored pairs, to run before or after a long count job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.functions.text import parse_pair_key, format_pair_key, format_tsv_line
from tricorn.operators.edges import filter_ascending_edges, canonicalize_edges
from tricorn.operators.graph import Graph
from tricorn.operators.pairs import (
    EDGE_TAG,
    WEDGE_TAG,
    closed_pairs,
    aggregate_closed_pairs,
    pair_support,
    build_tagged_pairs,
)
from tricorn.operators.parsing import (
    BAD,
    BLANK,
    RECORD,
    SKIPPED,
    classify_edge_lines,
    classify_keyed_lines,
    parse_edges,
)
from tricorn.operators.triangles import loop_wedges
from tricorn.operators.wedges import find_closing_edges, consecutive_wedges, wedges
from tricorn.plans.scratch import materialize
from tricorn.plans.summaries import merge_single_rows


def validate_edge_files(lines: DataFrame, position: str = "byte_offset") -> DataFrame:
    """Count valid, silently skipped and invalid lines per file, and report the first invalid one."""
    kind = F.col("kind")
    invalid_offset = F.when(F.col("kind") == BAD, F.col(position))
    # Aggregating strings forces a sort in each task, so keep the text of invalid lines only.
    classified_lines = classify_edge_lines(lines).select(
        "file_name",
        "kind",
        F.expr("src = dst").alias("is_loop"),
        invalid_offset.alias("bad_at"),
        F.when(kind == BAD, F.col("line")).alias("bad_line"),
    )
    return (
        classified_lines.groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(kind == RECORD).alias("edge_count"),
            F.count_if((kind == RECORD) & F.col("is_loop")).alias("self_loops"),
            F.count_if(kind == BLANK).alias("blank_lines"),
            F.count_if(kind == SKIPPED).alias("other_skipped"),
            F.count_if(kind == BAD).alias("bad_lines"),
            F.min("bad_at").alias("first_bad_offset"),
            F.min_by("bad_line", "bad_at").alias("first_bad_line"),
        )
        .withColumn("passes", F.col("bad_lines") == 0)
    )


def pair_profile(lines: DataFrame) -> DataFrame:
    """Profile pair lines in one row: records, distinct keys, unknown tags and max records per key."""
    key_stats = (
        classify_keyed_lines(lines)
        .groupBy("key")
        .agg(
            F.count("value").alias("records"),
            F.count_if(F.col("value") == EDGE_TAG).alias("edge_records"),
            F.count_if(~F.col("value").isin(EDGE_TAG, WEDGE_TAG)).alias("odd_tags"),
            F.count_if(F.col("kind") == BAD).alias("bad_lines"),
        )
    )
    return key_stats.agg(
        total("records").alias("records"),
        F.count_if(F.col("records") > 0).alias("pairs"),
        total("edge_records").alias("edge_records"),
        total("odd_tags").alias("odd_tags"),
        F.zeroifnull(F.max("records")).alias("max_key_records"),
        total("bad_lines").alias("bad_lines"),
    )


def reconcile_pairs(records: DataFrame) -> DataFrame:
    """Return ``(u, v, stored_wedges, expected_wedges)`` for pairs with missing or duplicate wedges.

    Expected wedges are derived from the edges in the same records. Keys that the pair writer could
    not have produced are ignored.
    """
    u, v = parse_pair_key("key")
    stored = materialize(
        pair_support(records)
        .withColumns({"u": u, "v": v})
        .filter(
            (F.col("u") <= F.col("v")) & (F.col("key") == format_pair_key("u", "v"))
        )
        .drop("key")
    )
    expected = wedges(stored.filter("has_edge")).selectExpr(
        "u", "v", "0 AS wedges", "1 AS due"
    )
    return (
        expected.unionByName(stored.selectExpr("u", "v", "wedges", "0 AS due"))
        .groupBy("u", "v")
        .agg(
            F.sum("wedges").alias("stored_wedges"),
            F.sum("due").alias("expected_wedges"),
        )
        .filter("stored_wedges <> expected_wedges")
    )


def stage_counters(lines: DataFrame) -> DataFrame:
    """Compute record, key and byte counters for each stage of a triangle count via stored pairs.

    Stage 1 converts lines to tagged pairs, stage 2 aggregates them to a subtotal, and stage 3
    produces the result. The counters are computed without writing any of the stages' files.
    """
    edges = materialize(canonicalize_edges(parse_edges(lines, strict=False)).distinct())
    support = pair_support(build_tagged_pairs(edges, wedges(edges)), ["u", "v"], "tag")
    record_count = F.expr("int(has_edge) + wedges")
    line_bytes = (
        F.octet_length(format_tsv_line(format_pair_key("u", "v"), F.lit(WEDGE_TAG))) + 1
    )
    metrics = merge_single_rows(
        lines.agg(F.count("*").alias("lines")),
        edges.agg(F.count_distinct("u").alias("apexes")),
        support.agg(
            F.count("*").alias("pairs"),
            total(record_count).alias("records"),
            total(record_count * line_bytes).alias("pair_bytes"),
            total(F.expr("if(has_edge, wedges, 0)")).alias("closed"),
        ),
    )
    return metrics.selectExpr("*", "bigint(closed > 0) AS sums").selectExpr(r"""stack(3,
              1, lines,   apexes, records, pair_bytes,
              2, records, pairs,  sums,    sums * length('0\t' || closed || '\n'),
              3, sums,    sums,   sums,    sums * length(closed || '\n')
            ) AS (stage, input_records, input_keys, output_records, output_bytes)""")


def compare_variants(raw_edges: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return one row with the results of all four counting variants on the same ``(src, dst)`` rows.

    Only ``triangles`` is the true count. ``order`` sorts neighbours for the consecutive variant.
    """
    canonical_edges = canonicalize_edges(raw_edges, keep=order)
    edges = materialize(canonical_edges.select("u", "v").distinct())
    consecutive_pairs = build_tagged_pairs(
        edges, consecutive_wedges(canonical_edges, order)
    )
    metrics = merge_single_rows(
        aggregate_closed_pairs(
            find_closing_edges(Graph(filter_ascending_edges(edges)))
        ),
        loop_wedges(edges).agg(F.count("*").alias("from_loops")),
        closed_pairs(pair_support(consecutive_pairs, ["u", "v"], "tag")).agg(
            F.count("*").alias("consecutive_closed_pairs")
        ),
    )
    return metrics.selectExpr(
        "triangles",
        "triangles + from_loops AS triangles_keep_loops",
        "closed_pairs",
        "consecutive_closed_pairs",
    )
