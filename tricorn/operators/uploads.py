"""Triangle counts for multiple independent edge-list files in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.functions.text import LINE_BREAK_PATTERN
from tricorn.operators.edges import filter_ascending_edges
from tricorn.operators.graph import Graph
from tricorn.operators.parsing import BAD, RECORD, classify_edge_lines
from tricorn.operators.triangles import loop_wedges, triangles
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import lookup_join
from tricorn.plans.summaries import union_by_name


def count_per_file(files: DataFrame) -> DataFrame:
    """Validate each ``(file_name, content)`` row and count its triangles as a separate graph.

    A file with null content or an invalid line gets the status ``failed`` and null counts without
    affecting other files. The lines of a large file are repartitioned across all tasks.
    """
    lines = files.select(
        "file_name",
        F.posexplode(F.split("content", LINE_BREAK_PATTERN)).alias("index", "line"),
    ).repartition("file_name", "index")
    # Deduplicate edges. A file's non-edge lines collapse into one row with null endpoints.
    parsed = materialize(
        classify_edge_lines(lines)
        .groupBy(
            "file_name",
            F.expr(f"if(kind = '{RECORD}', least(src, dst), NULL) AS u"),
            F.expr(f"if(kind = '{RECORD}', greatest(src, dst), NULL) AS v"),
        )
        .agg(
            F.expr(
                f"min(bigint(index) + 1) FILTER (WHERE kind = '{BAD}') AS bad_line_number"
            )
        )
    )
    failures = materialize(parsed.filter("bad_line_number IS NOT NULL").drop("u", "v"))
    edges = parsed.filter("u IS NOT NULL").drop("bad_line_number")
    valid_edges = lookup_join(edges, failures, ["file_name"]).filter(
        "bad_line_number IS NULL"
    )
    graph = Graph(
        filter_ascending_edges(valid_edges.drop("bad_line_number")), ["file_name"]
    )

    file_metrics = union_by_name(
        files.selectExpr("file_name", "content IS NOT NULL AS readable"),
        failures,
        triangles(graph).selectExpr("file_name", "1 AS triangles"),
        loop_wedges(edges, ["file_name"]).selectExpr("file_name", "1 AS from_loops"),
    )
    return (
        file_metrics.groupBy("file_name")
        .agg(
            F.min("bad_line_number").alias("bad_line_number"),
            (F.bool_and("readable") & (F.count("bad_line_number") == 0)).alias("ok"),
            total("triangles").alias("triangles"),
            total("from_loops").alias("from_loops"),
        )
        .selectExpr(
            "file_name",
            "if(ok, 'ok', 'failed') AS status",
            "bad_line_number",
            "if(ok, triangles, NULL) AS triangles",
            "if(ok, triangles + from_loops, NULL) AS triangles_keep_loops",
        )
    )
