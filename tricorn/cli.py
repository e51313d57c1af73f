"""CLI entry point: ``python -m tricorn COMMAND ...``. Counters are printed as one line of JSON."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tricorn.jobs import counts, resumable, stages
from tricorn.jobs.derived_graphs import write_relabelled_graph
from tricorn.operators.audits import validate_edge_files
from tricorn.operators.graph import Graph
from tricorn.operators.relabelling import forecast_wedge_load
from tricorn.operators.triangles import count_triangles
from tricorn.queries import catalog
from tricorn.session import build_session
from tricorn.sources.folders import prepare_output_folders
from tricorn.sources.formats import read_edge_list
from tricorn.sources.lines import read_lines
from tricorn.sources.tables import write_table
from tricorn.streaming.growing import CountByFile

_TEXT_JOBS = {
    "count": counts.count_exact,
    "count-through-pairs": counts.count_through_pairs,
    "count-consecutive": counts.count_consecutive,
    "count-stored-pairs": counts.count_stored_pairs,
    "load": stages.load_edge_table,
    "clean": stages.clean_edges,
    "pairs": stages.store_pairs,
    "consecutive-pairs": stages.store_consecutive_pairs,
    "subtotals": stages.store_subtotals,
    "totals": stages.store_totals,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    if handler is _list_queries:
        return _list_queries()
    try:
        result = handler(spark or build_session(), **options)
    except (FileExistsError, ValueError, PySparkException) as error:
        print(f"tricorn: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(
            json.dumps(
                result.counters if isinstance(result, stages.StageResult) else result
            )
        )
    return 0


def _resume(spark: SparkSession, **options: str) -> dict[str, Sequence[str]]:
    """Run the four-stage triangle count, skipping stages completed by a previous run."""
    return {"reused": resumable.run_stages(spark, **options)}


def _validate(
    spark: SparkSession, source: str, output: str, replace: bool
) -> dict[str, int]:
    """Write a validation report of the valid, skipped and invalid lines in each edge file."""
    prepare_output_folders(spark, [output], replace=replace, source=source)
    report_df = validate_edge_files(read_lines(spark, source), position="position")
    written_df = write_table(report_df.drop("first_bad_offset"), output)
    summary_df = written_df.selectExpr(
        "count(*) AS files", "count_if(NOT passes) AS failing"
    )
    return summary_df.first().asDict()


def _forecast(spark: SparkSession, source: str) -> list[dict[str, object]]:
    """Forecast the number of pair records an edge list produces before and after relabelling."""
    forecast_df = forecast_wedge_load(Graph.from_rows(read_edge_list(spark, source)))
    return [row.asDict() for row in forecast_df.collect()]


def _relabel(
    spark: SparkSession, source: str, output: str, replace: bool
) -> dict[str, int]:
    """Relabel an edge list's vertices by degree to reduce the size of its pair files."""
    prepare_output_folders(spark, [output], replace=replace, source=source)
    graph = Graph.from_rows(read_edge_list(spark, source))
    write_relabelled_graph(graph, output)
    return {"vertices": graph.vertex_count, "edges": graph.edge_count}


def _count_table(
    spark: SparkSession,
    table: str,
    file_format: str | None,
    src: str,
    dst: str,
    keep_loops: bool,
) -> dict[str, int]:
    """Count triangles in a catalog table or in files of any format that Spark supports."""
    edges_df = (
        spark.read.load(table, file_format) if file_format else spark.table(table)
    )
    return count_triangles(edges_df, src, dst, keep_loops=keep_loops).first().asDict()


def _update(
    spark: SparkSession, source: str, state: str, quarantine: bool
) -> dict[str, int]:
    """Incrementally update a stored count with the edge files added since the last run."""
    job = CountByFile(spark, state, quarantine=quarantine)
    job.update(source)
    summary_df = job.result().selectExpr(
        "count(*) AS files",
        "zeroifnull(sum(new_edges)) AS edges",
        "zeroifnull(sum(new_triangles)) AS triangles",
    )
    return summary_df.first().asDict()


def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, replace: bool
) -> None:
    """Run a built-in query on a folder of tables, and show or write its result."""
    result_df = catalog()[name](spark, data_dir)
    if output is None:
        result_df.show()
    else:
        write_table(result_df, output, replace=replace)


def _list_queries() -> int:
    """List the built-in queries."""
    print(
        "\n".join(
            f"{name:31}{_get_doc_summary(query)}" for name, query in catalog().items()
        )
    )
    return 0


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tricorn", description="Triangle analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        return command

    quarantine_kwargs = {
        "metavar": "FOLDER",
        "help": "keep bad lines there instead of failing",
    }
    replace_kwargs = {
        "action": "store_true",
        "help": "set existing output aside instead of refusing it",
    }
    for name, job in _TEXT_JOBS.items():
        command = add_command(name, job, "source", "output")
        command.add_argument("--quarantine", **quarantine_kwargs)
        command.add_argument("--replace", **replace_kwargs)
    subparsers.choices["pairs"].add_argument(
        "--drop-loops", dest="keep_loops", action="store_false"
    )
    subparsers.choices["subtotals"].add_argument("--buckets", type=int, default=1)

    command = add_command("resume", _resume, "source", "output")
    command.add_argument("--quarantine", **quarantine_kwargs)
    command.add_argument("--stop-after", choices=resumable.STAGES, default="result")

    add_command("validate", _validate, "source", "output").add_argument(
        "--replace", **replace_kwargs
    )
    add_command("forecast", _forecast, "source")
    add_command("relabel", _relabel, "source", "output").add_argument(
        "--replace", **replace_kwargs
    )

    command = add_command("count-table", _count_table, "table")
    command.add_argument(
        "--format", dest="file_format", help="read TABLE as a path in this format"
    )
    command.add_argument(
        "--src", default="src", help="the column with one end of each edge"
    )
    command.add_argument("--dst", default="dst", help="the column with the other end")
    command.add_argument("--keep-loops", action="store_true")

    command = add_command("update", _update, "source", "state")
    command.add_argument(
        "--quarantine", action="store_true", help="keep bad lines with the state"
    )

    add_command("queries", _list_queries)
    command = add_command("query", _query)
    command.add_argument("name", choices=sorted(catalog()), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", metavar="FOLDER", help="store the whole result as Parquet"
    )
    command.add_argument("--replace", **replace_kwargs)
    return parser
