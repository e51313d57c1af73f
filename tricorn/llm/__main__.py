"""``python -m tricorn.llm QUERY DATA_DIR OUTPUT``: write a built-in training-data query's result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tricorn.llm import queries
from tricorn.session import build_session
from tricorn.sources.folders import prepare_output_folders
from tricorn.sources.tables import write_table

QUERIES = (
    queries.quality_scores,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.whitened_embeddings,
    queries.repeated_passages,
    queries.periodic_runs,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.licence_scan,
    queries.language_model_scores,
    queries.source_mix,
    queries.page_archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tricorn.llm",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir", help="the folder of Parquet tables to read")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    prepare_output_folders(spark, [options.output])
    write_table(queries_by_name[options.query](spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
