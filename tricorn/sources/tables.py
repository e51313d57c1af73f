"""Schemas and I/O helpers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.sources.folders import prepare_output_folders

_LINES = "file_name string, byte_offset bigint, line string"

SCHEMAS = {
    "edge_lines": _LINES,
    "pair_lines": _LINES,
    "subtotal_lines": _LINES,
    "graph_files": "file_name string, content string",
    "follow_edges": "src bigint, dst bigint, followed_at timestamp_ntz",
    "follow_events": (
        "event_id bigint, src bigint, dst bigint, op string, "
        "event_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "accounts": "account_id bigint, region string, is_spam boolean",
    "group_members": "group_id bigint, account_id bigint",
    "follow_offers": "offer_id bigint, src bigint, dst bigint, accepted boolean",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, folder: str, *, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    prepare_output_folders(df.sparkSession, [folder], replace=replace)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
