"""Sample inputs, helpers and reference implementations for the training-data tests.

All texts, vectors, chat turns and personal data in these tests are synthetic.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "row",
    "count",
    "term",
    "draw",
    "pattern",
    "fields",
    "label",
    "page",
    "side",
    "_key",
    "_KNOWN",
    "_terms",
    "_found",
    "_fields",
    "_own",
    "_stops",
    "_leads",
    "_salt",
    "a.b",
    "c d",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE École İstanbul ΟΔΟΣ",
    "no break and\x1cother\x85spaces stay inside",
    "﻿😀 emoji \x00 and a byte-order mark 😀😀",
    "again " * 300,
    "x" * 70_000,
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(record.values()) for record in records(df))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(sf_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(sf_dir / f"{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def preserves_conflicting_columns(rows: Iterable[dict], *extra_columns: str) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, lowercase_ascii(text))


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate alphabetic words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
