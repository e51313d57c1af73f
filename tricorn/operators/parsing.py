"""Parse a ``line`` column into typed records, for both batch and streaming DataFrames.

Each line is classified by ``kind``: record, blank (no tokens), skipped or bad. In strict mode, a
bad line raises an error that quotes it. Otherwise it is dropped, and can be quarantined with
``bad_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.text import parse_integer, tokens

RECORD = "record"
BLANK = "blank"
SKIPPED = "skipped"
BAD = "bad"

# Fast path: nearly all lines match one of these patterns and can skip full tokenization.
_PLAIN_EDGE_PATTERN = r"\A-?[0-9]+[ \t]-?[0-9]+\r?\z"
_PLAIN_KEY_VALUE_PATTERN = r"\A[-,0-9]+\t[0-9]+\r?\z"


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Classify edge list lines, adding ``kind``, ``src`` and ``dst``.

    An edge line must have exactly two tokens, and is marked bad unless both are integers.
    The format has no syntax for comments, headers or weights.
    """
    kind_sql = f"""CASE WHEN _count = 0 THEN '{BLANK}'
                    WHEN _count <> 2 THEN '{SKIPPED}'
                    WHEN src IS NULL OR dst IS NULL THEN '{BAD}'
                    ELSE '{RECORD}' END AS kind"""
    return (
        _with_leading_tokens(lines, _PLAIN_EDGE_PATTERN)
        .withColumns(
            {"src": _parse_integer("_first"), "dst": _parse_integer("_second")}
        )
        .selectExpr(*lines.columns, "src", "dst", kind_sql)
    )


def classify_keyed_lines(lines: DataFrame) -> DataFrame:
    """Classify key-value lines, adding ``kind``, ``key`` and ``value``.

    The first token is the key and the second must be an integer. Later tokens are ignored.
    """
    kind_sql = f"""CASE WHEN _count = 0 THEN '{BLANK}'
                    WHEN value IS NULL THEN '{BAD}'
                    ELSE '{RECORD}' END AS kind"""
    return (
        _with_leading_tokens(lines, _PLAIN_KEY_VALUE_PATTERN)
        .withColumn("value", _parse_integer("_second"))
        .selectExpr(*lines.columns, "_first AS key", "value", kind_sql)
    )


def parse_edges(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Parse valid edge lines, replacing ``line`` with ``src`` and ``dst``."""
    return _extract_records(classify_edge_lines(lines), ["src", "dst"], strict)


def parse_keyed_values(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Parse valid key-value lines, replacing ``line`` with ``key`` and ``value``."""
    return _extract_records(classify_keyed_lines(lines), ["key", "value"], strict)


def bad_lines(classified: DataFrame) -> DataFrame:
    """Return the classified lines that would raise an error in strict mode."""
    return _filter_without_pushdown(classified, F.col("kind") == BAD, ["kind"])


def _with_leading_tokens(lines: DataFrame, fast_path_pattern: str) -> DataFrame:
    """Add the token count ``_count`` and the leading tokens ``_first`` and ``_second``.

    Lines matching ``fast_path_pattern`` are split on their single delimiter, which takes a third
    of the time of full tokenization.
    """
    line = F.coalesce("line", F.lit(""))
    fallback_tokens = F.when(~line.rlike(fast_path_pattern), tokens(line))
    return lines.withColumns(
        {"_tokens": fallback_tokens, "_spaced": F.expr(r"replace(line, '\t', ' ')")}
    ).selectExpr(
        *lines.columns,
        "_tokens IS NULL AS _plain",
        "nvl(array_size(_tokens), 2) AS _count",
        "nvl2(_tokens, get(_tokens, 0), substring_index(_spaced, ' ', 1)) AS _first",
        "nvl2(_tokens, get(_tokens, 1), substring_index(_spaced, ' ', -1)) AS _second",
    )


def _parse_integer(token_col: str) -> Column:
    """Parse an integer token. Prevalidated fast-path tokens are cast, dropping any trailing CR."""
    token = F.col(token_col)
    return F.when(F.col("_plain"), token.try_cast("bigint")).otherwise(
        parse_integer(token)
    )


def _extract_records(
    classified: DataFrame, fields: Sequence[str], strict: bool
) -> DataFrame:
    is_record = F.col("kind") == RECORD
    if strict:
        source_name = (
            F.col("file_name")
            if "file_name" in classified.columns
            else F.lit("the input")
        )
        parse_error = F.raise_error(
            F.format_string("bad line in %s: '%s'", source_name, "line")
        )
        is_record = F.when(F.col("kind") == BAD, parse_error).otherwise(is_record)
    return _filter_without_pushdown(classified, is_record, fields).drop("kind", "line")


def _filter_without_pushdown(
    classified: DataFrame, predicate: Column, fields: Sequence[str]
) -> DataFrame:
    """Filter by generating zero or one row of ``fields``, which blocks predicate pushdown.

    Catalyst would push a regular filter below the parsing, evaluating every regex again, and
    could let a downstream null check drop a bad line before it raises its error.
    """
    passthrough_cols = [name for name in classified.columns if name not in fields]
    return classified.select(
        *passthrough_cols, F.inline(F.when(predicate, F.array(F.struct(*fields))))
    )
