"""Column expressions for texts and spans. All of them run inside the JVM.

A *span* is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets,
end exclusive. These expressions are near-linear in text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, LF, vertical tab, form feed and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK_SIZE = 128
_UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Return a non-null key that sorts by ``doc_id``, nulls last, and breaks ties by text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def rewrite_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], new_text: Column
) -> DataFrame:
    """Replace only the ``text`` column. ``new_text`` may use the columns added by ``annotate``."""
    annotated = annotate(docs.select("doc_id", "text", F.struct("*").alias("row")))
    return annotated.select(
        F.col("row").withField("text", new_text).alias("row")
    ).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive scan of an ``int`` array with an associative ``combine``, seeded with 0.

    Appending to an array copies it, so the values are scanned in chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, x: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        return F.aggregate(items, F.array(initial), append_total)

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        def reduce_chunk(chunk: Column) -> Column:
            return F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x))

        def scan_from_seeds(seeds: Column) -> Column:
            return F.transform(
                chunks, lambda c, i: F.slice(scan(c, seeds[i]), 2, _SCAN_CHUNK_SIZE)
            )

        return F.flatten(
            let(scan(F.transform(chunks, reduce_chunk), F.lit(0)), scan_from_seeds)
        )

    return let(let(values, split_into_chunks), scan_chunks)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra ``fields``."""
    extra_fields = [field.alias(name) for name, field in fields.items()]
    return F.struct(start.alias("start"), end.alias("end"), *extra_fields)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a ``value`` field.

    The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: span(end - F.length(match), end, value=match),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Spans may extend past the end of the text.

    ``substring`` would rescan the string from the start for each span; UTF-32 allows random access.
    """

    def extract(utf32: Column, text_span: Column) -> Column:
        span_bytes = F.substring(
            utf32,
            4 * text_span["start"] + 1,
            4 * (text_span["end"] - text_span["start"]),
        )
        # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract(utf32, s)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. Text without spans is unchanged.

    When spans overlap, the one that starts later is trimmed to the part not already covered.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column) -> Column:
        def trim_and_replace(text_span: Column, i: Column) -> Column:
            trimmed = text_span.withField(
                "start", F.greatest(text_span["start"], max_ends[i])
            )
            return F.when(text_span["end"] > max_ends[i], replacement(trimmed))

        gap_ends = F.array_append(sorted_spans["start"], F.length(text))
        gaps = extract_span_texts(
            text, F.zip_with(max_ends, gap_ends, lambda start, end: span(start, end))
        )
        segments = F.zip_with(
            gaps,
            F.transform(sorted_spans, trim_and_replace),
            lambda a, b: F.concat_ws("", a, b),
        )
        return F.array_join(segments, "")

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        rewritten = let(max_ends, lambda ends: rebuild_text(sorted_spans, ends))
        return F.when(F.size(sorted_spans) > 0, rewritten).otherwise(text)

    return let(F.sort_array(spans), apply_replacements)


def format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", *[s[name] for name in fields])
    )
    return F.array_join(formatted, ",")
