"""Exact substring deduplication: keep the first occurrence of a passage and remove the rest.

A byte is *repeated* if it lies in a window of ``min_bytes`` that also starts earlier in the corpus
(Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022), that is, where the
longest previous factor is at least ``min_bytes``. A single suffix array over the corpus would
shuffle a window for every byte, so it is built in shards such that no match crosses shards:

1. Hash documents into blocks and split them into pieces, so that equal windows have equal anchors.
2. Count the anchors. A piece whose anchor occurs only once cannot match and is not shuffled.
3. Find the factors within each block, which leaves one copy of a common passage per block.
4. Shuffle the remaining pieces by anchor and find their factors with each shard's suffix array.
5. Send the factors back to their blocks and remove them there, so texts are shuffled only once.

To handle skew, the windows of a frequent anchor are spread over several shards by window hash and
compared in levels, a bounded number of blocks at a time. Task size therefore does not grow with the
number of duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tricorn.functions.numbers import total
from tricorn.llm.batches import apply_text_kernel
from tricorn.llm.columns import document_key, unique_column_name, text_or_empty
from tricorn.llm.repeat_tasks import (
    SPAN_SCHEMA,
    count_anchors,
    counted_once,
    cut_block,
    cut_characters,
    find_block_repeats,
    judge_shard,
    list_anchors,
)
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import HotKeys, lookup_join
from tricorn.session import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, Setting

# Approximate bytes per block, and suffixes sorted per shard if all text is repeated.
SHARD_SUFFIXES = Setting("spark.tricorn.llm.shardSuffixes", 1 << 20)

_SHARDS_PER_TASK = 32
_SAMPLED_PER_HOT_ANCHOR = 200
_MOST_PARTS = (1 << 31) - 1

# Per-row overhead added to the text size, so that a block of empty texts is bounded too.
_ROW_BYTES = 32

_CUTS = (
    "doc_id bigint, digest bigint, copies int, n_bytes bigint, "
    "repeats array<struct<start: bigint, end: bigint>>, kept binary"
)


def find_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``(doc_id, n_bytes, repeats, kept)`` for each input row.

    ``repeats`` holds the maximal ``(start, end)`` ranges of repeated bytes, and ``kept`` holds the
    remaining bytes. Texts are UTF-8, and a match never crosses documents. *Earlier* means in a
    document with a smaller id, or at a smaller offset in the same one. Overlapping matches count,
    and all matches are evaluated against the original input.

    Null and empty texts have no bytes, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Extra columns are ignored regardless of their names.
    Empty input returns no rows.
    """
    exploded = _find_repeat_ranges(docs, min_bytes).selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return exploded.select("doc_id", "n_bytes", "repeats", "kept")


def drop_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the ranges found by ``find_repeats`` from ``text``, leaving other columns unchanged.

    Partially repeated multi-byte characters are kept. No rows are dropped, and null text stays null.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    ranges = (
        _find_repeat_ranges(docs, min_bytes)
        .where("size(repeats) > 0")
        .dropDuplicates(["doc_id", "digest"])
    )
    repeats = materialize(ranges.select(doc_key, "repeats").toDF(key_col, result_col))
    deduped_text = apply_text_kernel(
        cut_characters, "kept binary", text_or_empty(), result_col
    )["kept"].cast("string")
    joined = lookup_join(
        docs.withColumn(key_col, document_key()), repeats, [key_col]
    ).withColumn(result_col, deduped_text)
    return joined.withColumn(
        "text", F.when(F.isnotnull("text"), F.col(result_col))
    ).drop(key_col, result_col)


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning of a corpus into ``blocks`` document blocks and as many suffix shards."""

    width: int
    shard_suffixes: int
    blocks: int

    @property
    def crowd(self) -> int:
        """The per-shard target limit on pieces of one anchor, or copies of one window."""
        return max(2, self.shard_suffixes // self.width)

    def grouped(self, df: DataFrame, column: str) -> GroupedData:
        num_partitions = max(
            SHUFFLE_PARTITIONS.get(df.sparkSession), self.blocks // _SHARDS_PER_TASK
        )
        return df.repartition(num_partitions, column).groupBy(column)

    def place(self, *keys: Column | str) -> Column:
        return F.pmod(F.xxhash64(*keys), self.blocks)


def _find_repeat_ranges(docs: DataFrame, width: int) -> DataFrame:
    """Compute the ``find_repeats`` columns, plus each text's ``digest`` and ``copies`` count."""
    if width < 1:
        raise ValueError(f"min_bytes must be at least 1, not {width}")
    text = text_or_empty()
    columns = (
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text),
        F.lit(1),
        text.cast("binary"),
    )
    texts = docs.select(*columns).toDF("doc_id", "digest", "copies", "text")
    shard_suffixes = SHARD_SUFFIXES.get(docs.sparkSession)
    total_bytes = texts.agg(total(F.length("text") + _ROW_BYTES)).first()[0]
    layout = _PartitionLayout(width, shard_suffixes, total_bytes // shard_suffixes + 1)

    bucketed = texts.withColumn("block", layout.place("doc_id", "digest"))
    deduped = bucketed.mapInArrow(
        lambda batches: map(counted_once, batches), bucketed.schema
    )
    blocks = layout.grouped(deduped, "block")
    anchor_counts = blocks.applyInArrow(
        lambda block: count_anchors(block, width),
        "block bigint, anchor bigint, count bigint",
    )
    recurring_anchors = layout.grouped(
        _find_recurring_anchors(anchor_counts, _find_hot_anchors(texts, width), layout),
        "block",
    )
    spans = blocks.cogroup(recurring_anchors).applyInArrow(
        lambda block, anchors: find_block_repeats(
            block, anchors, width, shard_suffixes
        ),
        from_arrow_schema(SPAN_SCHEMA),
    )
    spans = _find_level_repeats(spans, layout, group_size := layout.crowd)
    while group_size < layout.blocks:
        spans = _find_level_repeats(
            spans, layout, group_size := group_size * layout.crowd
        )
    factors = spans.select("block", "doc_id", "digest", "start", "end")
    return blocks.cogroup(layout.grouped(factors, "block")).applyInArrow(
        cut_block, _CUTS
    )


def _find_level_repeats(
    spans: DataFrame, layout: _PartitionLayout, together: int
) -> DataFrame:
    """Compare pieces by anchor, limiting frequent anchors to groups of ``together`` blocks."""
    candidate_shard = layout.place(
        "anchor", "part", F.expr(f"if(parts > 1, block div {together}, 0)")
    )
    shard = F.nvl2("piece", candidate_shard, layout.place("doc_id", "digest", "start"))
    return layout.grouped(spans.withColumn("shard", shard), "shard").applyInArrow(
        lambda rows: judge_shard(rows, layout.width, last=together >= layout.blocks),
        spans.schema,
    )


def _find_hot_anchors(texts: DataFrame, width: int) -> HotKeys:
    """Estimate from a sample which anchors are too frequent to count in a single task."""
    fraction = min(1.0, _SAMPLED_PER_HOT_ANCHOR / HOT_KEY_ROWS.get(texts.sparkSession))
    sample = texts.select("text").sample(fraction, seed=0)
    anchors = sample.mapInArrow(
        lambda batches: list_anchors(batches, width), "anchor bigint"
    )
    return HotKeys(
        anchors.groupBy("anchor").agg((F.count("*") / fraction).alias("rows"))
    )


def _find_recurring_anchors(
    anchor_counts: DataFrame, hot: HotKeys, layout: _PartitionLayout
) -> DataFrame:
    """Return ``(block, anchor, parts)`` for anchors that may recur; ``parts`` is the shard count."""
    anchor_window = Window.partitionBy("anchor", F.expr("if(is_hot, block, 0)"))
    num_parts = F.when(~F.col("is_hot"), F.ceil(F.col("count") / layout.crowd))
    return (
        hot.marked(anchor_counts, ["anchor"], "is_hot")
        .withColumn("count", F.sum("count").over(anchor_window))
        .where("count > 1 OR is_hot")
        .select(
            "block", "anchor", F.least(num_parts, F.lit(_MOST_PARTS)).alias("parts")
        )
    )
