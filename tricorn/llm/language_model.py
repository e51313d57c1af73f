"""Score texts with a causal self-attention model and a word-unigram baseline.

Both models train on the full text of every training document. Spark computes the word counts. The
attention model makes one pass over all subwords, in a few phases of increasing size: in each phase,
every task trains a replica on its shard and the replicas are averaged (Zinkevich, Weimer, Smola and
Li, "Parallelized Stochastic Gradient Descent", 2010). A hash of each document determines its phase,
shard and training order, so the model does not depend on how the input is stored or partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.functions.numbers import total, deterministic_uniform
from tricorn.llm.attention import AttentionModel, TokenBlocks, HuffmanTree
from tricorn.llm.averaging import (
    VECTOR_ROW_SCHEMA,
    train_and_average,
    vector_to_batch,
    weighted_sum,
)
from tricorn.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    chunks,
    pack_binary_array,
    segment_sums,
    apply_text_kernel,
    iter_run_slices,
    unpack_binary_array,
)
from tricorn.llm.columns import text_or_empty
from tricorn.llm.sharing import broadcast_with_code
from tricorn.llm.subwords import SubwordTokenizer, unpack_subword_ids
from tricorn.plans.scratch import store, temporary_tables
from tricorn.plans.skew import lookup_join
from tricorn.session import Setting

# Maximum number of frequent words to broadcast. Counts for all other words are looked up by a join.
BROADCAST_WORDS = Setting("spark.tricorn.llm.broadcastWords", 1 << 19)

_SMOOTHING = 0.1
_LONGEST_BROADCAST_WORD = 32
_WORD_CHUNK_BYTES = 8 << 20

# Cumulative fraction of the training documents processed by the end of each phase.
_PHASE_ENDS = (0.02, 0.1, 0.4, 1.0)

# Approximate maximum number of subwords that one model replica trains on before averaging.
_SHARE_SUBWORDS = 1 << 22

_ENCODED = (
    "ids binary, words bigint, known bigint, log_counts double, rare array<binary>"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    width: int = 16,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Tokens are the ASCII-lowercased words of a text plus one end token. Each row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of its tokens: ``base_score`` from smoothed word counts, and ``score`` from
    an attention model of ``width`` dimensions over its ``n_subwords`` subwords. Up to rounding,
    neither score depends on row order or partitioning.

    A null or empty text has only the end token, and long texts are not truncated. Rows are scored
    and counted independently, so ids may be null or duplicated. A null ``held_out`` is treated as
    true. Without training documents the models stay untrained. Extra columns are ignored regardless
    of their names, and empty input returns no rows.
    """
    tokenizer = SubwordTokenizer(tokenizer_path)
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_or_empty().alias("text"))
    with temporary_tables() as keep:
        word_counts = store(
            count_words(texts.filter("NOT held_out")), words=total("count")
        )
        encoded_df = _encode_texts(
            texts, _select_frequent_words(word_counts.rows, tokenizer)
        )
        encoded = keep(store(encoded_df, ends=F.count_if(~F.col("held_out"))))
        rare_stats = keep(
            store(_aggregate_rare_words(encoded.rows, word_counts.rows))
        ).rows

    n_end_tokens = encoded.metrics["ends"]
    train_tokens = word_counts.metrics["words"] + n_end_tokens
    vocab_size = word_counts.count + (n_end_tokens > 0)
    log_denominator = math.log10(train_tokens + _SMOOTHING * (vocab_size + 1))
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_logs")
        + math.log10(n_end_tokens + _SMOOTHING)
    )
    model = train_model(encoded.rows.filter("NOT held_out"), tokenizer.end, width)
    scored = encoded.rows.select(
        "*",
        _score_with_model(docs.sparkSession, model).alias("score"),
        F.expr(f"length(ids) div {tokenizer.dtype.itemsize} + 1").alias("n_subwords"),
    )
    return (
        scored.drop("ids", "rare")
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            (F.col("words") + 1).alias("n_tokens"),
            (F.col("known") + F.zeroifnull("rare_known") + int(n_end_tokens > 0)).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - (F.col("words") + 1) * log_denominator).alias("base_score"),
            "score",
            "n_subwords",
        )
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` with words as bytes, pre-aggregating before the shuffle."""
    partial_counts = docs.select("text").mapInArrow(
        _count_partition_words, "values binary, counts bigint"
    )
    return partial_counts.groupBy(F.col("values").alias("word")).agg(
        F.sum("counts").alias("count")
    )


def train_model(encoded: DataFrame, end: int, width: int) -> AttentionModel:
    """Train on materialized subword ``ids``. Each text's ``draw`` in [0, 1) selects its phase."""
    partial_counts = encoded.select("ids").mapInArrow(
        lambda batches: _count_partition_token_ids(batches, end), VECTOR_ROW_SCHEMA
    )
    counts = weighted_sum(partial_counts, end + 1)[0]
    tree = HuffmanTree.of(counts)
    state, seen = AttentionModel(tree, width).state, 0
    for low, high in zip((0, *_PHASE_ENDS), _PHASE_ENDS):
        n_shards = int(counts.sum() * (high - low) // _SHARE_SUBWORDS) + 1
        phase_texts = (
            encoded.filter((F.col("draw") >= low) & (F.col("draw") < high))
            .repartitionById(n_shards, F.pmod(F.hash("draw"), n_shards))
            .sortWithinPartitions("draw", "ids")
            .select("ids")
        )
        state, n_blocks = train_and_average(
            phase_texts, partial(_train_partition, tree, width, seen), state
        )
        seen += n_blocks
    return AttentionModel(tree, width, state)


@dataclass(frozen=True)
class _FrequentWords:
    """Broadcast lookup table of frequent words with their log counts and subword ids."""

    words: pa.Array
    log_counts: pa.Array
    ids: pa.Array
    subwords: SubwordTokenizer


def _select_frequent_words(
    word_counts: DataFrame, tokenizer: SubwordTokenizer
) -> _FrequentWords:
    """Select at most ``BROADCAST_WORDS`` short words, in whole frequency buckets."""
    short_words = word_counts.filter(F.length("word") <= _LONGEST_BROADCAST_WORD)
    bucket = F.floor(4 * F.log2("count")).alias("band")
    remaining = BROADCAST_WORDS.get(word_counts.sparkSession)
    selected_buckets = []
    for bucket_id, size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - size) >= 0:
            selected_buckets.append(bucket_id)
    table = short_words.filter(bucket.isin(selected_buckets)).toArrow()
    words, frequencies = (column.combine_chunks() for column in table.columns)
    ids = [
        tokenizer.encode(words[chunk])
        for chunk in [slice(0, 0), *chunks(words, 1 << 20)]
    ]
    log_counts = pa.array(np.log10(frequencies.to_numpy() + _SMOOTHING))
    return _FrequentWords(words, log_counts, pa.concat_arrays(ids), tokenizer)


def _encode_texts(texts: DataFrame, frequent: _FrequentWords) -> DataFrame:
    """Return each text's subword ids, frequent-word aggregates and list of rare words."""
    frequent_bc = broadcast_with_code(texts.sparkSession, frequent)
    fields = apply_text_kernel(
        lambda chunk: _encode_batch(chunk, frequent_bc.value),
        _ENCODED,
        "text",
        chunk_bytes=_WORD_CHUNK_BYTES,
    )
    return texts.select("doc_id", "held_out", fields.alias("fields")).select(
        "doc_id",
        "held_out",
        "fields.*",
        F.monotonically_increasing_id().alias("row"),
        deterministic_uniform(0, "doc_id", "fields.ids").alias("draw"),
    )


def _aggregate_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    rare_words = encoded.select("row", F.explode("rare").alias("word"))
    log_count = F.log10(F.zeroifnull("count") + _SMOOTHING)
    aggregates = F.count("count").alias("rare_known"), F.sum(log_count).alias(
        "rare_logs"
    )
    return (
        lookup_join(rare_words, word_counts, ["word"]).groupBy("row").agg(*aggregates)
    )


def _score_with_model(spark: SparkSession, model: AttentionModel) -> Column:
    model_bc = broadcast_with_code(spark, (model.tree, model.width, model.state))

    def score_batch(encoded: pa.Array) -> pa.RecordBatch:
        scorer = AttentionModel(*model_bc.value)
        log2_probs = scorer.log_probabilities(_to_token_blocks(encoded, scorer))
        return pa.record_batch({"score": log2_probs * math.log10(2)})

    return apply_text_kernel(score_batch, "score double", "ids")["score"]


def _count_partition_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [
            TokenizedTexts.of(batch["text"][chunk]).values
            for chunk in chunks(batch["text"])
        ]
        yield pa.RecordBatch.from_struct_array(pa.chunked_array(words).value_counts())


def _encode_batch(texts: pa.Array, frequent: _FrequentWords) -> pa.RecordBatch:
    words, bounds = attrgetter("values", "bounds")(TokenizedTexts.of(texts))
    vocab_indices = pc.index_in(words, frequent.words)
    # The lookup's hash table is the largest allocation here, and NumPy cannot reuse Arrow's memory.
    pa.default_memory_pool().release_unused()
    rare_indices = (
        pc.indices_nonzero(vocab_indices.is_null()).to_numpy().astype(np.int64)
    )
    rare_words = words.take(rare_indices)
    rare_bounds = np.searchsorted(rare_indices, bounds)
    log_counts = segment_sums(
        frequent.log_counts.take(vocab_indices).fill_null(0).to_numpy(), bounds
    )

    encodings = pa.concat_arrays([frequent.ids, frequent.subwords.encode(rare_words)])
    encoding_indices = vocab_indices.fill_null(0).to_numpy().copy()
    encoding_indices[rare_indices] = np.arange(len(frequent.ids), len(encodings))
    ids, offsets = unpack_binary_array(encodings.take(encoding_indices))
    return pa.record_batch(
        {
            "ids": pack_binary_array(ids, offsets[bounds]),
            "words": np.diff(bounds),
            "known": np.diff(bounds - rare_bounds),
            "log_counts": log_counts,
            "rare": pa.ListArray.from_arrays(rare_bounds.astype(np.int32), rare_words),
        }
    )


def _count_partition_token_ids(
    batches: Iterable[pa.RecordBatch], end: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(end + 1)
    for batch in batches:
        for chunk in chunks(batch["ids"]):
            counts += np.bincount(
                unpack_subword_ids(batch["ids"][chunk], end)[0], minlength=end + 1
            )
        counts[end] += batch.num_rows
    yield vector_to_batch(counts)


def _train_partition(
    tree: HuffmanTree,
    width: int,
    seen: int,
    batches: Iterable[pa.RecordBatch],
    state: np.ndarray,
) -> int:
    """Train for one pass over a partition and return the number of token blocks processed."""
    model = AttentionModel(tree, width, state)
    n_blocks = 0
    for _, group in groupby(_enumerate_chunks(batches), itemgetter(0)):
        blocks = _to_token_blocks(pa.concat_arrays([ids for _, ids in group]), model)
        model.learn(blocks, seen + n_blocks)
        n_blocks += len(blocks.opens)
    return n_blocks


def _enumerate_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(chunk_id, encoded_texts)`` pairs. Chunk ids are independent of batch boundaries."""
    offset = 0
    for batch in batches:
        end_offsets = offset + np.cumsum(pc.binary_length(batch["ids"]).to_numpy() + 1)
        for run in iter_run_slices(chunk_ids := end_offsets // CHUNK_BYTES):
            yield chunk_ids[run.start], batch["ids"][run]
            offset = end_offsets[run.stop - 1]


def _to_token_blocks(encoded: pa.Array, model: AttentionModel) -> TokenBlocks:
    end = len(model.tree.leaf_of) - 1
    return TokenBlocks.of(*unpack_subword_ids(encoded, end), end)
