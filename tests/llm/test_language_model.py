"""Tests for unigram baseline scores and attention model invariants. All texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_df,
    generate_text,
    records,
    collect_sorted_rows,
)
from tricorn.llm import attention, language_model, queries
from tricorn.llm.attention import AttentionModel, TokenBlocks, HuffmanTree
from tricorn.llm.language_model import BROADCAST_WORDS, score_texts
from tricorn.llm.subwords import SubwordTokenizer, unpack_subword_ids

END_TOKEN_ID = 99


def reference_unigram_scores(rows, is_held_out):
    tokenized_docs = [[*support.tokenize(text), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), n_in_vocab, counts.total(), pytest.approx(base_score, 1e-9)


def make_token_blocks(*texts):
    ids = np.array([token for text in texts for token in text], dtype=np.uint16)
    return TokenBlocks.of(ids, np.array([len(text) for text in texts]), END_TOKEN_ID)


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    untrained_model = AttentionModel(
        HuffmanTree.of(rng.integers(0, 50, END_TOKEN_ID + 1)), width=8
    )
    untrained_model.state += 0.3 * rng.standard_normal(len(untrained_model.state))
    return untrained_model


def count_subwords(texts):
    tokenizer = SubwordTokenizer()
    words = pa.array(
        [word.encode() for text in texts for word in support.tokenize(text)]
    )
    ids = unpack_subword_ids(tokenizer.encode(words), tokenizer.end)[0]
    return np.append(np.bincount(ids, minlength=tokenizer.end), len(texts))


def test_query_counts_are_exact_and_model_outperforms_subword_unigrams(
    spark, data_root
):
    sf_dir = data_root / "sf0.01"
    rows = support.read_table_rows(sf_dir, "documents", "doc_id", "text")
    result = collect_sorted_rows(queries.language_model_scores(spark, str(sf_dir)))
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert [row[:6] for row in result] == sort_rows(expected)
    # Allow a margin: the baseline scores an out-of-vocabulary word as a single token, whereas the
    # subword model has to predict each of its subwords.
    base_score, score = (
        sum(row[column] for row in result if row[1]) for column in (5, 6)
    )
    assert 1.2 * base_score < score < 0
    held_out = {row[0]: row[1] for row in result}
    train_counts, held_out_counts = (
        count_subwords([t for n, t in rows if held_out[n] == split]) for split in (0, 1)
    )
    assert held_out_counts.sum() == sum(row[7] for row in result if row[1])
    assert score > 0.9 * held_out_counts @ np.log10(
        (train_counts + 0.1) / (train_counts + 0.1).sum()
    )


def test_scores_are_independent_of_partitioning_batch_size_and_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_SHARE_SUBWORDS", 10_000)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 5000)
    rows = [(n % 300 or None, generate_text(n, 80, 400)) for n in range(400)]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    layouts = create_df(spark, rows).coalesce(1), create_df(
        session, rows[::-1]
    ).repartition(8)
    first, second = (
        sorted(
            row["score"] for row in records(score_texts(docs, F.expr("doc_id < 20")))
        )
        for docs in layouts
    )
    assert first == pytest.approx(second, rel=1e-6)


@pytest.mark.parametrize("broadcast", [0, 40])
def test_counts_are_exact_for_edge_cases_and_vocabulary_over_broadcast_limit(
    spark, broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_WORDS.key, str(broadcast))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000, 300),
        *(generate_text(n, 40, 900) for n in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (101, "twice"), (101, "twice")]
    docs = support.with_conflicting_columns(create_df(session, rows))
    result = collect_sorted_rows(score_texts(docs, F.col("doc_id") % 4 == 0))
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is None or doc_id % 4 == 0
    )
    assert [row[:6] for row in result] == sort_rows(expected)
    assert all(-math.inf < row[6] < 0 and row[7] >= row[2] for row in result)


def test_word_order_affects_model_score_but_not_baseline(spark):
    cycle = "one two three four five six seven".split()
    rows = [(n, " ".join((cycle * 30)[n % 7 :])) for n in range(2, 300)]
    rows += [(0, " ".join(cycle * 5)), (1, " ".join(cycle[::-1] * 5))]
    result = score_texts(create_df(spark, rows), F.expr("doc_id < 2"))
    scores = {row["doc_id"]: row for row in records(result)}
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["score"] > scores[0]["base_score"] / 2 > scores[1]["score"]


def test_handles_empty_input_and_empty_training_set(spark):
    assert not records(score_texts(create_df(spark, []), F.lit(False)))
    [row] = collect_sorted_rows(
        score_texts(create_df(spark, [(1, "never seen")]), F.lit(True))
    )
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and row[6] < 0


def test_next_token_probabilities_sum_to_one_and_are_causal(model):
    prefix = list(range(19))

    def compute_probability(token, suffix):
        blocks = make_token_blocks([*prefix, token, *suffix])
        blocks.scored[:] = np.arange(len(blocks.scored)) == len(prefix)
        return 2 ** model.log_probabilities(blocks)[0]

    assert sum(
        compute_probability(token, []) for token in range(END_TOKEN_ID + 1)
    ) == pytest.approx(1, abs=1e-4)
    assert compute_probability(5, [1, 2]) == pytest.approx(
        compute_probability(5, [70, 80, 90]), rel=1e-5
    )


def reference_log_probability(model, text):
    """Compute the log2 probability of a text one token at a time, in double precision.

    Each step applies attention over the context window, followed by hierarchical softmax.
    """
    inputs = model._embeddings[[END_TOKEN_ID, *text]].astype(float)
    total = 0
    for pos, target in enumerate([*text, END_TOKEN_ID]):
        window = np.arange(
            max(0, (pos // attention.STRIDE - 1) * attention.STRIDE + 1), pos + 1
        )
        weights = np.exp(
            inputs[window] @ (inputs[pos] @ model._query) + model._bias[pos - window]
        )
        hidden = np.tanh(
            inputs[pos] + weights / weights.sum() @ inputs[window] @ model._value
        )
        hidden[-1], leaf = 1, model.tree.leaf_of[target]
        for edges, output in zip(model.tree.edges, model._output):
            if edges[0] <= leaf < edges[-1]:
                exp_logits = 2 ** (output @ hidden)
                total += math.log2(
                    exp_logits[np.searchsorted(edges, leaf, "right") - 1]
                    / exp_logits.sum()
                )
    return total


def test_batched_scores_match_reference_forward_pass(model):
    rng = np.random.default_rng(4)
    texts = [
        rng.integers(0, END_TOKEN_ID, length).tolist()
        for length in (0, 5, 8, 16, 17, 60)
    ]
    expected = [reference_log_probability(model, text) for text in texts]
    assert model.log_probabilities(make_token_blocks(*texts)) == pytest.approx(
        expected, rel=1e-5
    )


def test_scores_are_independent_of_adjacent_texts_and_batch_size(model, monkeypatch):
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(0, END_TOKEN_ID, length).tolist()
        for length in (0, 7, 8, 9, 100, 1, 16)
    ]
    individual_scores = [
        model.log_probabilities(make_token_blocks(text))[0] for text in texts
    ]
    monkeypatch.setattr(attention, "_BATCH_BLOCKS", 3)
    packed_blocks = make_token_blocks(*texts)
    assert packed_blocks.scored.sum() == sum(len(text) + 1 for text in texts)
    assert model.log_probabilities(packed_blocks) == pytest.approx(
        individual_scores, rel=1e-5
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    blocks = make_token_blocks(
        rng.integers(0, END_TOKEN_ID, 37), rng.integers(0, END_TOKEN_ID, 5)
    )
    rows, gradient = model.gradient(blocks, 0, len(blocks.opens))
    weights = model.state[len(model.state) // (model.width + 1) :].reshape(
        -1, model.width
    )
    for row, expected in zip(rows, gradient):
        step = 0.01 * rng.choice([-1, 1], model.width)
        initial_weights = weights[row].copy()
        loss = {}
        for n_steps in (-2, -1, 1, 2, 0):
            weights[row] = initial_weights + n_steps * step
            loss[n_steps] = -model.log_probabilities(blocks).sum()
        slope = (8 * (loss[1] - loss[-1]) - (loss[2] - loss[-2])) / 12
        assert slope == pytest.approx(expected @ step, rel=0.02, abs=2e-4)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(3)
    texts = [np.tile(rng.integers(0, 8, 3), 13) for _ in range(6100)]
    attention_model = AttentionModel(
        HuffmanTree.of(np.bincount(np.ravel(texts), minlength=END_TOKEN_ID + 1)), 16
    )
    attention_model.learn(make_token_blocks(*texts[100:]), 0)
    assert (
        -attention_model.log_probabilities(make_token_blocks(*texts[:100])).mean() / 40
        < 1.5
    )
