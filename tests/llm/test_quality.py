"""Test the quality classifier's held-out accuracy. All texts built here, including junk, are synthetic."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, records
from tricorn.llm import queries
from tricorn.llm.quality import Ftrl, HashedNgrams, fit_quality_model

LABEL_SCHEMA = "doc_id bigint, label int"
CORPUS = [
    (n, generate_text(n, 30) if n % 2 else generate_text(n, 30).replace(" ", "$$ "))
    for n in range(200)
]
GROUND_TRUTH = [(n, n % 2) for n in range(150)]


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = dict(support.read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = records(queries.quality_scores(spark, str(data_dir)))
    assert len(rows) == len(support.read_table_rows(data_dir, "documents", "doc_id"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.95


def reference_score(weights, text):
    """Compute the predicted probability word by word, using each word's four hashed features."""
    words = (text or "").encode().split()
    total = 0
    previous = [(0, 0), (0, 0)]
    for word in words:
        char_classes = re.sub(
            rb"[a-z\x80-\xff]", b"a", re.sub(rb"\d", b"0", re.sub(b"[A-Z]", b"A", word))
        )
        digest = xxhash.xxh3_64_intdigest(word)
        shape = (
            char_classes[0] << 9 | char_classes[-1] << 1 | (digest == previous[0][0])
        )
        for feature_type, value in enumerate([digest, shape]):
            unigram_hash = value * 0x9E3779B97F4A7C15 % 2**64
            bigram_hash = (
                (previous[feature_type][1] + value + 2**32) * 0x9E3779B97F4A7C15 % 2**64
            )
            total += float(weights[unigram_hash >> 46]) + float(
                weights[bigram_hash >> 46]
            )
            previous[feature_type] = value, unigram_hash
    margin = (
        total / max(len(words), 1) + weights[0] + weights[(1 + len(words)).bit_length()]
    )
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_dot_product(spark):
    model = fit_quality_model(
        create_df(spark, CORPUS), create_df(spark, GROUND_TRUTH, LABEL_SCHEMA)
    )
    for row in records(
        model.score(create_df(spark, [*CORPUS, *enumerate(EDGE_CASE_TEXTS)]))
    ):
        assert row["score"] == pytest.approx(
            reference_score(model.weights, row["text"]), rel=1e-4
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs = create_df(spark, CORPUS)
    labels = create_df(spark, GROUND_TRUTH, "doc_id bigint, quality int")
    flipped = F.expr("if(crc32(binary(string(doc_id))) % 3 = 1, 1 - quality, quality)")
    baseline = queries.train_quality_classifier(docs, labels)
    retrained = queries.train_quality_classifier(
        docs.repartition(5), labels.withColumn("quality", flipped)
    )
    assert baseline.weights.any() and np.array_equal(
        baseline.weights, retrained.weights
    )


def test_scores_full_text_of_edge_case_rows_and_ignores_invalid_labels(cramped):
    trailing_junk_row = (
        300,
        f"{generate_text(1, 3000)} {generate_text(2, 60_000).replace(' ', '$$ ')}",
    )
    rows = [
        *CORPUS,
        *enumerate(EDGE_CASE_TEXTS, 200),
        trailing_junk_row,
        (None, generate_text(5, 30)),
        CORPUS[199],
    ]
    labels = [
        *GROUND_TRUTH,
        *GROUND_TRUTH[:9],
        (None, 1),
        (160, None),
        (161, 7),
        (999, 0),
        (200, 0),
        (200, 1),
    ]
    docs = support.with_conflicting_columns(
        create_df(cramped, rows), "score", "predicted"
    )
    model = fit_quality_model(
        docs, create_df(cramped, labels, LABEL_SCHEMA), max_examples=100
    )
    scored = records(model.score(docs))
    by_id = {row["doc_id"]: row for row in scored}
    assert len(scored) == len(rows) and support.preserves_conflicting_columns(scored)
    assert all(by_id[n]["predicted"] == n % 2 for n in range(150, 200))
    assert by_id[200]["score"] == by_id[201]["score"]
    assert (by_id[300]["predicted"], by_id[None]["predicted"]) == (0, 1)


def test_scores_are_one_half_without_training_examples(spark):
    model = fit_quality_model(
        create_df(spark, CORPUS), create_df(spark, [], LABEL_SCHEMA)
    )
    assert {row["score"] for row in records(model.score(create_df(spark, CORPUS)))} == {
        0.5
    }
    assert not records(model.score(create_df(spark, [])))


def test_ngrams_do_not_cross_document_boundaries():
    isolated = HashedNgrams(order=3).extract(pa.array(["same words here"]))[0]
    batched = HashedNgrams(order=3).extract(
        pa.array(["the same", "", "same words here"])
    )[0]
    assert np.array_equal(isolated, batched[2:])


def test_ftrl_without_regularisation_matches_adagrad():
    optimiser = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_gradient_sum = np.zeros(4)
    for values, label in zip(rng.random((50, 4)), rng.integers(0, 2, 50)):
        optimiser.update(state, np.arange(4), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradient
    assert optimiser.weights(state) == pytest.approx(weights)
    assert not Ftrl(l1=100).weights(state).any()
