"""Per-stage and end-to-end corpus pipeline tests. Injected texts and personal data are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text, records
from tricorn.plans.scratch import materialize

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def documents(spark, rows):
    sources = ["a", "b", None]
    rows_with_length = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    document_rows = [
        (doc_id, text, None, sources[n_chars % 3], n_chars, "own")
        for doc_id, text, n_chars in rows_with_length
    ]
    return create_df(spark, document_rows, DOCUMENT_SCHEMA)


def write_auxiliary_tables(spark, data_dir, labels, benchmark):
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_df(spark, benchmark, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_modifies_only_expected_documents(spark, tmp_path):
    passage = generate_text(900, 20)
    long_text = generate_text(901, 20_000)
    clean_docs = {n: generate_text(n, 60) for n in range(40)}
    low_quality_docs = {
        n: generate_text(n, 60).upper().replace(" ", "!! ") for n in range(40, 60)
    }
    injected_docs = {
        70: clean_docs[3],
        71: long_text,
        72: f"{long_text} more",
        73: f"{generate_text(73, 50)} {passage}",
    }
    injected_docs |= {74: passage, 75: f"{generate_text(75, 50)} kim@example.org"}
    labels = [(n, int(n in clean_docs)) for n in range(10, 55)]
    write_auxiliary_tables(spark, tmp_path, labels, [(1, passage)])

    docs_df, expected = (
        documents(spark, (clean_docs | low_quality_docs | injected_docs).items()),
        clean_docs | injected_docs,
    )
    input_dtypes = docs_df.dtypes
    changes = [{}, {70: None, 72: None}, {73: f"{generate_text(73, 50)} […]", 74: None}]
    changes += [{75: f"{generate_text(75, 50)} <EMAIL>"}]
    for (stage_name, stage), change in zip(corpus_pipeline.STAGES, changes):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        rows = support.collect_sorted_rows(
            docs_df.select("doc_id", "text", "n_chars", "score")
        )
        assert rows == support.sort_rows(
            (doc_id, text, len(text), "own") for doc_id, text in expected.items()
        ), stage_name
        assert docs_df.dtypes == input_dtypes
    mix_rows = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)))
    assert max(Counter(row["doc_id"] for row in mix_rows).values()) == 2
    assert all(row["text"] == expected[row["doc_id"]] for row in mix_rows)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id at all"),
        (20, "twice over"),
        (20, "twice over"),
    ]
    write_auxiliary_tables(spark, tmp_path, [(None, 1), (3, None)], [(None, None)])
    intermediate_columns = (
        "predicted",
        "spans",
        "items",
        "n_hit",
        "fingerprint",
        "taken_for",
    )
    docs_df = support.with_conflicting_columns(
        documents(spark, rows), *intermediate_columns, "size", "copy"
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = records(stage(spark, docs_df, str(tmp_path)))
        assert result and support.preserves_conflicting_columns(
            result, *intermediate_columns
        )
        is_last_stage = stage is corpus_pipeline.STAGES[-1][1]
        assert (
            support.preserves_conflicting_columns(result, "size", "copy")
            != is_last_stage
        )
        assert all((row["doc_id"], row["text"]) in rows for row in result)
        row_counts.append(len(result))
    assert row_counts[:4] == [12, 9, 12, 12]


def test_runs_end_to_end_on_sample_and_empty_input(spark, data_root, tmp_path):
    mix_rows = records(corpus_pipeline.run(spark, str(data_root / "sf0.001")))
    labels = support.read_table_rows(
        data_root / "sf0.001", "labels", "doc_id", "quality"
    )
    low_quality_ids = {doc_id for doc_id, quality in labels if quality == 0}
    texts_by_id = {row["doc_id"]: row["text"] for row in mix_rows}
    assert len(set(texts_by_id.values())) == len(
        texts_by_id
    ) > 100 and not low_quality_ids & set(texts_by_id)
    assert not any("@mail" in text for text in texts_by_id.values())

    write_auxiliary_tables(spark, tmp_path, [], [])
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not records(corpus_pipeline.run(spark, str(tmp_path)))


@pytest.fixture(scope="module")
def undisturbed(spark, data_root):
    return support.collect_sorted_rows(
        corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    )


def test_lost_shuffle_output_does_not_change_result(undisturbed, unreliable, data_root):
    unreliable.conf.set("spark.sql.shuffle.partitions", "12")
    mix_df = corpus_pipeline.run(unreliable, str(data_root / "sf0.001"))
    assert support.collect_sorted_rows(mix_df) == undisturbed
