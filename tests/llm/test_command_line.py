"""Tests for the training-data command-line interface."""

from __future__ import annotations

import pytest

from tricorn.llm.__main__ import main


def test_writes_query_output_and_refuses_to_overwrite(spark, data_root, tmp_path):
    arguments = [
        "benchmark_contamination",
        str(data_root / "sf0.001"),
        f"{tmp_path}/out",
    ]
    main(arguments)
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/out").count() == documents.count()
    with pytest.raises(FileExistsError):
        main(arguments)


@pytest.mark.parametrize(
    ("query", "table", "rows_each"),
    [("periodic_runs", "documents", 1), ("whitened_embeddings", "embeddings", 16)],
)
def test_report_covers_all_input_rows(
    spark, data_root, tmp_path, query, table, rows_each
):
    main([query, str(data_root / "sf0.001"), f"{tmp_path}/out"])
    input_count = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows_each * input_count
