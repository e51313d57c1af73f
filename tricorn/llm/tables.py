"""Parquet input tables for the built-in training-data queries.

=============  ==========================================================
documents      ``doc_id, text, lang, source, n_chars``
labels         ``doc_id, quality``: 1 (high) or 0 (low), for a subset of documents
benchmark      ``item_id, text``: evaluation data that must be excluded from training
embeddings     ``vec_id, embedding``
pages          ``page_id, url, html``
conversations  ``conv_id, turn, role, text``
=============  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
