"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages but the last
preserve the input columns and recompute ``n_chars`` for any text they modify.

Ids, texts and sources may be null or duplicated; each stage documents how it handles such rows.
Empty input produces empty output. Extra columns pass through unchanged, unless their names collide
with the ``size``, ``copies`` and ``copy`` columns added by the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.llm.columns import text_or_empty, word_count
from tricorn.llm.decontamination import decontaminate
from tricorn.llm.personal_data import sanitise
from tricorn.llm.quality import fit_quality_model
from tricorn.llm.queries import build_standard_mixture
from tricorn.llm.simhash import drop_near_duplicates
from tricorn.llm.tables import read_table
from tricorn.plans.scratch import store, temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on all ``labels``.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = fit_quality_model(docs, labels)
    return _apply_operator(
        docs, lambda texts: model.score(texts).filter("predicted = 1")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id per cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop fully contaminated documents. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_operator(
        docs, lambda texts: decontaminate(texts, benchmark, window=10)
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers and terms that reveal them. Keep all rows, even with null text."""
    return _apply_operator(docs, sanitise)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target mixture weights, returning one row per ``copy``.

    A null source is treated as its own source, and texts with no words are dropped.
    Columns named ``size``, ``copies`` or ``copy`` are overwritten, and all others pass through.
    """
    packed_df = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    mixed_df = build_standard_mixture(packed_df, word_count(text_or_empty())).repeated()
    row = F.col("row")
    for name in ("size", "copies", "copy"):
        row = row.withField(name, F.col(name))
    return mixed_df.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with temporary_tables() as retain:
            stage_output = retain(store(stage(spark, docs, sf_dir)))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may filter rows and rewrite ``text``.

    ``n_chars``, if present, is recomputed for modified texts. All other columns are preserved.
    """
    result_df = operator(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length_if_unchanged = F.when(F.expr("text <=> row.text"), F.col("row.n_chars"))
        row = row.withField("n_chars", length_if_unchanged.otherwise(length))
    return result_df.select(row.alias("row")).select("row.*")
