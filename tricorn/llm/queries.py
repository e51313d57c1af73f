"""Predefined training-data queries over a directory of the tables in ``tricorn.llm.tables``.

Each query applies one operator to a whole table and summarises its output in flat columns. Where
the result can be expressed in SQL, a constant next to the query holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.llm.columns import format_spans, text_or_empty, word_count
from tricorn.llm.decontamination import find_contamination
from tricorn.llm.embeddings import cluster_embeddings
from tricorn.llm.language_model import score_texts
from tricorn.llm.licences import scan_licences
from tricorn.llm.mixing import Mixture, mix_sources
from tricorn.llm.page_archives import archive_pages, read_page_inventory
from tricorn.llm.periodic_runs import build_periodic_run_report
from tricorn.llm.personal_data import IDENTIFIER_PATTERNS, find_personal_data
from tricorn.llm.quality import QualityModel, fit_quality_model
from tricorn.llm.repeats import find_repeats
from tricorn.llm.simhash import simhash_classes
from tricorn.llm.tables import read_table
from tricorn.llm.whitening import whitening_report
from tricorn.plans.scratch import materialize, new_scratch_path


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity 0.95, its cluster, and audited recall."""
    result = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return result.classes.withColumn(
        "audited_recall", F.lit(result.recall).cast("double")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with revisit records, then read back the archives' inventory."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return read_page_inventory(spark, archive_dir).drop("url")


PAGE_ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads),
judged AS (SELECT *, strlen(payload) >= 1000 AND page_id < original AS revisits FROM grouped)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM judged"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models, holding out a tenth of them from training."""
    return score_texts(read_table(spark, data_dir, "documents"), _in_fold(0, of=10))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their combined restrictiveness, and matched sentences."""
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        "expression",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its cluster at Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    return simhash_classes(docs, shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target in ``build_standard_mixture``."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("words"))
    )
    mixture = build_standard_mixture(doc_sizes, F.col("words"))
    targets = F.broadcast(mixture.sources.withColumnRenamed("source", "name"))
    return mixture.documents.join(targets, F.expr("source <=> name")).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span hash, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        return format_spans(spans, "kind", "start", "end")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ],
        F.sha2(serialise_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 100-byte windows that occur earlier, and hash the rest."""
    return find_repeats(read_table(spark, data_dir, "documents"), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs of 12+ words, hashing the runs and remaining text."""
    return build_periodic_run_report(
        read_table(spark, data_dir, "documents"), min_words=12
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the first 16 whitened components."""
    return whitening_report(read_table(spark, data_dir, "embeddings"), components=16)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the held-out third of the labels."""
    train_labels = labels.filter(~_in_fold(1, of=3)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(docs, train_labels)


def build_standard_mixture(docs: DataFrame, size: Column) -> Mixture:
    """Mix to 150% of the corpus, cycling source weights 5, 2, 1 and using each at most twice."""
    return mix_sources(
        docs, F.array("source"), size, (5, 2, 1), budget=1.5, max_repeats=2
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
