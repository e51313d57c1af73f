"""Read text files into DataFrames of lines, and write them back as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tricorn.functions.text import percent_decode, percent_encode, escape_leading_bom
from tricorn.sources.folders import exists

# Spark's path escaping can triple a name's length, and folder names are limited to 255 bytes.
# Longer names are replaced by their digest and recorded in a lookup table next to the files.
_MAX_ENCODED_NAME_LENGTH = 80
_LONG_NAMES_TABLE_PATH = "_long_names/table"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of text files as ``(file_name, position, line)``.

    Sorting by ``position`` restores a file's line order, regardless of how Spark splits the file.
    A ``file_name=<name>`` partition is treated as a single file made of ordered part files.
    """
    text_df = _read_text(spark.read, path)
    position = F.struct(
        F.length("_metadata.file_path").alias("path_length"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    lines = text_df.select(
        _extract_file_name(text_df),
        position.alias("position"),
        F.col("value").alias("line"),
    )
    return _resolve_long_names(lines, path)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files that land in ``folder`` as a stream of ``(file_name, line)``."""
    # By default Spark would skip a file that lands with a modification time over a week old.
    text_df = _read_text(spark.readStream.option("maxFileAge", "36500d"), folder)
    return _resolve_long_names(
        text_df.select(_extract_file_name(text_df), F.col("value").alias("line")),
        folder,
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Append the files archived in a ``(file_name, byte_offset, line)`` table to ``folder``.

    Each file becomes a partition of ordered part files, so large files are written in parallel.
    """
    encoded_name = percent_encode("file_name")
    is_long = F.length(encoded_name) > _MAX_ENCODED_NAME_LENGTH
    digest = F.concat(F.lit("sha256-"), F.sha2("file_name", 256))
    long_names = lines.filter(is_long).select(digest.alias("digest"), "file_name")
    if not long_names.isEmpty():
        long_names.distinct().write.mode("append").parquet(
            f"{folder}/{_LONG_NAMES_TABLE_PATH}"
        )
    encoded_df = lines.withColumn(
        "file_name", F.when(is_long, digest).otherwise(encoded_name)
    )
    sorted_df = encoded_df.orderBy("file_name", "byte_offset").select(
        escape_leading_bom("line"), "file_name"
    )
    sorted_df.write.partitionBy("file_name").mode("append").text(folder)


def export_lines(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text, without a shuffle. File names and order are not kept."""
    lines.select(escape_leading_bom("line")).write.text(folder)


def _read_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    text_df = reader.text(path)
    if dict(text_df.dtypes).get("file_name", "string") == "string":
        return text_df
    # Partition type inference parsed names such as 007 as numbers, so force a string schema.
    return reader.schema("value string, file_name string").text(path)


def _extract_file_name(text_df: DataFrame) -> Column:
    name_col = "file_name" if "file_name" in text_df.columns else "_metadata.file_name"
    return percent_decode(F.coalesce(name_col, F.lit(""))).alias("file_name")


def _resolve_long_names(lines: DataFrame, folder: str) -> DataFrame:
    spark = lines.sparkSession
    lookup_path = f"{folder}/{_LONG_NAMES_TABLE_PATH}"
    if not exists(spark, lookup_path):
        return lines
    lookup_df = (
        spark.read.parquet(lookup_path).distinct().toDF("file_name", "long_name")
    )
    joined_df = lines.join(lookup_df, "file_name", "left")
    return joined_df.withColumn("file_name", F.coalesce("long_name", "file_name")).drop(
        "long_name"
    )
