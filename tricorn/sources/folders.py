"""Folder utilities for any Hadoop file system. Nothing in this module deletes data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# With this writer option, Spark adds the marker file once every task of a write has committed.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that contain a success marker."""
    fs, pattern = locate(spark, f"{folder}/*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of non-hidden, zero-byte files in ``folder``, which Spark's readers skip."""
    fs, pattern = locate(spark, f"{folder}/[!_.]*")
    entries = fs.globStatus(pattern) or []
    return [
        entry.getPath().getName()
        for entry in entries
        if not entry.getLen() and entry.isFile()
    ]


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Rename ``folder``, if it exists, to a sibling ``_replaced-*`` backup to free its path.

    Spark's readers skip names that start with an underscore.
    """
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return
    backup_name = (
        f"_replaced-{hadoop_path.getName().replace('=', '-')}-{uuid.uuid4().hex[:8]}"
    )
    _, backup_path = locate(
        spark, f"{hadoop_path.getParent().toString()}/{backup_name}"
    )
    if not fs.rename(hadoop_path, backup_path):
        raise OSError(f"cannot set {folder} aside as {backup_name}")


def prepare_output_folders(
    spark: SparkSession,
    outputs: Iterable[str | None],
    *,
    replace: bool = False,
    source: str | None = None,
) -> None:
    """Ensure that each path in ``outputs`` is available before a job does any work.

    An existing folder raises an error, or is archived if ``replace`` is set. A folder containing
    the job's ``source`` always raises. ``None`` entries are disabled outputs and are skipped.
    """
    existing = [
        folder for folder in outputs if folder is not None and exists(spark, folder)
    ]
    for folder in existing:
        if not replace:
            raise FileExistsError(
                f"{folder} already exists; ask to replace it or choose another"
            )
        if source is not None and _contains_path(spark, folder, source):
            raise ValueError(f"cannot replace {folder}: it holds the input {source}")
    for folder in existing:
        archive_folder(spark, folder)


def _contains_path(spark: SparkSession, folder: str, path: str) -> bool:
    parent, child = (
        locate(spark, name)[1].toString().rstrip("/") for name in (folder, path)
    )
    return f"{child}/".startswith(f"{parent}/")
