"""The ``warc`` Spark data source for reading and writing web archives.

Each row is one record: the ``HEADER_COLUMNS``, all ``headers`` as a map with lowercase keys, the
``payload``, its ``payload_coding`` and the source ``file``. A schema may include any other header
as a string column, with hyphens replaced by underscores. Blocks are only decoded if the schema has
a payload column.

Header predicates are evaluated before a record's block is read. They are fixed for each load, so
the resulting DataFrame can be filtered, self-joined and reused like any other.

Any path PyArrow supports works: a shared ``file://`` directory, ``hdfs://``, ``s3://``, ``gs://``.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from gzip import BadGzipFile
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tricorn.llm.header_filters import column_of, build_filter, evaluate_filter
from tricorn.llm.warc_records import Headers, compress_record, decode_payload, records
from tricorn.llm.warc_splits import Split, open_split

FILTER_PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"

# Maps each header column to its header name in the WARC standard.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "payload": "binary",
    "payload_coding": "string",
    "file": "string",
}

_PAYLOAD_COLUMNS = {"payload", "payload_coding"}
_BATCH_BYTES = 8 << 20
_MAX_PAYLOAD_BYTES = 256 << 20


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` available in the session."""
    with _use_active_session(spark):
        spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    *,
    filters: Sequence[Sequence] = (),
    where: Column | str | None = None,
    max_payload_bytes: int = _MAX_PAYLOAD_BYTES,
    split_bytes: int = 0,
) -> DataFrame:
    """Read ``columns`` of the matching records from an archive, or all archives under a directory.

    ``filters`` such as ``("record_type", "=", "response")`` are always evaluated by the reader and
    may reference headers that are not in ``columns``; see ``header_filters`` for the operators.
    ``where`` is any Spark condition on ``columns``. If ``FILTER_PUSHDOWN_KEY`` is enabled in the
    session, its header predicates are also pushed down to the reader. Filters on the returned
    DataFrame run after decoding.

    ``payload_coding`` lists the HTTP encodings that could not be decoded, for example when a body
    would decompress to more than ``max_payload_bytes``. If that column is not selected, an
    oversized body fails the job.

    If ``split_bytes`` is set, larger files are split across tasks. A split that starts inside a
    payload that is itself an archive fails the job rather than returning incorrect rows.

    Files may be uncompressed or gzipped; names starting with ``_`` or ``.`` are skipped. Missing
    headers are null. Empty files and directories produce no rows, and a corrupt file fails the job
    with an error naming the file.
    """
    use_pushdown = (
        where is not None and spark.conf.get(FILTER_PUSHDOWN_KEY).lower() == "true"
    )
    schema = ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)
    register(spark)
    with _use_active_session(spark):
        records_df = (
            spark.read.format("warc")
            .schema(schema)
            .load(
                path,
                filters=json.dumps(list(filters)),
                pushFilters=use_pushdown,
                maxPayloadBytes=max_payload_bytes,
                splitBytes=split_bytes,
                minPartitions=spark.sparkContext.defaultParallelism,
            )
        )
    filtered_df = records_df if where is None else records_df.where(where)
    # A non-deterministic filter is a pushdown barrier, so only ``where`` is pushed to each scan.
    return (
        filtered_df.where(F.spark_partition_id() >= 0) if use_pushdown else filtered_df
    )


def write_warc(df: DataFrame, output_dir: str) -> None:
    """Append records to ``output_dir`` as gzipped archives, committed once all tasks succeed.

    ``df`` must have a binary ``block`` column, and may have any of the ``HEADER_COLUMNS`` and a map
    of additional ``headers``. Null headers are omitted, null blocks are written as empty, and other
    columns are ignored.
    """
    register(df.sparkSession)
    with _use_active_session(df.sparkSession):
        df.write.format("warc").mode("append").save(output_dir)


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the thread's active session, where Spark looks up Python data sources."""
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


class WarcDataSource(datasource.DataSource):
    """Data source implementation for ``format("warc")``.

    Read options are ``filters`` (as in ``read_warc``, JSON-encoded), ``maxPayloadBytes``,
    ``splitBytes``, ``partitionBytes`` and ``minPartitions``. ``pushFilters`` enables predicate
    pushdown from Spark's planner. Spark 4.1 shares pushed predicates across all scans of a load, so
    it is only safe when every scan has the same condition, which ``read_warc`` ensures.

    Write options are ``fileBytes``, the size at which a task rolls over to a new file, and the gzip
    compression ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        filter_specs = json.loads(self.options.get("filters", "[]"))
        filters = tuple(build_filter(*condition) for condition in filter_specs)
        if unsupported := [
            condition for condition in filters if not _is_header_filter(condition)
        ]:
            raise ValueError(
                f"only headers can be filtered before decoding, unlike in {unsupported}"
            )
        use_pushdown = self.options.get("pushFilters", "false").lower() == "true"
        return (_PushdownWarcReader if use_pushdown else WarcReader)(
            self._uri(),
            schema,
            int(self.options.get("partitionBytes", 128 << 20)),
            int(self.options.get("minPartitions", 1)),
            int(self.options.get("maxPayloadBytes", _MAX_PAYLOAD_BYTES)),
            int(self.options.get("splitBytes", 0)),
            filters,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose another folder"
            )
        file_bytes = int(self.options.get("fileBytes", 128 << 20))
        return WarcWriter(self._uri(), file_bytes, int(self.options.get("level", 1)))

    def _uri(self) -> str:
        path = self.options["path"]
        return quote(
            path if ":/" in path else f"file://{os.path.abspath(path)}", safe="/:@"
        )


@dataclass
class WarcReader(datasource.DataSourceReader):
    """Plans input partitions from files or file splits and reads the matching records."""

    uri: str
    schema: StructType
    partition_bytes: int
    min_partitions: int
    max_payload_bytes: int = _MAX_PAYLOAD_BYTES
    split_bytes: int = 0
    filters: tuple[datasource.Filter, ...] = ()

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack splits into partitions of similar size, largest split first."""
        splits = [
            Split(file.path, start, min(start + split_size, file.size))
            for file in self._files()
            if (split_size := self.split_bytes or file.size)
            for start in range(0, file.size, split_size)
        ]
        target_bytes = min(
            self.partition_bytes,
            sum(split.size for split in splits) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if group_bytes and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for split in partition.value:
            for row in self._rows(split):
                rows.append(row)
                batch_bytes += 1024 + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        if (path_info := filesystem.get_file_info(path)).is_file:
            return [path_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        depth = path.rstrip("/").count("/") + 1
        return [
            file
            for file in entries
            if file.is_file
            and not any(part[:1] in "._" for part in file.path.split("/")[depth:])
        ]

    def _rows(self, split: Split) -> Iterator[dict]:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        path = split.path
        columns = {*self.schema.names, *map(column_of, self.filters)}
        with filesystem.open_input_file(path) as file:
            try:
                for headers, read_block in records(open_split(file, split)):
                    row = _build_header_row(headers, path, columns)
                    if all(
                        evaluate_filter(condition, row) for condition in self.filters
                    ):
                        if columns & _PAYLOAD_COLUMNS:
                            row |= self._payload_row(headers, read_block(), path)
                        yield row
            except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
                reason = "is damaged" + " or cannot be split" * (
                    split.size < file.size()
                )
                raise ValueError(f"{path} {reason}: {error}") from error

    def _payload_row(self, headers: Headers, block: bytes, path: str) -> dict:
        payload = decode_payload(headers, block, self.max_payload_bytes)
        if payload.oversized and "payload_coding" not in self.schema.names:
            raise OverflowError(
                f"record {headers.get('warc-record-id')} of {path} inflates beyond "
                f"{self.max_payload_bytes} bytes; allow more, or read payload_coding too"
            )
        return {"payload": payload.body, "payload_coding": payload.coding}


class _PushdownWarcReader(WarcReader):
    """A reader that also accepts header predicates pushed down by Spark's planner."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters += tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files per task attempt and renames only those that are committed."""

    uri: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[offset : offset + 256]
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for member in members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, 1 << 20
            ) as file:
                bytes_written = file.write(member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.uri)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{output_dir}/_{name}")

    def _member(self, row: Mapping) -> bytes:
        standard_headers = [
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        ]
        headers, seen_names = {}, {"content-length"}
        for name, value in [*standard_headers, *(row.get("headers") or [])]:
            if value is not None and name.lower() not in seen_names:
                headers[name] = value
                seen_names.add(name.lower())
        return compress_record(headers, row["block"] or b"", self.level)


def _build_header_row(headers: Headers, path: str, columns: set[str]) -> dict:
    row = {
        "content_length": int(headers["content-length"]),
        "headers": headers,
        "file": path,
    }
    for column in columns - row.keys() - _PAYLOAD_COLUMNS:
        row[column] = headers.get(
            HEADER_COLUMNS.get(column, column.replace("_", "-")).lower()
        )
    return row


def _is_header_filter(condition: datasource.Filter) -> bool:
    return column_of(condition) not in (None, "headers", *_PAYLOAD_COLUMNS)
