"""Test the WARC data source with round trips and hand-written files.

All pages and addresses are synthetic, and some records are deliberately corrupted.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql.types import StructType

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_df,
    records,
    collect_sorted_rows,
)
from tricorn.llm import queries, warc, warc_records
from tricorn.llm.page_archives import archive_pages, read_page_inventory
from tricorn.llm.warc import read_warc, write_warc
from tricorn.llm.warc_records import compress_record

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type, block, extra_headers=b""):
    header = b"WARC/1.0\r\nwarc-type: %s\r\n%sContent-Length: %d\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def pushing(spark):
    session = spark.newSession()
    session.conf.set(warc.FILTER_PUSHDOWN_KEY, "true")
    return session


def test_query_matches_reference_sql_in_worker_thread(spark, data_root, tmp_path):
    pages_path = tmp_path / "pages.parquet"
    sample = f"'{data_root}/sf0.01/pages.parquet'"
    duplicates_sql = (
        f"SELECT page_id * 7 + 1000, url, html FROM {sample} WHERE page_id < 90"
    )
    duckdb.execute(f"COPY (FROM {sample} UNION ALL {duplicates_sql}) TO '{pages_path}'")
    expected = duckdb.read_parquet(str(pages_path)).query(
        "pages", queries.PAGE_ARCHIVE_ROUND_TRIP_SQL
    )
    with ThreadPoolExecutor(1) as pool:
        result = collect_sorted_rows(
            pool.submit(queries.page_archive_round_trip, spark, str(tmp_path)).result()
        )
    assert result == sort_rows(expected.fetchall())
    assert {row[3] for row in result} == {"response", "revisit"}


def test_round_trip_preserves_edge_case_pages(cramped, tmp_path):
    large = "é" * 500
    small = "é" * 499 + "x"
    nested = make_warc_record(b"response", b"in").decode()
    payloads = [*EDGE_CASE_TEXTS, nested, small, small]
    rows = [(n, "http://a.example/", html) for n, html in enumerate(payloads)]
    rows += [(n, None, large) for n in (*range(20, 40), 39, None)]
    rows += [(50, "http://b.example/é\r\nWARC-Type: revisit", "\r\n\r\nstarts blank")]
    archive_dir = str(tmp_path / "odd name é")
    archive_pages(
        support.with_conflicting_columns(create_df(cramped, rows, PAGE_SCHEMA)),
        archive_dir,
    )

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = page_id in range(20, 39)
        target_uri = (url or "about:blank").replace("\r\n", "%0D%0A")
        type_and_reference = ("revisit", 39) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
            target_uri,
        )

    assert collect_sorted_rows(read_page_inventory(cramped, archive_dir)) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    # The full payload is stored for the two rows tied for the largest ID and the row with a null ID.
    assert content.count(large.encode()) == 3
    with pytest.raises(FileExistsError):
        archive_pages(create_df(cramped, [], PAGE_SCHEMA), archive_dir)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGE_SCHEMA), f"file:{tmp_path}/none yet")
    assert not records(read_page_inventory(spark, f"file://{tmp_path}/none yet"))


def test_reads_third_party_archives(spark, tmp_path):
    compressed = gzip.compress(b"<p>body</p>")
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    http += b"5\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    folded_header = b"Content-Type: application/http;\r\n\tmsgtype=response\r\n"
    raw_records = [
        make_warc_record(b"warcinfo", b"about"),
        make_warc_record(b"response", http, folded_header),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "_unfinished.warc").write_bytes(b"broken")
    responses = read_warc(spark, str(tmp_path)).filter("record_type = 'response'")
    expected = ("application/http; msgtype=response", b"<p>body</p>")
    assert (
        collect_sorted_rows(responses.select("content_type", "payload"))
        == [expected] * 3
    )


def test_truncated_or_oversized_bodies_are_flagged_or_rejected(spark, tmp_path):
    def make_response(record_id, encoding, body):
        extra_headers = (
            b"WARC-Record-ID: <%d>\r\nContent-Type: application/http\r\n" % record_id
        )
        http_header = b"HTTP/1.1 200 OK\r\nContent-Encoding: %s\r\n\r\n" % encoding
        return make_warc_record(b"response", http_header + body, extra_headers)

    at_limit = gzip.compress(b"x" * 1000)
    over_limit = gzip.compress(b"x" * 1001)
    cases = [
        (b"gzip", at_limit),
        (b"gzip", at_limit[:-5]),
        (b"gzip", over_limit),
        (b"br", b"other"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_response(n, *case) for n, case in enumerate(cases))
    )
    columns = ["record_id", "payload", "payload_coding"]
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), columns, max_payload_bytes=1000)
    ) == [
        ("<0>", b"x" * 1000, None),
        ("<1>", at_limit[:-5], "gzip"),
        ("<2>", over_limit, "gzip"),
        ("<3>", b"other", "br"),
    ]
    with pytest.raises(
        Exception, match="record <2> of .*a.warc inflates beyond 1000 bytes"
    ):
        read_warc(spark, str(tmp_path), ["payload"], max_payload_bytes=1000).collect()


def test_rejects_oversized_header_line(monkeypatch):
    monkeypatch.setattr(warc_records, "_LONGEST_LINE", 100)
    with pytest.raises(ValueError, match="header line is longer"):
        next(warc_records.records(io.BytesIO(make_warc_record(b"x" * 100, b""))))


def test_filter_pushdown_and_column_pruning_skip_payload_decoding(
    spark, pushing, tmp_path
):
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "resource"}, random.randbytes(90_000), 1)
    )
    corrupt_record[-100] ^= 1
    valid_record = compress_record(
        {"WARC-Type": "metadata", "WARC-IP-Address": "10.0.0.1"}, b"fine", 1
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    path = str(tmp_path)
    columns = ["payload", "record_type", "warc_ip_address"]
    for condition, explicit_filter in {
        "record_type <> 'resource'": ("record_type", "not =", "resource"),
        "warc_ip_address LIKE '10.%'": ("warc_ip_address", "starts with", "10."),
    }.items():
        assert collect_sorted_rows(
            read_warc(spark, path, ["payload"], filters=[explicit_filter])
        ) == [(b"fine",)]
        pushdown_df = read_warc(pushing, path, columns, where=condition)
        assert collect_sorted_rows(pushdown_df.select("payload")) == [(b"fine",)]
    assert collect_sorted_rows(read_warc(spark, path, ["content_length"])) == [
        (4,),
        (90_000,),
    ]
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, path).collect()
    assert spark.conf.get(warc.FILTER_PUSHDOWN_KEY) == "false"


def test_pushed_filters_match_spark_filters(pushing, tmp_path):
    uris = [None, "http://a.example/x", "https://b.example/é"]
    rows = [
        (record_type, uri, b"x" * n)
        for record_type in ("request", None)
        for n, uri in enumerate(uris)
    ]
    path = str(tmp_path)
    columns = ["record_type", "target_uri", "content_length"]
    write_warc(
        create_df(pushing, rows, "record_type string, target_uri string, block binary"),
        path,
    )
    unfiltered_df = pushing.createDataFrame(read_warc(pushing, path, columns).toArrow())
    for condition, explicit_filters in {
        "record_type IS NULL AND content_length >= 1": [
            ("record_type", "null"),
            ("content_length", ">=", 1),
        ],
        "target_uri NOT LIKE 'https%' AND target_uri LIKE '%/x'": [
            ("target_uri", "not starts with", "https"),
            ("target_uri", "ends with", "/x"),
        ],
        "record_type IN ('request', NULL) AND target_uri LIKE '%b.ex%' AND target_uri > 'http:'": [
            ("record_type", "in", ["request", None]),
            ("target_uri", "contains", "b.ex"),
        ],
        "content_length NOT IN (1, 7) AND NOT (record_type <=> 'request')": None,
        "content_length < 1 OR record_type = 'request'": None,
        "true": None,
    }.items():
        expected = collect_sorted_rows(unfiltered_df.filter(condition))
        assert (
            expected
            and collect_sorted_rows(read_warc(pushing, path, columns, where=condition))
            == expected
        )
        assert (
            not explicit_filters
            or collect_sorted_rows(
                read_warc(pushing, path, columns, filters=explicit_filters)
            )
            == expected
        )


@pytest.mark.parametrize("way", ["plain", "where", "format"])
def test_dataframe_is_reusable_in_unions_self_joins_and_later_queries(
    pushing, tmp_path, way
):
    rows = [("response", f"<{n}>", None, b"") for n in range(7)]
    rows += [("revisit", f"<{n}>", f"<{n - 7}>", b"") for n in range(7, 10)]
    rows += [("request", "<10>", None, b"")] * (way != "plain")
    path = str(tmp_path)
    columns = ["record_type", "record_id", "refers_to"]
    write_warc(
        create_df(pushing, rows, " string, ".join([*columns, "block binary"])), path
    )
    if way == "format":
        filters_json = json.dumps([("record_type", "not =", "request")])
        warc_df = (
            pushing.read.format("warc")
            .load(path, filters=filters_json)
            .select(*columns)
        )
    else:
        condition = "record_type <> 'request'" if way == "where" else None
        warc_df = read_warc(pushing, path, columns, where=condition)
    responses, revisits = (
        warc_df.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    assert collect_sorted_rows(responses.union(revisits)) == sort_rows(
        row[:3] for row in rows[:10]
    )
    assert (
        revisits.join(
            responses.selectExpr("record_id AS refers_to"), "refers_to"
        ).count()
        == 3
    )
    assert (revisits.count(), warc_df.count()) == (3, 10)


def test_each_file_is_packed_into_exactly_one_partition(tmp_path):
    for name, size in enumerate([900, 500, 400, 100, 100, 100]):
        (tmp_path / f"{name}.warc").write_bytes(b"\n" * size)
    partitions = warc.WarcReader(str(tmp_path), StructType(), 1000, 1).partitions()
    names = [[split.path[-6] for split in partition.value] for partition in partitions]
    assert names == [["0"], [*"123"], [*"45"]]


def read_split_payloads(path, split_bytes):
    schema = StructType().add("payload", "binary")
    reader = warc.WarcReader(str(path), schema, 1, 1, split_bytes=split_bytes)
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return sorted(
        payload for batch in batches for payload in batch["payload"].to_pylist()
    )


@pytest.mark.parametrize("layout", ["plain", "members", "sized", "whole"])
def test_file_splits_read_each_record_exactly_once(spark, tmp_path, layout):
    rng = random.Random(0)
    blocks = [
        rng.randbytes(rng.choice([0, 9, 300])) + b"\x1f\x8b\x08WARC/" for _ in range(40)
    ]
    raw_records = [make_warc_record(b"resource", block) for block in blocks]
    content_by_layout = {
        "plain": raw_records,
        "members": map(gzip.compress, raw_records),
        "sized": [compress_record({}, block, 1) for block in blocks],
        "whole": [gzip.compress(b"".join(raw_records))],
    }
    (path := tmp_path / "large").write_bytes(b"".join(content_by_layout[layout]))
    for split_bytes in (1, 77, 1000):
        assert read_split_payloads(path, split_bytes) == sorted(blocks)
    warc_df = read_warc(spark, str(path), ["payload"], split_bytes=500)
    payloads, partition_ids = zip(
        *collect_sorted_rows(warc_df.selectExpr("payload", "spark_partition_id()"))
    )
    assert sorted(payloads) == sorted(blocks) and (len(set(partition_ids)) > 1) == (
        layout != "whole"
    )


def test_split_inside_nested_archive_raises_instead_of_returning_spurious_records(
    tmp_path,
):
    inner = make_warc_record(b"resource", b"inner") * 20
    (path := tmp_path / "nested.warc").write_bytes(make_warc_record(b"resource", inner))
    assert read_split_payloads(path, 0) == [inner]
    with pytest.raises(ValueError, match="cannot be split"):
        read_split_payloads(path, 500)


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    batches = (
        create_df(spark, [(b"one",), (None,), (b"three",)], "block binary")
        .toArrow()
        .to_batches()
    )
    writer = warc.WarcWriter(str(tmp_path), file_bytes=1, level=1)
    _lost_attempt = writer.write(iter(batches))
    accepted_attempt = writer.write(iter(batches))
    writer.commit([accepted_attempt])
    assert len(list(tmp_path.glob("part-*"))) == 3
    assert collect_sorted_rows(read_warc(spark, str(tmp_path), ["payload"])) == [
        (b"",),
        (b"one",),
        (b"three",),
    ]
