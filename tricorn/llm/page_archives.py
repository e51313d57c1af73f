"""Write web pages to WARC archives and read them back, deduplicating identical payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.llm.warc import read_warc, write_warc
from tricorn.plans.scratch import materialize, temporary_tables
from tricorn.plans.skew import HotKeys, lookup_join
from tricorn.plans.summaries import union_by_name
from tricorn.sources.folders import prepare_output_folders

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``folder``, dated ``date``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a ``response``, and the others as ``revisit`` records that reference it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and pages are never
    truncated. Rows that tie for the largest ID or have a null ID are all written as responses.
    Extra columns are ignored regardless of name. Empty input produces an empty folder.
    """
    prepare_output_folders(pages.sparkSession, [folder])
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_hash = F.sha2(payload, 256).alias("key")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), payload_hash
    )
    payload_bytes = F.length("payload")
    is_revisit = F.col("page_id") < F.col("original")
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, payload_bytes).cast("binary")
    with temporary_tables():
        payload_groups = hashed_pages.groupBy("key").agg(
            F.count("*").alias("copies"),
            F.max(F.when(payload_bytes >= min_revisit_bytes, F.col("page_id"))).alias(
                "original"
            ),
        )
        duplicates = materialize(payload_groups.filter("copies > 1"))
        hot_keys = HotKeys(duplicates.select("key", "copies"))
        extra_headers = {
            "Page-ID": F.col("page_id"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        }
        records = lookup_join(hashed_pages, duplicates, ["key"], hot_keys).select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            F.lit(date).alias("date"),
            F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
            F.when(is_revisit, _record_id("original")).alias("refers_to"),
            F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.map_from_arrays(
                F.lit(list(extra_headers)),
                F.array(*[value.cast("string") for value in extra_headers.values()]),
            ).alias("headers"),
            F.when(is_revisit, http_header)
            .otherwise(F.concat(http_header, "payload"))
            .alias("block"),
        )
        write_warc(records, folder)


def read_page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` per record.

    The size and SHA-1 are computed from the stored payload. A revisit uses the payload of the
    response it references, whose page ID is ``refers_to``. These values are null if that response
    is missing from the folder.
    """
    page_id = F.col("page_id").cast("bigint")
    base_columns = ["page_id", "record_type", "target_uri"]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark,
            folder,
            [*base_columns, *columns],
            filters=[("record_type", "=", record_type)],
        )

    responses = materialize(
        read_records("response", "record_id", "payload").select(
            page_id,
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            "target_uri",
        )
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            page_id, "record_type", F.col("refers_to").alias("record_id"), "target_uri"
        )
    )
    referenced_responses = materialize(
        responses.join(revisits.select("record_id").distinct(), "record_id")
        .selectExpr(
            "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
        )
        .distinct()
    )
    resolved_revisits = lookup_join(revisits, referenced_responses, ["record_id"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return union_by_name(responses, resolved_revisits).selectExpr(
        *columns, "target_uri AS url"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so task retries and referencing records compute the same ID."""
    digest = F.md5(F.concat_ws(" ", page_id_col, "key"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
