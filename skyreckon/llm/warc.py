"""Archive pages as WARC transactions, and assemble archives into one nested row per capture.

A capture is a response or revisit record together with the request and metadata records linked to
it by ``WARC-Concurrent-To``. Crawlers set that field in either direction and may split a capture
across files, so assembly joins on record ids and does not depend on record order.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyreckon.functions.columns import require_columns
from skyreckon.llm.frames import column
from skyreckon.llm.verdicts import join_verdicts
from skyreckon.llm.warc_files import write_records
from skyreckon.operators.joins import lookup
from skyreckon.runtime import materialize, materialize_as_parquet

_MAIN_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def write_pages_to_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write each page as a request, a response or revisit, and a metadata record holding its id.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored, and the rest become revisit records. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and spaces and control characters in a URL become ``%20``. A page
    without an id is always stored. Duplicate rows get the same record ids, so they are read back as
    one capture. Large pages are stored in full in a single record, and empty input produces an
    archive with no records.
    """
    require_columns(pages, [key, url, html])
    uri = F.regexp_replace(
        F.nullif(column(url).cast("string"), F.lit("")), r"[\x00- ]", "%20"
    )
    pages = pages.select(
        column(key).alias("id"),
        F.coalesce(uri, F.lit("about:blank")).alias("uri"),
        F.coalesce(column(html).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    revisits = _find_revisits(pages, min_revisit_bytes)
    captures = join_verdicts(pages, revisits, ["id", "content"], "left").withColumns(
        {
            "sha1": F.sha1("payload"),
            "capture": _capture_hash(F.col("id"), F.col("uri"), timestamp),
            "revisited": _capture_hash(
                F.col("original.id"), F.col("original.uri"), timestamp
            ),
        }
    )
    write_records(
        captures.select(F.explode(F.array(*_build_capture_records(timestamp)))), folder
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``request`` and ``metadata`` list.

    Each request or metadata record is assigned to the main record it is concurrent to, following
    links in either direction and transitively through other such records. The nearest main record
    wins, with ties broken by smallest id. An unmatched record forms its own capture with a null
    ``response``. If a capture has several requests, the one with the smallest id is returned, but
    ``n_records`` counts them all. Records are deduplicated by id. Records without an id, and other
    types such as ``warcinfo``, are dropped. Empty input produces empty output.
    """
    rec_type = F.col("record_type")
    records = records.filter(rec_type.isin(*_MAIN_TYPES, "request", "metadata"))
    records = materialize_as_parquet(records.filter("record_id IS NOT NULL"))
    main = records.filter(rec_type.isin(*_MAIN_TYPES))
    others = records.filter(~rec_type.isin(*_MAIN_TYPES))
    edges = records.selectExpr(
        "record_id AS a", "explode(concurrent_to) AS b"
    ).selectExpr("stack(2, a, b, b, a) AS (record_id, through)")
    id_map = _resolve_capture_ids(edges, main)

    record = F.struct(*records.columns)
    members = others.join(id_map, "record_id", "left").unionByName(
        main, allowMissingColumns=True
    )
    return members.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min(F.when(rec_type.isin(*_MAIN_TYPES), record)).alias("response"),
        F.min(F.when(rec_type == "request", record)).alias("request"),
        _deduplicate_records(
            F.collect_list(F.when(rec_type == "metadata", record))
        ).alias("metadata"),
        F.size(F.collect_set("record_id")).alias("n_records"),
    )


def metadata_field(name: str) -> Column:
    """Return a field's first value in a capture's metadata records, or null if missing or empty."""
    texts = F.transform("metadata", lambda record: record["payload"].cast("string"))
    value = F.regexp_extract(
        F.array_join(texts, "\n"), rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _resolve_capture_ids(edges: DataFrame, main_records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each record reachable from a main record.

    Runs a breadth-first search, one hop per iteration. Only the edges of unassigned records carry
    over to the next iteration, so the search terminates even if there are cycles.
    """
    main_ids = main_records.select("record_id").distinct()
    frontier = main_ids.withColumn("capture_id", F.col("record_id"))
    resolved = []
    edges = edges.join(main_ids, "record_id", "anti")
    while True:
        matches = edges.join(frontier.toDF("through", "capture_id"), "through").groupBy(
            "record_id"
        )
        frontier = materialize_as_parquet(
            matches.agg(F.min("capture_id").alias("capture_id"))
        )
        resolved.append(frontier)
        edges = materialize_as_parquet(edges.join(frontier, "record_id", "anti"))
        if edges.isEmpty() or frontier.isEmpty():
            return reduce(DataFrame.unionByName, resolved)


def _deduplicate_records(records: Column) -> Column:
    sorted_records = F.sort_array(records)
    ids = sorted_records["record_id"]
    return F.filter(
        sorted_records, lambda rec, i: ~rec["record_id"].eqNullSafe(F.get(ids, i - 1))
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to their ``original`` (smallest id) without shuffling payloads."""
    eligible = pages.filter(
        F.col("id").isNotNull() & (F.octet_length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("id", "uri", "content"))
    originals = (
        digests.groupBy("content")
        .agg(F.min(F.struct("id", "uri")).alias("original"), F.max("id").alias("last"))
        .filter("last > original.id")
    )
    duplicates = lookup(digests, originals.drop("last"), ["content"], "inner")
    return (
        duplicates.filter("id > original.id")
        .select("id", "content", "original")
        .distinct()
    )


def _capture_hash(page_id: Column, uri: Column, timestamp: str) -> Column:
    """Hash a capture to derive deterministic record ids, so retried tasks write the same ids."""
    return F.md5(
        F.concat_ws(" ", F.lit(timestamp), "content", uri, page_id.cast("string"))
    )


def _record_id(hash_col: str, variant: str) -> Column:
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hash_col, pattern, f"<urn:uuid:$1-$2-3$3-{variant}$4-$5>")


def _build_capture_records(timestamp: str) -> list[Column]:
    uri = F.col("uri")
    is_revisit = F.col("original").isNotNull()
    main_id = _record_id("capture", "8")
    shared = {"WARC-Date": timestamp, "WARC-Target-URI": uri}

    host, target = (
        F.regexp_extract(uri, "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request_header = _format_header(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    response_header = _format_header(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    request = {
        "WARC-Type": "request",
        "WARC-Record-ID": _record_id("capture", "9"),
        "WARC-Concurrent-To": main_id,
        "Content-Type": "application/http; msgtype=request",
    }
    response = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": main_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("revisited", "8")),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        "Content-Type": "application/http; msgtype=response",
    }
    metadata = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": _record_id("capture", "a"),
        "WARC-Concurrent-To": main_id,
        "Content-Type": "application/warc-fields",
    }
    response_body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return [
        _format_record(request | shared, request_header),
        _format_record(response | shared, F.concat(response_header, response_body)),
        _format_record(
            metadata | shared, _format_fields({"page-id": F.col("id")}).cast("binary")
        ),
    ]


def _format_fields(fields: dict) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit(_CRLF))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def _format_header(first_line: Column, fields: dict) -> Column:
    return F.concat(
        first_line, F.lit(_CRLF), _format_fields(fields), F.lit(_CRLF)
    ).cast("binary")


def _format_record(fields: dict, block: Column) -> Column:
    header = _format_header(
        F.lit("WARC/1.1"), fields | {"Content-Length": F.octet_length(block)}
    )
    return F.concat(header, block, F.lit(2 * _CRLF.encode()))


def _hex_to_base32(sha1: str) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, in groups of 10 digits (8 characters)."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0")
        for i in range(1, 41, 10)
    ]
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")
