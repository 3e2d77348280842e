import base64
import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyreckon.llm import queries
from skyreckon.llm.warc import write_pages_to_warc, assemble_captures, metadata_field
from skyreckon.llm.warc_files import read_records
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a payload that mimics a WARC record and a header injection in a URL.
EDGE_CASE_PAGES = [
    (5, "http://a/5", "same é"),
    (3, "http://a/3", "same é"),
    (4, "http://a/3", "same é"),
    (4, "http://a/3", "same é"),
    (7, None, None),
    (6, "", ""),
    (
        8,
        "http://a/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0",
    ),
    (None, "http://a/", "same é"),
]


def expected_rows(pages) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    rows = []
    for page_id, payload in payloads.items():
        canonical_id = min(
            k for k, other in payloads.items() if other == payload and k is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        rows.append((page_id, len(payload), digest, *dedup_fields))
    return rows


def test_archive_query_matches_reference_on_generated_pages(spark, corpus_dir, corpus):
    expected = expected_rows(corpus("pages").itertuples(index=False))
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []])
def test_archive_query_handles_edge_cases(cramped, tmp_path, pages):
    columns = ["page_id", "url", "html", "payload"]
    schema = pa.schema(zip(columns, [pa.int64(), pa.string(), pa.string(), pa.int64()]))
    rows = [dict(zip(columns, page)) for page in pages]
    pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / "pages.parquet")
    assert_same_rows(
        queries.archived_pages(cramped, str(tmp_path)), expected_rows(pages)
    )


def test_payloads_round_trip_and_each_record_is_a_gzip_member(spark, table, tmp_path):
    pages = [
        (1, "http://a/x?y#z", "long " * 4_000_000),
        (2, "http://b", "é"),
        (3, "http://c", "é"),
    ]
    write_pages_to_warc(
        table(PAGES_SCHEMA, *pages), tmp_path / "out", min_revisit_bytes=3
    )
    captures_df = assemble_captures(read_records(spark, tmp_path / "out"))
    columns = [
        metadata_field("page-id").cast("long"),
        "response.target_uri",
        "response.payload",
    ]
    assert_same_rows(
        captures_df.select(*columns),
        [(k, url, html.encode()) for k, url, html in pages],
    )
    assert (
        captures_df.filter("request.http_head = 'GET /x?y HTTP/1.1\r\nHost: a'").count()
        == 1
    )

    members = []
    for path in (tmp_path / "out").glob("part-*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    records = list(filter(None, members))
    assert len(records) == 9
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )


def make_warc_record(record_id: str, record_type: str, *concurrent_ids: str) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n {linked_id}\r\n" for linked_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{links}Content-Length: 2"
    return f"{header}\r\n\r\nhi\r\n\r\n".encode()


def test_records_join_in_either_direction_and_across_files(spark, tmp_path):
    records_a = [
        make_warc_record("i", "warcinfo"),
        make_warc_record("q1", "request", "r1"),
        make_warc_record("q2", "request"),
    ]
    records_a += [
        make_warc_record("m1", "metadata", "r1", "q1"),
        make_warc_record("m2", "metadata", "q2"),
    ]
    records_b = [
        make_warc_record("r1", "response"),
        make_warc_record("r2", "revisit", "q2"),
        make_warc_record("r3", "resource"),
    ]
    records_b += [
        make_warc_record("m0", "metadata", "r1"),
        make_warc_record("q9", "request", "lost"),
        records_a[3],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = assemble_captures(read_records(spark, tmp_path)).selectExpr(
        "capture_id",
        *[
            f"{column}.record_id AS {column}"
            for column in ("response", "request", "metadata")
        ],
        "n_records",
    )
    expected = [
        ("r1", "r1", "q1", ["m0", "m1"], 4),
        ("r2", "r2", "q2", ["m2"], 3),
        ("r3", "r3", None, [], 1),
        ("q9", None, "q9", [], 1),
    ]
    assert_same_rows(captures_df, expected)


def test_captures_include_transitively_linked_records(spark, tmp_path):
    # Synthetic records: a chain with a cycle, a chain between two responses, and an orphaned cycle.
    records = [
        make_warc_record("r1", "response"),
        make_warc_record("q", "request", "r1"),
    ]
    records += [
        make_warc_record("m1", "metadata", "q"),
        make_warc_record("m2", "metadata", "m1", "m3"),
    ]
    records += [
        make_warc_record("m3", "metadata", "m4"),
        make_warc_record("m4", "metadata", "m3"),
    ]
    records += [
        make_warc_record("r2", "response", "n1"),
        make_warc_record("r3", "response", "n5"),
    ]
    records += [
        make_warc_record(f"n{i}", "metadata", f"n{min(i + 1, 5)}") for i in range(1, 6)
    ]
    records += [
        make_warc_record("x", "metadata", "y"),
        make_warc_record("y", "metadata", "x"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures_df = assemble_captures(read_records(spark, tmp_path))
    expected = [
        ("r1", ["m1", "m2", "m3", "m4"], 6),
        ("r2", ["n1", "n2", "n3"], 4),
        ("r3", ["n4", "n5"], 3),
        ("x", ["x"], 1),
        ("y", ["y"], 1),
    ]
    assert_same_rows(
        captures_df.select("capture_id", "metadata.record_id", "n_records"), expected
    )


@pytest.mark.parametrize(
    "content",
    [
        make_warc_record("r", "response")[:-5],
        gzip.compress(make_warc_record("r", "response"))[:-12],
        b"not an archive",
    ],
)
def test_rejects_corrupt_file(spark, tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(Exception, match="cut short|Truncated|expected a WARC record"):
        read_records(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_warc_record("r", "response")[:-5]),
        gzip.compress(make_warc_record("r", "response"))[:-12],
    ],
)
def test_rejects_corrupt_compressed_file(spark, tmp_path, content):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_warc_record("q", "request")) + content
    )
    with pytest.raises(Exception, match="cut short|FAILED_READ_FILE"):
        read_records(spark, tmp_path).collect()


def test_streaming_preserves_bytes_across_chunk_batch_and_file_boundaries(
    spark, tmp_path
):
    # Synthetic payloads containing invalid UTF-8 and complete or partial record start markers.
    parts = [
        b"WARC/1.",
        b"WARC/1.1\r\n",
        b"WARC/",
        b"WAR",
        b"W",
        b"\r\n",
        b"\xff\xfe",
        b"\0",
    ]
    rng, expected = random.Random(0), []
    for file in "abc":
        members = [gzip.compress(b"")]
        for index, length in enumerate([0, 1, 2, 30, 60_000, 5]):
            record_id = f"{file}{index}"
            payload = b"".join(rng.choices(parts, k=length))
            header = f"WARC/1.1\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
            members.append(gzip.compress(header.encode() + payload + b"\r\n\r\n"))
            expected.append((record_id, payload, f"{file}.warc.gz"))
        (tmp_path / f"{file}.warc.gz").write_bytes(
            b"".join(rng.sample(members, len(members)))
        )
    (tmp_path / "empty.warc.gz").touch()

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    records_df = read_records(session, tmp_path)
    result_df = records_df.selectExpr(
        "record_id", "payload", "substring_index(file, '/', -1)"
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_does_not_overwrite_existing_directory(table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        write_pages_to_warc(table(PAGES_SCHEMA, (1, "http://a", "x")), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "mine"
