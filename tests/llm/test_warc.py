"""Tests for writing and reading WARC archives. All pages and archive corruption are synthetic."""

import gzip
import io
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.corpus import SCHEMAS
from metricwatch.llm.warc import (
    archive_pages,
    read_archived_pages,
    read_warc,
    write_warc,
)
from metricwatch.llm.warc_format import compress_record, scan_records
from tests.llm.support import (
    sort_rows,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

THIRD_PARTY_RECORDS = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\nX-Note: folded\r\n line\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://example.com/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 31\r\n\r\nHTTP/1.0 404 Gone\r\nA: b\r\n\r\nbody\r\n\r\n",
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, SCHEMAS["pages"])).withColumn(
        "payload", F.lit(1)
    )


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate(
            [large_html, small_html, small_html, large_html, large_html, warc_like_html]
        )
    ]
    rows += [
        rows[0],
        (6, None, None),
        (7, "", ""),
        (8, "u", random_text(1, 400_000)),
        (None, "u", large_html),
        (-9, "é", large_html),
    ]
    archive_pages(make_pages_df(spark, rows), str(tmp_path), archive_bytes=300)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (0, 3, -9)
        record_type, original_id, stored_html = (
            ("revisit", 4, None) if is_revisit else ("response", None, html or "")
        )
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            record_type,
            original_id,
            url,
            stored_html,
        )

    assert collect_tuples(read_archived_pages(spark, str(tmp_path))) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.count(large_html.encode()) == 2
        and decompressed.count(b"identical-payload-digest") == 4
    )


def test_url_cannot_inject_headers(spark, tmp_path):
    archive_pages(
        make_pages_df(spark, [(1, "u\r\nWARC-Type: request ", "x")]), str(tmp_path)
    )
    assert collect_tuples(read_archived_pages(spark, str(tmp_path)), "url") == [
        ("u%0D%0AWARC-Type: request%20",)
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    assert collect_tuples(read_archived_pages(spark, str(tmp_path / "new"))) == []


@pytest.mark.parametrize(
    "archive",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "gzipped as a whole", "gzipped by record"],
)
def test_scans_third_party_archives(archive):
    records = scan_records(io.BytesIO(archive))
    assert next(records).headers["x-note"] == "folded line"
    assert next(records).read_block().endswith(b"\r\n\r\nbody")
    assert next(records, None) is None
    with pytest.raises(EOFError):
        list(scan_records(io.BytesIO(archive[:-14])))


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, tmp_path)
    expected = {
        "record_type = 'response'": ["response"],
        "content_length < 5": ["warcinfo"],
        "target_uri IS NULL": ["warcinfo"],
        "NOT target_uri LIKE 'ftp%'": ["response"],
        "record_type NOT IN ('request', 'response')": ["warcinfo"],
        "http_status = 404 AND target_uri LIKE '%example%'": ["response"],
        "true": ["response", "warcinfo"],
    }
    for condition, record_types in expected.items():
        for filtered_df in (
            read_warc(spark, tmp_path, where=condition),
            records_df.filter(condition),
        ):
            assert collect_tuples(filtered_df, "record_type") == [
                (name,) for name in record_types
            ], condition
    assert (
        records_df.filter("content_length < 5")
        .union(records_df.filter("content_length > 5"))
        .count()
        == 2
    )


def test_skipped_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "metadata"}, random_text(1, 5000).encode(), 6)
    )
    corrupt_record[-2000:-8] = b"\xff" * 1992
    (tmp_path / "a.warc.gz").write_bytes(
        compress_record({"WARC-Type": "resource"}, b"fine", 6) + corrupt_record
    )
    assert collect_tuples(
        read_warc(spark, tmp_path, where="record_type = 'resource'"), "payload"
    ) == [(b"fine",)]
    assert collect_tuples(
        read_warc(spark, tmp_path, payloads=False), "record_type"
    ) == [("metadata",), ("resource",)]
    assert collect_tuples(read_warc(spark, tmp_path, skip_damaged=True), "payload") == [
        (b"fine",)
    ]
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, tmp_path).collect()


def test_files_are_packed_into_partitions_and_records_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a.warc", "b.warc", "c.warc", ".unfinished.warc", "notes.txt"):
        (tmp_path / "in" / name).write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(
        spark, tmp_path / "in", partition_bytes=2 * len(b"".join(THIRD_PARTY_RECORDS))
    )
    assert collect_tuples(records_df.groupBy(F.spark_partition_id()).count()) == [
        (0, 4),
        (1, 2),
    ]
    with ThreadPoolExecutor(1) as pool:
        pool.submit(write_warc, records_df, tmp_path / "out").result()
    columns = ("record_type", "target_uri", "http_status", "http_headers", "payload")
    assert collect_tuples(
        read_warc(spark, tmp_path / "out"), *columns
    ) == collect_tuples(records_df, *columns)
