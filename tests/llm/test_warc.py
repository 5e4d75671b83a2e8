"""Test that WARC archives round-trip exactly. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from chatterlake.llm import warc, warc_format
from chatterlake.llm.queries import archived_pages
from tests.support import to_multiset, make_df, read_snapshot_records


def pages(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


def make_resource_record(block, *extra_headers):
    header = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"content-length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_query_reads_back_every_page(spark, typical):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_snapshot_records(typical, "pages")
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    ]
    assert to_multiset(
        row[:3] for row in archived_pages(spark, typical).collect()
    ) == to_multiset(expected)


def test_query_marks_all_but_last_duplicate_as_revisits(spark, tmp_path):
    rows = [(1, "u", "a"), (4, "u", "a"), (2, "u", "b"), (3, None, None), (5, "u", "")]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = archived_pages(spark, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    responses = [(page_id, "response", None) for page_id in (2, 4, 5)]
    assert to_multiset(actual_df) == to_multiset(
        [(1, "revisit", 4), (3, "revisit", 5), *responses]
    )


def test_round_trip_on_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./all", tmp_path.as_uri()
    )
    archive_dir = "viewfs://crawl/all/new folder"
    written_df = warc.write_archives(pages(spark, [(1, "u", "é")]), archive_dir)
    for files_df in (written_df, warc.find_archives(spark, archive_dir)):
        assert [row.payload for row in warc.read_archives(files_df).collect()] == [
            "é".encode()
        ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_round_trip_of_edge_case_pages(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("chatterlake.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = random.Random(1).randbytes(2_000_000).hex()
    rows = [
        (1, "http://a.example/x y\r\nPage-ID: 9", warc_like_html, "revisit", "7"),
        (None, "", warc_like_html, "revisit", "7"),
        *[(7, None, warc_like_html, "response", None)] * 2,
        (2, "http://a.example/2", None, "revisit", "3"),
        (3, "http://a.example/3", "", "response", None),
        (-4, "http://a.example/4", long_html, "response", None),
    ]
    archive_dir = str(tmp_path / "a folder")
    conflicting_df = pages(spark, rows).withColumn("payload", F.lit(1)).coalesce(1)
    files = warc.write_archives(conflicting_df, archive_dir, file_bytes=600).collect()
    assert len(files) > 2 and sum(file.n_records for file in files) == len(rows)

    records_df = warc.resolve_revisits(
        warc.read_archives(warc.find_archives(spark, archive_dir))
    )
    fields = F.col("fields")
    actual_df = records_df.select(
        fields["page-id"].cast("int"),
        "payload",
        "record_type",
        fields["refers-to-page-id"],
    )
    assert to_multiset(actual_df) == to_multiset(
        (n, (html or "").encode(), *rest) for n, _, html, *rest in rows
    )
    assert records_df.filter(
        "payload_bytes = length(payload) AND error IS NULL"
    ).count() == len(rows)
    referenced_ids_df = records_df.select(fields["warc-refers-to"]).dropna()
    assert referenced_ids_df.subtract(
        records_df.select(fields["warc-record-id"])
    ).isEmpty()


def test_small_payloads_can_skip_deduplication_and_files_are_standard_gzip(
    spark, tmp_path
):
    rows = [
        (n, "http://a.example", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    warc.write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), str(tmp_path))


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    valid_member = gzip.compress(
        make_resource_record(
            b"ok", f"WARC-Block-Digest:\r\n {warc_format.digest(b'ok')}"
        )
    )
    hex_digest_header = (
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'ok').hexdigest()}"
    )
    members = [
        (valid_member, None),
        (valid_member[:20] + bytes(9) + valid_member[29:], "broken gzip member"),
        (gzip.compress(make_resource_record(b"ok", hex_digest_header)), None),
        (
            gzip.compress(make_resource_record(b"no", hex_digest_header)),
            "wrong payload digest",
        ),
        (
            gzip.compress(make_resource_record(b"ok", "WARC-Block-Digest: sha1:AAAA")),
            "wrong block digest",
        ),
        (
            gzip.compress(make_resource_record(b"ok", "Content-Length: 3")),
            "wrong Content-Length",
        ),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (valid_member[:-5], "broken gzip member"),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(member for member, _ in members)
    )
    (tmp_path / "empty.warc.gz").touch()
    offsets = [
        sum(len(member) for member, _ in members[:n]) for n in range(len(members))
    ]
    expected = to_multiset(zip(offsets, [error for _, error in members]))
    archive_dir = str(tmp_path)
    for files_df in (
        warc.find_archives(spark, archive_dir),
        spark.read.load(archive_dir, "binaryFile"),
    ):
        assert (
            to_multiset(warc.read_archives(files_df).select("offset", "error"))
            == expected
        )


@pytest.mark.parametrize("read_bytes", [1, 7, 23, 10_000])
def test_finds_gzip_members_across_read_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    first = gzip.compress(b"one")
    second = gzip.compress(b"two" * 50)
    members = warc_format.read_members(io.BytesIO(first + b"junk" + second + first))
    assert [content for _, content in members] == [b"one", None, b"two" * 50, b"one"]


def test_empty_table(spark, tmp_path):
    assert (
        warc.read_archives(warc.write_archives(pages(spark, []), str(tmp_path))).count()
        == 0
    )
