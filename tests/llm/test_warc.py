import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickloom.llm import warc
from tickloom.llm.warc_files import read_warc_files, write_warc_files

PAGES_SCHEMA = "page_id long, url string, html string, address string"

# Synthetic page content that mimics a WARC record boundary.
INJECTED_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)


def read_record_summaries(spark, path) -> list[tuple]:
    header_col = F.col("head")
    summaries_df = warc.read_archive(spark, str(path)).select(
        warc.parse_page_id(warc.header(header_col, "WARC-Record-ID")),
        warc.header(header_col, "WARC-Type"),
        warc.parse_page_id(warc.header(header_col, "WARC-Refers-To")),
        warc.header(header_col, "WARC-Payload-Digest"),
        F.col("payload").cast("string"),
    )
    return sorted(map(tuple, summaries_df.collect()), key=repr)


def records(spark, path) -> list[bytes]:
    return sorted(
        bytes(row.record) for row in warc.read_archive(spark, str(path)).collect()
    )


@pytest.fixture(scope="module")
def pages():
    htmls = [
        *EDGE_CASE_TEXTS,
        INJECTED_WARC_RECORD,
        "long " * 500_000,
        *["<p>hot</p>"] * 600,
    ]
    rows = [
        (500 - i, f"http://a.example/{i}", html, "x") for i, html in enumerate(htmls)
    ]
    return [
        *rows,
        rows[3],
        (None, None, "one", "x"),
        (900, INJECTED_WARC_RECORD, "é", "x"),
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archive"
    warc.archive_pages(spark.createDataFrame(pages, PAGES_SCHEMA), str(path))
    return path


def test_pages_round_trip_and_payloads_are_deduplicated(spark, pages, archive):
    expected = []
    for page_id, _, html, _ in pages:
        payload = html or ""
        canonical_id = min(
            p[0] for p in pages if (p[2] or "") == payload and p[0] is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, *type_and_ref, f"sha1:{digest}", payload))
    assert read_record_summaries(spark, archive) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{archive}/payloads").count() == len(
        {row[4] for row in expected}
    )


def test_export_import_round_trip_is_byte_identical(spark, archive, tmp_path):
    write_warc_files(warc.read_archive(spark, str(archive)), str(tmp_path / "files"))
    warc.archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    original = records(spark, archive)
    assert records(spark, tmp_path / "again") == original
    assert read_record_summaries(spark, tmp_path / "again") == read_record_summaries(
        spark, archive
    )
    files = (tmp_path / "files").glob("part-*")
    assert sum(len(gzip.decompress(f.read_bytes())) for f in files) == sum(
        map(len, original)
    )


def test_import_preserves_external_headers_and_rejects_truncated_file(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:  resource\r\nX: \xff\r\ncontent-length: 3\r\n\r\n"
    record += b"\0\xfe\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    warc.archive_records(
        read_warc_files(spark, str(tmp_path / "a.warc")), str(tmp_path / "store")
    )
    assert records(spark, tmp_path / "store") == [record] * 2
    with pytest.raises(Exception, match="malformed WARC record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_imported_revisit_resolves_only_when_digest_matches_one_payload(
    spark, tmp_path
):
    # Synthetic digests: "b" matches two payloads and "c" matches none.
    responses = [("a", b"one"), ("b", b"two"), ("b", b"three"), ("", b"four")]
    rows = [("response", *row) for row in responses] + [
        ("revisit", d, b"") for d in ("a", "b", "c", "")
    ]
    format_header = (
        "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Payload-Digest: {}\r\n\r\n".format
    )
    input_rows = [
        (format_header(warc_type, digest).encode(), payload)
        for warc_type, digest, payload in rows
    ]
    records_df = spark.createDataFrame(
        [*input_rows, (None, None)], "head binary, payload binary"
    )
    warc.archive_records(records_df, str(tmp_path))
    actual = read_record_summaries(spark, tmp_path)
    revisit_payloads = {
        digest: payload
        for _, warc_type, _, digest, payload in actual
        if warc_type == "revisit"
    }
    assert revisit_payloads == {"a": "one", "b": "", "c": "", None: ""}
    assert len(actual) == len(rows) + 1


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [
        (1, "u", "ab", ""),
        (2, "u", "ab", ""),
        (3, "u", "abc", ""),
        (4, "u", "abc", ""),
    ]
    warc.archive_pages(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    assert [row[1] for row in read_record_summaries(spark, tmp_path)] == [
        *["response"] * 3,
        "revisit",
    ]


def test_read_fails_on_corrupt_payload(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{tmp_path}/heads")
    corrupt_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", F.lit(b"?")
    )
    corrupt_df.write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        records(spark, tmp_path)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert records(spark, tmp_path) == []
