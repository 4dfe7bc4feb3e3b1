"""DataFrame reader and writer for standard WARC files."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.warc import RECORD_END

BATCH_BYTES = 8 << 20

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:\s*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:\s*application/http", re.IGNORECASE | re.MULTILINE
)


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the `record` column to a new directory, as one gzipped WARC file per partition."""
    unterminated = records.selectExpr(
        f"string(substr(record, 1, length(record) - {len(RECORD_END)}))"
    )
    unterminated.write.text(path, compression="gzip", lineSep=RECORD_END.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `head` and `payload` of each record from plain or gzipped WARC files.

    Each task loads a whole file into memory in its on-disk form. A truncated or malformed record
    fails the read with an error that includes the file path.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files, "head binary, payload binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.open(stream)
            rows, buffered_bytes = [], 0
            for headers, payload in _parse_records(stream, path):
                rows.append({"head": headers, "payload": payload})
                buffered_bytes += len(headers) + len(payload)
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while headers := stream.readline():
        while not headers.endswith(RECORD_END) and (line := stream.readline()):
            headers += line
        length_match = headers.startswith(b"WARC/") and _CONTENT_LENGTH_PATTERN.search(
            headers
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"malformed WARC record in {path}")
        has_http_headers = (
            _HTTP_CONTENT_TYPE_PATTERN.search(headers) and RECORD_END in block
        )
        payload_offset = (
            block.index(RECORD_END) + len(RECORD_END) if has_http_headers else 0
        )
        yield headers + block[:payload_offset], block[payload_offset:]
