"""A content-addressed web archive of WARC 1.1 records.

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads, keyed by
SHA-256 address. `heads` stores each record's raw WARC and HTTP headers along with its payload
address. Joining the two reconstructs the original records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import let, null_to_empty
from tickloom.llm.steps import shuffle_cleanup
from tickloom.operators.joins import join_salted
from tickloom.sources.scratch import materialize

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SCHEMA = "head binary, address binary, holds_payload boolean"
_PAYLOAD_SCHEMA = "address binary, payload binary"

# Spark's base-32 alphabet, and the RFC 4648 alphabet used by WARC digests.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with one record per row of `page_id, url, html`.

    Among pages with identical payloads of at least `min_revisit_bytes`, all rows with the minimum
    `page_id` become `response` records and the rest become `revisit` records that refer to that
    page. A null `page_id` sorts last, null `html` becomes an empty payload and a null `url` becomes
    `about:blank`. Other input columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    metadata = materialize(
        pages.select(
            "page_id",
            "url",
            F.length(payload).alias("length"),
            payload_digest(payload).alias("digest"),
            _payload_digest(payload).alias("address"),
        ),
        "page-digests",
    )
    originals = metadata.groupBy("address").agg(F.min("page_id").alias("original"))
    is_response = F.expr(f"page_id <=> original OR length < {min_revisit_bytes}")
    headers = join_salted(metadata, originals, ["address"], "page_id").select(
        _build_headers(is_response, captured_at).alias("head"),
        "address",
        is_response.alias("holds_payload"),
    )
    _write(headers, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive of existing records, given as the binary columns `head` and `payload`.

    Nulls are treated as empty, and duplicate records are preserved. A revisit without a payload
    resolves to the payload of the records with the same `WARC-Payload-Digest`. If there is no
    match, or the matching payloads differ, its payload stays empty.
    """
    head, payload = (F.coalesce(name, F.lit(b"")) for name in ("head", "payload"))
    is_revisit = header(head, "WARC-Type").eqNullSafe("revisit") & (
        F.length(payload) == 0
    )
    metadata = materialize(
        records.select(
            head.alias("head"),
            _payload_digest(payload).alias("address"),
            (~is_revisit).alias("holds_payload"),
            F.coalesce(header(head, "WARC-Payload-Digest"), F.lit("")).alias("digest"),
        ),
        "record-heads",
    )
    payload_records = metadata.filter("holds_payload")
    revisits = metadata.filter("NOT holds_payload")
    originals = (
        payload_records.filter("digest != ''")
        .groupBy("digest")
        .agg(F.expr("if(min(address) = max(address), min(address), NULL) AS original"))
    )
    resolved_revisits = join_salted(
        revisits, originals, ["digest"], "head", "left"
    ).selectExpr("head", "coalesce(original, address) AS address", "holds_payload")
    headers = payload_records.drop("digest").unionByName(resolved_revisits)
    _write(headers, records.select(payload.alias("payload")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` exactly as it was archived, along with its `head` and `payload`.

    A revisit's record contains no payload; its `payload` column holds that of the original page.
    The read fails if a payload is missing or its checksum does not match its address.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.hex("address"))
    )
    verified_payload = F.when(
        _payload_digest(F.col("payload")) == F.col("address"), F.col("payload")
    )
    body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    return (
        join_salted(headers, payloads, ["address"], "head", "left")
        .withColumn("payload", verified_payload.otherwise(integrity_error))
        .select(
            F.concat("head", body, F.lit(RECORD_END)).alias("record"), "head", "payload"
        )
    )


def header(record: Column, name: str) -> Column:
    """Extract the first value of WARC header `name` from a record or `head`, or null if absent."""
    headers = F.substring_index(record.cast("string"), RECORD_END.decode(), 1)
    value = F.regexp_extract(headers, rf"\r\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by `archive_pages`, or null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, the usual web archive format."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        let(F.sha1(payload), hex_to_base32), _RADIX_DIGITS, _BASE32_DIGITS
    )


def _payload_digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _build_headers(is_response: Column, captured_at: str) -> Column:
    """Build the WARC and HTTP headers for a page."""

    def format_headers(start_line: str, fields: dict[str, Column]) -> Column:
        lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
        return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"), null_to_empty(id_col), F.lit(":"), "digest", F.lit(">")
        )

    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    http_headers = format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("length"),
        },
    )
    warc_headers = format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
            "WARC-Record-ID": build_record_id("page_id"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(~is_response, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(~is_response, build_record_id("original")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_headers)
            + F.when(is_response, F.col("length")).otherwise(0),
        },
    )
    return F.concat(warc_headers, http_headers).cast("binary")


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables, deduplicating payloads by content, not address, to detect hash collisions.

    The `heads` table is written last, so a partially written archive cannot be read by mistake.
    """
    spark = headers.sparkSession
    with shuffle_cleanup(spark):
        distinct_payloads = payloads.distinct().select(
            _payload_digest(F.col("payload")).alias("address"), "payload"
        )
        distinct_payloads.write.parquet(f"{path}/payloads", compression="zstd")
        stored_payloads = spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
        if (
            collision := stored_payloads.groupBy("address")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"different payloads share the address {collision.address.hex()}"
            )
        headers.write.parquet(f"{path}/heads", compression="zstd")
