"""Batch and streaming readers for files that collectors and exporters write to a landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES, RESPONSES
from tickloom.sources.files import Location
from tickloom.sources.inputs import get_input_path

# Formats for raw response bodies: one per file, or one per line.
BODY_FILES = "body-files"
BODY_LINES = "body-lines"

# Split a backlog into batches of about this size, so a restart reprocesses only one batch.
BACKLOG_BATCH_BYTES = 256 * 2**30

# Spark reports file names percent-encoded.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


@dataclass(frozen=True)
class Landing:
    """A file or directory source with a fixed schema, readable as a batch or a stream.

    `format` is a Spark format, such as "parquet" or "json", or a raw response body format. Raw
    bodies are read from files named `<asset>_<anything>`, with HTTP status 200 and the file
    modification time as `fetched_at`.
    """

    spark: SparkSession
    path: str
    schema: StructType = RESPONSES
    format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all available files as a batch."""
        return self._load(self.spark.read, self.path)

    def stream(
        self, files_per_batch: int | None = None, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files, oldest first. With no limit, all pending files form one micro-batch."""
        limits = {
            "maxFilesPerTrigger": files_per_batch,
            "maxBytesPerTrigger": bytes_per_batch,
        }
        reader = self.spark.readStream.options(
            **{name: n for name, n in limits.items() if n}
        )
        path = self.path
        if Location(self.spark, path).is_file():
            # The file stream source accepts a directory or a glob, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"
        # By default, Spark ignores files over a week older than the newest one it has seen.
        return self._load(reader.option("maxFileAge", "36500d"), path)

    def _load(self, reader, path: str) -> DataFrame:
        if self.format not in (BODY_FILES, BODY_LINES):
            return reader.schema(self.schema).load(path, self.format, mode="FAILFAST")
        return reader.text(path, wholetext=self.format == BODY_FILES).selectExpr(
            "_metadata.file_modification_time AS fetched_at",
            f"regexp_extract({_FILE_NAME}, '^[^_.]*', 0) AS asset",
            "200 AS http_status",
            "value AS body",
        )


def get_landing_source(spark: SparkSession, data_dir: str, table_name: str) -> Landing:
    """Return a `Landing` for an input table's files."""
    return Landing(
        spark, get_input_path(data_dir, table_name), INPUT_TABLES[table_name]
    )
