"""Round-trip-safe CSV reading and writing, with a header row and quotes escaped by doubling."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.rules import LOCAL_ZONE
from tickloom.sources.files import Location

# Export formats for timestamps, dates and timestamps without a time zone.
INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS Z"
DATE_FORMAT = "yyyy-MM-dd '00:00:00'"
WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": INSTANT_FORMAT,
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": WALL_TIME_FORMAT,
}

# With an empty null token, Spark also reads `""` as null. Unquoted empty fields stay null.
_UNUSED_NULL_TOKEN = "\x00null\x00"


def export_csv(df: DataFrame, folder: str, name: str, zone: str = LOCAL_ZONE) -> str:
    """Write `df` as CSV to `folder/name`, preserving row order, and return the output path.

    The export is staged and replaces the previous one only when complete. The previous export is
    archived under `folder/_earlier`. The swap takes two renames; `find_latest_export` handles an
    interruption between them.
    """
    root = Location(df.sparkSession, folder)
    version = f"{name}-{uuid.uuid4().hex[:8]}"
    staging = root / "_drafts" / version
    target = root / name
    if (latest_path := find_latest_export(df.sparkSession, folder, name)) not in (
        None,
        target.path,
    ):
        Location(df.sparkSession, latest_path).move_to(target)
    df.write.options(**_CSV_OPTIONS, timeZone=zone, lineSep="\n").csv(staging.path)
    if target.exists():
        (root / "_earlier").make_folder()
        target.move_to(root / "_earlier" / version)
    staging.move_to(target)
    return target.path


def find_latest_export(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the latest complete export, if any, even after an interrupted swap."""
    root = Location(spark, folder)
    if (root / name).exists():
        return (root / name).path
    pending = set((root / "_drafts").children()) & set((root / "_earlier").children())
    staged = (
        root / "_drafts" / version
        for version in pending
        if version.rpartition("-")[0] == name
    )
    return next((location.path for location in staged), None)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by position and failing on malformed records.

    `multi_line` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    if multi_line:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, mode="FAILFAST", nullValue=_UNUSED_NULL_TOKEN)
