"""Strict validation and parsing of CSV records.

`from_csv` repairs malformed quoting and cannot distinguish `""` from an empty field. Bulk loads
must reject malformed quoting and preserve that distinction, so this module uses regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tickloom.schemas import BIGINT, INT, TEXT, WALL_TIME

_ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"[+-]?\d++"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_VALUE_PATTERNS = {
    BIGINT: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    WALL_TIME: _TIMESTAMP_PATTERN,
}


def matches_schema(record: str, schema: StructType) -> Column:
    """Check that a record has one correctly quoted field per column, each in its type's format."""
    pattern = ",".join(f"(?:{_field_pattern(field.dataType)})" for field in schema)
    return F.expr(rf"{record} RLIKE r'\A{pattern}\z'")


def is_well_quoted(record: str) -> Column:
    """Check that every quote in a record opens a field, closes it or is escaped by doubling."""
    return F.expr(
        rf"{record} RLIKE r'\A(?:(?:{_ANY_FIELD_PATTERN}),)*+(?:{_ANY_FIELD_PATTERN})\z'"
    )


def lines_digest(line_number: str, text: str) -> Column:
    """Aggregate a file's numbered lines into a 128-bit content hash."""
    hashes = (
        F.bit_xor(F.xxhash64(*cols))
        for cols in ((line_number, text), (text, line_number))
    )
    return F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes))


def split_fields(record: str) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    quoted_fields = (
        f"regexp_extract_all(concat({record}, ','), r'({_ANY_FIELD_PATTERN}),', 1)"
    )
    return F.expr(
        f"""if(contains({record}, '"'), {quoted_fields}, split({record}, ','))"""
    )


def parse_field(field: str, data_type: DataType) -> Column:
    """Parse a field as `data_type`; return null if it is empty and unquoted or the cast fails."""
    if data_type != TEXT:
        return F.expr(
            f"""try_cast(btrim({field}, '"') AS {data_type.simpleString()})"""
        )
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""if(startswith({field}, '"'), {unquoted}, nullif({field}, ''))""")


def _field_pattern(data_type: DataType) -> str:
    if data_type == TEXT:
        return _ANY_FIELD_PATTERN
    pattern = _VALUE_PATTERNS[data_type]
    return f'{pattern}|"{pattern}"|'
