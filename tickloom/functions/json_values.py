"""Strictly typed JSON parsing.

Values are parsed as VARIANT to preserve their JSON type. `from_json` would coerce `5` to a string
and discard a whole object over one mistyped value. Each function returns null on a type mismatch.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"

# The sentinel is random so that input cannot spoof the end of the wrapper array.
_END_MARKER = secrets.token_hex(8)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys in JSON objects, as most parsers do.

    Spark exposes this only as a session setting, which it reads at query execution time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: str) -> Column:
    """Parse `text` for `extract_object_fields`. Call `allow_duplicate_json_keys` first.

    Spark's parser stops after the first value and ignores the rest. Wrapping the text as the
    first of two array elements turns any trailing content into a parse error.
    """
    return F.expr(f"""try_parse_json(concat('[', {text}, ',"{_END_MARKER}"]'))""")


def extract_object_fields(document: str, schema: str) -> Column:
    """Return a struct of the fields in `schema`, or null unless the text was a single JSON object.

    Fields that cannot be cast to their declared type are null.
    """

    def get_element(index: int, sql_type: str) -> str:
        return f"try_variant_get({document}, '$[{index}]', '{sql_type}')"

    is_single_value = f"{get_element(1, 'STRING')} = '{_END_MARKER}'"
    return F.expr(f"if({is_single_value}, {get_element(0, f'STRUCT<{schema}>')}, NULL)")


def as_boolean(value: str) -> Column:
    """Extract a JSON boolean; `1` and `"true"` yield null."""
    return _cast_if_type_matches(value, "BOOLEAN")


def as_integer(value: str) -> Column:
    """Extract a JSON integer: a number without quotes, fraction or exponent."""
    return _cast_if_type_matches(value, "BIGINT")


def as_text(value: str) -> Column:
    """Extract a JSON string."""
    return _cast_if_type_matches(value, "STRING")


def parse_decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Values that overflow become infinite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _cast_if_type_matches(value: str, sql_type: str) -> Column:
    type_matches = f"schema_of_variant({value}) = '{sql_type}'"
    return F.expr(f"if({type_matches}, try_cast({value} AS {sql_type}), NULL)")
