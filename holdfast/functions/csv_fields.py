"""Strict parsing of CSV lines stored in a DataFrame column.

``from_csv`` accepts stray quotes, padded numbers and dates like ``2024-1-5``. Ingestion must report
every malformed line, so fields are validated against a pattern for their type before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from holdfast.functions.dates import DATE_PATTERN, TIME_PATTERN

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"

_TYPE_PATTERNS = {
    IntegerType: INTEGER_PATTERN,
    LongType: INTEGER_PATTERN,
    DecimalType: DECIMAL_PATTERN,
    DoubleType: NUMBER_PATTERN,
    BooleanType: "true|false",
    DateType: DATE_PATTERN,
    TimestampNTZType: f"{DATE_PATTERN} {TIME_PATTERN}",
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    has_valid_quoting = matches(line, rf"(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(raw_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, or return null if it is empty or invalid for the type."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    return F.when(
        matches(text, _TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type)
    )


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a header name, and replace spaces with underscores."""
    return F.translate(
        F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")), " ", "_"
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
