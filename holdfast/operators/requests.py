"""Parsing and validation of JSON scoring requests, for batch and streaming DataFrames."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.csv_fields import parse_field
from holdfast.functions.shapes import with_pushdown_barrier
from holdfast.settings import DEFAULT_SIGNUP_MONTH, DEFAULT_SIGNUP_YEAR
from holdfast.sources.schemas import BOOLEAN, DOUBLE, FEATURES

# Error reported when a payload is not a single JSON object.
PAYLOAD_ERROR = "payload"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class RequestField:
    """A request field's inclusive bounds and default. Fields without a default are required."""

    name: str
    lowest: float
    highest: float
    default: object = None


REQUEST_FIELDS = (
    RequestField("total_orders", 0, sys.float_info.max),
    RequestField("country_encoded", 0, 2**31 - 1),
    RequestField("signup_year", 1900, 2100, DEFAULT_SIGNUP_YEAR),
    RequestField("signup_month", 1, 12, DEFAULT_SIGNUP_MONTH),
    RequestField("marketing_opt_in", 0, 1, False),
)


def parse_requests(requests: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``is_valid``, ``errors`` and the five typed fields, which are null for invalid requests.

    ``errors`` is a comma-separated list of invalid field names. Values may be quoted. Defaults
    apply to missing fields but not to explicit nulls. Unknown keys are ignored, and duplicate keys
    use the last value. The payload is retained only for invalid requests, for debugging.
    """
    input_cols = requests.columns
    field_names = [field.name for field in REQUEST_FIELDS]
    parsed_df = requests.select(
        *input_cols, _parse_json_object(payload_col).alias("_members")
    )
    reversed_df = parsed_df.withColumns(
        {
            "_names": F.reverse(F.map_keys("_members")),
            "_texts": F.reverse(F.map_values("_members")),
        }
    )
    text_df = reversed_df.withColumns(
        {field.name: _get_field_text(field) for field in REQUEST_FIELDS}
    )
    numeric_df = text_df.withColumns(
        {name: _parse_number(name) for name in field_names}
    )
    values = {field.name: _validate_field(field) for field in REQUEST_FIELDS}
    typed_df = numeric_df.select(
        *input_cols, with_pushdown_barrier(_readable=F.isnotnull("_members"), **values)
    )

    invalid_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in field_names)
    )
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in field_names)
    return typed_df.withColumn(
        payload_col, F.expr(f"IF({is_valid}, NULL, {payload_col})")
    ).select(
        *input_cols,
        F.expr(f"{is_valid} AS is_valid"),
        F.when(F.col("_readable"), invalid_fields)
        .otherwise(PAYLOAD_ERROR)
        .alias("errors"),
        *(F.expr(f"IF({is_valid}, {name}, NULL) AS {name}") for name in field_names),
    )


def _parse_json_object(payload_col: str) -> Column:
    """Parse a JSON object into a string map, or return null for any other payload.

    Unlike a struct, a map distinguishes a missing key from a null value. Spark stops reading after
    the first value and would accept trailing garbage, so the payload is wrapped in an array and
    followed by a sentinel containing its hash. The payload is valid only if the sentinel is parsed.
    """
    payload_hash = F.xxhash64(payload_col).cast("string")
    wrapped = F.concat(
        F.lit("["), payload_col, F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(F.get(elements, 1)["seal"] == payload_hash, F.get(elements, 0))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def _get_field_text(field: RequestField) -> Column:
    """Return the field's last value as a string, or its default if the field is missing."""
    pos = f"int(array_position(_names, '{field.name}'))"
    default = F.lit(field.default).cast("string")
    return F.when(F.expr(f"{pos} = 0"), default).otherwise(
        F.expr(f"get(_texts, {pos} - 1)")
    )


def _parse_number(name: str) -> Column:
    """Parse a field as a number, or null if invalid. Boolean fields also accept true and false."""
    number = parse_field(F.col(name), DOUBLE)
    if FEATURES[name] == BOOLEAN:
        bool_as_number = F.expr(
            f"CASE {name} WHEN 'true' THEN 1D WHEN 'false' THEN 0D END"
        )
        return F.coalesce(bool_as_number, number)
    return number


def _validate_field(field: RequestField) -> Column:
    """Cast a field to its type; null if out of bounds, or fractional for a non-double field."""
    name, data_type = field.name, FEATURES[field.name]
    condition = f"{name} >= {field.lowest} AND {name} <= {field.highest}"
    if data_type != DOUBLE:
        condition += f" AND {name} = rint({name})"
    return F.expr(f"IF({condition}, CAST({name} AS {data_type.simpleString()}), NULL)")
