"""Read and write CSV files with a header row.

Fields are quoted when needed and embedded quotes are doubled. Backslashes are literal, whitespace
is not trimmed and empty fields are null. Quoted fields may contain line breaks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import (
    MALFORMED,
    MISSING_FILE,
    InvalidFileError,
    MissingColumnsError,
)
from holdfast.functions.csv_fields import parse_field
from holdfast.functions.shapes import with_pushdown_barrier
from holdfast.operators.cleaning import normalize_identifiers
from holdfast.operators.staging import stage_with_metrics
from holdfast.sources.csv_records import POSITION, CsvRecords, read_records
from holdfast.sources.schemas import TEXT, ShopTable
from holdfast.sources.storage import exists, require_input

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files, overwriting any existing output."""
    empty_value = ""
    if len(df.columns) == 1:
        # Quote nulls in single-column output, since a blank line is not a valid record.
        df = df.select(df[0].cast("string")).toDF(*df.columns).na.fill("")
        empty_value = '""'
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue=empty_value, lineSep="\n"
    ).csv(path)


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, mapping fields to ``schema`` by position.

    Raises ``InvalidFileError`` on invalid quoting, a wrong field count or an unparsable value.
    """
    return _parse_by_position(read_records(spark, path), schema)


def load_named_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``load_csv``, but match columns by normalized header name and ignore extra ones.

    Adds a ``POSITION`` column that sorts the rows in source order.
    """
    records = read_records(spark, path)
    header = normalize_identifiers(records.header)
    if missing := sorted(set(schema.names) - set(header)):
        raise MissingColumnsError(
            f"{records.file_name} lacks required columns: {missing}"
        )
    return _cast_records(
        records,
        schema,
        {name: header.index(name) for name in schema.names},
        len(header),
    )


def load_table_file(spark: SparkSession, path: str, table: ShopTable) -> DataFrame:
    """Read a shop table's file like ``load_csv``, using defaults for omitted optional columns."""
    if not exists(spark, path):
        raise InvalidFileError(
            table.file_name, MISSING_FILE, f"there is nothing at {path}"
        )
    records = read_records(spark, path)
    num_required = len(table.required_columns)
    if len(records.header) != num_required:
        return _parse_by_position(records, table.schema)
    parsed_df = _parse_by_position(records, table.schema[:num_required])
    return parsed_df.withColumns(
        {name: F.lit(value) for name, value in table.defaults.items()}
    )


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory of single-line records, inferring the schema from all rows."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(
        require_input(spark, path)
    )


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as CSV if it is named ``*.csv``, and as Parquet otherwise."""
    if path.rstrip("/").endswith(".csv"):
        return infer_csv(spark, path)
    return spark.read.parquet(require_input(spark, path))


def scan_column(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read one column with ``read_file``. Missing files and columns raise different errors."""
    df = read_file(spark, path)
    if column not in df.columns:
        raise MissingColumnsError(f"{path} has no column {column}")
    return df.select(column)


def _parse_by_position(records: CsvRecords, schema: StructType) -> DataFrame:
    field_indices = {name: index for index, name in enumerate(schema.names)}
    return _cast_records(records, schema, field_indices, len(schema)).drop(POSITION)


def _cast_records(
    records: CsvRecords,
    schema: StructType,
    field_indices: Mapping[str, int],
    num_fields: int,
) -> DataFrame:
    raw_fields = {
        name: F.get("_fields", index) for name, index in field_indices.items()
    }
    parsed_fields = {
        field.name: parse_field(raw_fields[field.name], field.dataType)
        for field in schema
    }
    is_valid = F.array_size("_fields").eqNullSafe(num_fields)
    for field in schema:
        if field.dataType != TEXT:
            is_valid &= F.isnotnull(field.name) | (raw_fields[field.name] == "")

    df = records.rows.select(
        POSITION, "_fields", with_pushdown_barrier(**parsed_fields)
    )
    df = df.select(POSITION, *schema.names, (~is_valid).alias("_malformed"))
    staged_df, metrics = stage_with_metrics(df, malformed=F.count_if("_malformed"))
    if metrics["malformed"]:
        detail = (
            f"{metrics['malformed']} record(s) have wrong quoting, fields or values"
        )
        raise InvalidFileError(records.file_name, MALFORMED, detail)
    return staged_df.drop("_malformed")
