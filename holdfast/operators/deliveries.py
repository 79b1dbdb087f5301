"""Parse and validate deliveries of CSV files.

The input has one row per line: ``line_id``, ``delivery_id``, ``file_name``, ``line_no`` and
``line_text``. Line 1 of a file is its header. Keys are scoped to their delivery.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.errors import MALFORMED, NULL_KEY, ORPHAN, DUPLICATE_KEY
from holdfast.functions.csv_fields import (
    NUMBER_PATTERN,
    matches,
    normalize_name,
    split_fields,
    parse_field,
)
from holdfast.functions.shapes import with_pushdown_barrier
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import materialize, stage
from holdfast.sources.schemas import BIGINT, SHOP_TABLES, TEXT, ShopTable

FILE_KEY = ["delivery_id", "file_name"]
LINE_KEY = ["line_id", *FILE_KEY, "line_no"]

# Status of a line that passes validation.
LOADED = "loaded"


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines read by ``spark.read.text`` from ``<delivery_id>/<file_name>`` files.

    A large file is read in blocks by many tasks. Each block's line numbers are offset by the line
    count of the preceding blocks, so a whole file never has to go through a single task.
    """
    lines = stage(
        text_df.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "bigint(split_part(_metadata.file_path, '/', -2)) AS delivery_id",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS block",
            "value AS line_text",
        )
    )
    blocks = lines.groupBy(*FILE_KEY, "block").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_id")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY).orderBy("block")
    ) - F.col("lines")
    offsets = materialize(
        blocks.select(
            *FILE_KEY, "block", (preceding_lines + 1 - F.col("first_id")).alias("shift")
        )
    )
    joined = lookup_join(lines, offsets, [*FILE_KEY, "block"])
    return joined.withColumn("line_no", F.expr("line_id + shift")).select(
        *LINE_KEY, "line_text"
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``names``. Malformed quoting is treated as literal text."""
    text = F.col("line_text")
    headers = lines.where("line_no = 1").groupBy(*FILE_KEY)
    headers = headers.agg(F.min_by(text, "line_id").alias("line_text"))
    return headers.select(
        *FILE_KEY, F.coalesce(split_fields(text), F.split(text, ",")).alias("names")
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each shop file's normalized column names and any missing required columns."""
    required_by_file = F.map_from_arrays(
        F.lit([table.file_name for table in SHOP_TABLES]),
        F.lit([sorted(table.required_columns) for table in SHOP_TABLES]),
    )
    shop_lines = lines.where(
        F.col("file_name").isin([table.file_name for table in SHOP_TABLES])
    )
    headers = file_headers(shop_lines).withColumn(
        "names", F.transform("names", normalize_name)
    )
    missing = F.array_except(F.try_element_at(required_by_file, "file_name"), "names")
    return headers.select(
        *FILE_KEY,
        F.array_join("names", ",").alias("column_names"),
        F.array_join(missing, ",").alias("missing_columns"),
        (F.array_size(missing) == 0).alias("passed"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the empty fields for each column of each file.

    Only lines with valid quoting and the same field count as the header are considered. Lines are
    aggregated by field count before being matched to the header, which avoids a line-level join.
    """
    split_lines = lines.where("line_no > 1").select(
        *FILE_KEY, with_pushdown_barrier(fields=split_fields(F.col("line_text")))
    )
    cells = split_lines.select(
        *FILE_KEY,
        F.array_size("fields").alias("width"),
        F.posexplode("fields").alias("place", "text"),
    )
    text = F.col("text")
    value_type = (
        F.when(text == "", "empty")
        .when(parse_field(text, BIGINT).isNotNull(), "bigint")
        .when(matches(text, NUMBER_PATTERN), "double")
        .when(matches(text, "(?i)true|false"), "boolean")
        .otherwise("string")
    )
    type_names = ("empty", "bigint", "double", "boolean", "string")
    column_key = [*FILE_KEY, "width", "place"]
    type_counts = (
        cells.select(*column_key, value_type.alias("kind"))
        .groupBy(*column_key)
        .agg(
            *(
                F.expr(f"count_if(kind = '{name}') AS {name}_values")
                for name in type_names
            )
        )
    )
    header_columns = file_headers(lines).select(
        *FILE_KEY,
        F.array_size("names").alias("width"),
        F.posexplode("names").alias("place", "column_name"),
    )
    return header_columns.join(type_counts, column_key, "left").selectExpr(
        *FILE_KEY,
        "place + 1 AS field_no",
        "column_name",
        """
        CASE WHEN string_values > 0 THEN 'string'
             WHEN boolean_values > 0 THEN IF(bigint_values + double_values > 0, 'string', 'boolean')
             WHEN double_values > 0 THEN 'double'
             WHEN bigint_values > 0 THEN 'bigint'
             ELSE 'empty' END AS inferred_type
        """,
        "coalesce(empty_values, 0) AS missing_values",
    )


def parse_lines(lines: DataFrame, table: ShopTable) -> DataFrame:
    """Parse the data lines of a table's files into typed columns and a ``fault`` column.

    ``fault`` is ``malformed``, ``null_key`` or null; a malformed line's values are undefined.
    A table without optional columns needs no header lookup, so ``lines`` may be a stream.
    """
    table_lines = lines.where(F.col("file_name") == table.file_name)
    data_lines = table_lines.where("line_no > 1").select(*LINE_KEY, "line_text")
    num_columns = len(table.schema)
    num_required = len(table.required_columns)
    if table.defaults:
        short_headers = file_headers(table_lines).where(
            F.array_size("names") == num_required
        )
        short_headers = materialize(
            short_headers.select("delivery_id", F.lit(True).alias("abridged"))
        )
        data_lines = lookup_join(data_lines, short_headers, ["delivery_id"], "left")
    else:
        data_lines = data_lines.withColumn("abridged", F.lit(False))

    split_lines = data_lines.select(
        "*", with_pushdown_barrier(fields=split_fields(F.col("line_text")))
    )
    column_exprs = {
        field.name: parse_field(F.get("fields", index), field.dataType)
        for index, field in enumerate(table.schema)
    }
    for name, default in table.defaults.items():
        column_exprs[name] = F.when(F.col("abridged"), default).otherwise(
            column_exprs[name]
        )
    parsed = split_lines.select("*", with_pushdown_barrier(**column_exprs))

    rules = [f"array_size(fields) <=> IF(abridged, {num_required}, {num_columns})"] + [
        f"({field.name} IS NOT NULL OR coalesce(get(fields, {index}), '') = '')"
        for index, field in enumerate(table.schema)
        if field.dataType != TEXT
    ]
    error_code = F.when(~F.expr(" AND ".join(rules)), MALFORMED).when(
        F.isnull(table.key), NULL_KEY
    )
    return parsed.select(
        *LINE_KEY, "line_text", error_code.alias("fault"), *table.schema.names
    )


def parse_well_formed_records(lines: DataFrame, table: ShopTable) -> DataFrame:
    """Return typed rows for all well-formed lines, including those with duplicate or null keys."""
    records = parse_lines(lines, table).where(~F.col("fault").eqNullSafe(MALFORMED))
    return records.select("line_id", "delivery_id", *table.schema.names)


def find_invalid_records(
    records: DataFrame, table: ShopTable, loaded_tables: Mapping[ShopTable, DataFrame]
) -> DataFrame:
    """Find invalid ``parse_lines`` records, checking foreign keys against the loaded parents.

    Only key columns are shuffled. Duplicates are found by aggregation and orphans by a salted
    join, so neither a hot key on a third of the lines nor a very large delivery overloads a task.
    """
    primary_key = ["delivery_id", table.key]
    duplicate_keys = (
        records.where("fault IS NULL")
        .groupBy(*primary_key)
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    record_keys = records.select(
        *LINE_KEY, "fault", table.key, *(parent.key for parent in table.parents)
    )
    record_keys = lookup_join(
        record_keys, materialize(duplicate_keys), primary_key, "left"
    )
    error_codes = [
        F.col("fault"),
        F.when(F.expr("line_no > first_line_no"), DUPLICATE_KEY),
    ]
    for parent in table.parents:
        join_keys = ["delivery_id", parent.key]
        match_flag = f"has_{parent.key}"
        parent_keys = loaded_tables[parent].select(
            *join_keys, F.lit(True).alias(match_flag)
        )
        record_keys = lookup_join(
            record_keys, parent_keys, join_keys, "left", skewed_like=records
        )
        error_codes.append(
            F.when(F.isnotnull(parent.key) & F.isnull(match_flag), ORPHAN)
        )
    validated = record_keys.select(*LINE_KEY, F.coalesce(*error_codes).alias("fault"))
    return validated.where("fault IS NOT NULL")
