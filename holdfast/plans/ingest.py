"""Jobs that ingest CSV data into typed tables and export it back to CSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.deliveries import (
    FILE_KEY,
    LINE_KEY,
    LOADED,
    check_headers,
    find_invalid_records,
    infer_types,
    add_line_numbers,
    parse_lines,
    parse_well_formed_records,
)
from holdfast.operators.lookup import lookup_join
from holdfast.operators.profiling import table_shape
from holdfast.operators.reshaping import union_reports, union_all
from holdfast.operators.sizing import repartition_if_small
from holdfast.operators.staging import materialize, stage
from holdfast.operators.validation import require_valid_keys
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import load_csv, load_table_file, write_csv
from holdfast.sources.schemas import CUSTOMERS, PRODUCTS, SHOP_TABLES, ShopTable
from holdfast.sources.storage import output_dir, require_input
from holdfast.sources.tables import read_table, overwrite_partitions, write_table


def index_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``csv_lines`` from the ``<delivery_id>/<name>.csv`` files under ``data_dir``."""
    raw_lines = spark.read.text(f"{require_input(spark, data_dir)}/*/*.csv")
    return write_table(
        add_line_numbers(raw_lines), output_dir(spark, out_dir), "csv_lines"
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each delivered file's column names and report missing required columns."""
    return check_headers(read_table(spark, data_dir, "csv_lines"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values."""
    return infer_types(repartition_if_small(read_table(spark, data_dir, "csv_lines")))


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed records from all customer files, preserving text values verbatim."""
    return parse_well_formed_records(
        read_table(spark, data_dir, "csv_lines"), CUSTOMERS
    )


def read_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed product records. ``active`` defaults to true if the column is absent."""
    return parse_well_formed_records(read_table(spark, data_dir, "csv_lines"), PRODUCTS)


def load_shop_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each delivered file on an all-or-nothing basis and report its first error, if any.

    An invalid file loads no rows, so records that reference it become orphans. The four tables
    are partitioned by delivery, and a rerun overwrites the partitions of its input deliveries.
    """
    out_dir = output_dir(spark, out_dir)
    lines = _read_shop_lines(spark, data_dir)
    valid_records, failures = {}, []
    for table, records in _parse_shop_tables(lines).items():
        errors_by_file = find_invalid_records(records, table, valid_records).groupBy(
            *FILE_KEY
        )
        aggs = F.min("line_no").alias("bad_line_no"), F.min_by(
            "fault", "line_no"
        ).alias("fault")
        failed_files = materialize(errors_by_file.agg(*aggs))
        valid_records[table] = lookup_join(records, failed_files, FILE_KEY, "left_anti")
        failures.append(failed_files)

    written = union_all(
        df.select("delivery_id", F.lit(table.file_name).alias("file_name"))
        for table, df in _write_delivered_tables(valid_records, lines, out_dir).items()
    )
    return (
        lines.groupBy(*FILE_KEY)
        .agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
        .join(
            written.groupBy(*FILE_KEY).agg(F.count("*").alias("loaded_rows")),
            FILE_KEY,
            "left",
        )
        .join(union_all(failures), FILE_KEY, "left")
        .na.fill({"loaded_rows": 0})
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid lines, write invalid ones to ``quarantine`` and return each line's status.

    Quarantined rows include the raw text and rejection reason so the delivery can be repaired.
    """
    out_dir = output_dir(spark, out_dir)
    lines = _read_shop_lines(spark, data_dir)
    parsed = _parse_shop_tables(lines)
    valid, errors = {}, []
    for table, records in parsed.items():
        invalid = find_invalid_records(records, table, valid).selectExpr(
            "line_id", "fault AS verdict"
        )
        errors.append(stage(invalid))
        valid[table] = records.join(errors[-1], "line_id", "left_anti")

    rejected = union_all(errors)
    quarantine = lines.join(rejected, "line_id").select(
        *LINE_KEY, "line_text", "verdict"
    )
    writes = (
        lambda: _write_delivered_tables(valid, lines, out_dir),
        lambda: overwrite_partitions(
            quarantine, out_dir, "quarantine", "delivery_id", covering=lines
        ),
    )
    run_concurrently(spark, writes)

    record_keys = union_all(
        records.selectExpr(
            "line_id", *FILE_KEY, f"IF(fault IS NULL, {table.key}, NULL) AS record_id"
        )
        for table, records in parsed.items()
    )
    return record_keys.join(rejected, "line_id", "left").na.fill({"verdict": LOADED})


def load_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the four shop tables from the CSV files in ``data_dir`` and report their shapes.

    Parent tables are validated first. A missing file, malformed record, null or duplicate key, or
    orphan record raises ``InvalidFileError`` before any table is written. The ``active`` column is
    optional in the products file.
    """
    out_dir, validated = output_dir(spark, out_dir), {}
    for table in SHOP_TABLES:
        df = load_table_file(spark, f"{data_dir}/{table.file_name}", table)
        parents = {parent.key: validated[parent] for parent in table.parents}
        validated[table] = require_valid_keys(df, table.key, parents, table.file_name)
    writes = (
        partial(write_table, df, out_dir, table.name) for table, df in validated.items()
    )
    written = zip(validated, run_concurrently(spark, writes))
    return union_reports(
        "table_name", {table.name: table_shape(df) for table, df in written}
    )


def export_customers_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hand the customers over as the folder ``customers.csv`` and return a strict reload of it."""
    path = f"{output_dir(spark, out_dir)}/{CUSTOMERS.file_name}"
    write_csv(read_table(spark, data_dir, CUSTOMERS.name), path)
    return load_csv(spark, path, CUSTOMERS.schema)


def _read_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    is_shop_file = F.col("file_name").isin([table.file_name for table in SHOP_TABLES])
    return read_table(spark, data_dir, "csv_lines").where(is_shop_file)


def _parse_shop_tables(lines: DataFrame) -> dict[ShopTable, DataFrame]:
    """Parse and stage each line once, so key validation reads only the columns it needs."""

    def parse(table: ShopTable) -> DataFrame:
        return stage(parse_lines(lines, table).drop("line_text"))

    parsed = run_concurrently(
        lines.sparkSession, [partial(parse, table) for table in SHOP_TABLES]
    )
    return dict(zip(SHOP_TABLES, parsed))


def _write_delivered_tables(
    records: Mapping[ShopTable, DataFrame], lines: DataFrame, out_dir: str
) -> dict[ShopTable, DataFrame]:
    """Overwrite each ``delivered_<entity>`` table's partitions for the deliveries in ``lines``."""

    def write(table: ShopTable) -> DataFrame:
        df = records[table].select("delivery_id", *table.schema.names)
        return overwrite_partitions(
            df, out_dir, f"delivered_{table.entity}", "delivery_id", lines
        )

    written = run_concurrently(
        lines.sparkSession, [partial(write, table) for table in records]
    )
    return dict(zip(records, written))
