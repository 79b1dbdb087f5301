"""Read and write Parquet tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.operators.staging import stage
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.storage import create_marker, exists, require_input

# Prevents a large backlog from being processed as a single all-or-nothing micro-batch.
FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = require_input(spark, table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect its columns."""
    return spark.read.parquet(require_input(spark, table_path(data_dir, name)))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path`` with ``schema``, or return an empty DataFrame if it is missing."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    require_input(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # The file source requires a directory or a glob. This glob also matches single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def write_table(
    rows: DataFrame, out_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written data."""
    path = table_path(out_dir, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(
    spark: SparkSession, out_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a table, computing and writing it only if no previous run completed the write."""
    marker_path = f"{table_path(out_dir, name)}/_FINISHED"
    if exists(spark, marker_path):
        return read_with_inferred_schema(spark, out_dir, name)
    written_df = write_table(compute(), out_dir, name)
    create_marker(spark, marker_path)
    return written_df


def overwrite_partitions(
    rows: DataFrame, out_dir: str, name: str, partition_col: str, covering: DataFrame
) -> DataFrame:
    """Overwrite selected partitions with ``rows`` and return the full table.

    The target partitions are the ``partition_col`` values in ``covering``. Dynamic partition
    overwrite only replaces partitions that receive new rows. Other non-empty targets are
    overwritten with a placeholder file, which readers ignore because of its leading underscore.
    This clears all stale partitions in one job.
    """
    spark = rows.sparkSession
    path = table_path(out_dir, name)

    def write_partitions(df: DataFrame, file_prefix: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("mapreduce.output.basename", file_prefix).partitionBy(
            partition_col
        ).parquet(path)

    if exists(spark, path):
        rows, existing_df = stage(rows), spark.read.schema(rows.schema).parquet(path)
        existing_keys, target_keys, incoming_keys = (
            df.select(partition_col).distinct() for df in (existing_df, covering, rows)
        )
        stale_keys = existing_keys.intersect(target_keys).subtract(incoming_keys)
        write_partitions(stale_keys.withColumn("emptied", F.lit(True)), "_emptied")
    write_partitions(rows, "part")
    return read_if_present(spark, path, rows.schema)


def create_local_table(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    schema: StructType | str,
) -> DataFrame:
    """Create a small DataFrame from records, e.g. metrics or settings. Missing fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )
