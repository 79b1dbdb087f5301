"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash content content_hash count rank first kept size position weight budget copies "
    "threshold range before shard slot axis_0 fingerprint key payload features raw probability "
    "prediction label fold score secrets cluster id term length _salt a.b"
).split()


def generate_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with Zipf-like word frequencies."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, ties and a duplicate."""
    long_text = generate_text(Random(0), 300_000)
    return [
        (1, "Plain words, nothing more.", "en", "a"),
        (2, None, "en", "a"),
        (3, "", None, "b"),
        (4, " \t\r\n\x0b\x0c", "en", None),
        (5, long_text, "en", "b"),
        (6, long_text + " end", "en", "b"),
        (7, "Ünïcödé 😀 text with a no-break space", "de", "ä"),
        (8, "a repeated row of several words", "en", "a"),
        (8, "a repeated row of several words", "en", "a"),
        (None, "Plain words, nothing more.", None, None),
        (None, "a text that has no id at all", "en", "a"),
        (-(2**63), "x", "en", "a"),
    ]


def make_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_test_table(
    data_dir: Path,
    table_name: str,
    rows: Iterable[tuple],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
) -> str:
    """Write rows as a Parquet table in ``data_dir`` and return the directory path."""
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def read_fixture_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a fixture table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return pa.table(connection.sql(sql))
