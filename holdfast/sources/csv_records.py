"""Split CSV files into records in parallel, using any number of tasks per file.

In multiline mode, Spark's CSV reader assigns each file to a single task, and it tolerates stray
quotes. This module instead reads files as lines, in blocks (file splits). A line continues a record
if and only if an odd number of quotes precedes it, which can be derived from one count per block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.errors import MALFORMED, InvalidFileError
from holdfast.functions.csv_fields import split_fields
from holdfast.functions.shapes import with_pushdown_barrier
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import materialize, stage_with_metrics
from holdfast.sources.storage import require_input

# Sort key column that orders records by file name, then by position within the file.
POSITION = "_position"

_BLOCK = ["file", "block"]


@dataclass(frozen=True)
class CsvRecords:
    """A CSV header and rows with ``POSITION`` and ``_fields`` (null if quoting is invalid)."""

    file_name: str
    header: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read CSV records from a file or directory. A record ends at LF or CRLF outside quotes.

    Raises ``InvalidFileError`` if a quote is unclosed, or if the header is missing, malformed or
    inconsistent across files.
    """
    file_name = path.rstrip("/").rpartition("/")[2]
    raw_df = spark.read.text(require_input(spark, path), lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    lines_df, metrics = stage_with_metrics(raw_df, odd_lines=F.sum("odd"))
    records_df = (
        _merge_multiline_records(lines_df, file_name)
        if metrics["odd_lines"]
        else lines_df
    )

    header_aggs = F.min("line").alias("line"), _split_fields(
        F.min_by("text", "line")
    ).alias("names")
    headers_df = materialize(
        records_df.where("block = 0").groupBy("file").agg(*header_aggs)
    )
    distinct_headers = headers_df.select("names").coalesce(1).distinct().take(2)
    if len(distinct_headers) != 1 or distinct_headers[0][0] is None:
        raise InvalidFileError(
            file_name, MALFORMED, "it needs one header with sound quoting"
        )
    data_df = lookup_join(records_df, headers_df.select("line"), ["line"], "left_anti")
    position = F.struct(*_BLOCK, "line").alias(POSITION)
    fields_df = data_df.select(
        position, with_pushdown_barrier(_fields=_split_fields(F.col("text")))
    )
    return CsvRecords(file_name, distinct_headers[0][0], fields_df)


def _split_fields(record: Column) -> Column:
    """Split a record into fields. Return null if it is blank or has an unquoted, non-final CR."""
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    has_unquoted_cr = text.contains("\r") & F.regexp_replace(
        text, '"[^"]*+"', ""
    ).contains("\r")
    return F.when((text != "") & ~has_unquoted_cr, split_fields(text))


def _merge_multiline_records(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Merge the lines of each record into one row, keeping the position of its first line."""
    blocks_df = lines_df.groupBy(*_BLOCK).agg(F.sum("odd").alias("odd"))
    prior_odd_lines = F.sum("odd").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("odd")
    df = lookup_join(
        lines_df,
        materialize(blocks_df.select(*_BLOCK, prior_odd_lines.alias("earlier"))),
        _BLOCK,
    )

    running_window = Window.partitionBy(*_BLOCK).orderBy("line")
    df = df.withColumn(
        "open", (F.col("earlier") + F.sum("odd").over(running_window)) % 2
    )
    df = df.withColumn("continues", (F.col("open") + F.col("odd")) % 2)
    record_start = F.max(
        F.when(F.col("continues") == 0, F.struct("block", "line"))
    ).over(running_window)
    # Validate each line first, so a stray quote cannot merge much of a file into one record.
    balanced_line = F.expr(
        """concat(repeat('"', continues), text, repeat('"', open))"""
    )
    is_malformed = F.expr("open + continues > 0") & F.isnull(
        _split_fields(balanced_line)
    )
    df, metrics = stage_with_metrics(
        df.withColumns({"start": record_start, "broken": is_malformed}),
        broken=F.count_if("broken"),
        unclosed=F.sum("open") - F.sum("continues"),
    )
    if metrics["broken"] or metrics["unclosed"]:
        raise InvalidFileError(file_name, MALFORMED, "a quote is stray or never closed")

    # For a record that spans blocks, carry forward the last record start of the preceding blocks.
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts_df = (
        df.where("open = 1").groupBy(*_BLOCK).agg(F.max("start").alias("last"))
    )
    prior_starts_df = blocks_df.join(last_starts_df, _BLOCK, "left").select(
        *_BLOCK, F.max("last").over(preceding_window)
    )
    fragments_df = df.where("open + continues > 0")
    fragments_df = lookup_join(
        fragments_df, materialize(prior_starts_df.toDF(*_BLOCK, "carried")), _BLOCK
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    merged_df = fragments_df.groupBy(
        "file", F.coalesce("start", "carried").alias("start")
    ).agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    single_line_df = df.where("open + continues = 0").select(*_BLOCK, "line", "text")
    return single_line_df.unionByName(
        materialize(merged_df.select("file", "start.*", "text"))
    )
