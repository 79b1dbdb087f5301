"""Read and write web archives as a table of chunks, so that no record has to fit in memory.

A record consists of the rows with one ``record_id``, ordered by ``chunk_no``. Reading streams each
archive into such rows, each with the running length and SHA-1 of the payload. Writing streams them
back. Tasks access the files through Arrow filesystems: a shared mount, HDFS or an object store.
"""

import gzip
import io
from collections.abc import Iterator
from itertools import chain
from string import ascii_uppercase

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.errors import HoldfastError
from holdfast.llm.batches import batch_by_weight, resolve_filesystem
from holdfast.llm.documents import text_or_empty
from holdfast.llm.warc_format import read_chunks, write_chunks
from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage
from holdfast.sources.storage import (
    count_entries,
    make_folder,
    qualify_path,
    require_input,
)

CHUNK_BYTES = 1 << 16

# A revisit record stores no payload, but declares the length and digest of the original payload.
CHUNK_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("date", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("content_type", pa.string()),
        ("http_head", pa.binary()),
        ("payload_length", pa.int64()),
        ("payload_digest", pa.string()),
        ("chunk_no", pa.int32()),
        ("is_last", pa.bool_()),
        ("data", pa.binary()),
    ]
)
READ_CHUNK_SCHEMA = pa.schema(
    [*CHUNK_SCHEMA, ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string())]
)

_PAGE_URN = "<urn:holdfast:page:"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_BATCH = 1 << 22
_ROWS_PER_BATCH = 64


def capture_pages(
    pages: DataFrame,
    date: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a ``CHUNK_SCHEMA`` record captured at ``date``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id becomes the
    response and the rest become revisits. They are compared by SHA-256, since SHA-1 collisions can
    be forged.

    Null html becomes an empty payload, stored as one empty chunk. A null url becomes
    ``about:blank``. A page with a null id is a response only if none of its duplicates has an id.
    A duplicated row produces the same record twice. Empty input produces no rows, and extra columns
    are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"size": F.length("payload"), "key": F.unhex(F.sha2("payload", 256))}
    )
    duplicates = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = lookup_join(pages, stage(duplicates.drop("copies")), ["key"], "left")

    is_revisit = F.expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
    stored_length = F.when(is_revisit, 0).otherwise(F.col("size"))
    records = joined.select(
        page_record_id(F.col("page_id")).alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, page_record_id(F.col("first_id"))).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.col("size").cast("long").alias("payload_length"),
        F.sha1("payload").alias("sha1"),
        F.substring("payload", 1, stored_length).alias("payload"),
        F.greatest(F.ceil(stored_length / chunk_bytes) - 1, F.lit(0))
        .cast("int")
        .alias("last_no"),
    )
    chunks = records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_no")))
    return chunks.withColumns(
        {
            "payload_digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
            "is_last": F.col("chunk_no") == F.col("last_no"),
            "data": F.substring(
                "payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes
            ),
        }
    ).select(*CHUNK_SCHEMA.names)


def page_record_id(page_id: Column) -> Column:
    """Return the WARC record id for a page."""
    return F.concat_ws("", F.lit(_PAGE_URN), page_id, F.lit(">"))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id, or return null if it is not a page record."""
    return F.regexp_extract(record_id, rf"^{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def write_archives(
    chunks: DataFrame, folder: str, regroup: bool = False, compression_level: int = 1
) -> DataFrame:
    """Write one ``.warc.gz`` per partition to an empty folder. Returns ``path`` and ``records``.

    A record's chunks must be contiguous and in order, as produced by ``capture_pages`` and
    ``read_archives``; after a shuffle, pass ``regroup``. Each file is written to a temporary path
    and renamed once complete, so task retries do not duplicate records.
    """
    spark = chunks.sparkSession
    if count_entries(spark, folder):
        raise HoldfastError(f"Archives need an empty folder: {folder}")
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        if first_row := next(rows, None):
            task, (fs, path) = TaskContext.get(), resolve_filesystem(folder)
            name = f"part-{task.partitionId():05d}.warc.gz"
            temp_path = f"{path}/.{name}.attempt-{task.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                num_records = write_chunks(
                    chain([first_row], rows), stream, compression_level
                )
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch(
                {"path": [f"{folder}/{name}"], "records": [num_records]}
            )

    chunks = chunks.select(*CHUNK_SCHEMA.names)
    if regroup:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return stage(chunks.mapInArrow(write_partition, "path string, records long"))


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into ``READ_CHUNK_SCHEMA`` rows.

    A folder without archives produces no rows. A corrupt or truncated archive fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = resolve_filesystem(uri)
            with fs.open_input_stream(path, compression=None) as raw:
                stream = (
                    gzip.open(raw) if uri.endswith(".gz") else io.BufferedReader(raw)
                )
                rows = read_chunks(stream, chunk_bytes)
                for batch_rows in batch_by_weight(
                    rows, lambda row: len(row["data"]) + 1024, _BYTES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(batch_rows, READ_CHUNK_SCHEMA)

    # Spark only lists the files here and assigns them to tasks by size.
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(require_input(spark, folder)).select("path")
    return paths.mapInArrow(read_partition, from_arrow_schema(READ_CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record read, using only its last chunk.

    ``payload_length`` and ``payload_digest`` come from the bytes read, or from the declared values
    for a revisit. ``intact`` is false if the bytes do not match the SHA-1 in the record's header.
    """
    is_revisit = F.col("record_type") == "revisit"
    digest = F.when(is_revisit, F.col("payload_digest")).otherwise(
        F.col("digest_so_far")
    )
    length = F.when(is_revisit, F.col("payload_length")).otherwise(
        F.col("bytes_so_far")
    )
    is_corrupt = F.col("payload_digest").startswith("sha1:") & (
        F.col("payload_digest") != digest
    )
    return chunks.where("is_last").select(
        "record_id",
        "record_type",
        "date",
        "target_uri",
        "refers_to",
        length.alias("payload_length"),
        digest.alias("payload_digest"),
        (~F.coalesce(is_corrupt, F.lit(False))).alias("intact"),
    )


def _base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to Base32, mapping every ten hex digits to eight Base32 digits."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        digits, f"0123456789{ascii_uppercase[:22]}", f"{ascii_uppercase}234567"
    )
