"""Helpers for running a streaming query with an idempotent sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import table_path

BatchHandler = Callable[[DataFrame, int], None]

# Spark's default state store keeps every key on the executor heap. Use RocksDB to keep our
# streams' state on disk, unless the session already sets these options.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    handle_batch: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` on each micro-batch until all available input is processed.

    With ``trigger_interval`` the query instead runs until it is stopped. After a failure Spark
    replays the last batch with the same batch ID, so the handler must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_name(batch_id: int) -> str:
    """Return the idempotency key under which a keyed table records a micro-batch."""
    return f"micro-batch-{batch_id}"


def upsert_into(table: KeyedTable) -> BatchHandler:
    """Return a handler that upserts each micro-batch into ``table`` exactly once."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_name(batch_id)):
            # Spark commits a batch's state only when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_name(batch_id), batch_df)

    return upsert


def append_batch(
    batch_df: DataFrame, out_dir: str, table_name: str, batch_id: int
) -> None:
    """Append a micro-batch to a log table as its own partition, so a replay overwrites it."""
    batch_df.write.mode("overwrite").parquet(
        f"{table_path(out_dir, table_name)}/batch_id={batch_id}"
    )


def cached(handle_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler to persist its micro-batch, so reusing the batch does not recompute it."""

    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return handle_cached


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``.

    Keys are kept in on-disk state indefinitely, so duplicates are dropped and first occurrences
    are kept no matter how late they arrive.

    Streaming deduplication shuffles every duplicate to the task that holds its key's state. Each
    Arrow batch is therefore deduplicated map-side first, so a retry storm cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB. A query copies the config on start, so it can then be reset."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
