"""DataFrame size estimation and size-based repartitioning."""

from pyspark.sql import DataFrame

# Approximate minimum input size per Spark scan task, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcast joins. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Inputs large enough to use every core are returned unchanged. Passing ``keys`` that distinguish
    the rows avoids the sort Spark needs for deterministic round-robin partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(tasks, *keys)
        if tasks > 1 and size < cores * _MIN_SPLIT_BYTES
        else df
    )
